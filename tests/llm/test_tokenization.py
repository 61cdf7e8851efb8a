"""Tests that encoding and decoding match the ``tokenizers`` library and that the lexicon transducer is minimal."""

import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from almoner.errors import InputError
from almoner.llm.byte_pairs import BytePairs, resolve_tokenizer_path
from almoner.llm.jobs import token_round_trip
from almoner.llm.tokenization import CorpusTokenizer, compile_lexicon, encode_texts
from almoner.llm.transducer import Transducer

NAME = "byte_bpe_50k.json"
FRAGMENTS = [
    *"'sStdml aé1²!\n\t\u00a0\u3000\x1c\x85\U0001f600",
    "re",
    "ve",
    " the",
    "<|endoftext|>",
    "<|end",
    "aaaa",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=20)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(NAME)))


@pytest.fixture(scope="module")
def rules():
    return BytePairs.load(resolve_tokenizer_path(NAME))


@pytest.fixture(scope="module")
def lexicon(rules):
    return compile_lexicon(
        rules, pa.array([b" the", b" there", b"'s", b"a", "é".encode(), b" "])
    )


def test_token_round_trip_matches_reference(spark, documents, library):
    expected = []
    for doc_id, text in documents.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), (text or "").encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    actual = token_round_trip(spark, {"documents": documents}).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_round_trip_preserves_out_of_lexicon_text(empty, odd):
    tokenizer = CorpusTokenizer.for_corpus(empty, resolve_tokenizer_path(NAME))
    encoded = odd.select(
        "text",
        when(col("text").isNotNull(), tokenizer.encode(col("text"))).alias("ids"),
    )
    assert all(
        decoded == (text or "")
        for text, decoded in encoded.select(
            "text", tokenizer.decode(col("ids"))
        ).collect()
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoding_matches_reference_on_edge_cases(library, rules, lexicon, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(rules, lexicon, pa.array(texts)).to_pylist() == expected


def test_encoding_matches_reference_across_unicode_planes(library, rules, lexicon):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert (
        encode_texts(rules, lexicon, pa.array([text]))[0].as_py()
        == library.encode(text).ids
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_matches_reference_on_arbitrary_ids(library, rules, id_lists):
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert (
        rules.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abÿ", max_size=4).map(str.encode),
        st.lists(st.integers(0, 2), max_size=3).map(tuple),
    ),
    st.lists(st.text("abÿ", max_size=5).map(str.encode)),
)
def test_transducer_lookup_returns_exactly_the_compiled_entries(entries, extra_words):
    words = [*entries, *extra_words]
    hit_mask, ids = Transducer.compile(entries.items()).look_up(
        pa.array(words, pa.binary())
    )
    results = [
        tuple(np.frombuffer(id_bytes, "<u4")) if is_hit else None
        for is_hit, id_bytes in zip(hit_mask, ids.to_pylist())
    ]
    assert results == [entries.get(word) for word in words]


def test_memory_mapped_transducer_shares_suffix_states(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": (), b"s": (7,), b"ing": (8, 9)}
    entries = [
        (stem + suffix, (i, *ids))
        for stem, i in stems.items()
        for suffix, ids in suffixes.items()
    ]
    (tmp_path / "lexicon.npy").write_bytes(Transducer.compile(entries).to_bytes())
    transducer = Transducer.memory_map(str(tmp_path / "lexicon.npy"))
    assert transducer.states == len(
        ["start", "w", "a", "l", "k", "i", "n", "g or s", "final"]
    )
    assert np.frombuffer(
        transducer.look_up(pa.array([b"talking"]))[1][0].as_py(), "<u4"
    ).tolist() == [2, 8, 9]


def test_rejects_unsupported_tokenizers_and_missing_files():
    with pytest.raises(InputError, match="byte-level"):
        BytePairs.load(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(InputError, match="no tokenizer"):
        resolve_tokenizer_path("absent.json")
