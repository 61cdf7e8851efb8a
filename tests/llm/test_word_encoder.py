"""Tests that per-word encoding produces the same token IDs as full-text encoding with the ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from almoner.llm import word_encoder
from almoner.llm.byte_pairs import resolve_tokenizer_path
from almoner.llm.word_encoder import PLAIN_LETTERS, WordEncoder
from tests.llm.corpora import generate_text

FRAGMENTS = [
    *"aSéÉßÿ×÷ªµİΣ1.,' \n\u00a0\u0301\x85\x1c",
    "'s",
    "the",
    "<|endoftext|>",
    "x" * 70,
]
TEXT_STRATEGY = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    st.text(f"{PLAIN_LETTERS} .,", max_size=30),
    st.text(max_size=20),
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return WordEncoder(path), Tokenizer.from_file(str(path))


def assert_same_ids(
    encoder: WordEncoder, reference: Tokenizer, texts: list[str]
) -> None:
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoding_matches_reference_on_edge_cases(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_encodes_words_when_cache_is_full(encoders, monkeypatch):
    assert_same_ids(*encoders, [generate_text(0, 500)])
    monkeypatch.setattr(word_encoder, "MAX_REMEMBERED_BYTES", 0)
    for _ in range(2):
        assert_same_ids(
            *encoders, [generate_text(1, 30_000), " ".join(map(str, range(10_000)))]
        )


def test_falls_back_to_library_for_other_tokenizer_types(tmp_path):
    reference = Tokenizer(
        models.WordPiece(
            {"[UNK]": 0, "an": 1, "##er": 2, ".": 3, "An": 4}, unk_token="[UNK]"
        )
    )
    reference.pre_tokenizer = pre_tokenizers.Whitespace()
    reference.save(str(tmp_path / "pieces.json"))
    assert_same_ids(
        WordEncoder(tmp_path / "pieces.json"), reference, ["An aner. Aner, other", ""]
    )
