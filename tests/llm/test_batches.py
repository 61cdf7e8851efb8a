"""Test that results are independent of chunking and that invalid UTF-8 is tolerated."""

import pyarrow as pa
import pytest

from almoner.llm import batches
from almoner.llm.batches import Words, iter_chunks
from almoner.llm.byte_pairs import BytePairs, resolve_tokenizer_path
from almoner.llm.quality_classifier import compute_term_vectors
from almoner.llm.sketches import SimilarityConfig
from almoner.llm.tokenization import compile_lexicon, encode_texts
from tests.llm.corpora import make_edge_case_rows, generate_text, words_of

TEXTS = [(row[1] or "")[:2000] for row in make_edge_case_rows()] + [
    generate_text(i, i) for i in range(40)
]


def split_words(texts: pa.Array) -> list[list[str]]:
    words = Words.split(texts)
    return batches.to_list_array(
        words.distinct.take(words.numbers), words.offsets
    ).to_pylist()


def test_splits_words_on_ascii_whitespace_only():
    assert split_words(pa.array(TEXTS)) == [
        words_of(text, lower=False) for text in TEXTS
    ]


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
def test_results_are_independent_of_chunk_size(monkeypatch, text_type):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 300)
    tokenizer = BytePairs.load(resolve_tokenizer_path("byte_bpe_50k.json"))
    lexicon = compile_lexicon(tokenizer, pa.array([b" an"]))
    chunks = list(iter_chunks(pa.array(TEXTS, text_type)))
    assert len(chunks) > 10
    for compute in [
        split_words,
        lambda texts: compute_term_vectors(texts).tolist(),
        lambda texts: SimilarityConfig().signatures(texts).to_pylist(),
        lambda texts: encode_texts(tokenizer, lexicon, texts).to_pylist(),
    ]:
        assert [result for chunk in chunks for result in compute(chunk)] == compute(
            pa.array(TEXTS)
        )
    token_ids = encode_texts(tokenizer, lexicon, pa.array(TEXTS))
    assert [
        text
        for chunk in iter_chunks(token_ids)
        for text in tokenizer.decode(chunk).to_pylist()
    ] == TEXTS


def test_invalid_utf8_is_replaced():
    # The second text is intentionally invalid UTF-8.
    (texts,) = iter_chunks(pa.array([b"fine", b"caf\xe9 noir"]).view(pa.string()))
    assert texts.to_pylist() == ["fine", "caf\N{REPLACEMENT CHARACTER} noir"]
