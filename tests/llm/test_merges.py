"""Tests that batched BPE merges produce the same token IDs as ``tokenizers`` for short and very long words."""

import json
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from almoner.errors import InputError
from almoner.llm.byte_pairs import resolve_tokenizer_path
from almoner.llm.merges import MAX_STEPWISE_BYTES, Merges


def load_tokenizer_model(name: str) -> dict:
    return json.loads(resolve_tokenizer_path(name).read_text(encoding="utf-8"))["model"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_merges_match_tokenizers_library_for_any_word_length(name):
    rng = random.Random(0)
    lengths = [0, 1, 2, 3, 9, 40, MAX_STEPWISE_BYTES, MAX_STEPWISE_BYTES + 1, 30_000, 5]
    alphabets = ["a", "ab", "éßa", string.ascii_lowercase]
    words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths
    ]
    encoded_words = (
        Merges.of(load_tokenizer_model(name)).apply(pa.array(words)).to_pylist()
    )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded_words] == [
        tokenizer.encode(word).ids for word in words
    ]


@pytest.mark.parametrize(
    "change", [{"dropout": 0.1}, {"type": "WordPiece"}, {"vocab": {"a": 0}}]
)
def test_rejects_unsupported_tokenizer_model(change):
    with pytest.raises(InputError, match="byte-level"):
        Merges.of(load_tokenizer_model("byte_bpe_50k.json") | change)
