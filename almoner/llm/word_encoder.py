"""Encode text to token IDs with a ``tokenizers`` tokenizer, caching the result for each distinct word."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from almoner.errors import InputError
from almoner.llm.batches import Words, concat_selected, pack_binary, unpack_binary
from almoner.llm.corpus import WHITE_SPACE
from almoner.llm.merges import Merges
from almoner.llm.transducer import ID_TYPE, pack_ids

MAX_REMEMBERED_BYTES = 12 * 2**20
WORDS_PER_CALL = 4096

# Latin-1 letters. Words made of these are unchanged by Unicode normalisation and can be lower-cased without context.
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
PLAIN_WORD_PATTERN = f"^[{PLAIN_LETTERS}]{{1,64}}$"


class WordEncoder:
    """Tokenizer wrapper with a bounded per-worker word cache and vectorised BPE merges for uncached plain words.

    Caching requires a tokenizer that drops whitespace and splits off punctuation; vectorised merging requires a
    lower-casing byte-level BPE. Each optimisation is enabled only if it reproduces the library's token IDs on a set
    of probe texts. Otherwise encoding falls back to the library.
    """

    def __init__(self, path: str | os.PathLike) -> None:
        self._tokenizer = Tokenizer.from_file(os.fspath(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._merges = self._plain_word_merges()
        added_tokens = map(str, self._tokenizer.get_added_tokens_decoder().values())
        words = ["One", "word,", "it's.", "e.g.,", "4.2", "é", "café.", *added_tokens]
        probes = [separator.join(["", *words, separator]) for separator in WHITE_SPACE]
        self._by_word = self._encode_by_word(
            pa.array(probes)
        ).to_pylist() == self._encode_whole(probes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for each text."""
        if self._by_word:
            return self._encode_by_word(texts)
        return pa.array(self._encode_whole(texts.to_pylist()), pa.binary())

    def _plain_word_merges(self) -> Merges | None:
        """Return the BPE merges if the tokenizer only lower-cases and merges plain words, otherwise None."""
        tokenizer_config = json.loads(self._tokenizer.to_str())
        if any(
            token["content"].isalpha() for token in tokenizer_config["added_tokens"]
        ):
            return None
        try:
            merges = Merges.of(tokenizer_config["model"])
        except InputError:
            return None
        probes = [
            *PLAIN_LETTERS,
            PLAIN_LETTERS,
            "The",
            "untokenizable",
            "camelCase",
            "ÉCOLE",
        ]
        matches_tokenizer = merges.apply(
            pc.utf8_lower(pa.array(probes))
        ).to_pylist() == self._encode_whole(probes)
        return merges if matches_tokenizer else None

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = Words.split(_add_space_before_punctuation(texts))
        batch_positions = pc.index_in(self._words, words.distinct)
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[batch_positions.drop_null()] = np.flatnonzero(
            batch_positions.is_valid()
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(words.distinct.take(misses), PLAIN_WORD_PATTERN)
        ) & bool(self._merges)
        encodings = [self._ids]
        for indices, encode in (
            (misses[is_plain], self._merge_words),
            (misses[~is_plain], self._encode_words),
        ):
            for start in range(0, len(indices), WORDS_PER_CALL):
                encodings.append(
                    encode(words.distinct.take(indices[start : start + WORDS_PER_CALL]))
                )
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.distinct.take(misses)
        ids = pa.concat_arrays(encodings)
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= MAX_REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return concat_selected(ids, cache_indices[words.numbers], words.offsets)

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return pack_ids(
            np.array(encoding.ids),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )

    def _merge_words(self, words: pa.Array) -> pa.Array:
        return self._merges.apply(pc.utf8_lower(words))


def _add_space_before_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a plain letter and a full stop or comma, so the preceding word can match as plain."""
    data, offsets = unpack_binary(texts)
    punct_positions = 2 + np.flatnonzero(
        (data[2:] == ord(".")) | (data[2:] == ord(","))
    )
    last_byte = data[punct_positions - 1].astype(np.intp)
    lead_byte = data[punct_positions - 2]
    # UTF-8 encodes U+00C0 to U+00FF as the byte 0xC3 followed by the code point minus 64.
    code_points = np.select(
        [last_byte < 0x80, lead_byte == 0xC3], [last_byte, last_byte + 64]
    )
    insert_at = punct_positions[np.isin(code_points, list(map(ord, PLAIN_LETTERS)))]
    return pack_binary(
        np.insert(data, insert_at, ord(" ")),
        offsets + np.searchsorted(insert_at, offsets),
    ).view(pa.string())
