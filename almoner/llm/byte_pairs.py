"""Byte-level BPE tokenizer rules, vectorized over all texts in a chunk."""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from almoner.errors import InputError
from almoner.llm.batches import (
    Words,
    decode_utf8,
    concat_selected,
    lengths_to_offsets,
    get_offsets,
    pack_binary,
    unpack_binary,
)
from almoner.llm.merges import CHAR_TO_BYTE, Merges

OTHER, LETTER, NUMBER, BLANK = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", BLANK: r"\s+"}
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Letters, numbers and whitespace only occur in the first four Unicode planes.
NUM_CLASSIFIED_CODE_POINTS = 4 * 2**16


def resolve_tokenizer_path(name: str | os.PathLike) -> Path:
    """Return ``name`` if it is an absolute path, otherwise resolve it against ``$TOKENIZER_DIR``."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise InputError(
            f"there is no tokenizer at {path}; give its full path or set TOKENIZER_DIR"
        )
    return path


@dataclass(frozen=True)
class BytePairs:
    """An array-backed BPE tokenizer: the bytes of each token ID, the merges, and each code point's character class."""

    spellings: pa.Array
    merges: Merges
    special_ids: dict[bytes, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: str | os.PathLike) -> "BytePairs":
        """Load a ``tokenizers`` JSON file, rejecting tokenizers whose behavior cannot be reproduced exactly."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        merges = Merges.of(config["model"])
        vocabulary = config["model"]["vocab"]
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        regular_tokens = {
            i: token for token, i in vocabulary.items() if i not in special_ids.values()
        }
        id_to_bytes = {
            i: bytes(CHAR_TO_BYTE[char] for char in token)
            for i, token in regular_tokens.items()
        }
        id_to_bytes |= {
            token_id: token_bytes for token_bytes, token_id in special_ids.items()
        }
        decode_table = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )
        return cls(decode_table, merges, special_ids, _build_character_classes())

    def split(self, texts: pa.Array) -> Words:
        """Pre-tokenize texts into words. Merges never cross a word boundary.

        A word is a special token, a contraction, a run of whitespace, or a run of letters, numbers or
        other characters together with its leading space.
        """
        data, offsets = unpack_binary(texts)
        special_spans = self._special_spans(data.tobytes(), offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans] = True

        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_class = self.classes.take(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        )
        is_whitespace = char_class == BLANK
        is_class_change = np.roll(char_class, 1) != char_class
        is_last_whitespace = is_whitespace & ~np.roll(
            is_whitespace | is_boundary[char_starts], -1
        )
        is_start = is_boundary.copy()
        is_start[
            char_starts[
                is_class_change & (data[char_starts - 1] != ord(" "))
                | is_last_whitespace
            ]
        ] = True

        apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for i in range(1, len(contraction)):
                matches = matches[~is_boundary[matches + i]]
                matches = matches[data[matches + i] == contraction[i]]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        return Words.of(pack_binary(data, starts), np.searchsorted(starts, offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = get_offsets(id_lists)
        is_known = (ids >= 0) & (ids < len(self.spellings))
        return decode_utf8(
            concat_selected(
                self.spellings,
                ids[is_known],
                lengths_to_offsets(is_known)[offsets - offsets[0]],
            )
        )

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end byte offsets of each special token in the texts, preferring the longest match."""
        present_tokens = sorted(
            (token for token in self.special_ids if token in data),
            key=len,
            reverse=True,
        )
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        text_ranges = zip(offsets[:-1], offsets[1:]) if present_tokens else ()
        spans = [
            match.span()
            for start, end in text_ranges
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        model.get("end_of_word_suffix"),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if pre_tokenizer.get("type") != "ByteLevel" or any(unsupported_options):
        raise InputError("only plain byte-level BPE tokenizers are supported")


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point with the ``tokenizers`` library, since Unicode versions disagree on newer ones."""
    code_points = np.arange(NUM_CLASSIFIED_CODE_POINTS, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", errors="replace")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes
