"""Apply the merge rules of a byte-level BPE tokenizer to batches of words."""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from almoner.errors import InputError
from almoner.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    unpack_binary,
)
from almoner.llm.transducer import pack_ids

NO_MERGE = np.iinfo(np.int32).max
MERGED_SENTINEL = -1
MAX_STEPWISE_BYTES = 2048

# An odd multiplier maps every pair of ids to a unique key and distributes the keys' leading bits evenly.
KEY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
DIRECTORY_BITS = 19

# Bytes that a tokenizer file stores as is. The remaining bytes are mapped, in order, to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


@dataclass(frozen=True)
class Merges:
    """BPE lookup tables: each byte's id inside and at the end of a word, and ``pairs`` and ``merged_ids`` by rank.

    A pair's rank is looked up in the sorted ``keys``. ``directory`` maps leading bits to the first key that has them.
    """

    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, model: dict) -> "Merges":
        """Build the tables from a tokenizer file's ``model``. Raises ``InputError`` if it cannot be reproduced exactly."""
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        unsupported_options = (
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        byte_chars = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        is_byte_missing = (
            char + ending not in vocabulary
            for char in byte_chars
            for ending in ("", suffix)
        )
        if model["type"] != "BPE" or any(unsupported_options) or any(is_byte_missing):
            raise InputError("only plain byte-level BPE tokenizers are supported")

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        rules = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
            np.int32,
        )
        left, right, merged = rules.reshape(-1, 3).T
        creation_rank = np.full(max(vocabulary.values()) + 1, -1)
        creation_rank[merged] = np.arange(len(merged))
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merged))
        ).any():
            raise InputError(
                "the tokenizer has a merge that ranks before the merge that makes one of its parts"
            )

        keys, ranks = np.unique(_hash_pairs(left, right), return_index=True)
        directory = np.searchsorted(_leading_bits(keys), np.arange(2**DIRECTORY_BITS))
        return cls(
            byte_ids=np.array([vocabulary[char] for char in byte_chars], np.int32),
            last_byte_ids=np.array(
                [vocabulary[char + suffix] for char in byte_chars], np.int32
            ),
            pairs=np.column_stack([left, right]),
            merged_ids=merged.copy(),
            keys=np.append(keys, np.iinfo(np.uint64).max),
            ranks=np.append(ranks, NO_MERGE).astype(np.int32),
            directory=directory.astype(np.min_scalar_type(len(keys))),
        )

    def apply(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, merging the lowest-rank pair (leftmost on ties) until no merge applies."""
        data, offsets = unpack_binary(words)
        lengths = np.diff(offsets)
        word_indices = offsets_to_parent_indices(offsets)
        ids = self.byte_ids.take(data)
        last_positions = offsets[1:][lengths > 0] - 1
        ids[last_positions] = self.last_byte_ids.take(data[last_positions])

        is_short = np.repeat(lengths <= MAX_STEPWISE_BYTES, lengths)
        chunks = self._merge_stepwise(ids[is_short], word_indices[is_short])
        if not is_short.all():
            pair_to_rank = {
                (left, right): rank
                for rank, (left, right) in enumerate(self.pairs.tolist())
            }
            for word_index in np.flatnonzero(lengths > MAX_STEPWISE_BYTES):
                merged = self._merge_by_queue(
                    ids[offsets[word_index] : offsets[word_index + 1]].tolist(),
                    pair_to_rank,
                )
                chunks.append((merged, np.full(len(merged), word_index)))
        ids, word_indices = map(np.concatenate, zip(*chunks))
        ordered_ids = ids[np.argsort(word_indices, kind="stable")]
        return pack_ids(
            ordered_ids,
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
        )

    def _merge_stepwise(
        self, ids: np.ndarray, word_indices: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge every word's lowest-rank pair per step. Returns the ids and word indices of the words each step finishes."""
        ranks = self._ranks_at(np.arange(len(ids)), ids, word_indices)
        finished = [(ids[:0], word_indices[:0])]
        while len(ids):
            word_starts = np.flatnonzero(
                np.append(True, word_indices[1:] != word_indices[:-1])
            )
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(ids)),
            )
            is_active = min_ranks != NO_MERGE
            finished.append((ids[~is_active], word_indices[~is_active]))

            merge_pos = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaa", so merge only every second one.
            merge_pos = merge_pos[
                (
                    merge_pos
                    - np.maximum.accumulate(
                        np.where(np.diff(merge_pos, prepend=-2) > 1, merge_pos, 0)
                    )
                )
                % 2
                == 0
            ]
            ids[merge_pos], is_active[merge_pos + 1] = (
                self.merged_ids[ranks[merge_pos]],
                False,
            )
            ranks[merge_pos] = ranks[merge_pos - 1] = -1
            active_pos = np.flatnonzero(is_active)
            ids = ids.take(active_pos)
            word_indices = word_indices.take(active_pos)
            ranks = ranks.take(active_pos)
            stale_pos = np.flatnonzero(ranks < 0)
            ranks[stale_pos] = self._ranks_at(stale_pos, ids, word_indices)
        return finished

    def _merge_by_queue(
        self, ids: list[int], pair_to_rank: dict[tuple[int, int], int]
    ) -> np.ndarray:
        """Merge one long word using a heap. Stepwise merging would rescan it for each of possibly thousands of merges."""
        heap = [
            (pair_to_rank[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in pair_to_rank
        ]
        heapq.heapify(heap)
        ids.append(MERGED_SENTINEL)
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if pair_to_rank.get((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = self.merged_ids.item(rank), MERGED_SENTINEL
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (
                    ids[left] != MERGED_SENTINEL
                    and (pair := (ids[left], ids[next_pos[left]])) in pair_to_rank
                ):
                    heapq.heappush(heap, (pair_to_rank[pair], left))
        return np.array([token for token in ids if token != MERGED_SENTINEL], np.int32)

    def _ranks_at(
        self, positions: np.ndarray, ids: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return the rank for merging each position with the next token in its word, or ``NO_MERGE``."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        keys = _hash_pairs(ids.take(positions), ids.take(next_positions))
        key_indices = self.directory.take(_leading_bits(keys)).astype(np.intp)
        unresolved = np.flatnonzero(self.keys.take(key_indices) < keys)
        key_indices[unresolved] = np.searchsorted(self.keys, keys[unresolved])
        in_same_word = (next_positions > positions) & (
            word_indices.take(next_positions) == word_indices.take(positions)
        )
        return np.where(
            in_same_word & (self.keys.take(key_indices) == keys),
            self.ranks.take(key_indices),
            NO_MERGE,
        )


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32 | right).view(np.uint64) * KEY_MULTIPLIER


def _leading_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - DIRECTORY_BITS)).view(np.int64)
