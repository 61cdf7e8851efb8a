"""MinHash LSH bands, odd sketches and exact Jaccard similarity for sets of word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham 2014) hashes each MinHash sample to one bit and flips it.
Samples shared by two sets cancel in the XOR of their sketches, so the remaining bits reflect only the
differences. The estimate is most accurate at high similarity, which is the range that matters here.

Applying the same construction to the full set gives its *parity bitmap*. The Hamming distance between two parity
bitmaps never exceeds the size of the sets' symmetric difference, so this second filter needs no statistical
tolerance. It rejects nearly all false positives that pass the sketch filter.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almoner.llm.batches import (
    Words,
    to_list_array,
    mix64,
    lengths_to_offsets,
    get_offsets,
    offsets_to_parent_indices,
    to_struct_array,
    factorize_rows,
)

SIGNATURE_SCHEMA = "n_shingles bigint, buckets array<bigint>, sketch array<bigint>, parity array<bigint>"
PARITY_BITS_PER_SHINGLE = 2
NO_WORD = -1
SHINGLES_PER_PRODUCT = 4096

# A pair at the threshold is rejected only if its sketch distance is this many standard deviations above expected.
SKETCH_TOLERANCE = 5.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. With the default ``bands`` and ``band_rows``, the false negative rate is about 3e-6 at
    exactly 80% similarity and 2e-9 at 85%. A lower threshold needs fewer rows per band.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_rows: int = 6
    sketch_words: int = 16
    seed: int = 0

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    def estimate(self, differing_bits: float) -> float:
        """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
        unsaturated_fraction = 1 - 2 * differing_bits / self.sketch_bits
        if unsaturated_fraction <= 0:
            return 0.0
        return max(
            0.0,
            1 + self.sketch_bits / (4 * self.samples) * math.log(unsaturated_fraction),
        )

    def max_differing_bits(self) -> int:
        """Return the largest sketch Hamming distance at which a pair may still meet the threshold."""
        threshold = self.min_percent / 100
        sampling_variance = threshold * (1 - threshold) / self.samples
        collision_variance = 2 * (1 - threshold) ** 2 / self.sketch_bits
        min_estimate = threshold - SKETCH_TOLERANCE * math.sqrt(
            sampling_variance + collision_variance
        )
        return max(
            bits
            for bits in range(self.sketch_bits + 1)
            if self.estimate(bits) >= min_estimate
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count and, if nonzero, its LSH bucket per band, sketch and parity bitmap."""
        hashes, set_sizes = self._hashes(texts)
        samples = self._min_hashes(
            hashes, lengths_to_offsets(set_sizes)[:-1][set_sizes > 0]
        )

        buckets = samples.reshape(len(samples), self.bands, self.band_rows).sum(axis=2)
        bits = (samples % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(len(samples))[:, None]
        sketches = np.zeros(len(samples) * self.sketch_words, np.int64)
        np.bitwise_xor.at(sketches, bits.ravel() >> 6, 1 << (bits.ravel() & 63))
        nonempty_offsets = lengths_to_offsets(set_sizes > 0)
        return to_struct_array(
            n_shingles=set_sizes,
            buckets=to_list_array(
                buckets.view(np.int64).ravel(), nonempty_offsets * self.bands
            ),
            sketch=to_list_array(sketches, nonempty_offsets * self.sketch_words),
            parity=_build_parity_bitmaps(hashes, set_sizes),
        )

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return the hashes of each text's distinct shingles."""
        hashes, set_sizes = self._hashes(texts)
        return to_list_array(hashes.view(np.int64), lengths_to_offsets(set_sizes))

    def may_be_alike(
        self, signatures: pa.StructArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the index pairs into ``signatures`` that pass both the sketch and parity filters."""
        sketches = (
            signatures.field("sketch")
            .flatten()
            .to_numpy()
            .reshape(len(signatures), self.sketch_words)
        )
        mask = _hamming_distance(sketches.T, left, right) <= self.max_differing_bits()
        left, right = left[mask], right[mask]
        set_sizes = signatures.field("n_shingles").to_numpy()
        max_diff = (
            (set_sizes[left] + set_sizes[right])
            * (100 - self.min_percent)
            // (100 + self.min_percent)
        )
        mask[np.flatnonzero(mask)] = (
            symmetric_difference_lower_bound(signatures.field("parity"), left, right)
            <= max_diff
        )
        return mask

    def alike(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the pairs whose exact Jaccard similarity meets the threshold.

        The matrix is dense, so the number of texts must be bounded.
        """
        _, text_idx, columns = self._shingles(texts)
        set_sizes = np.bincount(text_idx, minlength=len(texts))
        shingle_ids = factorize_rows(*columns)
        is_shared = np.bincount(shingle_ids) > 1
        text_idx = text_idx[is_shared[shingle_ids]]
        col_idx = lengths_to_offsets(is_shared)[shingle_ids[is_shared[shingle_ids]]]
        overlap = np.zeros((len(texts), len(texts)), np.int64)
        for start in range(0, is_shared.sum(), SHINGLES_PER_PRODUCT):
            in_chunk = (col_idx >= start) & (col_idx < start + SHINGLES_PER_PRODUCT)
            incidence = np.zeros(
                (len(texts), col_idx[in_chunk].max() - start + 1), np.float32
            )
            incidence[text_idx[in_chunk], col_idx[in_chunk] - start] = 1
            overlap += (incidence @ incidence.T).astype(np.int64)
        return (overlap > 0) & (
            100 * overlap
            >= self.min_percent * (set_sizes[:, None] + set_sizes - overlap)
        )

    def _hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated hashes of each text's distinct shingles, and the shingle count per text."""
        words, text_idx, columns = self._shingles(texts)
        word_hashes = np.append(words.hashes(), np.uint64(0))
        hashes = np.zeros(len(text_idx), np.uint64)
        for column in columns:
            hashes = mix64(hashes + word_hashes[column])
        return hashes, np.bincount(text_idx, minlength=len(texts))

    def _shingles(self, texts: pa.Array) -> tuple[Words, np.ndarray, list[np.ndarray]]:
        """Return the words and each text's distinct shingles, as a text index and one column per word position.

        A text with fewer than ``shingle_words`` words yields a single padded shingle, or none if it has no words.
        """
        words = Words.split(pc.ascii_lower(texts))
        is_start = np.zeros(len(words.numbers), bool)
        is_start[words.windows(self.shingle_words)] = True
        is_start[words.offsets[:-1][words.counts > 0]] = True
        starts = np.flatnonzero(is_start)
        text_idx = words.owner[starts]
        remaining = words.offsets[1:][text_idx] - starts
        columns = [
            np.where(
                i < remaining, words.numbers.take(starts + i, mode="clip"), NO_WORD
            )
            for i in range(self.shingle_words)
        ]
        # Row ids are assigned in order of first appearance, so each first occurrence raises the running maximum.
        is_first = (
            np.diff(
                np.maximum.accumulate(factorize_rows(text_idx, *columns)), prepend=-1
            )
            > 0
        )
        return words, text_idx[is_first], [column[is_first] for column in columns]

    def _min_hashes(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash under each permutation, remixed with that permutation's multiplier."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.samples, dtype=np.uint64
            )
            | 1
        )
        min_hashes = np.empty((len(starts), self.samples), np.uint64)
        permuted = np.empty_like(hashes)
        for sample_idx, multiplier in enumerate(multipliers if len(starts) else ()):
            min_hashes[:, sample_idx] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        return mix64(min_hashes + multipliers)


def symmetric_difference_lower_bound(
    parities: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each index pair into ``parities``.

    The wider bitmap of a pair is XOR-folded to the width of the narrower one.
    """
    widths = np.diff(get_offsets(parities))
    pair_widths = np.minimum(widths[left], widths[right])
    distances = np.zeros(len(left), np.int64)
    for width in np.unique(pair_widths):
        has_width = pair_widths == width
        indices, inverse = np.unique(
            np.concatenate([left[has_width], right[has_width]]), return_inverse=True
        )
        segments = parities.take(indices).flatten().to_numpy().reshape(-1, width)
        folded = np.bitwise_xor.reduceat(
            segments, lengths_to_offsets(widths[indices] // width)[:-1]
        )
        distances[has_width] = _hamming_distance(folded.T, *np.split(inverse, 2))
    return distances


def _hamming_distance(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance between each pair of columns of ``bitmaps``."""
    distances = np.zeros(len(left), np.int32)
    for row in np.ascontiguousarray(bitmaps).view(np.uint64):
        distances += np.bitwise_count(row[left] ^ row[right])
    return distances


def _build_parity_bitmaps(hashes: np.ndarray, set_sizes: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each set, sized to a power-of-two number of 64-bit words."""
    widths = (set_sizes > 0) * 2 ** np.ceil(
        np.log2(np.maximum(set_sizes * PARITY_BITS_PER_SHINGLE / 64, 1))
    ).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    set_idx = offsets_to_parent_indices(lengths_to_offsets(set_sizes))
    bits = 64 * offsets[set_idx] + (hashes.view(np.int64) & (64 * widths - 1)[set_idx])
    flip_counts = np.bincount(bits, minlength=64 * offsets[-1]).astype(np.uint8)
    return to_list_array(np.packbits(flip_counts & 1).view(np.int64), offsets)
