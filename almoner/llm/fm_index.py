"""A bidirectional FM-index (Lam et al. 2009) over the words of one task, with vectorized batch search.

The words are concatenated into a cyclic text, each preceded by a delimiter. A match is a suffix array
interval in that text plus an interval of the same size in its reverse. Tracking both allows a match to be
extended left or right, as search schemes (Kucherov, Salikhov and Tsur 2016) require.
"""

from collections.abc import Sequence

import numpy as np

from almoner.llm.batches import lengths_to_offsets

DELIMITER = 0
LEFT, RIGHT = -1, 1

# Matches are stored as the columns of an array with these rows: interval start in the text, interval start in the
# reversed text, interval size, query index, and the text position of the next symbol to match.
FORWARD, REVERSE, SIZE, SEARCH, CURSOR = range(5)


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a cyclic text, stored as a wavelet matrix with one level per bit."""

    def __init__(self, cyclic_text: np.ndarray, bits: int) -> None:
        self.suffixes = _build_suffix_array(cyclic_text)
        symbols = cyclic_text[self.suffixes - 1]
        self._zeros_before = []
        for bit in reversed(range(bits)):
            is_zero = symbols >> bit & 1 == 0
            self._zeros_before.append((bit, lengths_to_offsets(is_zero)))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        # Map a symbol's positions on the last level to the ranks of the suffixes that start with it.
        _, first_positions, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self._to_rank = lengths_to_offsets(counts)[:-1] - first_positions

    def narrow(
        self, start: np.ndarray, size: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prepend ``symbol`` to each interval, returning the new start, the count of smaller symbols and the size."""
        num_smaller = np.zeros_like(size)
        for bit, zeros_before in self._zeros_before:
            zero_rank = zeros_before[start]
            num_zeros = zeros_before[start + size] - zero_rank
            is_one = symbol >> bit & 1 == 1
            start = np.where(is_one, zeros_before[-1] + start - zero_rank, zero_rank)
            size = np.where(is_one, size - num_zeros, num_zeros)
            num_smaller += num_zeros * is_one
        return start + self._to_rank[symbol], num_smaller, size

    def symbols_before(
        self, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (interval index, symbol) pairs for each distinct symbol that precedes a suffix in an interval."""
        interval_idx = np.arange(len(start))
        symbol = np.zeros_like(start)
        for bit, zeros_before in self._zeros_before:
            zero_rank = zeros_before[start]
            num_zeros = zeros_before[start + size] - zero_rank
            zero_idx = np.flatnonzero(num_zeros)
            one_idx = np.flatnonzero(size - num_zeros)
            start = np.concatenate(
                [zero_rank[zero_idx], (zeros_before[-1] + start - zero_rank)[one_idx]]
            )
            size = np.concatenate([num_zeros[zero_idx], (size - num_zeros)[one_idx]])
            symbol = np.concatenate([symbol[zero_idx], symbol[one_idx] | 1 << bit])
            interval_idx = np.concatenate(
                [interval_idx[zero_idx], interval_idx[one_idx]]
            )
        return interval_idx, symbol


class WordIndex:
    """An FM-index of distinct words, each identified by its position in the input."""

    def __init__(self, words: Sequence[str]) -> None:
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        alphabet, char_codes = np.unique(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
            return_inverse=True,
        )
        self._text = np.insert(
            char_codes + 1, lengths_to_offsets(self._lengths), DELIMITER
        )
        self._starts = lengths_to_offsets(self._lengths + 1)[:-1] + 1
        cyclic_text = self._text[:-1]
        bits = len(alphabet).bit_length()
        self._transforms = {
            LEFT: _BurrowsWheelerTransform(cyclic_text, bits),
            RIGHT: _BurrowsWheelerTransform(cyclic_text[::-1], bits),
        }

    def one_edit_away(
        self, words: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each of ``words`` with the indexed words that are one code point substitution or insertion away.

        The first mismatch must fall in the edit range [``start``, ``end``), which lies within one half of the word.
        The other half is matched exactly, from the middle outwards. The search then reverses direction and matches
        the half containing the edit range, allowing one error. Each pair is found exactly once.
        """
        middle = (self._lengths[words] + 1) // 2
        edit_ranges = self._starts[words] + np.stack([start, end])
        results = []
        for direction, mask in ((RIGHT, start >= middle), (LEFT, start < middle)):
            pivot = self._starts[words] + middle - (direction == LEFT)
            matches = np.zeros((CURSOR + 1, np.count_nonzero(mask)), np.int64)
            matches[SIZE], matches[SEARCH] = len(self._text) - 1, np.flatnonzero(mask)
            matches[CURSOR] = pivot[mask] - direction
            half_matches = self._to_delimiter(matches, -direction, min_size=2)
            half_matches[CURSOR] = pivot[half_matches[SEARCH]]
            results.append(
                self._to_delimiter(
                    self._first_errors(half_matches, direction, edit_ranges),
                    direction,
                    min_size=1,
                )
            )
        matches = np.hstack(results)
        delimiter_positions = self._transforms[LEFT].suffixes[matches[FORWARD]]
        return words[matches[SEARCH]], np.searchsorted(
            self._starts, delimiter_positions
        )

    def _to_delimiter(
        self, matches: np.ndarray, direction: int, min_size: int
    ) -> np.ndarray:
        """Extend matches exactly to their word's delimiter, keeping those with at least ``min_size`` occurrences."""
        completed = [matches[:, :0]]
        while matches.size:
            symbol = self._text[matches[CURSOR]]
            matches = self._extend(matches, direction, symbol)
            has_min_size = matches[SIZE] >= min_size
            completed.append(matches[:, has_min_size & (symbol == DELIMITER)])
            matches = matches[:, has_min_size & (symbol != DELIMITER)]
        return np.hstack(completed)

    def _first_errors(
        self, exact_matches: np.ndarray, direction: int, edit_ranges: np.ndarray
    ) -> np.ndarray:
        """Return all extensions of ``exact_matches`` up to and including one error in their query's edit range."""
        inexact_matches = [exact_matches[:, :0]]
        while exact_matches.size:
            interval_starts = exact_matches[FORWARD if direction == LEFT else REVERSE]
            match_idx, symbol = self._transforms[direction].symbols_before(
                interval_starts, exact_matches[SIZE]
            )
            cursor, (start, end) = (
                exact_matches[CURSOR, match_idx],
                edit_ranges[:, exact_matches[SEARCH, match_idx]],
            )
            for is_insertion in (False, True):
                position = cursor + (is_insertion and direction == LEFT)
                is_valid = (
                    (start <= position)
                    & (position < end)
                    & (symbol != self._text[position])
                    & (symbol != DELIMITER)
                )
                is_valid &= is_insertion | (self._text[position] != DELIMITER)
                branches = self._extend(
                    exact_matches[:, match_idx[is_valid]], direction, symbol[is_valid]
                )
                branches[CURSOR] -= direction * is_insertion
                inexact_matches.append(branches)
            symbol = self._text[exact_matches[CURSOR]]
            exact_matches = self._extend(exact_matches, direction, symbol)
            # Prune matches with a single occurrence, which is the query word itself.
            exact_matches = exact_matches[
                :, (exact_matches[SIZE] > 1) & (symbol != DELIMITER)
            ]
        return np.hstack(inexact_matches)

    def _extend(
        self, matches: np.ndarray, direction: int, symbol: np.ndarray
    ) -> np.ndarray:
        primary, opposite = (
            (FORWARD, REVERSE) if direction == LEFT else (REVERSE, FORWARD)
        )
        extended = np.array(matches, order="C")
        extended[primary], num_smaller, extended[SIZE] = self._transforms[
            direction
        ].narrow(extended[primary], extended[SIZE], symbol)
        extended[opposite] += num_smaller
        extended[CURSOR] += direction
        return extended


def _build_suffix_array(cyclic_text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a cyclic text by prefix doubling. The text must not be periodic."""
    ranks, prefix_length = cyclic_text, 1
    while True:
        distinct, ranks = np.unique(
            ranks * len(cyclic_text) + np.roll(ranks, -prefix_length),
            return_inverse=True,
        )
        if len(distinct) == len(cyclic_text):
            return np.argsort(ranks)
        prefix_length *= 2
