"""The recursions of a hidden Markov model, for the sequences of one task at a time.

All sequences of a chunk advance together, so a step is one small matrix product however many there are.
A long sequence is cut into segments that advance together too. The product of each segment's matrices
says exactly how it passes beliefs on, and chaining those products joins the segments up again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from almoner.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    slices_by_cost,
)

SYMBOLS_PER_CHUNK = 2**20
PARALLEL_SEGMENTS = 512
MIN_SEGMENT = 64
CACHE_BLOCK_ROWS = 1024

# So many factors, even of 1e-30, cannot underflow.
STEPS_PER_RESCALING = 8


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities of the first state, of the next state (row to column) and of each symbol (column) by state.

    Sequences, none of them empty, are given as their ``symbols`` end to end and their ``offsets`` there.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The exact probability of each sequence, summed over all paths of states."""
        likelihoods = [np.zeros(0)]
        for segments in _iter_segment_batches(symbols, offsets):
            lattice = _Lattice(segments.symbols, segments.sizes)
            belief, scales = self._forward(
                lattice, self._emitting(lattice), self._borders(segments)[0]
            )
            logs = np.log10(scales)
            logs[lattice.lasts] += np.log10(belief[lattice.lasts].sum(axis=1))
            firsts = lengths_to_offsets(segments.sizes)[:-1][segments.opens]
            likelihoods.append(np.add.reduceat(logs.take(lattice.places), firsts))
        return np.concatenate(likelihoods)

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, parts: int = 0
    ) -> tuple[np.ndarray, ...]:
        """The expectation step of Baum-Welch: counts in the shapes of the model's three arrays.

        With ``parts``, emissions are counted in whole numbers, of which about that many make one symbol.
        """
        states = len(self.initial)
        firsts = np.zeros(states)
        moves = np.zeros((states, states))
        emitted = np.zeros(self.emissions.size)
        for segments in _iter_segment_batches(symbols, offsets):
            lattice = _Lattice(segments.symbols, segments.sizes)
            posterior, moved = self._smooth(lattice, segments)
            firsts += posterior[lattice.lanes[segments.opens]].sum(axis=0)
            moves += moved
            for start in range(0, len(posterior), CACHE_BLOCK_ROWS):
                weights = posterior[start : start + CACHE_BLOCK_ROWS].ravel()
                cells = states * lattice.symbols[
                    start : start + CACHE_BLOCK_ROWS, None
                ] + np.arange(states)
                np.add.at(
                    emitted,
                    cells.ravel(),
                    np.rint(weights * parts) if parts else weights,
                )
        return firsts, moves, emitted.reshape(-1, states).T

    @cached_property
    def _emissions_by_symbol(self) -> np.ndarray:
        return np.ascontiguousarray(self.emissions.T)

    def _emitting(self, lattice: "_Lattice") -> np.ndarray:
        """A row for each position, with the probability of its symbol in each state."""
        return self._emissions_by_symbol.take(lattice.symbols, axis=0)

    def _forward(
        self, lattice: "_Lattice", emitting: np.ndarray, entering: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """At each position, the probability of each state and the symbols so far, divided by the scales so far.

        Returns those and the scales, by which it also divides ``emitting``.
        """
        # Not empty_like: that would pass on the dtype object of an unpickled array, which makes np.add.at slow.
        belief = np.empty(emitting.shape)
        scales = np.ones(len(emitting))
        ones = np.ones(len(self.initial))
        belief[: len(entering)] = entering[lattice.order] * emitting[: len(entering)]
        for step, (before, now) in enumerate(lattice.steps(), start=1):
            if step % STEPS_PER_RESCALING == 0:
                emitting[now] /= np.matmul(belief[before], ones, out=scales[now])[
                    :, None
                ]
            joint = np.matmul(belief[before], self.transitions, out=belief[now])
            joint *= emitting[now]
        return belief, scales

    def _smooth(
        self, lattice: "_Lattice", segments: "_Segments"
    ) -> tuple[np.ndarray, np.ndarray]:
        """The state's distribution at each position given its whole sequence, and the expected transitions."""
        (entering, onward), emitting = self._borders(segments), self._emitting(lattice)
        belief, _ = self._forward(lattice, emitting, entering)
        leaving = belief[lattice.lasts]
        departures = np.ascontiguousarray(self.transitions.T)
        onward /= np.sum(leaving @ self.transitions * onward, axis=1, keepdims=True)
        moves = leaving[~segments.closes].T @ onward[~segments.closes]
        backward = onward[lattice.order] @ departures
        for before, now in reversed(list(lattice.steps())):
            ahead = backward[: now.stop - now.start]
            posterior = belief[now]
            evidence = emitting[now]
            posterior *= ahead
            evidence *= ahead
            moves += belief[before].T @ evidence
            np.matmul(evidence, departures, out=ahead)
        belief[: len(entering)] *= backward
        return belief, moves * self.transitions

    def _borders(self, segments: "_Segments") -> tuple[np.ndarray, np.ndarray]:
        """Per segment: its first state given all before it, and how well each next state explains all after it."""
        entering = np.tile(self.initial, (len(segments.sizes), 1))
        onward = np.ones_like(entering)
        is_part = ~(segments.opens & segments.closes)
        lattice = _Lattice(
            segments.symbols[np.repeat(is_part, segments.sizes)],
            segments.sizes[is_part],
        )
        parts = list(zip(np.flatnonzero(is_part).tolist(), self._transfers(lattice)))
        for part, transfer in parts:
            if not segments.closes[part]:
                reached = entering[part] @ transfer
                entering[part + 1] = reached / reached.sum()
        for part, transfer in reversed(parts):
            if not segments.opens[part]:
                explained = transfer @ onward[part]
                onward[part - 1] = explained / explained.sum()
        return entering, onward

    def _transfers(self, lattice: "_Lattice") -> np.ndarray:
        """Per segment and up to a factor, the probability of its symbols and the next state (column) by its first."""
        emitting = self._emitting(lattice)
        ones = np.ones(len(self.initial))
        products = np.eye(len(ones))[:, None] * emitting[: len(lattice.order)]
        for step, (_, now) in enumerate(lattice.steps(), start=1):
            going_on = products[:, : now.stop - now.start]
            if step % STEPS_PER_RESCALING == 0:
                emitting[now] /= (ones @ (going_on @ ones))[:, None]
            np.multiply(going_on @ self.transitions, emitting[now], out=going_on)
        return products.swapaxes(0, 1)[lattice.lanes] @ self.transitions


class _Segments:
    """Sequences cut into segments of bounded ``sizes``, each of which may open and may close its sequence."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        longest = max(MIN_SEGMENT, len(symbols) // PARALLEL_SEGMENTS)
        first_segments = lengths_to_offsets(-(-lengths // longest))
        sequence = offsets_to_parent_indices(first_segments)
        before = (np.arange(len(sequence)) - first_segments[sequence]) * longest
        self.symbols = symbols
        self.sizes = np.minimum(lengths[sequence] - before, longest)
        self.opens, self.closes = before == 0, before + self.sizes == lengths[sequence]


class _Lattice:
    """Segments laid out step by step. In their ``order`` the longest come first, so those that go on are a prefix."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray) -> None:
        starts = lengths_to_offsets(len(sizes) - np.cumsum(np.bincount(sizes))[:-1])
        self.order = np.argsort(-sizes, kind="stable")
        self.lanes = np.argsort(self.order)
        self.places = starts.take(
            np.arange(len(symbols)) - np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        )
        self.places += np.repeat(self.lanes, sizes)
        self.lasts = self.places[np.cumsum(sizes) - 1]
        self.starts = starts.tolist()
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols

    def steps(self) -> Iterator[tuple[slice, slice]]:
        """For each step after the first, where its segments lay in the step before, and where they lie now."""
        for earlier, start, end in zip(self.starts, self.starts[1:], self.starts[2:]):
            yield slice(earlier, earlier + end - start), slice(start, end)


def _iter_segment_batches(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[_Segments]:
    """Whole sequences, about ``SYMBOLS_PER_CHUNK`` symbols at a time."""
    lengths = np.diff(offsets)
    for part in slices_by_cost(lengths, SYMBOLS_PER_CHUNK):
        yield _Segments(
            symbols[offsets[part.start] : offsets[part.stop]], lengths[part]
        )
