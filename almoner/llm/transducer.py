"""A lexicon that maps words to token ids, stored as a minimal acyclic transducer (Mihov and Maurel 2000).

Ids are emitted as soon as the prefix read so far determines them. Many words then have the same remaining
input and output, so they share suffix states. The transducer is a single flat array, so all workers on a
machine can memory-map the same file without deserializing it.
"""

import io
from collections.abc import Iterable
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from almoner.llm.batches import (
    concat_selected,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)

ID_TYPE = np.dtype("<u4")
END_OF_WORD = 256
FINAL_STATE = 0

# Each state stores its arc labels in 32-bit bitmaps. An arc is located by the popcount of the bits below its label.
CELLS_PER_STATE = END_OF_WORD // 32 + 1
SECTIONS = 5

Arc = tuple[int, int, tuple[int, ...]]
"""A transition, as (input label, target state, output ids)."""


class Transducer:
    """A compiled lexicon. The last state is the start state."""

    def __init__(self, image: np.ndarray) -> None:
        self._image = image
        sections = np.split(image[SECTIONS:], np.cumsum(image[: SECTIONS - 1]))
        self._bitmaps, self._first_arcs, self._targets, output_offsets, outputs = (
            sections
        )
        buffers = [None, pa.py_buffer(output_offsets), pa.py_buffer(outputs)]
        self._outputs = pa.Array.from_buffers(
            pa.binary(), len(output_offsets) - 1, buffers
        )

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, tuple[int, ...]]]) -> "Transducer":
        """Build the minimal transducer that maps each word to its ids. Words must be distinct."""
        states = _build_minimal_states(sorted(entries))
        arcs = [
            (state, *arc)
            for state, state_arcs in enumerate(states)
            for arc in state_arcs
        ]
        sources, labels, targets = (
            np.array([arc[field] for arc in arcs], np.int64) for field in range(3)
        )
        cells = sources * CELLS_PER_STATE + (labels >> 5)
        bitmaps = np.zeros(len(states) * CELLS_PER_STATE, np.int64)
        np.bitwise_or.at(bitmaps, cells, 1 << (labels & 31))
        # Append an empty sentinel output for input bytes that a lookup does not consume.
        output_offsets = (
            lengths_to_offsets([*(len(arc[3]) for arc in arcs), 0]) * ID_TYPE.itemsize
        )
        outputs = [token_id for arc in arcs for token_id in arc[3]]
        sections = [
            bitmaps,
            lengths_to_offsets(np.bitwise_count(bitmaps))[:-1],
            targets,
            output_offsets,
            outputs,
        ]
        return cls(
            np.concatenate(
                [
                    np.array(section, ID_TYPE)
                    for section in (list(map(len, sections)), *sections)
                ]
            )
        )

    @classmethod
    def memory_map(cls, path: str) -> "Transducer":
        """Memory-map a local file that contains the output of ``to_bytes()``."""
        return cls(np.asarray(np.load(path, mmap_mode="r")))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, self._image)
        return buffer.getvalue()

    @property
    def states(self) -> int:
        return len(self._bitmaps) // CELLS_PER_STATE

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the words in the lexicon, and packed ids that are valid only for those words.

        The traversal is vectorized: all words advance by one byte per iteration.
        """
        data, offsets = unpack_binary(words)
        labels = np.insert(data.astype(np.uint32), offsets[1:], END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        arcs = np.full(len(labels), len(self._targets), np.uint32)
        positions = offsets[:-1]
        states = np.full(len(words), self.states - 1, np.uint32)
        while len(positions):
            label = labels[positions]
            cell = states * CELLS_PER_STATE + (label >> 5)
            bit = 1 << (label & 31)
            bitmap = self._bitmaps.take(cell)
            has_arc = bitmap & bit != 0
            arc = (self._first_arcs.take(cell) + np.bitwise_count(bitmap & (bit - 1)))[
                has_arc
            ]
            positions = positions[has_arc]
            states = self._targets.take(arc)
            arcs[positions] = arc
            positions = positions[states != FINAL_STATE] + 1
            states = states[states != FINAL_STATE]
        return arcs[offsets[1:] - 1] < len(self._targets), concat_selected(
            self._outputs, arcs, offsets
        )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence of ids into a binary value of little-endian 32-bit integers."""
    return pack_binary(ids.astype(ID_TYPE, copy=False), offsets)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_ids`` into flat ids and offsets."""
    data, offsets = unpack_binary(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _build_minimal_states(
    entries: list[tuple[bytes, tuple[int, ...]]],
) -> list[tuple[Arc, ...]]:
    """Return the arcs of every state. Entries are sorted, so a state is frozen once a word diverges from its prefix."""
    register: dict[tuple[Arc, ...], int] = {(): FINAL_STATE}
    path: list[list[Arc]] = [[]]
    previous_word = b""

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = sorted(path.pop())
            common_ids = (
                arcs[0][2]
                if len(arcs) == 1
                else commonprefix([ids for _, _, ids in arcs])
            )
            state = tuple(
                (label, target, ids[len(common_ids) :]) for label, target, ids in arcs
            )
            path[-1].append(
                (
                    previous_word[len(path) - 1],
                    register.setdefault(state, len(register)),
                    common_ids,
                )
            )

    for word, ids in entries:
        freeze_suffix(len(commonprefix([previous_word, word])))
        path.extend([] for _ in range(len(word) + 1 - len(path)))
        path[-1].append((END_OF_WORD, FINAL_STATE, ids))
        previous_word = word
    freeze_suffix(0)
    return [*register, tuple(sorted(path[0]))]
