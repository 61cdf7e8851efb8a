"""Arrow and NumPy helpers for vectorized text processing within a task, in bounded memory."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from almoner.runtime.shipping import ship_package

CHUNK_BYTES = 2 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and lower the session's Arrow batch size, unless it is already set.

    Spark's default suits narrow rows. With text columns, each task would hold several 64 MB off-heap buffers.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], result: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``compute``, which maps a chunk of non-null values to one result per value."""
    prepare_workers(spark)

    @arrow_udf(result)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_chunks(batch))

    # Marking the UDF nondeterministic stops the optimizer from evaluating it again for a filter on its result.
    return process_batches.asNondeterministic()


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of strings or lists totalling about ``CHUNK_BYTES`` bytes or items. Values are never split."""
    if values.type in (pa.string(), pa.large_string()):
        values = decode_utf8(values.cast(pa.binary()))
    elif values.type == pa.large_binary():
        values = values.cast(pa.binary())
    for chunk_slice in slices_by_cost(np.diff(get_offsets(values)), CHUNK_BYTES):
        yield values[chunk_slice]
    pa.default_memory_pool().release_unused()


def decode_utf8(encoded: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing invalid bytes with U+FFFD. Spark does not validate them."""
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in encoded.to_pylist()], pa.string()
        )


def slices_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices whose total cost exceeds ``budget`` by at most the cost of their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the Arrow offsets of a string or list array: the start of each value, then the end of the last."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, then the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def unpack_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets into them."""
    offsets = get_offsets(strings)
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``items`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * items.itemsize).astype(np.int32)),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_selected(
    strings: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Take the strings at ``indices`` and concatenate them within each segment delimited by ``offsets``."""
    data, byte_offsets = unpack_binary(strings.take(indices))
    return pack_binary(data, byte_offsets[offsets])


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``items`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Encode the rows of 32-bit columns as zero-based codes, with one code per distinct row."""
    rows = np.column_stack([column.astype(np.int32, copy=False) for column in columns])
    keys = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return keys.dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so that per-word work runs once for each ``distinct`` word."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, where ``offsets`` marks the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty strings."""
        parts = pc.ascii_split_whitespace(texts)
        data, byte_offsets = unpack_binary(parts.values)
        is_non_empty = np.diff(byte_offsets) > 0
        words = pack_binary(data, byte_offsets[np.append(is_non_empty, True)]).view(
            pa.string()
        )
        return cls.of(words, lengths_to_offsets(is_non_empty)[get_offsets(parts)])

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owner, values, len(self.offsets) - 1).astype(
            np.float64, copy=False
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the start positions of all windows of ``width`` words that lie within a single text."""
        return np.flatnonzero(
            np.arange(len(self.numbers)) + width <= self.offsets[1:][self.owner]
        )
