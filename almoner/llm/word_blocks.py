"""Aggregate per-word values over a corpus and join the sums back to the corpus.

Neither side of the join fits on one machine. Documents are stored in dictionary-encoded *blocks*, which list each
distinct word once. Words are hash-partitioned by checksum into *stripes*, and the table of sums has one row per
stripe. Everything a block adds to or reads from a stripe is shuffled as a single compressed row. Even the most
frequent word is therefore shuffled only once per block, and nothing is broadcast.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from almoner.llm.batches import (
    Words,
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    get_offsets,
    prepare_workers,
)
from almoner.llm.byte_planes import decompress_byte_planes, squeezed
from almoner.runtime.staging import StagingArea, shuffle_partitions, staged

BLOCK_BYTES = 16 * 2**20
BYTES_PER_ROW = 32
INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2
ADDITIONS_SCHEMA = "stripe int, words binary, numbers binary, extras array<double>"

# Vocabulary size is estimated by sampling one in this many distinct words.
SAMPLING_INTERVAL = 1024

# Target number of word lookups per cogroup when joining a stripe with the blocks that request it.
WORDS_PER_GROUP = 2**19


class Block:
    """A staged block of ``rows``, with their concatenated ``tokens`` as indices into the block's distinct words."""

    def __init__(self, record: pa.RecordBatch | pa.Table) -> None:
        self._stored = record
        self.rows: pa.StructArray = record["rows"][0].values
        self.lengths = self.rows.field("n_tokens").to_numpy()
        self.checksums = np.frombuffer(record["checksums"][0].as_buffer(), "<u4")

    @cached_property
    def tokens(self) -> np.ndarray:
        return decompress_byte_planes(self._stored["tokens"][0], 1).ravel()

    def requests(self, n_stripes: int) -> pa.RecordBatch:
        """Build one lookup request row for each stripe that contains any of the block's ``words``."""
        batch = self._listed(*self._dealt(np.arange(len(self.checksums)), n_stripes))
        return batch.append_column(
            "block", pa.repeat(self._stored["block"][0], len(batch))
        )

    def received(self, responses: pa.Table, n_stripes: int, width: int) -> np.ndarray:
        """Assemble the lookup ``responses`` into a matrix with one row of values per distinct word in the block."""
        order, _, offsets = self._dealt(np.arange(len(self.checksums)), n_stripes)
        values = np.empty((len(order), width), np.int64)
        for word_idx, response in zip(
            np.split(order, offsets[1:-1]),
            responses.sort_by("stripe")["numbers"],
            strict=True,
        ):
            values[word_idx] = decompress_byte_planes(response, width)
        return values

    def additions(
        self, numbers: np.ndarray, extras: np.ndarray, n_stripes: int
    ) -> pa.RecordBatch:
        """Build input rows for ``WordTable.of`` from per-word integer ``numbers`` and block-level ``extras``."""
        order, stripe_ids, offsets = self._dealt(
            np.flatnonzero(numbers.any(axis=1)), n_stripes
        )
        compressed = [
            squeezed(numbers[order[start:end]])
            for start, end in zip(offsets, offsets[1:])
        ]
        first_row_extras = to_list_array(
            extras, len(extras) * (np.arange(len(offsets)) > 0)
        )
        batch = self._listed(order, stripe_ids, offsets).append_column(
            "numbers", pa.array(compressed, pa.binary())
        )
        return batch.append_column("extras", first_row_extras)

    def _dealt(
        self, words: np.ndarray, n_stripes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition word indices by stripe. Return the sorted indices, non-empty stripe ids and stripe offsets."""
        word_stripes = (self.checksums[words] % n_stripes).astype(
            np.min_scalar_type(n_stripes)
        )
        sizes = np.bincount(word_stripes)
        return (
            words[np.argsort(word_stripes, kind="stable")],
            np.flatnonzero(sizes),
            lengths_to_offsets(sizes[sizes > 0]),
        )

    def _listed(
        self, order: np.ndarray, stripe_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        words = _split_joined_words(self._stored["words"]).flatten().take(order)
        return pa.record_batch(
            {
                "stripe": stripe_ids.astype(np.int32),
                "words": _join_words(words, offsets),
            }
        )


@dataclass(frozen=True)
class WordTable:
    """Per-word sums, staged as at most ``stripes`` ``rows`` with ``width`` values for each of the ``distinct`` words.

    ``totals`` holds the column sums over all words, followed by the sums of the extras.
    """

    rows: DataFrame
    stripes: int
    width: int
    distinct: int
    totals: np.ndarray

    @classmethod
    def of(
        cls,
        additions: DataFrame,
        n_stripes: int,
        width: int,
        n_extras: int,
        staging: StagingArea,
    ) -> "WordTable":
        """Sum the blocks' ``additions`` by word. Each task holds only one stripe and one batch in memory at a time."""

        def aggregate_stripe(
            key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            words = pa.array([], pa.binary())
            sums = np.zeros((0, width), np.uint64)
            extras = np.zeros(n_extras)
            for batch in batches:
                batch_words = _split_joined_words(batch["words"])
                merged = pa.concat_arrays(
                    [words, batch_words.flatten()]
                ).dictionary_encode()
                indices_by_row = np.split(
                    merged.indices.to_numpy()[len(words) :],
                    get_offsets(batch_words)[1:-1],
                )
                words, sums = merged.dictionary, np.pad(
                    sums, ((0, len(merged.dictionary) - len(words)), (0, 0))
                )
                for word_idx, compressed in zip(indices_by_row, batch["numbers"]):
                    sums[word_idx] += decompress_byte_planes(compressed, width)
                extras += (
                    batch["extras"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, n_extras)
                    .sum(axis=0)
                )
            row = {
                "stripe": pa.array(key),
                "words": _join_words(words, lengths_to_offsets([len(words)])),
            }
            totals = np.concatenate([[len(words)], sums.sum(axis=0), extras])
            yield pa.record_batch(
                row | {"numbers": [squeezed(sums)], "totals": [totals]}
            )

        schema = "stripe int, words binary, numbers binary, totals array<double>"
        stripes_df = staging.replace(
            additions.groupBy("stripe").applyInArrow(aggregate_stripe, schema)
        )
        totals = np.zeros(1 + width + n_extras)
        for pos, total in (
            stripes_df.select(posexplode("totals")).groupBy("pos").sum("col").collect()
        ):
            totals[pos] = total
        return cls(
            stripes_df.drop("totals"), n_stripes, width, int(totals[0]), totals[1:]
        )


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus staged as ``blocks``. ``entries`` is the sum of the blocks' distinct word counts."""

    blocks: DataFrame
    entries: int

    @classmethod
    def of(
        cls, rows: DataFrame, split_fn: Callable[[pa.Array], Words]
    ) -> "BlockedCorpus":
        """Tokenize ``text`` and stage it with the other columns and ``n_tokens``. Tokens must not contain spaces."""
        prepare_workers(rows.sparkSession)
        row_type = (
            rows.drop("text")
            .withColumn("n_tokens", lit(0).cast("bigint"))
            .schema.simpleString()
        )
        schema = f"rows array<{row_type}>, tokens binary, words binary, checksums binary, n_words long, sampled array<long>"
        encoded_df = rows.mapInArrow(
            lambda batches: map(_encode_block, _batch_into_blocks(batches, split_fn)),
            schema,
        )
        blocks_df = staged(
            encoded_df.withColumn("block", monotonically_increasing_id())
        )
        return cls(blocks_df, blocks_df.agg(F.sum("n_words")).first()[0] or 0)

    def estimate_distinct(self) -> int:
        """Estimate the number of distinct words in the corpus."""
        return (
            SAMPLING_INTERVAL
            * self.blocks.select(explode("sampled")).distinct().count()
        )

    def map(
        self,
        func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
        schema: str,
        *drop_cols: str,
    ) -> DataFrame:
        """Apply ``func`` to each partition's blocks. Pass ``words`` or ``tokens`` in ``drop_cols`` if unused."""

        def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for batch in batches:
                yield from (Block(batch.slice(i, 1)) for i in range(len(batch)))
                pa.default_memory_pool().release_unused()

        return self.blocks.drop("sampled", *drop_cols).mapInArrow(
            lambda batches: func(iter_blocks(batches)), schema
        )

    def join(
        self,
        table: WordTable,
        func: Callable[[Block, np.ndarray], pa.RecordBatch],
        schema: str,
        *drop_cols: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its words' values from ``table``. Missing words get zeros."""
        n_stripes, width = table.stripes, table.width

        def look_up_words(requests: pa.Table, stripe: pa.Table) -> pa.Table:
            requested = _split_joined_words(requests["words"])
            stripe_words = _split_joined_words(stripe["words"]).flatten()
            indices = (
                pc.index_in(requested.flatten(), stripe_words).fill_null(-1).to_numpy()
            )
            offsets = get_offsets(requested)
            values = np.vstack(
                [
                    *(
                        decompress_byte_planes(blob, width)
                        for blob in stripe["numbers"]
                    ),
                    np.zeros(width, np.uint8),
                ]
            )
            compressed = [
                squeezed(values[indices[start:end]])
                for start, end in zip(offsets, offsets[1:])
            ]
            return requests.select(["block", "stripe"]).append_column(
                "numbers", pa.array(compressed, pa.binary())
            )

        def process_block(record: pa.Table, responses: pa.Table) -> pa.Table:
            pa.default_memory_pool().release_unused()
            block = Block(record)
            return pa.table(func(block, block.received(responses, n_stripes, width)))

        def build_requests(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            return (block.requests(n_stripes) for block in blocks)

        n_salts = self.entries // (n_stripes * WORDS_PER_GROUP) + 1
        requests = self.map(
            build_requests, "stripe int, words binary, block long", "tokens"
        )
        requests = requests.withColumn(
            "lane", expr(f"pmod(hash(block), {n_salts})")
        ).groupBy("stripe", "lane")
        replicas = table.rows.withColumn(
            "lane", expr(f"explode(sequence(0, {n_salts - 1}))")
        ).groupBy("stripe", "lane")
        responses_df = requests.cogroup(replicas).applyInArrow(
            look_up_words, "block long, stripe int, numbers binary"
        )
        return (
            _group_by_block_round_robin(self.blocks.drop("sampled", *drop_cols))
            .cogroup(_group_by_block_round_robin(responses_df))
            .applyInArrow(process_block, schema)
        )


def _group_by_block_round_robin(rows: DataFrame) -> GroupedData:
    """Group ``rows`` by block, partitioning round-robin because hashing a few large blocks would cause skew."""
    n_partitions = shuffle_partitions(rows.sparkSession)
    # A block id holds its source partition id in the high bits and its index within that partition in the low 33 bits.
    partition_expr = f"int((shiftright(block, 33) + block % {2**33} * {round(n_partitions * INVERSE_GOLDEN_RATIO)}) % {n_partitions})"
    return (
        rows.withColumn("turn", expr(partition_expr))
        .repartitionById(n_partitions, "turn")
        .groupBy("turn", "block")
    )


def _batch_into_blocks(
    batches: Iterator[pa.RecordBatch], split_fn: Callable[[pa.Array], Words]
) -> Iterator[list[tuple[pa.RecordBatch, Words]]]:
    """Yield lists of (rows, tokens) chunks, each list covering about ``BLOCK_BYTES`` of text."""
    parts, n_bytes = [], 0
    for batch in batches:
        # Copy the other columns so they don't keep alive the buffer they share with the texts.
        remaining = batch.drop_columns("text").take(np.arange(len(batch)))
        for texts in iter_chunks(batch["text"]):
            parts.append((remaining[: len(texts)], split_fn(texts)))
            remaining = remaining[len(texts) :]
            n_bytes = n_bytes + texts.nbytes + BYTES_PER_ROW * len(texts)
            if n_bytes >= BLOCK_BYTES:
                yield parts
                parts, n_bytes = [], 0
    if parts:
        yield parts


def _encode_block(parts: Sequence[tuple[pa.RecordBatch, Words]]) -> pa.RecordBatch:
    merged = (
        pa.concat_arrays([words.distinct for _, words in parts])
        .cast(pa.binary())
        .dictionary_encode()
    )
    index_maps = np.split(
        merged.indices.to_numpy(),
        np.cumsum([len(words.distinct) for _, words in parts]),
    )
    tokens = np.concatenate(
        [index_map[words.numbers] for index_map, (_, words) in zip(index_maps, parts)]
    )
    rows = pa.concat_batches(
        [
            batch.append_column("n_tokens", pa.array(words.counts))
            for batch, words in parts
        ]
    )
    checksums = np.fromiter(
        map(zlib.crc32, merged.dictionary.to_numpy(zero_copy_only=False)), "<u4"
    )
    columns = {
        "rows": to_list_array(rows.to_struct_array(), lengths_to_offsets([len(rows)])),
        "tokens": [squeezed(tokens)],
        "words": _join_words(merged.dictionary, lengths_to_offsets([len(checksums)])),
        "checksums": [checksums.tobytes()],
        "n_words": [len(checksums)],
        "sampled": [checksums[checksums % SAMPLING_INTERVAL == 0].astype(np.int64)],
    }
    return pa.record_batch(columns)


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(words, offsets), b" ")


def _split_joined_words(joined: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pc.split_pattern(
        pa.chunked_array(joined).cast(pa.binary()).combine_chunks(), " "
    )
