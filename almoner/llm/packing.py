"""Pack tokenized documents into fixed-capacity training sequences with minimal padding.

Only documents longer than a sequence are split. Best-fit decreasing bin packing then needs only the number of
pieces of each length, so it is planned on that histogram, whose size does not depend on the corpus.
Each piece is assigned a slot by joining to the plan on its length and its rank among pieces of that length.
"""

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from almoner.errors import InputError
from almoner.functions.columns import named_columns
from almoner.llm.batches import (
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    get_offsets,
    offsets_to_parent_indices,
    prepare_workers,
)
from almoner.llm.byte_planes import decompress_byte_planes, squeezed
from almoner.llm.corpus import text_or_empty
from almoner.llm.transducer import unpack_ids
from almoner.llm.word_encoder import WordEncoder
from almoner.operators.ranking import BUCKET, running_totals_by_bucket
from almoner.operators.skew import SALT, SALTS, with_salt
from almoner.runtime.staging import create_local_dataframe, staged

DEFAULT_CAPACITY = 2048
SEQUENCES_PER_STEP = 256
SLICES_PER_SALT = 32
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


class SlotRange(NamedTuple):
    """A range of slots for ``pieces`` pieces of the same ``length``, starting at ``first_rank``.

    The pieces fill consecutive sequences from ``first_sequence``, ``per_sequence`` in each, after ``used`` tokens.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    used: int


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    capacity: int = DEFAULT_CAPACITY,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text with the file at ``tokenizer_path``, append ``eos_id`` and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers) and, if ``with_ids`` is set, ``packed_ids``, which ``assemble_sequences`` requires.
    A null or empty text produces one piece containing only the EOS token. Every row is split independently,
    including duplicates and rows with a null id.
    """
    prepare_workers(documents.sparkSession)
    encoder = documents.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_path))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_chunks(batch["text"]):
                ids, offsets = unpack_ids(encoder.value.encode(texts))
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_offset:],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                    with_ids,
                )
                row_offset += len(texts)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split, f"{schema}, packed_ids binary" if with_ids else schema
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both gapless from 0, to the output of ``split_into_pieces``.

    Existing columns with those two names are replaced, and all other columns pass through, whatever their names.
    Pieces of a very common length are ranked in several salted buckets, so that no single task gets them all.
    """
    staged_pieces = staged(
        pieces.select(
            struct("*").alias("own"),
            "length",
            monotonically_increasing_id().alias("row"),
        )
    )
    histogram = dict(
        staged_pieces.groupBy("length").count().limit(capacity + 1).collect()
    )
    schema = ", ".join(f"{name} bigint" for name in SlotRange._fields)
    plan = create_local_dataframe(
        pieces.sparkSession, plan_slots(histogram, capacity), schema
    ).withColumnRenamed("length", "size")

    # With token ids, full-length pieces are both the most common and the largest rows, so salting by row count is too coarse.
    buckets_per_salt = SLICES_PER_SALT if "packed_ids" in pieces.columns else 1
    bucket_expr = expr(
        f"if({SALTS} > 1, pmod(xxhash64(row), {SALTS} * {buckets_per_salt}), 0)"
    )
    bucketed = (
        with_salt(staged_pieces, ["length"], ["row"])
        .withColumn(BUCKET, bucket_expr)
        .drop(SALT, SALTS)
    )
    ranked = running_totals_by_bucket(
        bucketed, ["length"], ["own.doc_id", "own.piece", "row"], rank="1"
    )
    assigned_piece = (
        col("own")
        .withField("sequence_id", expr("first_sequence + slot div per_sequence"))
        .withField("offset", expr("used + slot % per_sequence * length"))
    )
    return (
        ranked.join(
            broadcast(plan),
            expr("length = size AND rank > first_rank AND rank <= first_rank + pieces"),
        )
        .withColumn("slot", expr("rank - 1 - first_rank"))
        .select(assigned_piece.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate the ``packed_ids`` of assigned pieces into one ``ids`` array per ``sequence_id``.

    The parallel arrays ``doc_ids``, ``pieces`` and ``offsets`` give each piece's document, index and start offset.
    """

    @arrow_udf("array<int>")
    def concat_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SEQUENCES_PER_STEP):
                sequences = batch[start : start + SEQUENCES_PER_STEP]
                id_arrays = [
                    decompress_byte_planes(packed, 1).ravel()
                    for packed in sequences.flatten()
                ]
                offsets = get_offsets(sequences)
                yield to_list_array(
                    np.concatenate(id_arrays).astype(np.int32),
                    lengths_to_offsets([*map(len, id_arrays)])[offsets - offsets[0]],
                )

    prepare_workers(assigned_pieces.sparkSession)
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "packed_ids"))
    ).alias("parts")
    metadata_cols = named_columns(
        doc_ids="parts.doc_id", pieces="parts.piece", offsets="parts.offset"
    )
    pieces_by_sequence = assigned_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return pieces_by_sequence.select(
        "sequence_id", concat_token_ids("parts.packed_ids").alias("ids"), *metadata_cols
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = DEFAULT_CAPACITY
) -> list[SlotRange]:
    """Plan best-fit decreasing bin packing for ``histogram[length]`` pieces of each length.

    Sequences that have been filled identically are tracked as one run. Each length adds at most three runs,
    so the size of the plan is bounded by the capacity, regardless of the counts.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise InputError(f"every piece must have from 1 to {capacity} tokens")
    plan: list[SlotRange] = []
    open_runs: list[tuple[int, int, int]] = []
    next_sequence_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_index = bisect_left(open_runs, (length,))
            if best_fit_index < len(open_runs):
                free_space, first_sequence, n_sequences = open_runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = next_sequence_id
                n_sequences = -((rank - count) // (capacity // length))
                next_sequence_id += n_sequences
            per_sequence = free_space // length
            n_assigned = min(count - rank, n_sequences * per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    n_assigned,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_assigned

            n_full, remainder = divmod(n_assigned, per_sequence)
            n_partial = min(remainder, 1)
            for pieces_added, run_size in (
                (per_sequence, n_full),
                (remainder, n_partial),
                (0, n_sequences - n_full - n_partial),
            ):
                if run_size and free_space > pieces_added * length:
                    insort(
                        open_runs,
                        (free_space - pieces_added * length, first_sequence, run_size),
                    )
                first_sequence += run_size
    return plan


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    capacity: int,
    with_ids: bool,
) -> pa.RecordBatch:
    """Split the concatenated ``token_ids`` of several documents into a record batch of pieces."""
    piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    id_arrays = [
        token_ids[start:end]
        for start, end in pairwise(lengths_to_offsets(piece_lengths).tolist())
    ]
    checksums = np.fromiter(map(zlib.crc32, id_arrays), np.int64)
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        piece_lengths,
        checksums,
    ]
    pieces = pa.record_batch(columns, names=PIECE_COLUMNS)
    return (
        pieces.append_column(
            "packed_ids", pa.array(map(squeezed, id_arrays), pa.binary())
        )
        if with_ids
        else pieces
    )
