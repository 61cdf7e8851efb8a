"""Aggregations with matrix-valued state, computed with NumPy on Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from almoner.runtime.shipping import ship_package

T = TypeVar("T")

MAX_PARTIAL_RESULTS = 32
MIN_ROWS_PER_TASK = 500
MAX_ROWS_PER_TASK = 500_000
# Number of rows to buffer before splitting them into one block per group.
ROWS_PER_BLOCK = 2**17
PARTIAL_SCHEMA = "task bigint, state binary"


def estimate_block_partitions(rows: DataFrame) -> int:
    """Return a partition count that bounds partition size and uses all cores if there are enough rows."""
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        min(row_count // MIN_ROWS_PER_TASK, num_cores),
        row_count // MAX_ROWS_PER_TASK + 1,
    )


class Blocks:
    """Context manager that caches numeric columns on the executors as NumPy blocks for repeated passes.

    Rows are hash-partitioned and sorted by ``key``, so that the summation order is deterministic.
    If they are already partitioned and sorted this way, pass ``num_partitions`` to skip the shuffle.
    The first column is a low-cardinality group ID, and each block holds rows from a single group.
    If an executor is lost, its partitions are recomputed from ``rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        columns: Sequence[str],
        num_partitions: int | None = None,
    ) -> None:
        ship_package(rows.sparkSession)
        self.tasks = num_partitions or estimate_block_partitions(rows)
        partitioned_df = (
            rows
            if num_partitions
            else rows.repartition(self.tasks, *key).sortWithinPartitions(*key)
        )
        numeric_df = partitioned_df.selectExpr(
            *(f"double({name}) AS {name}" for name in columns)
        )
        self._packed = numeric_df.mapInArrow(_pack_blocks, "block binary")

    def __enter__(self) -> "Blocks":
        self._packed.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._packed.unpersist()

    def aggregate(
        self, summarise: Callable[[np.ndarray], T], merge: Callable[[T, T], T]
    ) -> T | None:
        """Apply ``summarise`` to each block and reduce the results with ``merge``. Return None if there are no rows.

        The size of a summary must not depend on the number of rows. Summaries are merged within each
        partition and then tree-reduced, so the driver collects at most ``MAX_PARTIAL_RESULTS`` of them.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = (
                summarise(pickle.loads(block.as_buffer()))
                for batch in batches
                for block in batch["block"]
            )
            first = next(summaries, None)
            if first is not None:
                yield _serialise_partial_state(
                    TaskContext.get().partitionId(), reduce(merge, summaries, first)
                )

        def merge_in_order(partials: Iterable[tuple[int, bytes]]) -> T:
            return reduce(merge, (pickle.loads(state) for _, state in sorted(partials)))

        def merge_group(group: pa.Table) -> pa.Table:
            task_ids = group["task"].to_pylist()
            states = group["state"].to_pylist()
            return pa.Table.from_batches(
                [
                    _serialise_partial_state(
                        min(task_ids), merge_in_order(zip(task_ids, states))
                    )
                ]
            )

        partials_df = self._packed.mapInArrow(aggregate_partition, PARTIAL_SCHEMA)
        tasks_per_partial = 1
        while self.tasks > tasks_per_partial * MAX_PARTIAL_RESULTS:
            tasks_per_partial *= MAX_PARTIAL_RESULTS
            grouped = partials_df.withColumn(
                "span", expr(f"task div {tasks_per_partial}")
            ).groupBy("span")
            partials_df = grouped.applyInArrow(merge_group, PARTIAL_SCHEMA)
        collected = partials_df.collect()
        return merge_in_order(collected) if collected else None


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each group's rows as NumPy blocks to avoid row-by-row conversion in later passes."""
    for table in _coalesce_batches(batches):
        columns = np.stack([column.to_numpy() for column in table.columns])
        for group_id in np.unique(columns[0]):
            block = np.ascontiguousarray(
                columns.compress(columns[0] == group_id, axis=1).T
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _serialise_partial_state(task: int, state: object) -> pa.RecordBatch:
    return pa.record_batch({"task": [task], "state": [pickle.dumps(state)]})
