"""Salting and repartitioning for keys and tables that are too large for one task.

A key is hot when it has more than one shuffle partition's share of the rows, so there are at most about
as many hot keys as partitions. They are detected on a sample, which affects only the partitioning and
never the result. The input is scanned three times, so it should be materialised or cheap to recompute.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from almoner.runtime.staging import is_small, shuffle_partitions, create_local_dataframe

SALT, SALTS = "_salt", "_salts"
KEY_HASH = "_key_hash"
SAMPLES_PER_PARTITION = 32
MIN_ROWS_PER_SALT = 128
# This many distinct narrow rows fill a hash table of about 100 MB.
ROWS_PER_TASK = 1_000_000
# A hot key's salt buckets are smaller than a task, because they add to the task's other rows.
SALTS_PER_TASK = 4


def with_salt(rows: DataFrame, key: Sequence[str], spread: Sequence[str]) -> DataFrame:
    """Add ``SALTS``, the key's number of salt buckets, and ``SALT``, the row's bucket, hashed from ``spread``."""
    return _assign_salt(_with_salt_count(rows, key, _find_hot_keys(rows, key)), spread)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows``, whose join key may be skewed, to a ``table`` with few rows per key."""
    hot_keys = _find_hot_keys(rows, key)
    if not hot_keys:
        return rows.join(table, list(key), how)
    salted_df = _assign_salt(_with_salt_count(rows, key, hot_keys), spread).drop(SALTS)
    replicated_df = _with_salt_count(table, key, hot_keys).withColumn(
        SALT, expr(f"explode(sequence(0, {SALTS} - 1))")
    )
    return salted_df.join(replicated_df.drop(SALTS), [*key, SALT], how).drop(SALT)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join the materialised ``lookup_df`` if it is small, and fall back to ``salted_join`` otherwise.

    The broadcast join scans ``rows`` once and does not shuffle them.
    """
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), list(key), how)
    return salted_join(rows, lookup_df, key, spread, how)


def estimate_partitions(rows: DataFrame, weight: int = 1) -> int:
    """Return the partition count needed to use all cores and fit ``rows``, counting each as ``weight`` narrow rows."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() * weight / ROWS_PER_TASK),
    )


def deduplicate_with_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each distinct row with its count as ``copies``, in tasks whose size does not grow with the table.

    With few duplicates, a plain ``distinct`` holds a whole file split and then a whole shuffle partition in
    memory. Here rows are repartitioned first; only heavily duplicated rows are pre-aggregated. Rows with the same
    ``key`` and ``SALT`` share a partition, so grouping by these needs no shuffle. Only hot keys have a ``SALT``.
    """
    num_partitions = estimate_partitions(rows)
    counted_df = rows.withColumn("copies", lit(1))
    hot_keys = _find_hot_keys(rows, key, num_partitions * SALTS_PER_TASK)
    if hot_keys and (
        hot_rows := _find_hot_keys(rows, rows.columns, num_partitions * SALTS_PER_TASK)
    ):
        is_hot_row = xxhash64(*rows.columns).isin(
            [row_hash for row_hash, _ in hot_rows]
        )
        counted_df = counted_df.filter(~is_hot_row).union(
            rows.filter(is_hot_row).groupBy(*rows.columns).count()
        )
    salted_df = _assign_salt(_with_salt_count(counted_df, key, hot_keys), rows.columns)
    repartitioned_df = salted_df.withColumn(
        SALT, when(col(SALTS) > 1, col(SALT))
    ).repartition(num_partitions, *key, SALT)
    return repartitioned_df.groupBy(*rows.columns, SALT).agg(
        F.sum("copies").alias("copies")
    )


def repartition_with_salt(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition ``rows`` evenly by ``key`` and ``SALT``, which splits hot keys, including their duplicate rows."""
    hot_keys = _find_hot_keys(rows, key, num_partitions * SALTS_PER_TASK)
    salted_df = _assign_salt(
        _with_salt_count(rows, key, hot_keys), [*rows.columns, spark_partition_id()]
    )
    return salted_df.drop(SALTS).repartition(num_partitions, *key, SALT)


def _find_hot_keys(
    rows: DataFrame, key: Sequence[str], num_partitions: int | None = None
) -> list[tuple[int, int]]:
    """Return the hash of each hot key and the number of salt buckets it needs."""
    num_partitions = num_partitions or shuffle_partitions(rows.sparkSession)
    total_rows = rows.count()
    if total_rows <= MIN_ROWS_PER_SALT:
        return []
    rows_per_salt = max(total_rows / num_partitions, MIN_ROWS_PER_SALT)
    sample_df = rows.select(xxhash64(*key).alias(KEY_HASH)).sample(
        SAMPLES_PER_PARTITION / rows_per_salt, seed=0
    )
    salt_counts_df = sample_df.groupBy(KEY_HASH).agg(
        ceil(count("*") / SAMPLES_PER_PARTITION).alias(SALTS)
    )
    return [tuple(row) for row in salt_counts_df.filter(col(SALTS) > 1).collect()]


def _with_salt_count(
    rows: DataFrame, key: Sequence[str], hot_keys: list[tuple[int, int]]
) -> DataFrame:
    salt_counts_df = create_local_dataframe(
        rows.sparkSession, hot_keys, f"{KEY_HASH} bigint, {SALTS} bigint"
    )
    joined_df = rows.withColumn(KEY_HASH, xxhash64(*key)).join(
        broadcast(salt_counts_df), KEY_HASH, "left"
    )
    return joined_df.drop(KEY_HASH).fillna({SALTS: 1})


def _assign_salt(rows: DataFrame, spread: Sequence[Column | str]) -> DataFrame:
    return rows.withColumn(SALT, pmod(xxhash64(*spread), col(SALTS)))
