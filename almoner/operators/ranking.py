"""Exact ranks and running totals over groups too large for one task.

A plain window sorts each group in a single task. Here a group is split into ordered buckets, each
bucket is sorted independently, and the totals of the preceding buckets are added as an offset. Only
the table of bucket totals is ever sorted as a whole.

The ``running_totals_*`` functions take ``name="expression"`` keywords. Each adds the column ``name``, the sum of
the expression up to and including the row, and ``name_overall``, its sum over the whole group. A
rank is the running total of ``"1"``.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from almoner.functions.columns import named_columns
from almoner.functions.draws import random_bits
from almoner.functions.numbers import signed_log
from almoner.runtime.staging import checkpoint_to_shared_dir, shuffle_partitions

BUCKET = "_slice"
ROWS_PER_SLICE = 2**16
BUCKETS_PER_PARTITION = 8
VALUE_BUCKETS_PER_LOG_UNIT = 1024
# ``monotonically_increasing_id`` stores the row number within a partition in its lowest 33 bits.
IDS_PER_TASK = 2**33


def running_totals_by_bucket(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], **amounts: str
) -> DataFrame:
    """Compute running totals for rows that already have a ``BUCKET`` column, non-decreasing along ``order``.

    ``rows`` is scanned twice, and the columns in ``by`` must not be null.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        rows.groupBy(*by, BUCKET)
        .agg(
            *named_columns(
                **{name: f"sum({amount})" for name, amount in amounts.items()}
            )
        )
        .select(
            *by,
            BUCKET,
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, BUCKET)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.withColumns(
            {
                name: expr(f"sum({amount})").over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(offsets_df, [*by, BUCKET], "left")
        .withColumns(
            {name: expr(f"{name} + coalesce(_{name}_before, 0)") for name in amounts}
        )
        .select(
            *(c for c in rows.columns if c != BUCKET),
            *amounts,
            *(f"{name}_overall" for name in amounts),
        )
    )


def running_totals_in_order(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], **amounts: str
) -> DataFrame:
    """Compute running totals in any sort order. End ``order`` with a unique column, so that ties do not cause skew."""
    bucketed_df = rows.orderBy(*by, *order).withColumn(
        BUCKET, expr(f"monotonically_increasing_id() div {ROWS_PER_SLICE}")
    )
    # Each execution of a sort samples new partition bounds, so checkpoint the buckets before using them.
    return running_totals_by_bucket(
        checkpoint_to_shared_dir(bucketed_df), by, order, **amounts
    )


def running_totals_by_value(
    rows: DataFrame, by: Sequence[str], value: str, **amounts: str
) -> DataFrame:
    """Compute running totals of a histogram, with one row per group and ``value``, in ascending value order.

    A bucket spans a thousandth of ``1 + |value|``. With values rounded to nine decimals, its row count
    is therefore bounded regardless of the data size, and no sampling is needed. Nulls sort first.
    """
    scaled_expr = f"{signed_log(value)} * {VALUE_BUCKETS_PER_LOG_UNIT}"
    bucketed_df = rows.withColumn(
        BUCKET, expr(f"floor(coalesce({scaled_expr}, double('-inf')))")
    )
    return running_totals_by_bucket(
        checkpoint_to_shared_dir(bucketed_df), by, [expr(value)], **amounts
    )


def assign_random_positions(
    rows: DataFrame, by: Sequence[str], key: Sequence[str], seed: int, purpose: str
) -> DataFrame:
    """Number each group's rows from 1 in a random order, as ``position`` out of ``position_overall``.

    The order depends only on the seed, the purpose and the unique ``key``.
    """
    random_expr = random_bits(seed, purpose, *key)
    return running_totals_by_bucket(
        _bucket_by_random_value(rows, random_expr),
        by,
        [expr(random_expr), *key],
        position="1",
    )


def repartition_in_random_order(
    rows: DataFrame, key: Sequence[str], seed: int, purpose: str, num_partitions: int
) -> DataFrame:
    """Number a single group like ``assign_random_positions``, leaving the rows in that order in even partitions.

    ``rows`` is scanned twice. One row count per partition is collected to the driver.
    """
    random_expr = random_bits(seed, purpose, *key)
    partition_expr = f"int(shiftright((shiftright({random_expr}, 32) + {2**31}) * {num_partitions}, 32))"
    bucketed_df = rows.withColumn(BUCKET, expr(partition_expr))
    partition_sizes = dict(bucketed_df.groupBy(BUCKET).count().collect())
    *offsets, total_rows = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(num_partitions)
        ),
        initial=0,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[{BUCKET}]"
    position_expr = (
        f"{offset_expr} + monotonically_increasing_id() % {IDS_PER_TASK} + 1"
    )
    sorted_df = bucketed_df.repartitionById(
        num_partitions, BUCKET
    ).sortWithinPartitions(expr(random_expr), *key)
    return sorted_df.selectExpr(
        *rows.columns,
        f"{position_expr} AS position",
        f"{total_rows}L AS position_overall",
    )


def compute_sampling_thresholds(
    rows: DataFrame, by: Sequence[str], random_expr: str, quota: str
) -> DataFrame:
    """Return each group's ``size`` and the threshold ``last_draw`` that selects exactly ``quota`` rows, if one exists.

    ``quota`` is a SQL expression over ``size``. ``rows`` is scanned twice, and only one bucket per group is sorted.
    """
    bucketed_df = _bucket_by_random_value(
        rows.selectExpr(*by, f"{random_expr} AS last_draw"), "last_draw"
    )
    group_window = Window.partitionBy(*by)
    total_cols = {
        "size": F.sum("count").over(group_window),
        "through": F.sum("count").over(group_window.orderBy(BUCKET)),
    }
    bucket_counts_df = bucketed_df.groupBy(*by, BUCKET).count().withColumns(total_cols)
    boundary_buckets_df = bucket_counts_df.withColumn(
        "missing", expr(f"{quota} - through + count")
    ).filter("missing BETWEEN 1 AND count")
    running_count = count("*").over(group_window.orderBy("last_draw"))
    ranked_df = bucketed_df.join(
        broadcast(boundary_buckets_df), [*by, BUCKET]
    ).withColumn("reached", running_count)
    return (
        ranked_df.filter("reached = missing")
        .select(*by, "size", "last_draw")
        .distinct()
    )


def _bucket_by_random_value(rows: DataFrame, random_expr: str) -> DataFrame:
    leading_bits = (
        shuffle_partitions(rows.sparkSession) * BUCKETS_PER_PARTITION - 1
    ).bit_length()
    return rows.withColumn(
        BUCKET, expr(f"shiftright({random_expr}, {64 - leading_bits})")
    )
