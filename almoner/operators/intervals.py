"""Date range joins and interval sessionisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_within_days(
    later_df: DataFrame,
    later_date_col: str,
    earlier_df: DataFrame,
    earlier_date_col: str,
    join_keys: Sequence[str],
    max_days: int,
) -> DataFrame:
    """Inner join on ``join_keys`` where the later row is dated 0 to ``max_days`` days after the earlier row.

    Dates are grouped into buckets that become part of the join key. Each row is compared with at most
    two buckets, and a skewed key is spread over as many tasks as it has buckets.
    """

    def bucket_expr(date_expr: str) -> str:
        return f"int(floor(unix_date({date_expr}) / {max_days + 1}))"

    candidate_buckets = expr(
        f"explode(sequence({bucket_expr(f'date_sub({later_date_col}, {max_days})')}, {bucket_expr(later_date_col)}))"
    )
    return (
        later_df.withColumn("_period", candidate_buckets)
        .join(
            earlier_df.withColumn("_period", expr(bucket_expr(earlier_date_col))),
            [*join_keys, "_period"],
        )
        .filter(
            f"datediff({later_date_col}, {earlier_date_col}) BETWEEN 0 AND {max_days}"
        )
        .drop("_period")
    )


def sessionise_intervals(
    intervals_df: DataFrame, key: str, start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Add a session number, ``run``, that increments when an interval starts over ``max_gap`` after all earlier ones end.

    ``start_col`` and ``end_col`` hold integers, such as day or month numbers. Each key is sorted in a
    single task, so aggregate the rows to calendar units first.
    """
    window_spec = f"PARTITION BY {key} ORDER BY {start_col}, {end_col}"
    previous_max_end = f"max({end_col}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = intervals_df.withColumn(
        "_opens_run", expr(f"{start_col} - {previous_max_end} > {max_gap}")
    )
    return flagged_df.withColumn(
        "run", expr(f"count_if(_opens_run) OVER ({window_spec})")
    ).drop("_opens_run")
