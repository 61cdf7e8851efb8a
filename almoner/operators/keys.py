"""Key uniqueness checks and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from almoner.errors import InputError
from almoner.functions.columns import named_columns, value_if
from almoner.functions.numbers import coalesce_zero


def compute_key_stats(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the row count, the distinct, null and duplicate key counts, and the smallest duplicate key."""
    duplicate_key = value_if("count > 1", key)
    agg_exprs = named_columns(
        num_rows=coalesce_zero("sum(count)"),
        distinct_keys=f"count({key})",
        null_keys=coalesce_zero(f"sum(if({key} IS NULL, count, 0))"),
        repeated_keys=f"count({duplicate_key})",
        first_repeated_key=f"min({duplicate_key})",
    )
    return df.groupBy(key).count().agg(*agg_exprs)


def require_unique_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise :class:`InputError` if ``key`` has null or duplicate values in ``df``."""
    stats = compute_key_stats(df, key).first()
    if stats.null_keys:
        raise InputError(f"{key} is null in {stats.null_keys} row(s) of {table_name}")
    if stats.repeated_keys:
        num_other_duplicates = stats.repeated_keys - 1
        raise InputError(
            f"{key} {stats.first_repeated_key} is repeated in {table_name}, as are {num_other_duplicates} other(s)"
        )


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key. If ``rank`` is given, add the 1-based row number under that name.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``n`` rows per input task.
    """
    rank_col = rank or "_position"
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    top_n_df = ranked_df.filter(f"{rank_col} <= {n}")
    return top_n_df if rank else top_n_df.drop(rank_col)
