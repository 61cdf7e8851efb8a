"""Approximate aggregates from mergeable sketches. Each scans its input once and shuffles only bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from almoner.functions.codes import ACT_KIND, DEDUCTION, ONE_OFF, has_code
from almoner.functions.columns import literal, named_columns
from almoner.functions.dates import month_number
from almoner.runtime.staging import checkpoint_to_shared_dir

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5000
# 2 ** 15 HyperLogLog registers give a relative standard error of 0.6%.
REGISTER_BITS = 15
TILES_PER_SIDE = 8
# Frequent-item sketches are pre-aggregated into this many groups before the final merge.
MERGE_GROUPS = 256
# Sketch counters per possible heavy hitter. Keeps the count error below a quarter of the threshold.
COUNTERS_PER_ITEM = 12


def _approx_quantiles_expr(column: str, probabilities: Sequence[float]) -> str:
    return f"percentile_approx({column}, array({', '.join(map(literal, probabilities))}), {QUANTILE_ACCURACY})"


def _explode_with_labels(labels: Sequence[int], values: str) -> str:
    return f"explode(map_from_arrays(array({', '.join(map(str, labels))}), {values}))"


def _estimate_distinct_count(sketch: str) -> str:
    """Return SQL for an HLL sketch's distinct count. The self-union makes the estimate independent of row order."""
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def payment_quantiles(acts: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate yearly amount percentiles for positive one-off gifts and deductions."""
    return (
        acts.filter(
            f"{has_code('act_type_id', ONE_OFF, DEDUCTION)} AND act_date IS NOT NULL AND amount > 0"
        )
        .groupBy(*named_columns(calendar_year="year(act_date)", act_kind=ACT_KIND))
        .agg(
            *named_columns(
                num_acts="count(*)",
                amounts=_approx_quantiles_expr(
                    "amount", [pct / 100 for pct in percentiles]
                ),
            )
        )
        .selectExpr(
            "*", f"{_explode_with_labels(percentiles, 'amounts')} AS (pct, amount)"
        )
        .select("calendar_year", "act_kind", "pct", "num_acts", "amount")
    )


def score_cutoffs(scores: DataFrame, top_percents: Sequence[int]) -> DataFrame:
    """Estimate the score threshold for each top percentage of scored contacts."""
    cutoffs = _approx_quantiles_expr(
        "score", [(100 - pct) / 100 for pct in top_percents]
    )
    return (
        scores.agg(*named_columns(scored="count(score)", cutoffs=cutoffs))
        .selectExpr(
            "scored",
            f"{_explode_with_labels(top_percents, 'cutoffs')} AS (top_pct, cutoff)",
        )
        .select("top_pct", "scored", "cutoff")
    )


def reach_by_month(actions: DataFrame) -> DataFrame:
    """Estimate the distinct contacts solicited per month, over the trailing twelve months, and cumulatively.

    The window functions merge one sketch per calendar month rather than processing individual solicitations.
    """
    monthly_sketches = (
        actions.filter("action_date IS NOT NULL")
        .groupBy(*named_columns(action_month="trunc(action_date, 'month')"))
        .agg(
            *named_columns(
                solicitations="count(*)",
                month=f"hll_sketch_agg(contact_id, {REGISTER_BITS})",
            )
        )
    )
    order_by = f"ORDER BY {month_number('action_month')}"
    windowed_sketches = monthly_sketches.selectExpr(
        "*",
        f"hll_union_agg(month) OVER ({order_by} RANGE 11 PRECEDING) AS year",
        f"hll_union_agg(month) OVER ({order_by} RANGE UNBOUNDED PRECEDING) AS total",
    )
    reach_columns = named_columns(
        **{
            f"{period}_reach": _estimate_distinct_count(period)
            for period in ("month", "year", "total")
        }
    )
    return windowed_sketches.select("action_month", "solicitations", *reach_columns)


def audience_overlaps(campaigns: DataFrame, actions: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of listed campaigns with solicitations.

    Each campaign is aggregated to one sketch, which avoids a contact-level self-join. The output is
    inherently quadratic in the number of campaigns. The pairwise join is tiled so that each sketch is
    shuffled a fixed number of times rather than once per pair.
    """
    audiences = checkpoint_to_shared_dir(
        actions.groupBy("campaign_id")
        .agg(*named_columns(sketch=f"hll_sketch_agg(contact_id, {REGISTER_BITS})"))
        .join(campaigns, "campaign_id", "left_semi")
        .selectExpr(
            f"struct(campaign_id, sketch, {_estimate_distinct_count('sketch')} AS reach) AS audience",
            f"pmod(hash(campaign_id), {TILES_PER_SIDE}) AS band",
        )
    )
    explode_bands = f"explode(sequence(0, {TILES_PER_SIDE - 1}))"
    left = audiences.selectExpr(
        "audience AS a", "band AS tile_row", f"{explode_bands} AS tile_column"
    )
    right = audiences.selectExpr(
        "audience AS b", f"{explode_bands} AS tile_row", "band AS tile_column"
    )
    return (
        left.join(right, ["tile_row", "tile_column"])
        .filter("a.campaign_id < b.campaign_id")
        .selectExpr(
            "a.campaign_id AS campaign_a",
            "b.campaign_id AS campaign_b",
            "greatest(hll_sketch_estimate(hll_union(a.sketch, b.sketch)), a.reach, b.reach) AS either_reach",
            "greatest(a.reach + b.reach - either_reach, 0) AS shared_reach",
        )
    )


def find_heavy_hitters(df: DataFrame, table_name: str, share: float) -> DataFrame:
    """Return every contact with at least ``share`` of the rows in ``df``, and none with less than half that share."""
    num_counters = round(COUNTERS_PER_ITEM / share)
    top_items = f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (contact_id, estimated_rows)"
    return (
        df.selectExpr(
            "contact_id", f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *named_columns(
                size="count(*)",
                sketch=f"approx_top_k_accumulate(contact_id, {num_counters})",
            )
        )
        .groupBy(*named_columns(table_name=literal(table_name)))
        .agg(
            *named_columns(
                table_rows="sum(size)",
                sketch=f"approx_top_k_combine(sketch, {num_counters})",
            )
        )
        .selectExpr("table_name", top_items, "table_rows")
        .filter(f"estimated_rows >= table_rows * {literal(0.75 * share)}")
    )
