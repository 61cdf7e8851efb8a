"""Tests that sketch-based estimates match exact results within their stated error bounds."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from almoner.plans import estimates
from almoner.reports.estimates import (
    audience_overlaps,
    find_heavy_hitters,
    reach_by_month,
)
from tests.support import query, collect_sorted_rows, run_reference_sql


def assert_near_rank(values: np.ndarray, value: float, rank: float) -> None:
    """Assert that some occurrence of ``value`` in ``values`` has an ascending rank within tolerance of ``rank``."""
    min_rank = np.sum(values < value) + 1
    max_rank = np.sum(values <= value)
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank and min_rank - tolerance <= rank <= max_rank + tolerance


def test_gift_quantiles(spark, tables):
    payments = query(
        """SELECT year(act_date) AS year, upper(act_type_id) AS kind, amount FROM acts
           WHERE year IS NOT NULL AND kind IN ('DO', 'PA') AND amount > 0""",
        tables,
    )
    groups = {
        key: rows.amount.to_numpy()
        for key, rows in payments.to_pandas().groupby(["year", "kind"])
    }
    actual = collect_sorted_rows(estimates.approx_gift_quantiles(spark, tables))
    assert len(actual) == 6 * len(groups)
    for year, kind, pct, count, amount in actual:
        assert count == len(groups[year, kind])
        assert_near_rank(groups[year, kind], amount, count * pct / 100)


def test_score_cutoffs(spark, tables):
    scores = run_reference_sql("score_campaign", tables)["score"].drop_null().to_numpy()
    actual = collect_sorted_rows(estimates.approx_score_cutoffs(spark, tables))
    assert [row[:2] for row in actual] == [(pct, len(scores)) for pct in range(1, 100)]
    for pct, count, cutoff in actual:
        assert_near_rank(-scores.round(8), -np.round(cutoff, 8), count * pct / 100)


def test_solicitation_reach(spark, tables):
    actions = query(
        "SELECT contact_id, 12 * year(action_date) + month(action_date) AS month FROM actions",
        tables,
    )
    actions = actions.to_pandas().dropna()
    actual = collect_sorted_rows(estimates.approx_solicitation_reach(spark, tables))
    assert len(actual) == actions.month.nunique()
    for month_start, solicitations, *estimated_reach in actual:
        month = 12 * month_start.year + month_start.month
        exact_reach = [
            actions.contact_id[actions.month.between(month - lookback, month)].nunique()
            for lookback in (0, 11, month)
        ]
        assert (month_start.day, solicitations) == (1, np.sum(actions.month == month))
        assert estimated_reach == pytest.approx(exact_reach, rel=0.03, abs=1)


def test_campaign_overlap(spark, tables):
    matched_actions = query(
        "SELECT campaign_id, contact_id FROM actions SEMI JOIN campaigns USING (campaign_id)",
        tables,
    )
    audiences = (
        matched_actions.to_pandas().groupby("campaign_id").contact_id.agg(set).to_dict()
    )
    actual = collect_sorted_rows(estimates.approx_campaign_overlap(spark, tables))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_overlap in actual:
        exact_union = len(audiences[a] | audiences[b])
        assert (approx_union, approx_overlap) == pytest.approx(
            (exact_union, len(audiences[a] & audiences[b])),
            abs=max(0.04 * exact_union, 1),
        )
        assert 0 <= approx_overlap <= approx_union


def test_heavy_hitter_contacts(spark, tables):
    actual = estimates.approx_heavy_contacts(spark, tables).toPandas()
    for name in ("acts", "actions"):
        counts = pd.read_parquet(tables / f"{name}.parquet").contact_id.value_counts()
        heavy_hitters = actual[actual.table_name == name].set_index("contact_id")
        assert set(counts.index[counts >= 0.001 * counts.sum()]) <= set(
            heavy_hitters.index
        )
        assert (counts[heavy_hitters.index] >= 0.0005 * counts.sum()).all() and set(
            heavy_hitters.table_rows
        ) == {counts.sum()}
        assert (
            heavy_hitters.estimated_rows - counts[heavy_hitters.index]
        ).abs().max() <= 0.0005 * counts.sum()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, many_partitions
):
    contact_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 999 = 1 THEN -2 WHEN id % 2001 = 2 THEN -3 ELSE id END"
    acts = spark.range(0, 1_000_000, 1, 5).selectExpr(
        f"{contact_id_expr} AS contact_id"
    )
    actual = collect_sorted_rows(find_heavy_hitters(acts, "acts", share=0.001))
    assert [row[1] for row in actual] == [-2, -1]
    assert [row[2] for row in actual] == pytest.approx([1001, 333_334], abs=250)


def test_large_audience_estimates_are_unaffected_by_duplicates(spark):
    actions = spark.range(0, 400_000, 1, 1).selectExpr(
        "id % 300000 AS contact_id",
        "DATE'2018-01-05' AS action_date",
        "if(id < 200000, 'A', 'B') AS campaign_id",
    )
    duplicated_actions = actions.union(actions).repartition(6)
    campaigns = spark.createDataFrame([("A",), ("B",)], "campaign_id string")
    (monthly_reach,), (overlap,) = collect_sorted_rows(
        reach_by_month(actions)
    ), collect_sorted_rows(audience_overlaps(campaigns, actions))
    assert monthly_reach[2:] == pytest.approx([300_000] * 3, rel=0.03)
    assert overlap[2:] == pytest.approx((300_000, 100_000), abs=9000)
    assert collect_sorted_rows(reach_by_month(duplicated_actions)) == [
        (date(2018, 1, 1), 800_000, *monthly_reach[2:])
    ]
    assert collect_sorted_rows(audience_overlaps(campaigns, duplicated_actions)) == [
        overlap
    ]
