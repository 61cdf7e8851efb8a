"""Tests that distributed running totals match those computed with a global sort."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from almoner.operators.intervals import sessionise_intervals
from almoner.operators.ranking import running_totals_by_value, running_totals_in_order

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_in_order_handle_skewed_group_with_ties(spark, monkeypatch):
    monkeypatch.setattr("almoner.operators.ranking.ROWS_PER_SLICE", 128)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": np.arange(3000),
            "rule": rng.choice(["hot", "hot", "a", "b"], 3000),
            "level": rng.choice([1.0, 1.0, 1.0, 0.5, -2.0], 3000),
            "weight": rng.integers(-5, 6, 3000),
        }
    )
    order = [desc("level"), "id"]
    actual = running_totals_in_order(
        spark.createDataFrame(pdf), ["rule"], order, rank="1", total="weight"
    ).toPandas()
    groups = actual.sort_values(["level", "id"], ascending=[False, True]).groupby(
        "rule"
    )
    assert len(actual) == len(pdf)
    assert actual["rank"].eq(groups.cumcount() + 1).all()
    assert actual["total"].eq(groups["weight"].cumsum()).all()
    assert actual["total_overall"].eq(groups["weight"].transform("sum")).all()


def test_running_totals_by_value_handle_extreme_values_and_null(spark):
    values = [None, -1e300, -7.0, -1e-9, 0.0, 1e-9, 2e-9, 0.5, 3.0, 1e12, 1e300]
    histogram_df = spark.createDataFrame(
        [(value,) for value in reversed(values)], "value double"
    )
    actual = (
        running_totals_by_value(histogram_df, [], "value", rank="1")
        .orderBy("rank")
        .collect()
    )
    assert [(row.value, row.rank) for row in actual] == [
        (value, rank) for rank, value in enumerate(values, start=1)
    ]


def test_sessionise_measures_gap_from_enclosing_interval_end(spark):
    rows = [(1, 0, 100), (1, 5, 6), (1, 110, 110), (1, 121, 130), (2, 7, 7)]
    intervals_df = spark.createDataFrame(rows, "key int, a int, b int")
    actual = (
        sessionise_intervals(intervals_df, "key", "a", "b", max_gap=10)
        .orderBy("key", "a")
        .collect()
    )
    assert [row.run for row in actual] == [0, 0, 0, 1, 0]
