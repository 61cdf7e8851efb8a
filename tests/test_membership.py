"""Tests that semi joins on key sets too large to broadcast are exact and drop most non-matches before the shuffle."""

import pytest

from almoner.operators import membership
from almoner.runtime import staging
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("bound", [0, staging.MAX_BROADCAST_BYTES])
def test_semi_join_is_exact_above_and_below_broadcast_threshold(
    spark, many_partitions, monkeypatch, bound
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", bound)
    monkeypatch.setattr(membership, "FILTER_WORDS", 4)
    df = spark.range(3000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    keys_df = spark.range(0, 4000, 7).selectExpr("nullif(id % 1400, 0) AS key")
    expected = sorted(
        (i % 1000, i) for i in range(3000) if i % 1000 and i % 1000 % 7 == 0
    )
    assert collect_sorted_rows(membership.semi_join(df, keys_df)) == expected


def test_bloom_filter_has_few_false_positives_at_five_keys_per_word(spark, monkeypatch):
    monkeypatch.setattr(membership, "FILTER_WORDS", 1024)
    assert (
        5120
        <= membership.bloom_prefilter(spark.range(105_120), spark.range(5120)).count()
        < 5120 + 2000
    )
