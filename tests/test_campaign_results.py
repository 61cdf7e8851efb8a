"""Tests that campaign aggregation keeps partition sizes bounded, even when the data is skewed towards one contact."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql.functions import spark_partition_id

from almoner.operators.skew import SALT, deduplicate_with_counts
from almoner.plans.history import campaign_performance
from tests.support import (
    assert_same_rows,
    get_explicit_partition_counts,
    run_reference_sql,
    write_tables,
)

LAUNCH_DATE = date(2017, 6, 1)


def test_partitions_scale_with_row_count_and_salted_contact_is_counted_once(
    spark, tmp_path, rows_per_task
):
    actions = [
        (contact, LAUNCH_DATE, campaign)
        for contact in range(1500)
        for campaign in ("june", "july", "unlisted")
    ]
    actions += [(1, LAUNCH_DATE + timedelta(day), "june") for day in range(1500)] + [
        (2, None, "june")
    ] * 1500
    acts = [(act_id, -1, LAUNCH_DATE, 1.5, "DO", "june") for act_id in range(1500)]
    acts += [
        (-1, 1, LAUNCH_DATE, 20.0, "DO", "june"),
        (-2, 2, LAUNCH_DATE, -5.0, "DO", "june"),
    ] * 2
    acts += [(-3, 3, LAUNCH_DATE, None, "DO", "july"), (-4, 4, None, 9.0, "do", "july")]
    source = write_tables(
        tmp_path,
        actions=actions,
        acts=acts,
        campaigns=[("june",), ("july",), ("unsent",)],
    )
    results = campaign_performance(spark, source)
    assert (
        max(get_explicit_partition_counts(results), default=0)
        >= len(actions + acts) // rows_per_task
    )
    assert_same_rows(results, run_reference_sql("campaign_performance", source))


def test_deduplication_counts_duplicates_and_balances_partitions(spark, rows_per_task):
    skewed_df = spark.range(12000).selectExpr(
        "if(id % 3 = 0, id, NULL) AS key", "if(id % 3 = 1, 0, id) AS value"
    )
    actual = (
        deduplicate_with_counts(skewed_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(actual) == 8001
    assert {(row.key, row.value): row.copies for row in actual} == Counter(
        map(tuple, skewed_df.collect())
    )
    assert max(Counter(row.task for row in actual).values()) < 2 * rows_per_task
    assert all((row[SALT] is None) == (row.key is not None) for row in actual)
