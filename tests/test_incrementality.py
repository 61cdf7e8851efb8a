"""Tests that donors are matched to campaigns launched between their gifts without scanning every launch."""

import random
from datetime import date, timedelta
from unittest import mock

from almoner.plans.backtest import solicitation_incrementality
from almoner.reports import incrementality
from tests.support import (
    assert_same_rows,
    get_query_plan,
    run_reference_sql,
    write_tables,
)


def test_many_campaigns_with_shared_launch_dates_avoid_per_gift_scan(spark, tmp_path):
    randrange = random.Random(0).randrange
    start = date(2014, 1, 1)
    source = write_tables(
        tmp_path,
        campaigns=[
            (f"c{i}", start + timedelta(10 * randrange(100))) for i in range(200)
        ],
        actions=[(randrange(100), None, f"c{randrange(210)}") for _ in range(6000)],
        acts=[
            (
                i,
                randrange(120),
                start + timedelta(randrange(-200, 1200)),
                randrange(1, 9000) / 100,
                "DO",
            )
            for i in range(700)
        ],
    )
    with mock.patch.object(
        incrementality, "staged", wraps=incrementality.staged
    ) as staged_spy:
        actual_df = solicitation_incrementality(spark, source)
    assert_same_rows(
        actual_df, run_reference_sql("solicitation_incrementality", source)
    )
    assert "lambdafunction" not in get_query_plan(staged_spy.call_args.args[0])
