"""Test reports on small synthetic datasets against hand-calculated results."""

import math
import re
from datetime import date, datetime, timedelta

import pytest

from almoner.plans import evaluation, history, letters
from tests.support import collect_sorted_rows, write_tables

day = date.fromisoformat


def make_gifts(*payments: tuple) -> list[tuple]:
    """Build one-off gift rows from (contact_id, date, amount) tuples, with sequential IDs starting at 1."""
    return [
        (i, contact_id, day(date_str), amount, "DO")
        for i, (contact_id, date_str, amount) in enumerate(payments, start=1)
    ]


def assert_rows_approx_equal(result_df, expected: list[tuple]) -> None:
    assert collect_sorted_rows(result_df) == [pytest.approx(row) for row in expected]


def test_gift_attribution(spark, tmp_path):
    solicitations = [
        (1, day("2018-01-01"), campaign) for campaign in ("b", "a", None, "a")
    ]
    solicitations += [(1, day("2018-03-10"), None), (1, None, "undated")]
    gifts = make_gifts(
        *(
            (1, date_str, 5.0)
            for date_str in ("2018-01-01", "2018-03-02", "2018-03-03", "2017-12-31")
        )
    )
    gifts += [
        gifts[1],
        (5, 1, day("2018-03-10"), 7.0, "do"),
        (6, 2, day("2018-01-02"), 9.0, "DO"),
    ]
    gifts += [
        (7, 1, day("2018-01-02"), 5.0, "DO "),
        (8, 1, day("2018-01-02"), 0.0, "DO"),
        (9, 1, None, 5.0, "DO"),
    ]
    assert collect_sorted_rows(
        history.gift_attribution(
            spark, write_tables(tmp_path, acts=gifts, actions=solicitations)
        )
    ) == [
        (1, 1, 5.0, day("2018-01-01"), 0, "a"),
        (2, 1, 5.0, day("2018-01-01"), 60, "a"),
        (3, 1, 5.0, None, None, None),
        (4, 1, 5.0, None, None, None),
        (5, 1, 7.0, day("2018-03-10"), 0, None),
        (6, 2, 9.0, None, None, None),
    ]


def test_gift_attribution_shuffles_solicitations_once(
    spark, small, many_partitions, capsys
):
    history.gift_attribution(spark, small).explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    gift_keys = "contact_id, day, salt"
    attribution_keys = "contact_id, day, salt"
    solicitation_keys = "contact_id"
    assert (
        shuffle_keys == [gift_keys, attribution_keys, solicitation_keys]
        and plan.count("actions.parquet") == 1
    )


def test_solicitation_fatigue(spark, tmp_path):
    solicitation_dates = [
        "2017-01-01",
        "2017-01-01",
        "2017-01-31",
        "2018-01-01",
        "2018-01-02",
        "2018-04-26",
        "2018-04-27",
    ]
    solicitations = [(1, day(date_str)) for date_str in solicitation_dates] + [
        (2, day("2018-01-01")),
        (2, None),
    ]
    gifts = make_gifts(
        (1, "2017-01-31", 5.0),
        (1, "2018-03-03", 5.0),
        (1, "2018-04-28", 5.0),
        (2, "2018-03-03", 5.0),
    )
    result_df = history.solicitation_fatigue(
        spark, write_tables(tmp_path, acts=gifts, actions=solicitations)
    )
    assert_rows_approx_equal(result_df, [(0, 2, 0, 0), (1, 1, 1, 1), (2, 3, 1, 1 / 3)])


def test_next_gift_survival(spark, tmp_path):
    dates_by_contact = {
        1: ["06-01", "06-01", "06-11", "06-15", "07-01"],
        2: ["06-15"],
        3: ["05-01", "05-21"],
        4: ["06-20"],
    }
    gifts = make_gifts(
        *(
            (contact_id, f"2018-{month_day}", 5.0)
            for contact_id in dates_by_contact
            for month_day in dates_by_contact[contact_id]
        )
    )
    result_df = history.next_gift_survival(spark, write_tables(tmp_path, acts=gifts))
    assert_rows_approx_equal(
        result_df,
        [
            ("first", 10, 3, 1, 2 / 3),
            ("first", 20, 1, 1, 0),
            ("repeat", 4, 3, 1, 2 / 3),
        ],
    )


def test_donor_value_projection(spark, tmp_path):
    # Observed transitions: new -> active (50%), new -> warm (50%), warm -> cold (100%); none out of other states.
    gifts = make_gifts(
        (1, "2016-03-01", 10.0),
        (1, "2017-03-01", 30.0),
        (2, "2015-03-01", 5.0),
        (3, "2017-12-31", 50.0),
    )
    gifts.append((5, 4, day("2018-01-01"), 9.0, "DO"))
    result_df = history.donor_value_projection(
        spark, write_tables(tmp_path, acts=gifts)
    )
    expected = []
    for year in range(2018, 2028):
        warm_donors = 0.5 if year == 2018 else 0
        expected += [
            (year, "active", 1.5, 45),
            (year, "cold", 1.5 - warm_donors, 0),
            (year, "lost", 0, 0),
        ]
        expected.append((year, "warm", warm_donors, 0))
    assert_rows_approx_equal(result_df, expected)


@pytest.fixture
def ranked(tmp_path):
    """Write tables in which the 'count' scorecard scores five contacts 2, 1.5, 1.5, 1 and 0.5 by gift count."""
    return write_tables(
        tmp_path,
        cohort=[
            (1, 1, 1, 10.0),
            (2, 1, 1, 5.0),
            (3, 1, 0, None),
            (4, 1, 1, 2.0),
            (5, 1, 0, -1.0),
            (6, 0),
        ],
        acts=make_gifts(
            *(
                (contact_id, "2018-01-01", 5.0)
                for contact_id in (1, 1, 1, 2, 2, 3, 3, 4)
            )
        ),
        scorecards=[
            ("count", "amount", "log1p_num_donations", 1.0),
            ("flat", "amount", "intercept", 0.0),
        ],
    )


def test_best_score_cutoff(spark, ranked):
    assert_rows_approx_equal(
        evaluation.best_score_cutoff(spark, ranked),
        [("count", 1.5, 3, 9), ("flat", 0.5, 5, 6)],
    )


def test_gains_deciles(spark, ranked):
    expected_deciles = [
        (1, 1, 1, 10, 5 / 3, 10 / 16),
        (3, 1, 1, 5, 5 / 3, 15 / 16),
        (5, 1, 0, 0, 0, 15 / 16),
        (7, 1, 1, 2, 5 / 3, 17 / 16),
        (9, 1, 0, -1, 0, 1),
    ]
    expected = [
        (scorecard, *row) for scorecard in ("count", "flat") for row in expected_deciles
    ]
    assert_rows_approx_equal(evaluation.gains_deciles(spark, ranked), expected)


def test_amount_errors(spark, tmp_path):
    scorecards = [
        ("exact", "amount", "intercept", math.log(10)),
        ("one", "amount", "intercept", 0.0),
    ]
    source = write_tables(
        tmp_path,
        cohort=[(1, 1, 0, 10.0), (2, 1, 1, -3.0), (3, 1, 1, None)],
        scorecards=scorecards,
    )
    expected = [("exact", 1, 0, 0, 59.250196), ("one", 1, 5.301898, 81, 1.696728)]
    assert_rows_approx_equal(evaluation.amount_errors(spark, source), expected)


def test_campaign_revenue_forecast(spark, tmp_path):
    first_launch = date(2018, 2, 25)
    launch_dates = {
        "first": first_launch,
        "too soon": first_launch + timedelta(60),
        "next": first_launch + timedelta(61),
        "unsent": None,
    }
    payments = [
        ("first", -1, 99.0),
        ("first", 1, 10.0),
        ("first", 60, 30.0),
        ("first", 61, 99.0),
    ]
    payments += [
        ("first", 2, -5.0),
        ("First", 2, 99.0),
        ("next", 0, 2.0),
        ("next", 1, 3.0),
    ]
    acts = [
        (
            i,
            1,
            None,
            amount,
            "do",
            campaign,
            datetime.combine(
                launch_dates[campaign.lower()] + timedelta(age_days),
                datetime.max.time(),
            ),
        )
        for i, (campaign, age_days, amount) in enumerate(payments)
    ]
    source = write_tables(tmp_path, campaigns=launch_dates.items(), acts=acts * 2)
    forecasts = {
        row[:2]: row[2:]
        for row in history.campaign_revenue_forecast(spark, source).collect()
    }
    assert len(forecasts) == 61 + 61 + 60
    assert [forecasts["first", age_days] for age_days in (0, 59, 60)] == [
        (cumulative_revenue, None, None, 40) for cumulative_revenue in (0, 10, 40)
    ]
    assert forecasts["too soon", 1] == (0, None, None, 0)
    assert (forecasts["next", 0], forecasts["next", 59]) == (
        (2, 0, None, None),
        (5, 0.25, 20, None),
    )


def test_document_edits(spark, tmp_path):
    versions = [
        (1, 1, "a\r\n \t\nb\na\nc"),
        (1, 2, "c\n\na\nB\nc\n"),
        (1, 3, "ignored"),
    ]
    versions += [
        (2, 1, "x\ny"),
        (2, 2, "y\r\nx"),
        (3, 2, "only new"),
        (4, 1, "only old"),
        (4, 2, None),
    ]
    source = write_tables(tmp_path, document_versions=versions * 2)
    expected_edits = [
        (1, "added", 3, "B"),
        (1, "added", 4, "c"),
        (1, "removed", 2, "b"),
        (1, "removed", 3, "a"),
    ]
    expected_edits += [(3, "added", 1, "only new"), (4, "removed", 1, "only old")]
    assert collect_sorted_rows(letters.document_edits(spark, source)) == expected_edits
    inverse_edits = [
        (document_id, "added" if change_type == "removed" else "removed", *rest)
        for document_id, change_type, *rest in expected_edits
    ]
    assert collect_sorted_rows(
        letters.document_edits(spark, source, old_version=2, new_version=1)
    ) == sorted(inverse_edits)
