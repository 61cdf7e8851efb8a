"""Donor retention, lapse and reactivation reports.

Payments are aggregated by contact and day, month or year before any window function, so the
number of rows per contact in a window partition is bounded by the date range.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product

from almoner.features.gifts import filter_gifts, deduplicate_acts
from almoner.functions.codes import IS_DEDUCTION
from almoner.functions.columns import literal, named_columns
from almoner.functions.dates import month_number
from almoner.functions.numbers import cents
from almoner.operators.intervals import sessionise_intervals
from almoner.runtime.staging import create_local_dataframe

# Yearly donor states, in order: first gift, repeat gift, then one, two, and three or more years without a gift.
STATES = ("new", "active", "warm", "cold", "lost")
NEW, ACTIVE, LOST = (STATES.index(name) for name in ("new", "active", "lost"))

CONTACT_YEAR_WINDOW = "OVER (PARTITION BY contact_id ORDER BY gift_year)"


def _aggregate_gifts_by_year(acts: DataFrame, end_date: date) -> DataFrame:
    grouped_gifts = deduplicate_acts(filter_gifts(acts, end_date)).groupBy(
        "contact_id", *named_columns(gift_year="year(act_date)")
    )
    return grouped_gifts.agg(*named_columns(cents=f"sum({cents('amount')})"))


def retention_by_first_year(acts: DataFrame, as_of: date) -> DataFrame:
    """Return yearly donor counts, revenue, retention and reactivations for each first-gift-year cohort."""
    history_columns = named_columns(
        first_year=f"min(gift_year) {CONTACT_YEAR_WINDOW}",
        came_back=f"lag(gift_year) {CONTACT_YEAR_WINDOW} < gift_year - 1",
    )
    cohort_totals = (
        _aggregate_gifts_by_year(acts, as_of)
        .select("gift_year", "cents", *history_columns)
        .groupBy("first_year", *named_columns(observed_year="gift_year"))
        .agg(
            *named_columns(
                donors="count(*)",
                revenue="sum(cents) / 100",
                reactivated="count_if(came_back)",
            )
        )
    )
    cohort_window = "OVER (PARTITION BY first_year ORDER BY observed_year)"
    with_gaps = cohort_totals.select(
        "*",
        *named_columns(
            retention=f"donors / first(donors) {cohort_window}",
            silent_until=f"lead(observed_year, 1, {as_of.year + 1}) {cohort_window} - 1",
        ),
    )
    metric_names = ("donors", "revenue", "retention", "reactivated")
    return with_gaps.selectExpr(
        "*", "explode(sequence(observed_year, silent_until)) AS gift_year"
    ).selectExpr(
        "first_year",
        "gift_year",
        *(
            f"if(gift_year = observed_year, {name}, 0) AS {name}"
            for name in metric_names
        ),
    )


def deduction_streaks(acts: DataFrame, as_of: date) -> DataFrame:
    """Return each contact's streaks of consecutive months with a deduction.

    ``is_running`` is true if the streak extends to at least the month before ``as_of``.
    """
    deductions = deduplicate_acts(
        acts.filter(f"{IS_DEDUCTION} AND amount > 0 AND act_date <= {literal(as_of)}")
    )
    monthly_totals = deductions.groupBy(
        "contact_id", *named_columns(month_number=month_number("act_date"))
    ).agg(*named_columns(day="min(act_date)", cents=f"sum({cents('amount')})"))
    return (
        sessionise_intervals(
            monthly_totals, "contact_id", "month_number", "month_number", max_gap=1
        )
        .groupBy("contact_id", "run")
        .agg(
            *named_columns(
                first_month="trunc(min(day), 'month')",
                last_month="trunc(max(day), 'month')",
                num_months="int(count(*))",
                total_amount="sum(cents) / 100",
                is_running=f"max(month_number) >= {month_number(literal(as_of))} - 1",
            )
        )
        .drop("run")
    )


def next_gift_survival_curves(acts: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves of the time to the next gift, separately after first and repeat gifts.

    Intervals still open at ``as_of`` are right-censored: they count as at risk for their observed duration.
    """
    contact_date_window = "OVER (PARTITION BY contact_id ORDER BY act_date)"
    gift_intervals = (
        filter_gifts(acts, as_of)
        .select("contact_id", "act_date")
        .distinct()
        .selectExpr(
            f"if(lag(act_date) {contact_date_window} IS NULL, 'first', 'repeat') AS wait_kind",
            f"datediff(coalesce(lead(act_date) {contact_date_window}, {literal(as_of)}), act_date) AS wait_days",
            f"lead(act_date) {contact_date_window} IS NOT NULL AS is_completed",
        )
    )
    duration_counts = gift_intervals.groupBy("wait_kind", "wait_days").agg(
        *named_columns(waits="count(*)", completed="count_if(is_completed)")
    )
    kind_window = Window.partitionBy("wait_kind")
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("waits").over(kind_window.orderBy(desc("wait_days")))
        )
        .filter("completed > 0")
        .withColumn(
            "still_waiting",
            product(expr("1 - completed / at_risk")).over(
                kind_window.orderBy("wait_days")
            ),
        )
        .select("wait_kind", "wait_days", "at_risk", "completed", "still_waiting")
    )


def project_donor_value(acts: DataFrame, base_year: int, num_years: int) -> DataFrame:
    """Project donors and revenue by state for ``num_years`` after ``base_year``, assuming no new donors.

    Uses a Markov chain: Spark counts the transitions between ``STATES``, and the resulting 5x5
    transition matrix is applied to the ``base_year`` counts.
    """
    transition_counts = np.zeros((len(STATES), len(STATES)))
    contact_counts, mean_gift = np.zeros(len(STATES)), np.zeros(len(STATES))
    for row in _count_state_transitions(acts, base_year).collect():
        if row.next_state is None:
            contact_counts[row.state], mean_gift[row.state] = (
                row.contacts,
                row.cents / 100 / row.contacts,
            )
        else:
            transition_counts[row.state, row.next_state] = row.contacts
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    projection = []
    for year in range(base_year + 1, base_year + num_years + 1):
        contact_counts = contact_counts @ transition_matrix
        projection += [
            (year, *state_values)
            for state_values in zip(STATES, contact_counts, contact_counts * mean_gift)
        ][ACTIVE:]
    schema = "calendar_year int, donor_state string, expected_contacts double, expected_revenue double"
    return create_local_dataframe(acts.sparkSession, projection, schema)


def _count_state_transitions(acts: DataFrame, base_year: int) -> DataFrame:
    """Count contact-years and sum their cents by state and next state. ``next_state`` is null for ``base_year``."""
    gap_totals = (
        _aggregate_gifts_by_year(acts, date(base_year, 12, 31))
        .selectExpr(
            "cents",
            f"if(lag(gift_year) {CONTACT_YEAR_WINDOW} IS NULL, {NEW}, {ACTIVE}) AS opening_state",
            f"lead(gift_year, 1, {base_year + 1}) {CONTACT_YEAR_WINDOW} - gift_year - 1 AS silent_years",
            f"lead(gift_year) {CONTACT_YEAR_WINDOW} IS NOT NULL AS gives_again",
        )
        .groupBy("opening_state", "silent_years", "gives_again")
        .agg(*named_columns(contacts="count(*)", cents="sum(cents)"))
    )
    transition_columns = named_columns(
        state=f"if(silence = 0, opening_state, least({ACTIVE} + silence, {LOST}))",
        next_state=f"""CASE WHEN silence < silent_years THEN least({ACTIVE} + silence + 1, {LOST})
                            WHEN gives_again THEN {ACTIVE} END""",
    )
    exploded_years = gap_totals.selectExpr(
        "*", "explode(sequence(0, silent_years)) AS silence"
    )
    return exploded_years.groupBy(*transition_columns).agg(
        *named_columns(contacts="sum(contacts)", cents="sum(if(silence = 0, cents, 0))")
    )
