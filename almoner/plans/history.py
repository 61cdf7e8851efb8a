"""Jobs that analyse donor and solicitation history."""

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, Appeal
from almoner.features.table import build_payment_features
from almoner.reports import forecast, giving, lifecycle, segments, solicitations
from almoner.sources.outputs import Location, output_folder, overwrite_table
from almoner.sources.tables import Source, read_table, read_tables


def gift_history_profile(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Summarise the gift history of every one-off donor, including those outside the appeal cohort.

    One row per contact. ``consistency`` is the typical time per gift, and a ``time_todonate_ratio`` above 1
    means that the time since the last gift exceeds it.
    """
    return giving.gift_profiles(read_table(spark, source, "acts"), appeal)


def yearly_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each contact's yearly conversion rate from solicitations to gifts.

    One row per contact and year with a gift or solicitation. A yearly rate below the lifetime rate indicates
    declining engagement.
    """
    return giving.conversion_by_year(*read_tables(spark, source, "acts", "actions"))


def seasonal_gift_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each contact's payments by season, to identify the best time of year to solicit them.

    One row per contact and four-month season with a payment.
    """
    return giving.giving_by_season(read_table(spark, source, "acts"))


def recurring_donor_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate automatic deductions for each recurring donor.

    One row per contact, with the net total and the latest deduction. Existing monthly donors respond to
    appeals differently.
    """
    return giving.deduction_totals(read_table(spark, source, "acts"))


def campaign_window_response(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Summarise each contact's response to earlier appeals at the same time of year.

    One row per contact who was solicited in the appeal's window months.
    """
    return giving.window_response(
        *read_tables(spark, source, "acts", "actions"), appeal
    )


def monthly_gifts(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each contact's payments by month, to identify annual giving patterns.

    One row per contact and month with a payment, flagging whether they also donated in the same month of the
    two previous years.
    """
    return giving.giving_by_month(read_table(spark, source, "acts"))


def cohort_contact_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Join the appeal cohort to contact address details.

    One row per cohort row. ``has_contact`` is false for rows with no matching contact record, which cannot
    be mailed.
    """
    cohort, contacts = read_tables(spark, source, "cohort", "contacts")
    return giving.join_contact_addresses(
        cohort.select("contact_id", "calibration"), contacts
    )


def solicitation_time_features(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Build point-in-time training examples from past solicitations.

    One row per contact and solicitation date. Features use only earlier dates, and the label indicates a gift
    within the response window.
    """
    acts, actions = read_tables(spark, source, "acts", "actions")
    return solicitations.gift_history_per_solicitation(
        acts, actions, appeal.response_days
    )


def gift_attribution(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Attribute each gift to the solicitation that most likely prompted it.

    One row per gift. Attribution relies on dates alone, so it also covers gifts with a missing or incorrect
    campaign.
    """
    return solicitations.attribute_gifts(
        *read_tables(spark, source, "acts", "actions"), appeal.response_days
    )


def campaign_performance(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Compute each past campaign's revenue, gross and net of solicitation costs.

    One row per campaign in ``campaigns``, including those never sent.
    """
    return solicitations.campaign_results(
        *read_tables(spark, source, "campaigns", "acts", "actions"), appeal.cost
    )


def campaign_revenue_forecast(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Compute a daily forecast of each campaign's revenue at the end of its response window.

    One row per campaign and ``age_days``. The forecast divides cumulative revenue by the share that earlier,
    completed campaigns had booked at the same age. It uses only data available on that day, so comparing it
    with ``final_revenue`` shows how early it becomes reliable.
    """
    return forecast.revenue_forecast(
        *read_tables(spark, source, "campaigns", "acts"), appeal
    )


def solicitation_fatigue(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Measure response by solicitation frequency, to detect donor fatigue.

    One row per ``pressure``, the number of days on which a contact was solicited in the previous twelve
    months.
    """
    return solicitations.response_by_pressure(
        *read_tables(spark, source, "acts", "actions"), appeal
    )


def donor_retention(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Compute donor retention by acquisition cohort.

    One row per first-gift year and subsequent year, showing the payback period of donor acquisition.
    """
    return lifecycle.retention_by_first_year(
        read_table(spark, source, "acts"), appeal.as_of
    )


def recurring_streaks(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Reconstruct standing orders by grouping deductions into streaks of consecutive months.

    One row per contact and streak. A streak that has ended indicates a cancellation.
    """
    return lifecycle.deduction_streaks(read_table(spark, source, "acts"), appeal.as_of)


def next_gift_survival(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Estimate survival curves for the time to the next gift, to show when inactivity indicates churn.

    One row per interval type and duration in days, with the share of donors who have not donated again by then.
    """
    return lifecycle.next_gift_survival_curves(
        read_table(spark, source, "acts"), appeal.as_of
    )


def donor_value_projection(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    years: int = 10,
) -> DataFrame:
    """Project revenue from existing donors, assuming that no new donors are acquired.

    One row per future year and donor state, starting from the last complete calendar year.
    """
    return lifecycle.project_donor_value(
        read_table(spark, source, "acts"), appeal.as_of.year - 1, years
    )


def rfm_response_cells(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Compute response by RFM cell, as a baseline for model-based targeting.

    One row per combination of recency, frequency and amount quintiles among past donors, showing whether
    soliciting that cell was profitable.
    """
    cohort, acts = read_tables(spark, source, "cohort", "acts")
    features = build_payment_features(
        cohort, acts, appeal, *segments.RFM_MEASURES.values()
    )
    return segments.response_by_rfm_quintile(features, appeal.cost)


def donor_segments(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    count: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster all one-off donors by recency, frequency and gift size. Writes sizes and centroids to ``segments``."""
    profiles = giving.gift_profiles(read_table(spark, source, "acts"), appeal)
    assignments, centroids = segments.segment_donors(
        profiles, appeal.as_of, count, seed
    )
    overwrite_table(centroids, output_folder(spark, output), "segments")
    return assignments
