"""Per-contact giving reports. Payment rows are not deduplicated, for consistency with the features."""

from pyspark.sql import DataFrame

from almoner.config import Appeal
from almoner.features.summaries import summarise_payments, summarise_solicitations
from almoner.features.table import feature_columns
from almoner.functions.codes import (
    IS_DEDUCTION,
    IS_ONE_OFF,
    NO_SALUTATION,
    salutation_from_prefix,
)
from almoner.functions.columns import flag, named_columns, value_if
from almoner.functions.dates import in_window
from almoner.functions.numbers import cents, coalesce_zero, safe_divide, total

# Four-month seasons as inclusive (first month, last month) ranges.
SEASONS = {"jan_apr": (1, 4), "may_aug": (5, 8), "sep_dec": (9, 12)}


def gift_profiles(acts: DataFrame, appeal: Appeal) -> DataFrame:
    """Summarise each contact's one-off payments: first and last date, amounts, frequency and recency."""
    features = feature_columns(
        appeal,
        "num_donations",
        "average_do_amount",
        "max_do_donation",
        "years_since_latest_donation",
        "years_since_first_donation_ever",
        "consistency",
        "time_todonate_ratio",
    )
    summaries = summarise_payments(acts.filter(IS_ONE_OFF), appeal)
    return summaries.selectExpr(
        "contact_id", "first_gift_date", "last_gift_date", *features
    )


def conversion_by_year(acts: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each contact's yearly and cumulative conversion rates (one-off payments per solicitation)."""
    solicitations = actions.filter("action_date IS NOT NULL").selectExpr(
        "contact_id", "year(action_date) AS calendar_year", "1 AS asked", "0 AS gave"
    )
    donations = acts.filter(
        f"{IS_ONE_OFF} AND act_date IS NOT NULL AND amount IS NOT NULL"
    ).selectExpr(
        "contact_id", "year(act_date) AS calendar_year", "0 AS asked", "1 AS gave"
    )
    cumulative_window = (
        "OVER (PARTITION BY contact_id ORDER BY calendar_year ROWS UNBOUNDED PRECEDING)"
    )
    rates = named_columns(
        conversion_rate=safe_divide("donations", "solicitations"),
        lifetime_conversion_rate=safe_divide(
            f"sum(donations) {cumulative_window}",
            f"sum(solicitations) {cumulative_window}",
        ),
    )
    by_contact_year = solicitations.unionByName(donations).groupBy(
        "contact_id", "calendar_year"
    )
    return by_contact_year.agg(
        *named_columns(solicitations="sum(asked)", donations="sum(gave)")
    ).select("*", *rates)


def giving_by_season(acts: DataFrame) -> DataFrame:
    """Compute the count, maximum and mean amount of each contact's dated payments per season."""

    def season_metrics_expr(season: str) -> str:
        first_month, last_month = SEASONS[season]
        in_season = f"calendar_month BETWEEN {first_month} AND {last_month}"
        return f"""struct(
            '{season}' AS season,
            count_if({in_season}) AS num_acts,
            coalesce(max({value_if(in_season, "amount")}), 0) AS max_amount,
            coalesce(avg({value_if(in_season, "cents")}) / 100, 0) AS avg_amount,
            count_if({in_season}) / count(*) AS act_share
        )"""

    return (
        acts.filter("act_date IS NOT NULL")
        .select(
            "contact_id",
            "amount",
            *named_columns(calendar_month="month(act_date)", cents=cents("amount")),
        )
        .groupBy("contact_id")
        .agg(
            *named_columns(
                seasons=f"array({', '.join(map(season_metrics_expr, SEASONS))})"
            )
        )
        .selectExpr("contact_id", "inline(seasons)")
        .filter("num_acts > 0")
    )


def deduction_totals(acts: DataFrame) -> DataFrame:
    """Aggregate automatic deductions per contact. Fully refunded contacts are not flagged as recurring donors."""
    latest = f"max({value_if('act_date IS NOT NULL', 'struct(act_date, amount)')})"
    return (
        acts.filter(IS_DEDUCTION)
        .groupBy("contact_id")
        .agg(
            *named_columns(
                num_deductions="count(*)", pa_total=total("amount"), latest=latest
            )
        )
        .select(
            "contact_id",
            "num_deductions",
            "pa_total",
            *named_columns(
                pa_doner=flag("pa_total > 0"),
                last_date="latest.act_date",
                last_amount="latest.amount",
            ),
        )
    )


def window_response(acts: DataFrame, actions: DataFrame, appeal: Appeal) -> DataFrame:
    """Compute payments of any type per solicitation in the appeal window, for each contact solicited in it."""
    solicitation_summary = summarise_solicitations(
        actions.filter(in_window("action_date", appeal)), appeal
    )
    payment_summary = summarise_payments(
        acts.filter(in_window("act_date", appeal)), appeal
    )
    return solicitation_summary.join(payment_summary, "contact_id", "left").selectExpr(
        "contact_id",
        "window_solicitations AS may_june_solicitations",
        f"{coalesce_zero('window_payments')} AS may_june_donations",
        *feature_columns(appeal, "may_june_conversion"),
    )


def giving_by_month(acts: DataFrame) -> DataFrame:
    """Aggregate payments per contact and month, flagging gifts in the same month one and two years earlier."""

    def gave_years_ago(years: int) -> str:
        same_month_window = (
            "PARTITION BY contact_id, calendar_month ORDER BY calendar_year"
        )
        return coalesce_zero(
            f"max(gave) OVER ({same_month_window} RANGE BETWEEN {years} PRECEDING AND {years} PRECEDING)"
        )

    return (
        acts.filter("act_date IS NOT NULL")
        .groupBy(
            "contact_id",
            *named_columns(
                calendar_year="year(act_date)", calendar_month="month(act_date)"
            ),
        )
        .agg(*named_columns(max_amount="max(amount)", gave=flag("max(amount) > 0")))
        .select(
            "*",
            *named_columns(
                gave_year_before=gave_years_ago(1),
                gave_two_years_before=gave_years_ago(2),
            ),
        )
    )


def join_contact_addresses(members: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left-join salutation and address columns onto ``members``, flagging whether a contact record exists."""
    address_cols = ("zip_code", "town_clean", "code_geo")
    contact_details = contacts.selectExpr(
        "id AS contact_id",
        f"{salutation_from_prefix('prefix_id')} AS salutation",
        *address_cols,
    )
    return members.join(contact_details, "contact_id", "left").select(
        *members.columns,
        *named_columns(
            has_contact="salutation IS NOT NULL",
            salutation=f"coalesce(salutation, '{NO_SALUTATION}')",
        ),
        *address_cols,
    )
