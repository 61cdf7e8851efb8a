"""Solicitation response, gift attribution and campaign performance reports."""

from datetime import timedelta

from pyspark.sql import DataFrame

from almoner.config import Appeal
from almoner.features.gifts import (
    TIMELINE_WINDOW_SPEC,
    aggregate_daily_gifts,
    filter_gifts,
    deduplicate_acts,
    build_timeline,
)
from almoner.functions.codes import IS_ONE_OFF
from almoner.functions.columns import flag, literal, named_columns, value_if
from almoner.functions.dates import DAYS_PER_YEAR
from almoner.functions.numbers import cents, coalesce_zero
from almoner.operators.skew import SALT, deduplicate_with_counts
from almoner.runtime.staging import staged

SALTS_PER_DAY = 64
SENTINEL_SALT = -1

GIFT_DAY = value_if("is_gift", "day")
NEXT_GIFT_DAY = f"lead({GIFT_DAY}) IGNORE NULLS OVER ({TIMELINE_WINDOW_SPEC})"


def gift_history_per_solicitation(
    acts: DataFrame, actions: DataFrame, response_days: int
) -> DataFrame:
    """Return one row per contact and solicitation date, with prior gift history and whether a gift followed."""
    cumulative_window = f"OVER ({TIMELINE_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
    history_columns = named_columns(
        prior_gifts=f"sum(gifts) {cumulative_window}",
        prior_cents=f"sum(cents) {cumulative_window}",
        last_gift_day=f"max({GIFT_DAY}) {cumulative_window}",
        solicitation_days=f"count_if(NOT is_gift) {cumulative_window}",
        next_gift_day=NEXT_GIFT_DAY,
    )
    return (
        build_timeline(
            aggregate_daily_gifts(deduplicate_acts(filter_gifts(acts))), actions
        )
        .select("contact_id", "day", "is_gift", *history_columns)
        .filter("NOT is_gift")
        .selectExpr(
            "contact_id",
            "day AS action_date",
            "prior_gifts",
            "try_divide(prior_cents, 100 * prior_gifts) AS prior_avg_amount",
            "datediff(day, last_gift_day) AS days_since_gift",
            "solicitation_days - 1 AS prior_solicitation_days",
            f"{flag(f'datediff(next_gift_day, day) <= {response_days}')} AS gave_within_{response_days}_days",
        )
    )


def response_by_pressure(
    acts: DataFrame, actions: DataFrame, appeal: Appeal
) -> DataFrame:
    """Return the response rate by the number of days on which the contact was solicited in the preceding year.

    A solicitation counts as answered if a gift follows within the response period and before the next one.
    Solicitations whose response period has not ended by the as-of date are excluded.
    """
    past_year_window = f"PARTITION BY contact_id ORDER BY day RANGE BETWEEN {DAYS_PER_YEAR} PRECEDING AND 1 PRECEDING"
    response_columns = named_columns(
        is_answered=f"datediff(lead({GIFT_DAY}) OVER ({TIMELINE_WINDOW_SPEC}), day) <= {appeal.response_days}",
        pressure=f"int(count_if(NOT is_gift) OVER ({past_year_window}))",
    )
    return (
        build_timeline(aggregate_daily_gifts(filter_gifts(acts)), actions)
        .select("day", "is_gift", *response_columns)
        .filter(
            f"NOT is_gift AND day <= {literal(appeal.as_of - timedelta(appeal.response_days))}"
        )
        .groupBy("pressure")
        .agg(*named_columns(solicitations="count(*)", answered="count_if(is_answered)"))
        .selectExpr("*", "answered / solicitations AS response_rate")
    )


def attribute_gifts(
    acts: DataFrame, actions: DataFrame, response_days: int
) -> DataFrame:
    """Return one row per gift, attributed to the contact's latest solicitation within a ``response_days`` lookback.

    Same-day ties go to the first campaign by name. Solicitations and gift days are deduplicated
    map-side into a set per contact and shuffled once. The as-of lookup runs on those sets, and the
    result is joined back to the gifts by contact and day. The join key is salted, so even one
    contact's gifts on a single day are spread over many tasks.
    """
    gifts = staged(deduplicate_acts(filter_gifts(acts))).selectExpr(
        "act_id",
        "contact_id",
        "act_date AS day",
        "amount",
        f"pmod(hash(act_id), {SALTS_PER_DAY}) AS salt",
    )
    solicitations = actions.filter("action_date IS NOT NULL").selectExpr(
        "contact_id", "action_date AS day", f"{SENTINEL_SALT} AS salt", "campaign_id"
    )
    join_keys = ["contact_id", "day", "salt"]
    solicitation_expr = value_if(f"salt = {SENTINEL_SALT}", "struct(day, campaign_id)")
    as_of_window = "PARTITION BY contact_id ORDER BY day, salt, campaign_id DESC NULLS FIRST ROWS UNBOUNDED PRECEDING"
    attributions = (
        solicitations.unionByName(gifts.select(*join_keys), allowMissingColumns=True)
        .groupBy("contact_id")
        .agg(*named_columns(events="collect_set(struct(day, salt, campaign_id))"))
        .selectExpr("contact_id", "inline(events)")
        .selectExpr(
            *join_keys,
            f"last({solicitation_expr}) IGNORE NULLS OVER ({as_of_window}) AS latest",
        )
        .filter(
            f"salt != {SENTINEL_SALT} AND datediff(day, latest.day) <= {response_days}"
        )
    )
    attribution_columns = [
        "latest.day AS solicited_on",
        "datediff(day, latest.day) AS days_to_gift",
        "latest.campaign_id",
    ]
    return gifts.join(attributions, join_keys, "left").selectExpr(
        "act_id", "contact_id", "amount", *attribution_columns
    )


def campaign_results(
    campaigns: DataFrame, acts: DataFrame, actions: DataFrame, cost: float
) -> DataFrame:
    """Return reach, responders, revenue and net revenue for each campaign in ``campaigns``.

    Solicitations are deduplicated per campaign, contact and day. Revenue includes refunds and payments from
    contacts who were never reached. A responder is a reached contact who made a positive one-off payment.
    """
    key_columns = ["contact_id", "campaign_id"]
    solicitations = actions.selectExpr(
        *key_columns,
        "bigint(unix_date(action_date)) AS entry",
        "double(NULL) AS amount",
    )
    payments = acts.filter(f"{IS_ONE_OFF} AND amount IS NOT NULL").selectExpr(
        *key_columns, "act_id AS entry", "amount"
    )
    partial_totals = (
        deduplicate_with_counts(
            solicitations.unionByName(payments).filter("campaign_id IS NOT NULL"),
            key_columns,
        )
        .groupBy(*key_columns, SALT)
        .agg(
            *named_columns(
                sent="count_if(amount IS NULL)",
                cents=f"sum({cents('amount')})",
                gave="max(amount) > 0",
            )
        )
    )
    # Unsalted keys are counted within their task. Skewed keys stay grouped by contact until their salted partials are merged.
    split_columns = named_columns(
        is_split=f"{SALT} IS NOT NULL",
        split_contact=value_if(f"{SALT} IS NOT NULL", "contact_id"),
    )
    contact_conditions = {"reached": "sent > 0", "responders": "sent > 0 AND gave"}
    count_aggregates = {
        name: f"count_if({condition})" for name, condition in contact_conditions.items()
    }
    merge_aggregates = {
        name: f"sum(if(is_split, {flag(condition)}, {name}))"
        for name, condition in contact_conditions.items()
    }
    totals = (
        partial_totals.groupBy("campaign_id", *split_columns)
        .agg(
            *named_columns(
                sent="sum(sent)",
                cents="sum(cents)",
                gave="max(gave)",
                **count_aggregates,
            )
        )
        .groupBy("campaign_id")
        .agg(
            *named_columns(
                sent="sum(sent)", euros="sum(cents) / 100", **merge_aggregates
            )
        )
    )
    return campaigns.join(totals, "campaign_id", "left").select(
        "campaign_id",
        "channel_code",
        *named_columns(
            solicitations=coalesce_zero("sent"),
            reached=coalesce_zero("reached"),
            responders=coalesce_zero("responders"),
            response_rate="try_divide(responders, reached)",
            revenue=f"round({coalesce_zero('euros')}, 2)",
            net_revenue=f"round({coalesce_zero('euros')} - {literal(float(cost))} * {coalesce_zero('sent')}, 2)",
        ),
    )
