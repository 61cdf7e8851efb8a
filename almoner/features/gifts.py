"""Gift filtering, and per-contact daily timelines of solicitations and gifts."""

from datetime import date

from pyspark.sql import DataFrame

from almoner.functions.codes import IS_ONE_OFF
from almoner.functions.columns import literal, named_columns
from almoner.functions.numbers import cents

IS_GIFT = f"{IS_ONE_OFF} AND act_date IS NOT NULL AND amount > 0"

# Sort solicitations before gifts within a day, so a same-day gift can count as a response but never as a prior gift.
TIMELINE_WINDOW_SPEC = "PARTITION BY contact_id ORDER BY day, is_gift"


def filter_gifts(acts: DataFrame, until: date | None = None) -> DataFrame:
    """Filter to dated one-off payments with a positive amount, up to ``until`` inclusive. Does not deduplicate."""
    return acts.filter(
        IS_GIFT if until is None else f"{IS_GIFT} AND act_date <= {literal(until)}"
    )


def deduplicate_acts(acts: DataFrame) -> DataFrame:
    """Return one row per ``act_id`` with contact, date and amount. Duplicates are identical and are dropped map-side."""
    return acts.select("act_id", "contact_id", "act_date", "amount").distinct()


def aggregate_daily_gifts(gifts: DataFrame) -> DataFrame:
    """Return the gift count and total in cents per contact and day."""
    return gifts.groupBy("contact_id", "act_date").agg(
        *named_columns(gifts="count(*)", cents=f"sum({cents('amount')})")
    )


def build_timeline(daily_gifts: DataFrame, actions: DataFrame) -> DataFrame:
    """Union each contact's distinct solicitation days with the output of ``aggregate_daily_gifts``.

    The columns are ``contact_id``, ``day``, ``is_gift``, ``gifts`` and ``cents``. Solicitations are reduced
    to sets of days map-side, so a timeline is bounded by the number of calendar days even for a skewed
    contact. Both sides of the union are partitioned by contact, so window functions need no further shuffle.
    """
    solicitation_events = (
        actions.groupBy("contact_id")
        .agg(*named_columns(days="collect_set(action_date)"))
        .selectExpr(
            "contact_id",
            "explode(days) AS day",
            "false AS is_gift",
            "0L AS gifts",
            "0D AS cents",
        )
    )
    gift_events = daily_gifts.selectExpr(
        "contact_id", "act_date AS day", "true AS is_gift", "gifts", "cents"
    )
    return solicitation_events.unionByName(gift_events.repartition("contact_id"))
