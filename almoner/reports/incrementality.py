"""Campaign incrementality: solicited donors compared with unsolicited controls from the same stratum."""

from datetime import date, timedelta
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, least, lit

from almoner.config import Appeal
from almoner.features.gifts import aggregate_daily_gifts, filter_gifts, deduplicate_acts
from almoner.functions.columns import literal, named_columns
from almoner.functions.dates import DAYS_PER_YEAR
from almoner.functions.numbers import coalesce_zero
from almoner.operators.skew import repartition_with_salt, estimate_partitions
from almoner.runtime.staging import (
    broadcast_if_small,
    checkpoint_to_shared_dir,
    create_local_dataframe,
    staged,
)

STRATUM_KEY = ["launch_date", "prior_gifts", "years_silent"]
LAUNCH_SCHEMA = (
    "launch_date date, next_launch date, launches_past int, campaigns_past int"
)
SLOTS_PER_WORD = 64
# Each gift row carries its subsequent gifts through the sort, so a partition fits fewer gifts than solicitations.
GIFT_WEIGHT = 4


def incremental_profit(
    campaigns: DataFrame, actions: DataFrame, acts: DataFrame, appeal: Appeal
) -> DataFrame:
    """Estimate baseline revenue and incremental profit for each campaign whose response period has ended.

    Donors are stratified by their number of gifts before the launch and the whole years since their last gift.
    Control rows are never materialised: their totals are the stratum's totals minus those of its solicited donors.
    """
    launch_cutoff = appeal.as_of - timedelta(appeal.response_days)
    completed = campaigns.filter(f"launch_date <= {literal(launch_cutoff)}").select(
        "campaign_id", "launch_date"
    )
    totals = staged(
        _aggregate_by_stratum(completed, actions, acts, appeal.response_days)
    )
    strata = totals.filter("campaign_id IS NULL").selectExpr(
        *STRATUM_KEY, "asked AS members", "cents AS all_cents"
    )
    with_controls = totals.join(strata, STRATUM_KEY).filter("members > asked")
    metrics = {
        "solicited": "sum(asked)",
        "controls": "sum(members - asked)",
        "revenue": "sum(cents) / 100",
        "baseline_revenue": "sum(asked * (all_cents - cents) / (members - asked)) / 100",
    }
    profit_expr = (
        f"revenue - baseline_revenue - {literal(float(appeal.cost))} * solicited"
    )
    return (
        completed.join(
            with_controls.groupBy("campaign_id").agg(*named_columns(**metrics)),
            "campaign_id",
            "left",
        )
        .selectExpr(
            "campaign_id", *(f"{coalesce_zero(name)} AS {name}" for name in metrics)
        )
        .selectExpr("*", f"{profit_expr} AS incremental_profit")
    )


def _aggregate_by_stratum(
    campaigns: DataFrame, actions: DataFrame, acts: DataFrame, response_days: int
) -> DataFrame:
    """Aggregate donor counts and subsequent revenue by stratum, per launch date and per soliciting campaign.

    Each campaign gets a ``slot`` index from 0 upwards in launch order, and each launch date one from -1 downwards,
    so a time interval maps to two slot ranges without a range join. Launch dates are collected to the driver, as
    their number is bounded by the calendar. The exploded donor-slot rows are partially aggregated in the task
    that generates them, so they are never persisted or shuffled.
    """
    campaigns_per_date = dict(
        sorted(campaigns.groupBy("launch_date").count().collect())
    )
    launch_dates = list(campaigns_per_date)
    launch_rows = zip(
        launch_dates,
        [*launch_dates[1:], None],
        count(1),
        accumulate(campaigns_per_date.values()),
    )
    launches = create_local_dataframe(
        campaigns.sparkSession, launch_rows, LAUNCH_SCHEMA
    )
    slot_expr = "campaigns_past - row_number() OVER (PARTITION BY launch_date ORDER BY campaign_id) AS slot"
    campaign_slots = campaigns.join(broadcast(launches), "launch_date").selectExpr(
        "campaign_id", "launch_date", slot_expr
    )
    launch_slots = launches.selectExpr("string(NULL)", "launch_date", "-launches_past")
    slots = broadcast_if_small(
        checkpoint_to_shared_dir(campaign_slots.union(launch_slots))
    )
    num_partitions = max(
        estimate_partitions(acts, GIFT_WEIGHT), estimate_partitions(actions)
    )
    daily_gifts = aggregate_daily_gifts(
        deduplicate_acts(filter_gifts(acts))
    ).repartition(num_partitions, "contact_id")
    intervals = _build_donor_intervals(
        daily_gifts, launches, max(launch_dates, default=date.max), response_days
    )
    years_since_gift = named_columns(
        years_silent=f"datediff(launch_date, act_date) div {DAYS_PER_YEAR}"
    )
    sums = named_columns(asked="sum(asked)", cents="sum(cents)")
    return (
        _explode_intervals_to_slots(
            intervals,
            actions.join(slots, "campaign_id").select("contact_id", "slot"),
            num_partitions,
        )
        .join(slots, "slot")
        .groupBy("slot", "prior_gifts", *years_since_gift)
        .agg(*sums)
        .join(slots, "slot")
        .groupBy("campaign_id", *STRATUM_KEY)
        .agg(*sums)
    )


def _build_donor_intervals(
    days: DataFrame, launches: DataFrame, last_launch: date, response_days: int
) -> DataFrame:
    """Return each donor's ``asked`` and ``cents`` contributions to a stratum for launches in (``since``, ``until``].

    Each gift date counts the donor once, from the following day through their next gift date. Each later gift
    adds its cents to the launches at the end of that interval whose response period includes the gift.
    """
    calendar = launches.selectExpr(
        "explode(sequence(launch_date, coalesce(date_sub(next_launch, 1), launch_date))) AS day",
        "struct(launches_past AS launches, campaigns_past AS campaigns) AS past",
    )

    def with_launch_counts(df: DataFrame, output_col: str, date_expr: str) -> DataFrame:
        """Add launch and campaign counts as of ``date_expr``: null before the first launch, totals for a null date."""
        with_day = df.withColumn("day", least(expr(date_expr), lit(last_launch)))
        return with_day.join(
            broadcast(calendar.toDF("day", output_col)), "day", "left"
        ).drop("day")

    contact_window = "PARTITION BY contact_id ORDER BY act_date"
    response_window = (
        f"{contact_window} RANGE BETWEEN CURRENT ROW AND {response_days} FOLLOWING"
    )
    gift_struct = (
        f"struct(date_sub(act_date, {response_days + 1}) AS eve, 0 AS asked, cents)"
    )
    history_columns = named_columns(
        prior_gifts=f"sum(gifts) OVER ({contact_window})",
        next_gift_day=f"lead(act_date) OVER ({contact_window})",
        next_gifts=f"coalesce(lead(coming) OVER ({contact_window}), array())",
    )
    contributions = (
        days.selectExpr(
            "*", f"collect_list({gift_struct}) OVER ({response_window}) AS coming"
        )
        .select("contact_id", "act_date", *history_columns)
        .selectExpr(
            "*",
            "inline(array_prepend(next_gifts, struct(act_date AS eve, 1 AS asked, 0D AS cents)))",
        )
    )
    return with_launch_counts(
        with_launch_counts(contributions, "since", "greatest(eve, act_date)"),
        "until",
        "next_gift_day",
    )


def _explode_intervals_to_slots(
    spans: DataFrame, solicited: DataFrame, num_partitions: int
) -> DataFrame:
    """Explode each interval into one row per ``slot`` that is a launch date or a campaign that solicited the donor.

    Each contact's campaigns are stored as a bitmap in words of ``SLOTS_PER_WORD`` bits, so duplicate
    solicitations use no extra space.
    """
    bit_offset = f"slot & {SLOTS_PER_WORD - 1}"
    bitmaps = (
        repartition_with_salt(solicited, ["contact_id"], num_partitions)
        .groupBy("contact_id", *named_columns(first_slot=f"slot - ({bit_offset})"))
        .agg(*named_columns(bits=f"bit_or(shiftleft(1L, {bit_offset}))"))
        .repartition(num_partitions, "contact_id")
        .groupBy("contact_id")
        .agg(*named_columns(words="collect_list(struct(first_slot, bits))"))
    )
    all_launches_word = "struct(int(NULL) AS first_slot, -1L AS bits)"
    end_of_word = f"least(until.campaigns, first_slot + {SLOTS_PER_WORD})"
    bounds = named_columns(
        low="if(first_slot IS NULL, -until.launches, greatest(since.campaigns, first_slot))",
        high=f"if(first_slot IS NULL, -{coalesce_zero('since.launches')}, {end_of_word}) - 1",
    )
    return (
        spans.filter(f"until.launches > {coalesce_zero('since.launches')}")
        .join(bitmaps, "contact_id", "left")
        .selectExpr(
            "*", f"inline(concat(array({all_launches_word}), coalesce(words, array())))"
        )
        .select("*", *bounds)
        .selectExpr(
            "*", "explode(if(low <= high, sequence(low, high), array())) AS slot"
        )
        .filter(f"getbit(bits, {bit_offset}) = 1")
    )
