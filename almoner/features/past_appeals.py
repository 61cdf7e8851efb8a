"""Cohorts and point-in-time features for past appeals."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from almoner.config import Appeal
from almoner.features.snapshots import payment_known_on, solicitation_known_on
from almoner.features.summaries import (
    APPEAL_YEAR,
    merge_summaries,
    payment_entries,
    solicitation_entries,
)
from almoner.features.table import derive_features, with_salutation
from almoner.functions.codes import IS_ONE_OFF
from almoner.functions.columns import literal, named_columns, value_if
from almoner.functions.numbers import coalesce_zero, total
from almoner.operators.skew import (
    SALT,
    repartition_with_salt,
    deduplicate_with_counts,
    estimate_partitions,
)
from almoner.runtime.staging import (
    checkpoint_to_shared_dir,
    create_local_dataframe,
    staged,
)

MEMBER_KEY = [APPEAL_YEAR, "contact_id"]
# A payment can create a wide summary row for each later year, so partitions hold fewer payments than solicitations.
PAYMENT_WEIGHT = 4


class PastAppeal(NamedTuple):
    """One year's appeal and its audience, with features as of the day before launch.

    ``features`` is labelled with final outcomes, and ``training_features`` with those known before the next appeal.
    """

    year: int
    appeal: Appeal
    features: DataFrame
    training_features: DataFrame


def build_past_cohorts(
    campaigns: DataFrame, actions: DataFrame, acts: DataFrame, appeal: Appeal
) -> DataFrame:
    """Return one row per completed appeal and solicited contact, with the gifts attributed to that appeal.

    ``known_amount`` and ``known_donation`` include only gifts booked by the day before the next year's appeal,
    and are null if there was no appeal that year.
    """
    is_completed = f"date_add(last_day(launch_date), {appeal.response_days}) <= {literal(appeal.as_of)}"
    launches = campaigns.filter(
        f"month(launch_date) = {appeal.month} AND {is_completed}"
    )
    launches = launches.selectExpr(
        "campaign_id", "launch_date", f"year(launch_date) AS {APPEAL_YEAR}"
    )
    solicited = actions.join(launches, "campaign_id").select(*MEMBER_KEY)
    audience = checkpoint_to_shared_dir(
        deduplicate_with_counts(solicited, MEMBER_KEY).select(*MEMBER_KEY)
    )

    launches_with_audience = launches.join(
        audience.select(APPEAL_YEAR).distinct(), APPEAL_YEAR
    )
    cutoffs = dict(
        launches_with_audience.groupBy(APPEAL_YEAR)
        .agg(*named_columns(eve="date_sub(min(launch_date), 1)"))
        .collect()
    )
    cutoff_rows = [
        (year, cutoff, cutoffs.get(year + 1)) for year, cutoff in cutoffs.items()
    ]
    cutoffs_df = create_local_dataframe(
        campaigns.sparkSession,
        cutoff_rows,
        f"{APPEAL_YEAR} int, as_of_date date, next_eve date",
    )
    gift_totals = (
        acts.filter(f"{IS_ONE_OFF} AND amount > 0")
        .join(launches.join(cutoffs_df, APPEAL_YEAR), "campaign_id")
        .selectExpr(
            *MEMBER_KEY, "act_id", "amount", "date(booked_at) <= next_eve AS in_time"
        )
        .distinct()
        .groupBy(*MEMBER_KEY)
        .agg(
            *named_columns(
                given=total("amount"), known=total(value_if("in_time", "amount"))
            )
        )
    )
    known_amount_expr = value_if("next_eve IS NOT NULL", coalesce_zero("known"))
    outcome_columns = named_columns(
        donation=f"int({coalesce_zero('given')} > 0)",
        amount=coalesce_zero("given"),
        known_donation=f"int({known_amount_expr} > 0)",
        known_amount=known_amount_expr,
    )
    members = audience.join(gift_totals, MEMBER_KEY, "left").join(
        cutoffs_df, APPEAL_YEAR
    )
    return members.select(*MEMBER_KEY, "as_of_date", *outcome_columns)


def build_past_appeals(
    acts: DataFrame,
    actions: DataFrame,
    contacts: DataFrame,
    campaigns: DataFrame,
    appeal: Appeal,
) -> list[PastAppeal]:
    """Return the completed appeals, oldest first. Features for all years need only one shuffle of each fact table."""
    cohorts = checkpoint_to_shared_dir(
        build_past_cohorts(campaigns, actions, acts, appeal)
    )
    cutoffs = dict(
        sorted(cohorts.select(APPEAL_YEAR, "as_of_date").distinct().collect())
    )
    if not cutoffs:
        return []
    members = staged(
        _join_point_in_time_summaries(
            with_salutation(cohorts, contacts), acts, actions, cutoffs, appeal
        )
    )

    def build_past_appeal(year: int, config: Appeal) -> PastAppeal:
        year_members = members.filter(f"{APPEAL_YEAR} = {year}").selectExpr(
            "*", "1 AS calibration"
        )
        final_labelled = year_members.selectExpr(
            "*", "amount AS final_amount", "donation AS will_donate"
        )
        known_labelled = year_members.selectExpr(
            "*", "known_amount AS final_amount", "known_donation AS will_donate"
        )
        return PastAppeal(
            year,
            config,
            derive_features(final_labelled, config),
            derive_features(known_labelled, config),
        )

    return [
        build_past_appeal(year, replace(appeal, as_of=cutoff))
        for year, cutoff in cutoffs.items()
    ]


def _join_point_in_time_summaries(
    members: DataFrame,
    acts: DataFrame,
    actions: DataFrame,
    cutoffs: Mapping[int, date],
    appeal: Appeal,
) -> DataFrame:
    """Join each member to their history summary as of the day before their appeal.

    A single file split can contain every contact, so map-side aggregation would hold a summary per contact and
    year. Rows are therefore repartitioned by contact first, with a partition count that scales with table size.
    """
    payments = acts.select(
        "contact_id", "act_date", "amount", "act_type_id", "booked_at"
    )
    solicitations = actions.select("contact_id", "action_date", "logged_at")
    num_partitions = max(
        estimate_partitions(payments, PAYMENT_WEIGHT),
        estimate_partitions(solicitations),
    )
    group_keys = [APPEAL_YEAR, SALT]

    def pre_aggregate(
        rows: DataFrame,
        known_on: Callable[[date], str],
        to_entries: Callable[..., DataFrame],
    ) -> DataFrame:
        salted = repartition_with_salt(
            rows.filter(known_on(max(cutoffs.values()))), ["contact_id"], num_partitions
        )
        return merge_summaries(
            to_entries(
                _explode_by_cutoff(salted, known_on, cutoffs), appeal, group_keys
            ),
            by=group_keys,
        ).drop(SALT)

    payment_summaries = pre_aggregate(payments, payment_known_on, payment_entries)
    solicitation_summaries = pre_aggregate(
        solicitations, solicitation_known_on, solicitation_entries
    )
    partials = payment_summaries.unionByName(
        solicitation_summaries, allowMissingColumns=True
    ).repartition(num_partitions, *MEMBER_KEY)
    return members.repartition(num_partitions, *MEMBER_KEY).join(
        merge_summaries(partials, by=[APPEAL_YEAR]), MEMBER_KEY, "left"
    )


def _explode_by_cutoff(
    rows: DataFrame, known_on: Callable[[date], str], cutoffs: Mapping[int, date]
) -> DataFrame:
    """Emit each row once per appeal year by whose cutoff it was known. The copies are aggregated in the same task."""
    year_exprs = ", ".join(
        value_if(known_on(cutoff), str(year)) for year, cutoff in cutoffs.items()
    )
    return rows.selectExpr(
        "*", f"explode(array({year_exprs})) AS {APPEAL_YEAR}"
    ).filter(f"{APPEAL_YEAR} IS NOT NULL")
