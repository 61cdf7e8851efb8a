"""Mailing size and budget reports based on the scores of candidate contacts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from almoner.functions.columns import literal, named_columns
from almoner.functions.numbers import round_for_comparison
from almoner.operators.ranking import running_totals_in_order
from almoner.reports.giving import join_contact_addresses
from almoner.runtime.staging import checkpoint_to_shared_dir, create_local_dataframe

POSTAL_ZONE = "if(length(zip_code) = 5 AND zip_code RLIKE '[0-9]{5}', left(zip_code, 2), 'unknown')"
MAILING_AGGREGATES = {
    "num_contacts": "count(*)",
    "solicited": "count_if(solicit = 1)",
    "undecided": "count_if(solicit IS NULL)",
    "expected_revenue": "coalesce(sum(if(solicit = 1, score, 0)), 0)",
}


def mailing_size(scores: DataFrame) -> DataFrame:
    """Return one row with the total, solicited and undecided contact counts and the mailing's expected revenue."""
    return scores.agg(*named_columns(**MAILING_AGGREGATES))


def mailing_by_zone(scores: DataFrame, contacts: DataFrame) -> DataFrame:
    """Aggregate decisions and expected revenue by postal zone and salutation, labelling subtotals 'all'."""
    grouped_scores = join_contact_addresses(scores, contacts).groupBy(
        *named_columns(postal_zone=POSTAL_ZONE), "salutation"
    )
    return (
        grouped_scores.agg(*named_columns(**MAILING_AGGREGATES))
        .cube("postal_zone", "salutation")
        .agg(*named_columns(**{name: f"sum({name})" for name in MAILING_AGGREGATES}))
        .fillna("all", ["postal_zone", "salutation"])
    )


def mailing_by_cost(scores: DataFrame, costs_in_cents: Sequence[int]) -> DataFrame:
    """Return the mailing size, expected revenue and expected profit for each solicitation cost.

    Each contact is aggregated once, under the highest cost that their score covers. Only those few
    aggregated rows are then exploded to the lower costs.
    """
    costs = sorted(set(costs_in_cents), reverse=True)
    when_clauses = " ".join(
        f"WHEN score >= {literal(cost / 100)} THEN {cost}" for cost in costs
    )
    totals = (
        scores.groupBy(*named_columns(highest_cost=f"CASE {when_clauses} END"))
        .agg(*named_columns(contacts="count(*)", revenue="sum(score)"))
        .withColumn(
            "cost_cents",
            explode(F.filter(lit(costs), lambda cost: cost <= col("highest_cost"))),
        )
        .groupBy("cost_cents")
        .agg(*named_columns(solicited="sum(contacts)", expected_revenue="sum(revenue)"))
    )
    costs_df = create_local_dataframe(
        scores.sparkSession, [(cost,) for cost in costs], "cost_cents int"
    )
    return (
        costs_df.join(totals, "cost_cents", "left")
        .fillna(0)
        .selectExpr(
            "*", "expected_revenue - solicited * (cost_cents / 100) AS expected_profit"
        )
    )


def mailing_within_budget(
    scores: DataFrame, cost: float, budget_per_contact: float
) -> DataFrame:
    """Rank the contacts marked for solicitation by descending score and return those within the budget."""
    scores = checkpoint_to_shared_dir(
        scores.select(
            "contact_id",
            "score",
            "solicit",
            *named_columns(level=round_for_comparison("score")),
        )
    )
    max_solicitations = math.floor(scores.count() * budget_per_contact / cost)
    ranked = running_totals_in_order(
        scores.filter("solicit = 1"),
        [],
        [desc("level"), "contact_id"],
        priority="1",
        cumulative_profit=f"score - {literal(float(cost))}",
    )
    return ranked.filter(f"priority <= {max_solicitations}").select(
        "contact_id", "priority", "score", "cumulative_profit"
    )
