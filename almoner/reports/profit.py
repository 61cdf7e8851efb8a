"""Profit backtests for stored scorecards.

A solicited contact incurs the cost of one solicitation and contributes their gift as revenue. Other
contacts contribute no cost or revenue. Contacts without a score are not solicited.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from almoner.functions.columns import literal, named_columns, value_if
from almoner.functions.numbers import cents, round_for_comparison, coalesce_zero, total
from almoner.models.scoring import load_scorecard, score
from almoner.operators.bootstrap import bootstrap_sum_intervals
from almoner.operators.ranking import running_totals_by_value, running_totals_in_order
from almoner.reports.trial import ScorecardEvaluation
from almoner.runtime.staging import checkpoint_to_shared_dir

OUTCOME_AGGREGATES = {
    "num_contacts": "count(*)",
    "responders": "sum(gave)",
    "revenue": total("final_amount"),
}


def profit_aggregates(cost: float) -> dict[str, str]:
    """Build SQL aggregates for the profit of scored rows with a known outcome.

    Includes two baselines: soliciting everyone and perfect foresight.
    """
    cost_literal = literal(float(cost))

    def build_profit_expr(condition: str) -> str:
        return f"{total(value_if(condition, 'final_amount'))} - {cost_literal} * count_if({condition})"

    return {
        "solicited": "count_if(solicit = 1)",
        "revenue": total(value_if("solicit = 1", "final_amount")),
        "profit": build_profit_expr("solicit = 1"),
        "expected_profit": coalesce_zero(
            f"sum({value_if('solicit = 1', f'score - {cost_literal}')})"
        ),
        "profit_if_all": build_profit_expr("true"),
        "best_profit": build_profit_expr(f"final_amount > {cost_literal}"),
    }


def realised_profit(evaluation: ScorecardEvaluation) -> DataFrame:
    """Return each scorecard's profit alongside the solicit-everyone and perfect-foresight baselines."""
    aggregates = profit_aggregates(evaluation.cost)
    return evaluation.for_every_rule(
        evaluation.scores().groupBy("scorecard").agg(*named_columns(**aggregates)),
        list(aggregates),
    )


def profit_intervals(
    evaluation: ScorecardEvaluation, confidence: float, seed: int
) -> DataFrame:
    """Return each scorecard's exact profit with a bootstrap confidence interval."""
    gain_expr = f"if(solicit = 1, final_amount - {literal(float(evaluation.cost))}, 0)"
    gains = checkpoint_to_shared_dir(
        evaluation.scores().select("scorecard", *named_columns(gain=gain_expr))
    )
    profits = gains.groupBy("scorecard").agg(*named_columns(profit=total("gain")))
    metrics = profits.join(
        bootstrap_sum_intervals(gains, "scorecard", "gain", confidence, seed),
        "scorecard",
    ).selectExpr(
        "scorecard",
        "profit",
        "profit - below AS profit_low",
        "profit + above AS profit_high",
    )
    return evaluation.for_every_rule(metrics, metrics.columns[1:])


def gains_by_decile(evaluation: ScorecardEvaluation) -> DataFrame:
    """Return responders, revenue and lift by scorecard and exact score decile. Ties rank the lower contact id first."""
    scores = checkpoint_to_shared_dir(
        evaluation.scores().select(
            "scorecard",
            "contact_id",
            "gave",
            "final_amount",
            *named_columns(level=round_for_comparison("score")),
        )
    )
    order_by = [desc("level"), "contact_id"]
    deciles = (
        running_totals_in_order(
            scores.filter("level IS NOT NULL"), ["scorecard"], order_by, position="1"
        )
        .groupBy(
            "scorecard",
            *named_columns(decile="int(1 + 10 * (position - 1) div position_overall)"),
        )
        .agg(*named_columns(**OUTCOME_AGGREGATES))
    )
    scorecard_window = "OVER (PARTITION BY scorecard)"
    cumulative_window = "OVER (PARTITION BY scorecard ORDER BY decile)"
    revenue_expr = f"sum({cents('revenue')})"
    return deciles.selectExpr(
        "*",
        f"try_divide(responders / num_contacts, sum(responders) {scorecard_window} / sum(num_contacts) {scorecard_window}) AS lift",
        f"try_divide({revenue_expr} {cumulative_window}, {revenue_expr} {scorecard_window}) AS cumulative_revenue_share",
    )


def best_cutoffs(evaluation: ScorecardEvaluation) -> DataFrame:
    """Return the profit-maximising score cutoff for each scorecard.

    Ties resolve to the highest cutoff. The cutoff is null if none is profitable.
    """
    histogram = (
        evaluation.scores()
        .groupBy("scorecard", *named_columns(cutoff=round_for_comparison("score")))
        .agg(
            *named_columns(
                contacts="count(score)", cents=f"sum({cents('final_amount')})"
            )
        )
        .filter("contacts > 0")
    )
    profit_expr = (
        f"rint(cents_so_far - {literal(100.0 * evaluation.cost)} * solicited) / 100"
    )
    optimal_cutoffs = (
        running_totals_by_value(
            histogram,
            ["scorecard"],
            "-cutoff",
            solicited="contacts",
            cents_so_far="cents",
        )
        .select("scorecard", "cutoff", "solicited", *named_columns(profit=profit_expr))
        .filter("profit > 0")
        .groupBy("scorecard")
        .agg(*named_columns(best="max(struct(profit, cutoff, solicited))"))
        .select("scorecard", "best.cutoff", "best.solicited", "best.profit")
    )
    return evaluation.for_every_rule(optimal_cutoffs, ["solicited", "profit"])


def swap_sets(evaluation: ScorecardEvaluation, incumbent: str) -> DataFrame:
    """Aggregate outcomes per challenger scorecard by whether it, the ``incumbent``, both or neither solicit a contact."""
    is_incumbent = col("scorecard") == incumbent
    has_incumbent = not evaluation.weights.filter(is_incumbent).isEmpty()
    challengers = evaluation.weights.filter(~is_incumbent & has_incumbent)
    incumbent_scores = score(
        evaluation.features,
        load_scorecard(evaluation.weights, incumbent),
        evaluation.cost,
    )
    flagged_features = incumbent_scores.selectExpr(
        *evaluation.features.columns, "solicit = 1 AS is_chosen"
    )
    swap_set_expr = """CASE WHEN is_chosen AND solicit = 1 THEN 'both' WHEN is_chosen THEN 'current_only'
                       WHEN solicit = 1 THEN 'challenger_only' ELSE 'neither' END"""
    challenger_scores = replace(
        evaluation, features=flagged_features, weights=challengers
    ).scores("is_chosen")
    return challenger_scores.groupBy(
        *named_columns(challenger="scorecard", swap_set=swap_set_expr)
    ).agg(*named_columns(**OUTCOME_AGGREGATES))
