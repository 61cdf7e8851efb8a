"""Apply linear models to compute the response probability, amount, expected donation and solicitation decision."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from almoner.features.design import IS_TO_SCORE, KNOWN_TERMS, term_expr
from almoner.functions.columns import is_in, literal
from almoner.functions.numbers import finite_or_null, row_sum

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
CURRENT = "current"
MODEL_NAMES = ("response", "amount")
TERM_NAMES = (INTERCEPT, *KNOWN_TERMS)

Weights = Mapping[str, float]


@dataclass(frozen=True)
class Scorecard:
    """Per-term weights for the log odds of donating (``response``) and the log donation amount (``amount``)."""

    name: str
    response: dict[str, float] = field(default_factory=dict)
    amount: dict[str, float] = field(default_factory=dict)

    @property
    def response_terms(self) -> list[str]:
        """The response model's terms, excluding the intercept, sorted by name."""
        return sorted(self.response.keys() - {INTERCEPT})


def load_scorecard(weights: DataFrame, name: str = CURRENT) -> Scorecard:
    """Load one scorecard from a weights table. Only rows with a known model and term are collected."""
    is_known = (
        f"{is_in('model_name', MODEL_NAMES)} AND {is_in('term_name', TERM_NAMES)}"
    )
    scorecard = Scorecard(name)
    for row in sorted(
        weights.filter(f"scorecard = {literal(name)} AND {is_known}").collect()
    ):
        getattr(scorecard, row.model_name)[row.term_name] = row.weight
    if not (scorecard.response or scorecard.amount):
        log.warning(
            "scorecard %r has no weights, so it scores every contact alike", name
        )
    return scorecard


def linear_predictor(weights: Weights) -> str:
    """Build the SQL expression for the weighted sum of terms. A null term makes it null, even at weight 0."""
    products = (
        f"{literal(float(weights[term]))} * {term_expr(term)}"
        for term in weights
        if term != INTERCEPT
    )
    return row_sum(literal(float(weights.get(INTERCEPT, 0))), *products)


def probability(log_odds: str) -> str:
    """Build the SQL expression that converts log odds to a probability. Extreme values give exactly 0 or 1."""
    return f"nanvl(1 / (1 + exp(-({log_odds}))), NULL)"


def decision_expr(score: str, cost: float) -> str:
    """Build the SQL expression that is 1 if the expected donation covers the cost, 0 if not, and null for a null score."""
    return f"int({score} >= {literal(float(cost))})"


def with_scores(
    df: DataFrame, log_odds: str, log_amount: str, cost: float, keep: Iterable[str]
) -> DataFrame:
    """Select the ``keep`` columns and add both linear predictors, ``prob``, ``amount``, ``score`` and ``solicit``."""
    # The single-row generator blocks predicate pushdown of later filters on a score. Without it, Catalyst
    # would recompute the sums for those filters and infer constraints for every subset of features.
    predictors = (
        f"inline(array(struct({log_odds} AS log_odds, {log_amount} AS log_amount)))"
    )
    return df.selectExpr(*keep, predictors).selectExpr(
        "*",
        f"{probability('log_odds')} AS prob",
        f"{finite_or_null('exp(log_amount)')} AS amount",
        "prob * amount AS score",
        f"{decision_expr('score', cost)} AS solicit",
    )


def score(features: DataFrame, scorecard: Scorecard, cost: float) -> DataFrame:
    """Add both linear predictors and the derived score columns to the feature rows, without a shuffle."""
    return with_scores(
        features,
        linear_predictor(scorecard.response),
        linear_predictor(scorecard.amount),
        cost,
        keep=["*"],
    )


def score_unlabelled_contacts(
    features: DataFrame, scorecard: Scorecard, cost: float
) -> DataFrame:
    """Return scores and decisions for the contacts whose outcome is not yet known."""
    return score(features.filter(IS_TO_SCORE), scorecard, cost).select(
        "contact_id", "prob", "amount", "score", "solicit"
    )
