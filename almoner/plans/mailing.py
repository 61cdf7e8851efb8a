"""Jobs that plan, explain and adjust the mailing selected by a stored scorecard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, DEFAULT_TRAINING, Appeal, Training
from almoner.models.calibration import correct_known_biases, recalibrate_probabilities
from almoner.models.scoring import CURRENT, score
from almoner.plans.inputs import read_features_and_scorecard, read_scores
from almoner.reports import explanation, planning
from almoner.sources.tables import Source, read_table


def solicit_rollup(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
) -> DataFrame:
    """Roll up the mailing by postal zone and salutation, to plan postage and letter variants.

    One row per postal zone and salutation, where 'all' marks a subtotal.
    """
    scores = read_scores(spark, source, appeal, scorecard)
    return planning.mailing_by_zone(scores, read_table(spark, source, "contacts"))


def cost_sensitivity(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
    costs_in_cents: Sequence[int] = range(25, 1001, 25),
) -> DataFrame:
    """Run a sensitivity analysis on the solicitation cost, to compare channels.

    One row per cost, with the number of contacts worth soliciting at that cost and their expected return.
    """
    return planning.mailing_by_cost(
        read_scores(spark, source, appeal, scorecard), costs_in_cents
    )


def budget_selection(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
    budget_per_contact: float = 0.5,
) -> DataFrame:
    """Select the highest-scoring contacts within a budget.

    One row per selected contact. The budget is ``budget_per_contact`` times the number of unlabelled contacts.
    Contacts with an expected loss are excluded even if budget remains.
    """
    scores = read_scores(spark, source, appeal, scorecard)
    return planning.mailing_within_budget(scores, appeal.cost, budget_per_contact)


def score_reasons(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
    reasons: int = 3,
) -> DataFrame:
    """Return the terms that contribute most to each contact's response probability.

    Up to ``reasons`` rows per contact. Contributions are in log odds, and are positive when the term increases
    the probability of a gift.
    """
    features, loaded_scorecard = read_features_and_scorecard(
        spark, source, appeal, scorecard
    )
    return explanation.top_score_reasons(
        features, loaded_scorecard, appeal.cost, reasons
    )


def bias_corrected_scores(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
    scorecard: str = CURRENT,
) -> DataFrame:
    """Recompute decisions after correcting odds for oversampling and amounts for log retransformation bias."""
    scored = score(
        *read_features_and_scorecard(spark, source, appeal, scorecard), appeal.cost
    )
    return correct_known_biases(
        scored, appeal.cost, odds_inflation=1 + training.synthetic_copies
    )


def probability_recalibration(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
) -> DataFrame:
    """Recalibrate a scorecard's probabilities against observed response rates.

    One row per unlabelled contact. Corrects a scorecard that ranks contacts well but is poorly calibrated.
    """
    return recalibrate_probabilities(
        score(
            *read_features_and_scorecard(spark, source, appeal, scorecard), appeal.cost
        )
    )
