"""Jobs that evaluate the stored scorecards against known outcomes."""

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, Appeal
from almoner.models.scoring import CURRENT
from almoner.plans.inputs import (
    read_features,
    read_features_and_scorecard,
    read_scorecard_evaluation,
)
from almoner.reports import accuracy, explanation, profit
from almoner.sources.tables import Source


def response_metrics(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Evaluate each scorecard's predicted probabilities on the calibration contacts.

    One row per scorecard. ``auc`` measures ranking quality and ``brier`` measures probability error. A
    ``mean_prob`` above ``response_rate`` indicates overprediction.
    """
    return accuracy.compute_response_metrics(
        read_scorecard_evaluation(spark, source, appeal)
    )


def amount_errors(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Evaluate each scorecard's predicted gift amounts on the calibration contacts who donated.

    One row per scorecard. The error in euros is dominated by the largest gifts, while the log-scale error
    weights all donors equally.
    """
    return accuracy.compute_amount_errors(
        read_scorecard_evaluation(spark, source, appeal)
    )


def reliability_table(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    bands: int = 20
) -> DataFrame:
    """Compare predicted probabilities with observed response rates.

    One row per scorecard and non-empty probability bin. Decisions multiply the probability by an amount, so
    a scorecard must be well calibrated as well as rank contacts correctly.
    """
    return accuracy.compute_reliability(
        read_scorecard_evaluation(spark, source, appeal), bands
    )


def gains_deciles(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Rank the calibration contacts by score and aggregate their outcomes by decile.

    One row per scorecard and decile. The faster ``lift`` falls, the more is saved by excluding the
    lowest-scoring deciles.
    """
    return profit.gains_by_decile(read_scorecard_evaluation(spark, source, appeal))


def policy_profit(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Backtest each scorecard's decisions on the calibration contacts and report the profit in euros.

    One row per scorecard. A scorecard is worth using if its ``profit`` exceeds the ``profit_if_all`` baseline.
    ``best_profit`` is the upper bound for any scorecard.
    """
    return profit.realised_profit(read_scorecard_evaluation(spark, source, appeal))


def best_score_cutoff(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Find the score cutoff that maximises each scorecard's realised profit.

    One row per scorecard. A cutoff far from the solicitation cost indicates that the scores are biased
    estimates of the expected gift.
    """
    return profit.best_cutoffs(read_scorecard_evaluation(spark, source, appeal))


def profit_confidence_interval(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    confidence: float = 0.95,
    seed: int = 0
) -> DataFrame:
    """Compute a bootstrap confidence interval for each scorecard's profit.

    One row per scorecard. Profit is the sum of many small losses and rare large gains, so it has high variance
    across appeals and differences between scorecards may be sampling noise.
    """
    return profit.profit_intervals(
        read_scorecard_evaluation(spark, source, appeal), confidence, seed
    )


def scorecard_swap_sets(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT
) -> DataFrame:
    """Run a swap-set analysis of every other scorecard against the baseline ``scorecard``.

    Up to four rows per comparison, covering the contacts solicited by both scorecards, only the baseline, only
    the challenger, or neither.
    """
    return profit.swap_sets(read_scorecard_evaluation(spark, source, appeal), scorecard)


def term_ablation(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT
) -> DataFrame:
    """Measure the importance of each response term by replacing it with its mean.

    One row per response term. A term is uninformative if ablating it barely changes the Brier score or the
    decisions.
    """
    return explanation.ablate_terms(
        *read_features_and_scorecard(spark, source, appeal, scorecard), appeal.cost
    )


def feature_drift(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Measure feature drift between the calibration and scoring cohorts.

    One row per feature. ``ks_distance`` ranges from 0 (identical distributions) to 1 (no overlap).
    """
    return accuracy.compute_feature_drift(read_features(spark, source, appeal))
