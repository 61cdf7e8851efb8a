"""Input readers shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from almoner.config import AMOUNT_TERMS, Appeal
from almoner.features.design import IS_CALIBRATION, get_required_features
from almoner.features.table import (
    BACKGROUND_FEATURES,
    build_features,
    build_payment_features,
)
from almoner.models.scoring import Scorecard, score_unlabelled_contacts, load_scorecard
from almoner.operators.keys import require_unique_key
from almoner.reports.trial import ScorecardEvaluation
from almoner.runtime.staging import staged
from almoner.sources.tables import Source, read_tables

FEATURE_TABLES = ("cohort", "acts", "actions", "contacts")


def read_features(
    spark: SparkSession, source: Source, appeal: Appeal, check_key: bool = False
) -> DataFrame:
    """Return the feature table for both cohorts. With ``check_key``, raise on a null or duplicate cohort key."""
    cohort, *other_tables = read_tables(spark, source, *FEATURE_TABLES)
    if check_key:
        require_unique_key(cohort, "contact_id", "cohort")
    return build_features(cohort, *other_tables, appeal)


def read_calibration_features(
    spark: SparkSession, source: Source, appeal: Appeal
) -> DataFrame:
    """Return the calibration contacts' features, materialised because training makes many passes over them."""
    return staged(read_features(spark, source, appeal).filter(IS_CALIBRATION))


def read_amount_features(
    spark: SparkSession,
    source: Source,
    appeal: Appeal,
    terms: Sequence[str] = AMOUNT_TERMS,
) -> DataFrame:
    """Return at least the features required by the amount model's ``terms``.

    The default terms do not require the ``actions`` or ``contacts`` tables.
    """
    required_features = get_required_features(terms)
    if BACKGROUND_FEATURES.intersection(required_features):
        return read_features(spark, source, appeal)
    return build_payment_features(
        *read_tables(spark, source, "cohort", "acts"), appeal, *required_features
    )


def read_features_and_scorecard(
    spark: SparkSession, source: Source, appeal: Appeal, scorecard: str
) -> tuple[DataFrame, Scorecard]:
    """Return the feature table and the named scorecard."""
    *tables, weights = read_tables(spark, source, *FEATURE_TABLES, "scorecards")
    return build_features(*tables, appeal), load_scorecard(weights, scorecard)


def read_scores(
    spark: SparkSession, source: Source, appeal: Appeal, scorecard: str
) -> DataFrame:
    """Return scores and decisions for the unlabelled contacts, using the named scorecard."""
    return score_unlabelled_contacts(
        *read_features_and_scorecard(spark, source, appeal, scorecard), appeal.cost
    )


def read_scorecard_evaluation(
    spark: SparkSession, source: Source, appeal: Appeal
) -> ScorecardEvaluation:
    """Load all stored scorecards for evaluation on the calibration contacts."""
    *tables, weights = read_tables(spark, source, *FEATURE_TABLES, "scorecards")
    return ScorecardEvaluation(build_features(*tables, appeal), weights, appeal.cost)
