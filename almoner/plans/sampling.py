"""Jobs that prepare training data: splits, folds and oversampling."""

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, DEFAULT_TRAINING, Appeal, Training
from almoner.features.design import IS_CALIBRATION, IS_LABELLED, IS_PAST_DONOR
from almoner.features.table import label_cohort
from almoner.models.training import SIMILARITY_COLUMNS, balance_classes
from almoner.operators.neighbours import nearest_neighbours
from almoner.operators.oversampling import minority_points
from almoner.operators.sampling import deal_folds, stratified_split
from almoner.plans.inputs import read_features
from almoner.runtime.staging import checkpoint_to_shared_dir
from almoner.sources.tables import Source, read_table

APPROXIMATE_SLACK = 1.0


def response_split(
    spark: SparkSession, source: Source, *, training: Training = DEFAULT_TRAINING
) -> DataFrame:
    """Create the response model's train/test split, stratified by label.

    One row per calibration contact. Donors are rare, so an unstratified split could leave too few in the
    test set.
    """
    contacts = (
        _members(spark, source)
        .filter(IS_CALIBRATION)
        .select("contact_id", "will_donate")
    )
    return stratified_split(
        contacts, "contact_id", "will_donate", training.response_share, training.seed
    )


def amount_split(
    spark: SparkSession, source: Source, *, training: Training = DEFAULT_TRAINING
) -> DataFrame:
    """Create the amount model's train/test split, stratified by gift amount.

    One row per calibration contact with a non-zero amount.
    """
    donors = (
        _members(spark, source)
        .filter(IS_PAST_DONOR)
        .select("contact_id", "final_amount")
    )
    return stratified_split(
        donors, "contact_id", "final_amount", training.amount_share, training.seed
    )


def cv_folds(
    spark: SparkSession, source: Source, *, training: Training = DEFAULT_TRAINING
) -> DataFrame:
    """Assign cross-validation folds once, so that models can be compared on the same folds.

    One row per calibration contact.
    """
    contacts = _members(spark, source).filter(IS_CALIBRATION).select("contact_id")
    return deal_folds(contacts, ["contact_id"], training.folds, training.seed)


def minority_neighbours(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Find the exact k-nearest neighbours in the minority class, the candidates for SMOTE interpolation.

    One row per minority-class contact and neighbour, nearest first.
    """
    return _find_contact_neighbours(
        _labelled_features(spark, source, appeal), training.neighbours, slack=0.0
    )


def approx_minority_neighbours(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
    slack: float = APPROXIMATE_SLACK,
) -> DataFrame:
    """Find approximate nearest neighbours in the minority class, pruning cells at the edge of the search radius."""
    return _find_contact_neighbours(
        _labelled_features(spark, source, appeal), training.neighbours, slack
    )


def smote_balance(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Oversample the minority class of the calibration contacts with SMOTE, increasing its weight in training.

    Returns all original rows plus the interpolated rows, which are flagged by ``is_synthetic``.
    """
    balanced = balance_classes(_labelled_features(spark, source, appeal), training)
    return balanced.selectExpr(
        "contact_id",
        "copy > 0 AS is_synthetic",
        "neighbour_id",
        "gap",
        *SIMILARITY_COLUMNS,
    )


def _members(spark: SparkSession, source: Source) -> DataFrame:
    return label_cohort(read_table(spark, source, "cohort"))


def _labelled_features(
    spark: SparkSession, source: Source, appeal: Appeal
) -> DataFrame:
    return checkpoint_to_shared_dir(
        read_features(spark, source, appeal).filter(IS_LABELLED)
    )


def _find_contact_neighbours(features: DataFrame, k: int, slack: float) -> DataFrame:
    points, _ = minority_points(
        features, "contact_id", "will_donate", SIMILARITY_COLUMNS
    )
    return nearest_neighbours(points, k, slack).withColumnRenamed("id", "contact_id")
