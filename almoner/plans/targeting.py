"""Jobs that score contacts and select which to solicit."""

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, DEFAULT_TRAINING, Appeal, Training
from almoner.features.design import find_invalid_values
from almoner.models.scoring import CURRENT, score_unlabelled_contacts
from almoner.models.training import (
    amount_specification,
    to_scorecard,
    response_specification,
    train_amount,
    train_response,
)
from almoner.plans.inputs import read_features, read_scores
from almoner.reports.planning import mailing_size
from almoner.runtime.staging import checkpoint_to_shared_dir, run_concurrently
from almoner.sources.decision_file import read_decision_file, write_decision_file
from almoner.sources.model_files import load_models, new_run_id, save_training_result
from almoner.sources.outputs import (
    Location,
    export_table,
    output_folder,
    write_report,
    overwrite_table,
)
from almoner.sources.tables import Source


def campaign_targeting(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Run the end-to-end targeting pipeline, from source tables to solicitation decisions.

    Trains the models on the calibration contacts and scores the remaining contacts. Writes
    ``quarantine``, both models with their coefficients and test predictions, ``scores``, the sorted
    ``decisions`` and ``summary.json``. All sampling is seeded and every output is overwritten, so an
    interrupted run can safely be rerun.
    """
    folder = output_folder(spark, output)
    run_id = new_run_id()
    terms = (
        response_specification(training).terms + amount_specification(training).terms
    )
    features = checkpoint_to_shared_dir(
        read_features(spark, source, appeal, check_key=True)
    )
    _, response_model, amount_model = run_concurrently(
        spark,
        [
            lambda: overwrite_table(
                find_invalid_values(features, terms), folder, "quarantine"
            ),
            lambda: save_training_result(
                train_response(features, training), folder, run_id
            ),
            lambda: save_training_result(
                train_amount(features, training), folder, run_id
            ),
        ],
    )
    return _write_scoring_outputs(
        score_unlabelled_contacts(
            features, to_scorecard(response_model, amount_model), appeal.cost
        ),
        folder,
        appeal,
    )


def score_campaign(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
) -> DataFrame:
    """Score the appeal with a stored scorecard, without training. Writes ``scores`` and ``summary.json``."""
    folder = output_folder(spark, output)
    scores = overwrite_table(
        read_scores(spark, source, appeal, scorecard), folder, "scores"
    )
    _write_summary(scores, folder, appeal)
    return scores


def score_with_saved_models(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    models: Location,
    appeal: Appeal = DEFAULT_APPEAL,
) -> DataFrame:
    """Score the appeal with the response and amount models saved in the ``models`` folder.

    Writes ``scores``, ``decisions`` and ``summary.json``. Fails before writing if either model is missing or
    incomplete, or if the models come from different runs.
    """
    folder = output_folder(spark, output)
    scorecard = load_models(spark, models)
    return _write_scoring_outputs(
        score_unlabelled_contacts(
            read_features(spark, source, appeal, check_key=True), scorecard, appeal.cost
        ),
        folder,
        appeal,
    )


def decision_file_export(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
) -> DataFrame:
    """Export a stored scorecard's decisions to ``decisions`` as sorted text files, and read them back."""
    folder = output_folder(spark, output)
    decisions = read_scores(spark, source, appeal, scorecard).select(
        "contact_id", "solicit"
    )
    write_decision_file(checkpoint_to_shared_dir(decisions), folder)
    return read_decision_file(spark, folder)


def predictions_export(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
) -> DataFrame:
    """Export a stored scorecard's predictions to ``predictions`` as CSV for spreadsheets, and read them back."""
    scores = read_scores(spark, source, appeal, scorecard)
    return export_table(scores, output_folder(spark, output), "predictions", "csv")


def solicit_count(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
) -> DataFrame:
    """Count the contacts that a stored scorecard would solicit, without writing any output."""
    return mailing_size(read_scores(spark, source, appeal, scorecard))


def _write_scoring_outputs(scores: DataFrame, folder: str, appeal: Appeal) -> DataFrame:
    saved_scores = overwrite_table(scores, folder, "scores")
    write_decision_file(saved_scores, folder)
    _write_summary(saved_scores, folder, appeal)
    return saved_scores


def _write_summary(scores: DataFrame, folder: str, appeal: Appeal) -> None:
    metrics = mailing_size(scores).first().asDict()
    write_report(
        scores.sparkSession,
        {"as_of": str(appeal.as_of), "cost": appeal.cost} | metrics,
        folder,
        "summary",
    )
