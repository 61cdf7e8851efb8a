"""Jobs that train and evaluate the response and amount models."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, DEFAULT_TRAINING, Appeal, Training
from almoner.features.design import (
    IS_PAST_DONOR,
    filter_amount_examples,
    find_invalid_values,
    filter_response_examples,
)
from almoner.models.challenger import out_of_fold_probabilities
from almoner.models.scoring import linear_predictor, probability
from almoner.models.stability import selection_stability
from almoner.models.training import (
    ModelSpecification,
    amount_specification,
    fit_at_penalty,
    response_specification,
    split_for_response,
    train_amount,
    train_both,
    train_response,
    train_response_on,
)
from almoner.models.validation import cross_validate, fit_path, penalty_path
from almoner.operators.sampling import deal_folds
from almoner.plans.inputs import (
    read_amount_features,
    read_calibration_features,
    read_features,
)
from almoner.reports import fitting
from almoner.runtime.staging import checkpoint_to_shared_dir, run_concurrently
from almoner.sources.model_files import save_model, save_training_result
from almoner.sources.outputs import (
    Location,
    output_folder,
    write_report,
    overwrite_table,
)
from almoner.sources.tables import Source


def train_response_model(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Train the response model and return the predicted donation probability for every train and test row.

    Writes ``response_quarantine``, ``response_model.json`` with the penalty and test-set errors,
    ``response_coefficients`` and ``response_test_predictions``.
    """
    folder = output_folder(spark, output)
    features = read_calibration_features(spark, source, appeal)
    terms = response_specification(training).terms
    overwrite_table(
        find_invalid_values(features, terms, ["will_donate"]),
        folder,
        "response_quarantine",
    )
    result = train_response(features, training)
    save_training_result(result, folder)
    return result.predictions


def train_amount_model(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Train the gift amount model and return the prediction for every train and test row.

    Writes ``amount_quarantine``, ``amount_model.json`` with the penalty and test-set errors,
    ``amount_coefficients`` and ``amount_test_predictions``.
    """
    folder = output_folder(spark, output)
    terms = amount_specification(training).terms
    donors = checkpoint_to_shared_dir(
        read_amount_features(spark, source, appeal, terms).filter(IS_PAST_DONOR)
    )
    overwrite_table(
        find_invalid_values(donors, terms, ["final_amount"]),
        folder,
        "amount_quarantine",
    )
    result = train_amount(donors, training)
    save_training_result(result, folder)
    return result.predictions


def model_coefficients(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Train both models as the targeting job does, and return their coefficients."""
    features = read_calibration_features(spark, source, appeal)
    return fitting.coefficient_table(spark, train_both(features, training))


def holdout_errors(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Train both models as the targeting job does, and return their errors on the holdout set."""
    features = read_calibration_features(spark, source, appeal)
    return fitting.holdout_table(spark, train_both(features, training))


def penalty_grid(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Return the grid of candidate penalties for cross-validation.

    One row per model and step. The useful range depends on the data, so step 0 is the smallest penalty that
    shrinks all term coefficients to zero.
    """
    features = read_calibration_features(spark, source, appeal)

    def build_grid(specification: ModelSpecification, df: DataFrame) -> DataFrame:
        with specification.load(specification.design(df)) as examples:
            penalties = penalty_path(examples, specification.family, training.penalties)
        return fitting.grid_table(spark, specification.name, penalties)

    response_grid, amount_grid = run_concurrently(
        spark,
        [
            partial(
                build_grid,
                response_specification(training),
                filter_response_examples(features, training.response_terms),
            ),
            partial(
                build_grid,
                amount_specification(training),
                filter_amount_examples(features, training.amount_terms),
            ),
        ],
    )
    return response_grid.unionByName(amount_grid)


def term_correlations(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Compute pairwise correlations to check the response terms for collinearity.

    One row per pair of variables, including the label. The lasso may select either of two strongly correlated
    terms, so neither coefficient should be interpreted in isolation.
    """
    specification = response_specification()
    with specification.load(
        _response_design(spark, source, appeal, specification)
    ) as examples:
        moments = None if examples.is_empty else examples.moments
    return fitting.correlation_table(
        spark, (specification.label, *specification.terms), moments
    )


def response_lasso_fit(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    penalty: float = 0.002,
) -> DataFrame:
    """Fit the response model on all valid rows at a fixed penalty, save it and return its coefficients."""
    model = fit_at_penalty(
        response_specification(),
        filter_response_examples(read_features(spark, source, appeal)),
        penalty,
    )
    return save_model(spark, model, output_folder(spark, output))


def amount_elastic_net_fit(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
    penalty: float = 0.02,
) -> DataFrame:
    """Fit the amount model on all valid donor rows at a fixed penalty, save it and return its coefficients."""
    donors = _read_amount_examples(spark, source, appeal, training)
    model = fit_at_penalty(amount_specification(training), donors, penalty)
    return save_model(spark, model, output_folder(spark, output))


def response_penalty_path(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Compute the response model's regularisation path over decreasing penalties.

    One row per step and term. The terms whose coefficients become non-zero first are the strongest predictors.
    """
    specification = response_specification(training)
    with specification.load(
        _response_design(spark, source, appeal, specification)
    ) as examples:
        penalties = penalty_path(examples, specification.family, training.penalties)
        path = fit_path(examples, specification.family, penalties)
    return fitting.path_table(spark, map(specification.model, penalties, path))


def response_cv_curve(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Compute the response model's cross-validation error at each penalty.

    One row per penalty; training uses the one marked ``is_1se``. Writes ``response_folds`` and
    ``response_fold_losses``.
    """
    specification = response_specification(training)
    design = _response_design(spark, source, appeal, specification)
    return _validation_curve(
        specification, design, training, output_folder(spark, output)
    )


def amount_cv_curve(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Compute the amount model's cross-validation error at each penalty.

    One row per penalty; training uses the one marked ``is_min``. Writes ``amount_folds`` and
    ``amount_fold_losses``.
    """
    specification = amount_specification(training)
    design = specification.design(
        _read_amount_examples(spark, source, appeal, training)
    )
    return _validation_curve(
        specification, design, training, output_folder(spark, output)
    )


def oversampling_comparison(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Compare response models trained with and without oversampling on the same train/test split.

    Writes each variant's penalty and test-set metrics to ``oversampling_comparison.json``.
    """
    features = read_calibration_features(spark, source, appeal)
    split_df = split_for_response(features, training)
    variants = {"plain": replace(training, synthetic_copies=0), "oversampled": training}
    results = run_concurrently(
        spark,
        [
            partial(train_response_on, split_df, variant)
            for variant in variants.values()
        ],
    )
    models = {name: result.model for name, result in zip(variants, results)}
    metrics = {
        name: {"penalty": model.penalty} | model.holdout
        for name, model in models.items()
    }
    write_report(
        spark, metrics, output_folder(spark, output), "oversampling_comparison"
    )
    prob_exprs = [
        f"{probability(linear_predictor(model.weights))} AS {name}_prob"
        for name, model in models.items()
    ]
    return split_df.selectExpr("contact_id", "will_donate", "split", *prob_exprs)


def nonlinear_response_challenger(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Compute out-of-fold probabilities to test whether interactions and nonlinearities improve on the linear model."""
    return out_of_fold_probabilities(read_features(spark, source, appeal), training)


def term_selection_stability(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
    resamples: int = 30,
) -> DataFrame:
    """Run stability selection to measure how consistently the lasso selects each term.

    One row per response term, summarising its coefficient over random 50% subsamples of the contacts. Each
    subsample is oversampled independently and tunes its own penalty, so it costs about half a training run.
    """
    features = read_calibration_features(spark, source, appeal)
    return selection_stability(features, training, resamples)


def _response_design(
    spark: SparkSession, source: Source, appeal: Appeal, response: ModelSpecification
) -> DataFrame:
    return response.design(
        filter_response_examples(read_features(spark, source, appeal), response.terms)
    )


def _read_amount_examples(
    spark: SparkSession, source: Source, appeal: Appeal, training: Training
) -> DataFrame:
    terms = amount_specification(training).terms
    return filter_amount_examples(
        read_amount_features(spark, source, appeal, terms), terms
    )


def _validation_curve(
    specification: ModelSpecification,
    design: DataFrame,
    training: Training,
    folder: str,
) -> DataFrame:
    spark = design.sparkSession
    design_with_folds = deal_folds(
        design, ["contact_id"], training.folds, training.seed
    )
    with specification.load(design_with_folds) as examples:
        penalties = penalty_path(examples, specification.family, training.penalties)
        curve = cross_validate(
            examples, specification.family, penalties, training.folds
        )
    overwrite_table(
        design_with_folds.select("contact_id", "fold"),
        folder,
        f"{specification.name}_folds",
    )
    overwrite_table(
        fitting.fold_loss_table(spark, curve).coalesce(1),
        folder,
        f"{specification.name}_fold_losses",
    )
    return fitting.curve_table(spark, curve)
