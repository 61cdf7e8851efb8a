"""Model fitting results as DataFrames. Their size depends on terms, folds and penalties, not on data volume."""

from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from almoner.models.training import FittedModel
from almoner.models.validation import ValidationCurve
from almoner.operators.moments import Moments
from almoner.runtime.staging import create_local_dataframe


def coefficient_table(spark: SparkSession, models: Iterable[FittedModel]) -> DataFrame:
    """Return one coefficient row per model and term."""
    rows = [
        (model.model_name, model.penalty, *term_weight)
        for model in models
        for term_weight in model.weights.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "model_name string, penalty double, term_name string, coefficient double",
    )


def holdout_table(spark: SparkSession, models: Iterable[FittedModel]) -> DataFrame:
    """Return one row per model and holdout metric."""
    rows = [
        (model.model_name, *metric)
        for model in models
        for metric in model.holdout.items()
    ]
    return create_local_dataframe(
        spark, rows, "model_name string, figure string, value double"
    )


def grid_table(
    spark: SparkSession, model_name: str, penalties: np.ndarray
) -> DataFrame:
    """Return one row per value in a model's penalty grid."""
    rows = [(model_name, step, penalty) for step, penalty in enumerate(penalties)]
    return create_local_dataframe(
        spark, rows, "model_name string, step int, penalty double"
    )


def correlation_table(
    spark: SparkSession, names: Sequence[str], moments: Moments | None
) -> DataFrame:
    """Return the correlation of each pair of variables in ``moments``; null if either is constant or there are no rows."""
    row_count = moments.count if moments else 0
    has_variance = moments.varies if moments else np.zeros(len(names), dtype=bool)
    rows = [
        (
            names[a],
            names[b],
            row_count,
            moments.correlation[a, b] if has_variance[a] and has_variance[b] else None,
        )
        for a, b in combinations(np.argsort(names), 2)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "term_a string, term_b string, row_count bigint, correlation double",
    )


def path_table(spark: SparkSession, models: Iterable[FittedModel]) -> DataFrame:
    """Return one coefficient row per regularisation path step and term."""
    rows = [
        (step, term, model.penalty, weight)
        for step, model in enumerate(models)
        for term, weight in model.weights.items()
    ]
    return create_local_dataframe(
        spark, rows, "step int, term_name string, penalty double, coefficient double"
    )


def curve_table(spark: SparkSession, curve: ValidationCurve) -> DataFrame:
    """Return each penalty's mean loss and standard error, flagging the minimum-loss and one-standard-error choices."""
    rows = [
        (step, *stats, step == curve.best_step, step == curve.simplest_good_step)
        for step, stats in enumerate(
            zip(curve.penalties, curve.mean_loss, curve.standard_error)
        )
    ]
    return create_local_dataframe(
        spark,
        rows,
        "step int, penalty double, cvm double, cvsd double, is_min boolean, is_1se boolean",
    )


def fold_loss_table(spark: SparkSession, curve: ValidationCurve) -> DataFrame:
    """Return the loss per fold and penalty, from which the validation curve is derived."""
    rows = [
        (fold + 1, step, curve.penalties[step], curve.fold_sizes[fold], loss)
        for (fold, step), loss in np.ndenumerate(curve.fold_losses)
    ]
    return create_local_dataframe(
        spark, rows, "fold int, step int, penalty double, fold_rows bigint, loss double"
    )
