"""Challenger response model with interaction and quadratic terms, for comparison with the linear model."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct

from almoner.config import Training
from almoner.features.design import filter_response_examples, term_expr
from almoner.functions.numbers import signed_log
from almoner.models.examples import TrainingExamples, load_examples
from almoner.models.families import Standardiser, base_log_odds
from almoner.models.newton import Objectives, minimise
from almoner.models.scoring import probability
from almoner.models.training import response_specification
from almoner.operators.sampling import deal_folds
from almoner.runtime.staging import checkpoint_to_shared_dir, run_concurrently

# Ridge penalties apply to the summed log likelihood, so their effect shrinks as the row count grows. Second-order
# terms are penalised much more than linear ones, so the model stays near linear unless the data supports them.
LINEAR_RIDGE_PENALTY = 5.0
INTERACTION_RIDGE_PENALTY = 500.0
# Tight enough that a fold's model does not depend on its warm start.
TOLERANCE = 1e-13


@dataclass(frozen=True)
class _QuadraticBasis:
    """Basis expansion into the intercept, the standardised terms, and their squares and pairwise products."""

    standardiser: Standardiser

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        linear = self.standardiser(terms)
        return np.hstack([linear, _pairwise_products(linear[:, 1:])])

    @property
    def ridge(self) -> np.ndarray:
        """The ridge penalty for each basis column."""
        num_terms = len(self.standardiser.mean)
        return np.repeat(
            [0.0, LINEAR_RIDGE_PENALTY, INTERACTION_RIDGE_PENALTY],
            [1, num_terms, num_terms * (num_terms + 1) // 2],
        )


def _pairwise_products(columns: np.ndarray) -> np.ndarray:
    return np.hstack(
        [columns[:, [i]] * columns[:, i:] for i in range(columns.shape[1])]
    )


def out_of_fold_probabilities(features: DataFrame, training: Training) -> DataFrame:
    """Predict each usable calibration contact's response probability with a model fitted on the other folds.

    The model is a second-order ridge logistic regression on the response terms. The terms are
    log-transformed first, so that a few very large donations do not dominate the squared terms.
    """
    terms = response_specification(training).terms
    log_exprs = [f"{signed_log(term_expr(term))} AS {term}" for term in terms]
    design_df = checkpoint_to_shared_dir(
        filter_response_examples(features, terms).selectExpr(
            "contact_id", "will_donate", *log_exprs
        )
    )
    folds_df = checkpoint_to_shared_dir(
        deal_folds(design_df, ["contact_id"], training.folds, training.seed)
    )
    with load_examples(folds_df, ["contact_id"], "will_donate", terms) as examples:
        models = _fit_fold_models(examples, features.sparkSession)

    @pandas_udf("double")
    def predict_log_odds(fold: pd.Series, values: pd.DataFrame) -> pd.Series:
        result = pd.Series(np.nan, fold.index)
        for fold_id, (basis, coefficients) in enumerate(models, start=1):
            result[fold == fold_id] = (
                basis(values[fold == fold_id].to_numpy()) @ coefficients[0]
            )
        return result

    scored_df = folds_df.withColumn(
        "log_odds", predict_log_odds("fold", struct(*terms))
    )
    return scored_df.selectExpr(
        "contact_id", "will_donate", "fold", f"{probability('log_odds')} AS prob"
    )


def _fit_fold_models(
    examples: TrainingExamples, spark: SparkSession
) -> list[tuple[_QuadraticBasis, np.ndarray]]:
    """Fit one model per fold, standardising the terms with statistics from the other folds only.

    Each objective has a unique minimum, so warm-starting from the full-data fit only reduces the number of passes.
    """

    def fit(
        subset: np.ndarray, start: np.ndarray | None = None
    ) -> tuple[_QuadraticBasis, np.ndarray]:
        moments = examples.moments_of(subset)
        basis = _QuadraticBasis(Standardiser.of_terms(moments))
        if start is None:
            start = basis(moments.mean[None, 1:]) * base_log_odds(examples)
        ridge = basis.ridge[None] / moments.count
        objectives = Objectives(subset[None], np.zeros_like(ridge), ridge)
        return basis, minimise(examples, basis, objectives, start, TOLERANCE)[0]

    _, warm_start = fit(examples.every_fold[0])
    subsets = ~np.eye(len(examples.fold_sizes), dtype=bool)
    return run_concurrently(
        spark, [partial(fit, subset, warm_start) for subset in subsets]
    )
