"""Stability selection (Meinshausen and Bühlmann, 2010) for the response model."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from almoner.config import Training
from almoner.functions.draws import uniform
from almoner.models.training import FittedModel, fit_response, get_response_strata
from almoner.runtime.staging import run_concurrently, create_local_dataframe

SCHEMA = (
    "term_name string, penalty double, resamples int, times_kept int, selection_rate double,"
    " positive_rate double, mean_coefficient double, coefficient_sd double, kept_on_all_rows boolean,"
    " lowest_penalty double, highest_penalty double"
)


def selection_stability(
    features: DataFrame, training: Training, resamples: int
) -> DataFrame:
    """Report how often the lasso selects each term when training is rerun on random 50% samples of the contacts.

    ``penalty`` is the value selected on the full data; ``lowest_penalty`` and ``highest_penalty`` give the range
    selected across the resamples.
    """
    rows = get_response_strata(features, training).rows
    resample_jobs = [
        partial(fit_resample, rows, training, number) for number in range(resamples)
    ]
    full_model, *models = run_concurrently(
        features.sparkSession, [partial(fit_response, rows, training), *resample_jobs]
    )
    penalties = [model.penalty for model in models if model.penalty is not None]
    report = [
        (
            term,
            full_model.penalty,
            resamples,
            *_summarise_coefficients(
                np.array([model.weights[term] for model in models])
            ),
            bool(full_model.weights[term]),
            min(penalties, default=None),
            max(penalties, default=None),
        )
        for term in training.response_terms
    ]
    return create_local_dataframe(features.sparkSession, report, SCHEMA)


def in_resample(number: int, seed: int) -> str:
    """Build a SQL predicate that selects the 50% of contacts in one resample, deterministically by contact ID."""
    return f"{uniform(seed, f'resample {number}', 'contact_id')} < 0.5"


def fit_resample(rows: DataFrame, training: Training, number: int) -> FittedModel:
    """Run neighbour search, oversampling, fold assignment, penalty selection and fitting within one resample."""
    return fit_response(rows.filter(in_resample(number, training.seed)), training)


def _summarise_coefficients(coefficients: np.ndarray) -> tuple:
    is_selected = coefficients != 0
    return (
        is_selected.sum(),
        is_selected.mean(),
        np.mean(coefficients > 0),
        coefficients.mean(),
        coefficients.std(),
    )
