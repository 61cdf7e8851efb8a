"""Lasso logistic and elastic net regression, each fitted for many penalties and training subsets at once.

Both follow Friedman, Hastie and Tibshirani (2010): terms are penalised on the scale of their
population standard deviation in the training subset, the intercept is not penalised, and
coefficients are reported on the original scale, with exactly 0 for constant and dropped terms.
"""

from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np

from almoner.errors import InputError
from almoner.models.examples import TrainingExamples
from almoner.models.newton import TOLERANCE, Objectives, minimise
from almoner.models.quadratic import solve_lasso
from almoner.operators.moments import Moments

# Subset refits are warm-started near their minimum and only rank penalties or terms, so a looser tolerance is enough.
REFIT_TOLERANCE = 1e-7


class FitResults(NamedTuple):
    """Fit results indexed by subset and penalty.

    Attributes:
        coefficients: The intercept, followed by one coefficient per term.
        held_out_error: Mean squared error on the rows outside the subset; 0 if there are none.
    """

    coefficients: np.ndarray
    held_out_error: np.ndarray


class ModelFamily(Protocol):
    """A loss function and a penalty. ``alpha`` is the elastic net mixing parameter (L1 ratio)."""

    alpha: float

    def intercept(self, examples: TrainingExamples) -> float:
        """Return the intercept of the intercept-only model."""

    def fit(
        self,
        examples: TrainingExamples,
        subsets: np.ndarray,
        penalties: np.ndarray,
        start: np.ndarray | None = None,
    ) -> FitResults:
        """Fit every subset at every penalty. ``start`` is a warm start per penalty and only reduces the number of passes."""


@dataclass(frozen=True)
class Standardiser:
    """Converts terms and coefficients between the original scale and zero mean, unit variance."""

    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def of_terms(cls, moments: Moments) -> "Standardiser":
        return cls(moments.mean[1:], moments.scale[1:])

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(terms)), (terms - self.mean) / self.scale])

    def to_own_scale(self, coefficients: np.ndarray) -> np.ndarray:
        slopes = coefficients[:, 1:] / self.scale
        return np.column_stack([coefficients[:, 0] - slopes @ self.mean, slopes])

    def from_own_scale(self, coefficients: np.ndarray) -> np.ndarray:
        slopes = coefficients[:, 1:]
        return np.column_stack(
            [coefficients[:, 0] + slopes @ self.mean, slopes * self.scale]
        )


def base_log_odds(examples: TrainingExamples) -> float:
    """Return the log odds of the positive class rate."""
    if not examples.moments.varies[0]:
        raise InputError("a logistic model needs rows of both classes")
    positive_rate = examples.moments.mean[0]
    return float(np.log(positive_rate / (1 - positive_rate)))


class LassoLogistic:
    """Logistic regression of a 0/1 label with a lasso penalty."""

    alpha = 1.0

    def intercept(self, examples: TrainingExamples) -> float:
        return base_log_odds(examples)

    def fit(
        self,
        examples: TrainingExamples,
        subsets: np.ndarray,
        penalties: np.ndarray,
        start: np.ndarray | None = None,
    ) -> FitResults:
        standardiser = Standardiser.of_terms(examples.moments)
        tolerance = TOLERANCE if start is None else REFIT_TOLERANCE
        if start is None:
            start = self._first_guess(examples, penalties)
        l1_weights = np.vstack(
            [
                self._weights(examples.moments_of(subset), standardiser, penalties)
                for subset in subsets
            ]
        )
        objectives = Objectives(
            np.repeat(subsets, len(penalties), axis=0),
            l1_weights,
            np.zeros_like(l1_weights),
        )
        warm_starts = np.tile(standardiser.from_own_scale(start), (len(subsets), 1))
        coefficients, errors = minimise(
            examples, standardiser, objectives, warm_starts, tolerance
        )
        held_out_counts = np.maximum(~subsets @ examples.fold_sizes, 1)
        return FitResults(
            standardiser.to_own_scale(coefficients).reshape(
                len(subsets), len(penalties), -1
            ),
            errors.reshape(len(subsets), -1) / held_out_counts[:, None],
        )

    @staticmethod
    def _first_guess(examples: TrainingExamples, penalties: np.ndarray) -> np.ndarray:
        """Compute initial coefficients as the first Newton step from the intercept-only model.

        That step is a rescaled least-squares lasso, so it needs no pass over the data.
        """
        intercept = base_log_odds(examples)
        means = examples.moments.mean
        linear_coefs = (
            ElasticNet(alpha=1.0)
            .fit(examples, examples.every_fold, penalties)
            .coefficients[0]
        )
        slopes = linear_coefs[:, 1:] / (means[0] * (1 - means[0]))
        return np.column_stack([intercept - slopes @ means[1:], slopes])

    @staticmethod
    def _weights(
        moments: Moments, standardiser: Standardiser, penalties: np.ndarray
    ) -> np.ndarray:
        """Scale the L1 penalties by the subset's standard deviations, since all subsets share one standardiser."""
        weights = np.where(
            moments.varies[1:],
            np.outer(penalties, moments.scale[1:] / standardiser.scale),
            np.inf,
        )
        return np.column_stack([np.zeros(len(penalties)), weights])


@dataclass(frozen=True)
class ElasticNet:
    """Least squares with lasso and ridge penalties; the ridge penalty is divided by the label's standard deviation.

    The fit and its held-out error are computed from the per-fold moments, with no further pass over the data.
    """

    alpha: float

    def intercept(self, examples: TrainingExamples) -> float:
        return float(examples.moments.mean[0])

    def fit(
        self,
        examples: TrainingExamples,
        subsets: np.ndarray,
        penalties: np.ndarray,
        start: np.ndarray | None = None,
    ) -> FitResults:
        paths = [
            self._path(examples.moments_of(subset), penalties) for subset in subsets
        ]
        errors = [
            self._error(path, examples.moments_of(~subset))
            for path, subset in zip(paths, subsets)
        ]
        return FitResults(np.array(paths), np.array(errors))

    def _path(self, moments: Moments, penalties: np.ndarray) -> np.ndarray:
        zeros = np.zeros((len(penalties), len(moments.mean) - 1))
        ridge = penalties * (1 - self.alpha) / moments.scale[0]
        hessian = moments.correlation[1:, 1:] + ridge[:, None, None] * np.eye(
            zeros.shape[1]
        )
        l1_weights = np.where(
            moments.varies[1:], self.alpha * penalties[:, None], np.inf
        )
        slopes = solve_lasso(
            hessian,
            zeros - moments.covariance[0, 1:] / moments.scale[1:],
            l1_weights,
            zeros,
        )
        intercepts = np.full(len(penalties), moments.mean[0])
        return Standardiser.of_terms(moments).to_own_scale(
            np.column_stack([intercepts, slopes])
        )

    @staticmethod
    def _error(path: np.ndarray, moments: Moments | None) -> np.ndarray:
        if moments is None:
            return np.zeros(len(path))
        residual_coefs = np.column_stack([np.ones(len(path)), -path[:, 1:]])
        bias = residual_coefs @ moments.mean - path[:, 0]
        return (
            np.einsum("mi,ij,mj->m", residual_coefs, moments.covariance, residual_coefs)
            + bias**2
        )
