"""Select the regularisation penalty by cross-validation."""

from dataclasses import dataclass

import numpy as np

from almoner.models.examples import TrainingExamples
from almoner.models.families import ModelFamily

# Ratio of the smallest to the largest penalty in the grid. The second applies when terms outnumber rows.
MIN_PENALTY_RATIO = 1e-4
MIN_PENALTY_RATIO_FEW_ROWS = 1e-2


def penalty_path(
    examples: TrainingExamples, family: ModelFamily, num_penalties: int
) -> np.ndarray:
    """Return a geometrically decreasing penalty grid, starting at the smallest penalty that zeroes all coefficients.

    The grid is empty if there are no rows, or if the label or all terms are constant.
    """
    if examples.is_empty:
        return np.empty(0)
    moments = examples.moments
    if not (moments.varies[0] and moments.varies[1:].any()):
        return np.empty(0)
    max_penalty = (
        np.max(np.abs(moments.covariance[0, 1:]) / moments.scale[1:]) / family.alpha
    )
    min_ratio = (
        MIN_PENALTY_RATIO_FEW_ROWS
        if moments.count < len(moments.mean) - 1
        else MIN_PENALTY_RATIO
    )
    return max_penalty * min_ratio ** np.linspace(0, 1, num_penalties)


def fit_path(
    examples: TrainingExamples, family: ModelFamily, penalties: np.ndarray
) -> np.ndarray:
    """Fit the regularisation path on all rows. Return one row of coefficients per penalty, intercept first."""
    if not len(penalties):
        return np.empty((0, 0))
    return family.fit(examples, examples.every_fold, penalties).coefficients[0]


@dataclass(frozen=True)
class ValidationCurve:
    """Cross-validation error along a decreasing penalty grid.

    Attributes:
        penalties: The penalties evaluated.
        coefficients: Coefficients fitted on all rows, one row per penalty.
        fold_sizes: Number of rows in each fold.
        fold_losses: Out-of-fold mean squared error, indexed by fold and penalty.
    """

    penalties: np.ndarray
    coefficients: np.ndarray
    fold_sizes: np.ndarray
    fold_losses: np.ndarray

    @property
    def mean_loss(self) -> np.ndarray:
        return np.average(self.fold_losses, axis=0, weights=self.fold_sizes)

    @property
    def standard_error(self) -> np.ndarray:
        variance = np.average(
            (self.fold_losses - self.mean_loss) ** 2, axis=0, weights=self.fold_sizes
        )
        return np.sqrt(variance / (len(self.fold_sizes) - 1))

    @property
    def best_step(self) -> int:
        """Index of the penalty with the lowest mean loss. Ties go to the largest penalty."""
        return int(np.argmin(self.mean_loss))

    @property
    def simplest_good_step(self) -> int:
        """Index of the largest penalty whose mean loss is within one standard error of the minimum."""
        loss_threshold = (
            self.mean_loss[self.best_step] + self.standard_error[self.best_step]
        )
        return int(np.argmax(self.mean_loss <= loss_threshold))


def cross_validate(
    examples: TrainingExamples,
    family: ModelFamily,
    penalties: np.ndarray,
    num_folds: int,
) -> ValidationCurve:
    """Run k-fold cross-validation over ``penalties``, warm-starting each fold from the fit on all rows."""
    if not len(penalties):
        return ValidationCurve(
            penalties, np.empty((0, 0)), np.ones(num_folds), np.empty((num_folds, 0))
        )
    holdout_mask = np.eye(len(examples.fold_sizes), dtype=bool)
    coefficients = fit_path(examples, family, penalties)
    fold_losses = family.fit(
        examples, ~holdout_mask, penalties, start=coefficients
    ).held_out_error
    return ValidationCurve(penalties, coefficients, examples.fold_sizes, fold_losses)
