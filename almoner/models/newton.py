"""Batched solver that fits many penalised logistic regressions in a few shared passes over the data.

Cross-validating 100 penalties on 10 folds requires 1,100 models. Fitting them one by one would
scan the data tens of thousands of times. Instead, one Spark job aggregates the loss, gradient and Hessian
of every unconverged model, and each model then takes a proximal Newton step (Lee, Sun and Saunders,
2014). The size of a job's result depends on the number of models and terms, never on the row count.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np

from almoner.models.examples import TrainingExamples
from almoner.models.quadratic import solve_lasso
from almoner.operators.moments import split_by_group

# A model has converged when the next step's predicted improvement in mean log likelihood is below this.
TOLERANCE = 1e-9
# The Hessian is the expensive part of a pass. It is reused while the predicted decrease is small and shrinking fast.
SMALL_PREDICTED_DECREASE = 1e-5
FAST_CONVERGENCE_RATIO = 50
# A step whose predicted decrease is below this multiple of the tolerance is probably the last, so it needs no new Hessian.
LAST_STEP_TOLERANCES = 200
# With a stale Hessian, convergence requires a predicted decrease below the tolerance divided by this factor.
CONVERGENCE_MARGIN = 4
MAX_PASSES = 300
# Rows are processed in chunks of about this many values, which fit in one core's CPU cache.
VALUES_PER_CHUNK = 2**16
# With fewer rows per chunk, accumulating the Hessian would cost as much as computing it.
MIN_ROWS_WITH_HESSIAN = 512
# Log odds are clipped here, where the probability already rounds to 1 in double precision.
MAX_LOG_ODDS = 40.0
# The odds of this many rows are multiplied before taking one logarithm. This cannot overflow, even at MAX_LOG_ODDS.
ROWS_PER_LOG_PRODUCT = 16

Basis = Callable[[np.ndarray], np.ndarray]
"""Maps a block of terms to a design matrix whose first column is all ones."""


@dataclass(frozen=True)
class Objectives:
    """One objective per model: mean negative log likelihood + ``lasso·|b|`` + ``ridge·b² / 2`` on its training folds."""

    subsets: np.ndarray
    lasso: np.ndarray
    ridge: np.ndarray

    def penalty(self, models: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        l1_weights = np.where(coefficients == 0, 0.0, self.lasso[models])
        return (
            l1_weights * np.abs(coefficients) + self.ridge[models] * coefficients**2 / 2
        ).sum(axis=1)


class _LossStats(NamedTuple):
    """Sums with one row per model. ``curvature`` is the Hessian's upper triangle, with no columns if it was skipped."""

    loss: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray
    squared_error: np.ndarray


def _merge_stats(left: _LossStats, right: _LossStats) -> _LossStats:
    return _LossStats(*map(np.add, left, right))


def minimise(
    examples: TrainingExamples,
    basis: Basis,
    objectives: Objectives,
    start: np.ndarray,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit all models and return each one's coefficients and sum of squared errors on its held-out folds."""
    num_models, width = start.shape
    train_sizes = objectives.subsets @ examples.fold_sizes
    candidate = np.where(np.isinf(objectives.lasso), 0.0, start)
    best = candidate.copy()
    best_objective = np.full(num_models, np.inf)
    held_out_error = np.zeros(num_models)
    hessian = np.zeros((num_models, width, width))
    predicted_decrease = np.full(num_models, np.inf)
    refresh_hessian = True

    def aggregate_stats(models: np.ndarray, with_hessian: bool) -> _LossStats:
        return examples.blocks.aggregate(
            _LossAggregator(
                basis, candidate[models], objectives.subsets[models], with_hessian
            ),
            _merge_stats,
        )

    for _ in range(MAX_PASSES):
        unconverged = np.flatnonzero(predicted_decrease > tolerance)
        previous_decrease = predicted_decrease.max()
        if not len(unconverged):
            return best, held_out_error
        defer_hessian = (
            refresh_hessian
            and np.median(predicted_decrease[unconverged])
            < LAST_STEP_TOLERANCES * tolerance
        )
        stats = aggregate_stats(unconverged, refresh_hessian and not defer_hessian)
        objective = stats.loss / train_sizes[unconverged] + objectives.penalty(
            unconverged, candidate[unconverged]
        )
        improved = objective <= best_objective[unconverged]

        rejected = unconverged[~improved]
        candidate[rejected] = (candidate[rejected] + best[rejected]) / 2
        predicted_decrease[rejected] /= 2

        accepted = unconverged[improved]
        best[accepted], best_objective[accepted] = (
            candidate[accepted],
            objective[improved],
        )
        held_out_error[accepted] = stats.squared_error[improved]
        gradient = stats.gradient[improved] / train_sizes[accepted, None]
        if defer_hessian:
            _, remaining_decrease = _newton_step(
                objectives, accepted, best[accepted], gradient, hessian[accepted]
            )
            if len(
                to_refresh := accepted[
                    remaining_decrease > tolerance / CONVERGENCE_MARGIN
                ]
            ):
                hessian[to_refresh] = _to_symmetric_matrix(
                    aggregate_stats(to_refresh, True).curvature
                    / train_sizes[to_refresh, None],
                    width,
                )
        elif refresh_hessian:
            hessian[accepted] = _to_symmetric_matrix(
                stats.curvature[improved] / train_sizes[accepted, None], width
            )
        candidate[accepted], predicted_decrease[accepted] = _newton_step(
            objectives, accepted, best[accepted], gradient, hessian[accepted]
        )
        refresh_hessian = predicted_decrease.max() > min(
            SMALL_PREDICTED_DECREASE, previous_decrease / FAST_CONVERGENCE_RATIO
        )
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )


def _newton_step(
    objectives: Objectives,
    models: np.ndarray,
    current: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimiser of each model's quadratic approximation and the predicted decrease in its objective."""
    ridge = objectives.ridge[models]
    regularised_hessian = hessian + ridge[:, :, None] * np.eye(current.shape[1])
    minimiser = solve_lasso(
        regularised_hessian,
        gradient + ridge * current,
        objectives.lasso[models],
        current,
    )
    step = minimiser - current
    loss_change = np.einsum(
        "mi,mi->m", gradient + np.einsum("mij,mj->mi", hessian, step) / 2, step
    )
    return (
        minimiser,
        objectives.penalty(models, current)
        - objectives.penalty(models, minimiser)
        - loss_change,
    )


@cache
def _upper_triangle_indices(width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(width)


def _to_symmetric_matrix(upper: np.ndarray, width: int) -> np.ndarray:
    rows, columns = _upper_triangle_indices(width)
    matrices = np.empty((len(upper), width, width))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper
    return matrices


class _LossAggregator:
    """Aggregates loss statistics over a block. Models with identical coefficients are evaluated only once."""

    def __init__(
        self,
        basis: Basis,
        coefficients: np.ndarray,
        subsets: np.ndarray,
        with_hessian: bool,
    ) -> None:
        self.basis = basis
        self.subsets = subsets
        self.with_curvature = with_hessian
        self.points, self.point_of_model = np.unique(
            coefficients, axis=0, return_inverse=True
        )

    def __call__(self, block: np.ndarray) -> _LossStats:
        return reduce(
            _merge_stats,
            (self._credit(fold, rows) for fold, rows in split_by_group(block)),
        )

    def _credit(self, fold: int, rows: np.ndarray) -> _LossStats:
        """Compute one fold's training statistics for the models that train on it, and held-out error for the rest."""
        # Negate the rows of class 0, so that each dot product is the log odds of the row's true class.
        signed_rows = self.basis(rows[:, 1:]) * (2 * rows[:, :1] - 1)
        stats = _LossStats(
            *(stat[self.point_of_model] for stat in self._evaluate(signed_rows))
        )
        is_train = self.subsets[:, fold - 1]
        stats.loss[~is_train] = stats.gradient[~is_train] = stats.curvature[
            ~is_train
        ] = stats.squared_error[is_train] = 0
        return stats

    def _evaluate(self, signed_rows: np.ndarray) -> _LossStats:
        """Compute the loss statistics for each distinct coefficient vector.

        All chunks reuse one buffer, because allocating memory costs more than computing the sums.
        """
        num_points, width = self.points.shape
        min_rows = (
            MIN_ROWS_WITH_HESSIAN if self.with_curvature else ROWS_PER_LOG_PRODUCT
        )
        chunk_size = max(
            VALUES_PER_CHUNK
            // (num_points + width)
            // ROWS_PER_LOG_PRODUCT
            * ROWS_PER_LOG_PRODUCT,
            min_rows,
        )
        coefficients = np.ascontiguousarray(self.points.T)
        buffer = np.empty((chunk_size, num_points))
        loss = np.zeros(num_points)
        squared_error = np.zeros(num_points)
        gradient = np.zeros((width, num_points))
        hessian = np.zeros(
            (num_points, width * (width + 1) // 2 if self.with_curvature else 0)
        )
        for start in range(0, len(signed_rows), chunk_size):
            chunk = signed_rows[start : start + chunk_size]
            log_odds = np.matmul(chunk, coefficients, out=buffer[: len(chunk)])
            if log_odds.max() > MAX_LOG_ODDS:
                np.minimum(log_odds, MAX_LOG_ODDS, out=log_odds)
            summed_log_odds = log_odds.sum(axis=0)
            one_plus_odds = np.exp(log_odds, out=log_odds)
            one_plus_odds += 1
            loss += _sum_logs(one_plus_odds) - summed_log_odds
            residual = np.divide(1, one_plus_odds, out=one_plus_odds)
            gradient -= chunk.T @ residual
            squared_error += np.einsum("im,im->m", residual, residual)
            if self.with_curvature:
                residual *= 1 - residual
                hessian += _weighted_gram_matrices(chunk, residual.T)
        return _LossStats(loss, gradient.T, hessian, squared_error)


def _sum_logs(factors: np.ndarray) -> np.ndarray:
    """Return the sum of the logarithms in each column."""
    num_batched = len(factors) - len(factors) % ROWS_PER_LOG_PRODUCT
    products = (
        factors[:num_batched]
        .reshape(ROWS_PER_LOG_PRODUCT, -1, factors.shape[1])
        .prod(axis=0)
    )
    return np.log(products).sum(axis=0) + np.log(factors[num_batched:]).sum(axis=0)


def _weighted_gram_matrices(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the upper triangle of ``columns' · diag(w) · columns`` for each row ``w`` of ``weights``."""
    row_indices, col_indices = _upper_triangle_indices(columns.shape[1])
    if len(weights) > columns.shape[1]:
        transposed = np.ascontiguousarray(columns.T)
        products = np.empty((len(row_indices), len(columns)))
        for column, start in enumerate(np.flatnonzero(row_indices == col_indices)):
            trailing_columns = transposed[column:]
            np.multiply(
                transposed[column],
                trailing_columns,
                out=products[start : start + len(trailing_columns)],
            )
        return weights @ products.T
    scaled = (columns * sqrt_weights[:, None] for sqrt_weights in np.sqrt(weights))
    return np.stack(
        [(matrix.T @ matrix)[row_indices, col_indices] for matrix in scaled]
    )
