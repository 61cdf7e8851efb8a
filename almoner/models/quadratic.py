"""Active-set solver that computes lasso coefficients from aggregated statistics."""

import numpy as np

# A term enters the active set only if its gradient exceeds its penalty by more than rounding error.
ACTIVE_SET_MARGIN = 1e-10
# A small proximal penalty towards the starting point, which keeps the system solvable with collinear terms.
DAMPING = 1e-10
STEPS_PER_TERM = 20


def solve_lasso(
    hessian: np.ndarray, gradient: np.ndarray, l1_weights: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise ``gradient·d + d·hessian·d / 2 + l1_weights·|b|`` over ``b = start + d``, for a batch of problems.

    Uses an active-set method: solve exactly for the active terms, truncate the step where a coefficient would
    change sign and drop that term, otherwise add the inactive term that most violates the optimality conditions.
    Unlike coordinate descent, it does not slow down on nearly collinear terms. An L1 weight of 0 leaves a term
    unpenalised, and an infinite weight fixes it at 0.
    """
    identity = np.eye(start.shape[1])
    hessian = hessian + DAMPING * identity
    linear_term = np.einsum("mij,mj->mi", hessian, start) - gradient
    solution = np.where(np.isinf(l1_weights), 0.0, start)
    all_signs = np.sign(solution)
    unsolved = np.arange(len(start))
    for _ in range(STEPS_PER_TERM * len(identity)):
        matrix = hessian[unsolved]
        weights = l1_weights[unsolved]
        current = solution[unsolved]
        signs = all_signs[unsolved]

        is_active = (signs != 0) | (weights == 0)
        lhs = np.where(is_active[:, :, None] & is_active[:, None, :], matrix, identity)
        rhs = (
            np.where(is_active, linear_term[unsolved], 0.0)
            - np.where(is_active, weights, 0.0) * signs
        )
        candidate = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]

        sign_flips = (candidate * signs < 0) & (weights > 0)
        max_steps = np.divide(
            current, current - candidate, out=np.ones_like(candidate), where=sign_flips
        )
        step_size = max_steps.min(axis=1, keepdims=True)
        leaving = sign_flips & (max_steps == step_size)
        current = np.where(leaving, 0.0, current + step_size * (candidate - current))
        signs[leaving] = 0

        neg_gradient = linear_term[unsolved] - np.einsum("mij,mj->mi", matrix, current)
        kkt_violation = np.where(is_active, 0.0, np.abs(neg_gradient) - weights)
        adds_term = ~sign_flips.any(axis=1) & (
            kkt_violation.max(axis=1) > ACTIVE_SET_MARGIN
        )
        entering = kkt_violation[adds_term].argmax(axis=1)
        signs[adds_term, entering] = np.sign(neg_gradient[adds_term, entering])

        solution[unsolved], all_signs[unsolved] = current, signs
        unsolved = unsolved[sign_flips.any(axis=1) | adds_term]
        if not len(unsolved):
            return solution
    raise ArithmeticError(
        f"{len(unsolved)} lasso problem(s) were not solved in {STEPS_PER_TERM} steps per term"
    )
