"""Tests for single-pass aggregation of the logistic loss, gradient and Hessian against their formulas."""

from unittest import mock

import numpy as np
import pytest

from almoner.models import newton
from tests.support import sigmoid, with_ones


@pytest.mark.parametrize(
    "models, with_curvature", [(3, True), (200, True), (200, False)]
)
def test_loss_aggregator_matches_naive_sums_with_fewer_log_evaluations(
    models, with_curvature
):
    rng = np.random.default_rng(0)
    terms = rng.normal(size=(1203, 4))
    labels = rng.integers(0, 2, 1203)
    coefficients = rng.normal(size=(models, 5))
    terms[:600], labels[:600] = 500, 1
    aggregator = newton._LossAggregator(
        with_ones, coefficients, np.ones((models, 1), dtype=bool), with_curvature
    )
    with mock.patch.object(np, "log", wraps=np.log) as log_spy:
        sums = aggregator(np.column_stack([np.ones(len(labels)), labels, terms]))
    assert (
        sum(call.args[0].size for call in log_spy.call_args_list)
        < models * len(labels) / 10
    )

    design = with_ones(terms)
    log_odds = coefficients @ design.T
    prob = sigmoid(log_odds)
    np.testing.assert_allclose(
        sums.loss,
        (np.logaddexp(0, log_odds) - labels * log_odds).sum(axis=1),
        rtol=1e-11,
    )
    np.testing.assert_allclose(
        sums.gradient, (prob - labels) @ design, rtol=1e-11, atol=1e-9
    )
    if with_curvature:
        left, right = np.triu_indices(5)
        np.testing.assert_allclose(
            sums.curvature,
            prob * (1 - prob) @ (design[:, left] * design[:, right]),
            atol=1e-7,
        )
