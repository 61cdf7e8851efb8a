"""Tests for solver iteration limits and salted joins on skewed keys."""

import numpy as np
import pytest

from almoner.models import quadratic
from almoner.operators import clustering
from almoner.operators.skew import SALT, salted_join, with_salt
from almoner.plans.history import donor_segments
from tests.support import assert_same_rows


def test_lasso_raises_on_non_convergence(monkeypatch):
    problem = (
        np.eye(2)[None],
        np.array([[-3.0, -2.0]]),
        np.ones((1, 2)),
        np.zeros((1, 2)),
    )
    np.testing.assert_allclose(quadratic.solve_lasso(*problem), [[2, 1]])
    monkeypatch.setattr(quadratic, "STEPS_PER_TERM", 1)
    with pytest.raises(ArithmeticError, match="not solved"):
        quadratic.solve_lasso(*problem)


def test_segmentation_raises_on_non_convergence(spark, tiny, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        donor_segments(spark, tiny)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, many_partitions, how):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )
    max_group_size = (
        with_salt(skewed_df, ["key"], ["id"])
        .groupBy("key", SALT)
        .count()
        .agg({"count": "max"})
        .first()[0]
    )
    assert max_group_size < 1600
