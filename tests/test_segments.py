"""Tests for donor segmentation against a reference k-means with multiple random initialisations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from almoner.plans.history import donor_segments
from tests.support import collect_sorted_rows, run_reference_sql, write_tables

SEGMENT_FEATURES = ["years_since_latest_donation", "num_donations", "average_do_amount"]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
    for _ in range(100):
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances(points, centroids).argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_segmentation_cost_is_comparable_to_best_of_ten_kmeans_runs(
    spark, tables, tmp_path
):
    profiles = run_reference_sql("gift_history_profile", tables).to_pandas().dropna()
    donors = profiles[
        (profiles.last_gift_date <= date(2018, 6, 25))
        & (profiles.average_do_amount > 1e-12)
    ]
    donors = donors.merge(
        donor_segments(spark, tables, tmp_path).toPandas(), how="outer"
    )
    log_features = np.log1p(donors[SEGMENT_FEATURES].to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = pd.DataFrame(points).groupby(donors.segment).mean().to_numpy()
    distances = squared_distances(points, centroids)

    rng = np.random.default_rng(0)
    best_reference_cost = min(reference_kmeans_cost(points, rng) for _ in range(10))
    assert (
        distances[np.arange(len(points)), donors.segment - 1].sum()
        < 1.01 * best_reference_cost
    )
    assert np.mean(distances.argmin(axis=1) + 1 == donors.segment) > 0.99

    summary = pd.read_parquet(tmp_path / "segments").sort_values("segment")
    assert (
        list(summary.num_donors)
        == list(donors.segment.value_counts())
        == list(donors.groupby("segment").size())
    )
    np.testing.assert_allclose(
        summary[["recency_centre", "frequency_centre", "amount_centre"]],
        centroids,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "amounts, segments",
    [
        ([10, 10.01, 10.02, 10.03, 1e7, 1e7], [2, 3, 4, 5, 1, 1]),
        ([5, 20, 20], [2, 1, 1]),
        ([5], [1]),
    ],
    ids=["nearly equal", "two points", "one point"],
)
def test_up_to_k_distinct_points_get_separate_segments(
    spark, tmp_path, amounts, segments
):
    acts = [
        (i, i, date(2017, 1, 1), float(amount), "DO")
        for i, amount in enumerate(amounts)
    ]
    assert collect_sorted_rows(
        donor_segments(spark, write_tables(tmp_path, acts=acts))
    ) == list(enumerate(segments))
