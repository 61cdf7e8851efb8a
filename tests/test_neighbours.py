"""Tests for nearest-neighbour search and SMOTE oversampling, using brute-force k-NN as the reference."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from almoner import Training
from almoner.models.training import SIMILARITY_COLUMNS
from almoner.operators import neighbours
from almoner.operators.space import CellIndex, SplitTree
from almoner.plans.sampling import (
    approx_minority_neighbours,
    minority_neighbours,
    smote_balance,
)
from tests.support import collect_sorted_rows, run_reference_sql, write_tables

COLUMNS = list(SIMILARITY_COLUMNS)


def brute_force_knn(points: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's k nearest other points, breaking ties by lowest index."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def spark_knn(
    spark, points: np.ndarray, slack: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    points_df = spark.createDataFrame(
        enumerate(points.tolist()), "id bigint, point array<double>"
    )
    neighbours_pdf = (
        neighbours.nearest_neighbours(points_df, 5, slack)
        .toPandas()
        .sort_values(["id", "neighbour_rank"])
    )
    return (
        neighbours_pdf[name].to_numpy().reshape(len(points), -1)
        for name in ("neighbour_id", "distance")
    )


@pytest.fixture(scope="module")
def hard_points() -> np.ndarray:
    """Return edge cases: duplicates (a third of the rows), a grid with ties, lognormal points and a tight outlier cluster."""
    rng = np.random.default_rng(0)
    point_groups = [
        np.ones((2000, 6)),
        rng.integers(0, 4, (1500, 6)),
        rng.lognormal(0, 1.5, (2480, 6)),
        1e9 + rng.normal(0, 1e-3, (20, 6)),
    ]
    return rng.permutation(np.vstack(point_groups))


@pytest.fixture(scope="module")
def true_neighbours(hard_points):
    return brute_force_knn(hard_points)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"LEVELS_PER_FIT": 2, "MAX_CELL_ROWS": 200, "FIRST_VISITS": 1},
        {"MAX_CELL_ROWS": 100},
    ],
    ids=["few cells", "fitted by branch", "two rounds of visits"],
)
def test_search_across_cells_is_exact(
    spark, many_partitions, monkeypatch, hard_points, true_neighbours, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    try:
        ids, distances = spark_knn(spark, hard_points)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    np.testing.assert_array_equal(ids, true_neighbours[0])
    np.testing.assert_allclose(distances, true_neighbours[1])


def test_approximate_search_meets_distance_and_recall_bounds(
    spark, hard_points, true_neighbours
):
    ids, distances = spark_knn(spark, hard_points, slack=1.0)
    np.testing.assert_allclose(
        distances, np.linalg.norm(hard_points[ids] - hard_points[:, None], axis=2)
    )
    assert (distances <= 2 * true_neighbours[1]).all()
    assert np.mean(distances <= true_neighbours[1][:, -1:]) > 0.95


def test_search_across_leaves_of_single_cell_is_exact(hard_points):
    points = np.unique(hard_points, axis=0)
    ids = np.arange(len(points))
    cell = CellIndex(ids, points)
    assert len(cell.leaves) > 4
    matches = cell.search(ids, points, cell.radii(5), k=5, slack=0.0)
    np.testing.assert_array_equal(
        matches.neighbours.reshape(-1, 5), brute_force_knn(points)[0]
    )


@settings(deadline=None, database=None)
@given(
    arrays(float, (24, 3), elements=st.floats(-1e6, 1e6, width=32)), st.floats(0, 1e6)
)
def test_radius_query_returns_leaf_of_every_point_in_range(points, radius):
    tree = SplitTree.fit(points, depth=3)
    query_leaf_pairs = set(
        zip(*tree.leaves_within(points, np.full(len(points), radius)))
    )
    query_ids, neighbour_ids = np.nonzero(
        np.linalg.norm(points[:, None] - points, axis=2) <= radius
    )
    assert set(zip(query_ids, tree.leaf_of(points)[neighbour_ids])) <= query_leaf_pairs


@pytest.mark.parametrize(
    "donations, pairs",
    [
        ([0, 0, 1], []),
        ([0, 0], []),
        ([0, 1, 0, 1], [(1, 3), (3, 1)]),
        ([0, 0, 1, 1, 1], [(0, 1), (1, 0)]),
    ],
    ids=["one donor", "no donor", "a tie", "mostly donors"],
)
def test_minority_class_smaller_than_k_uses_available_neighbours(
    spark, tmp_path, donations, pairs
):
    source = write_tables(
        tmp_path,
        cohort=[
            (contact_id, 1, donated) for contact_id, donated in enumerate(donations)
        ],
    )
    assert collect_sorted_rows(minority_neighbours(spark, source)) == [
        (contact, 1, neighbour, 0.0) for contact, neighbour in pairs
    ]
    synthetic_df = smote_balance(spark, source).where("is_synthetic")
    assert (
        collect_sorted_rows(synthetic_df.select("contact_id", "neighbour_id")) == pairs
    )


def load_labelled_features(source_dir) -> pd.DataFrame:
    features = (
        run_reference_sql("donor_features", source_dir)
        .to_pandas()
        .query("calibration == 1 and will_donate in (0, 1)")
    )
    return features.set_index("contact_id").sort_index()[COLUMNS].astype(float)


@pytest.mark.parametrize(
    "job, recall", [(minority_neighbours, 1.0), (approx_minority_neighbours, 0.9)]
)
def test_minority_neighbours_returns_nearest_donors(spark, tables, job, recall):
    donors = load_labelled_features(tables).query("will_donate == 1")
    _, true_distances = brute_force_knn(donors.to_numpy())
    actual = job(spark, tables).toPandas().sort_values(["contact_id", "neighbour_rank"])
    deltas = (
        donors.loc[actual.contact_id].to_numpy()
        - donors.loc[actual.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(deltas, axis=1), atol=1e-8
    )
    assert (
        not actual.duplicated(["contact_id", "neighbour_id"]).any()
        and (actual.contact_id != actual.neighbour_id).all()
    )
    assert (
        np.mean(
            actual.distance.to_numpy().reshape(-1, 5) <= true_distances[:, -1:] + 1e-8
        )
        >= recall
    )


def test_approximate_job_maintains_recall_across_cells(spark, small, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CELL_ROWS", 30)
    _, true_distances = brute_force_knn(
        load_labelled_features(small).query("will_donate == 1").to_numpy()
    )
    actual = (
        approx_minority_neighbours(spark, small)
        .toPandas()
        .sort_values(["contact_id", "neighbour_rank"])
    )
    assert (
        0.9
        <= np.mean(
            actual.distance.to_numpy().reshape(-1, 5) <= true_distances[:, -1:] + 1e-8
        )
        < 1
    )


def test_tree_built_from_subtrees_matches_single_fit():
    points = np.random.default_rng(0).normal(size=(300, 4))
    root_tree = SplitTree.fit(points, depth=2)
    subtrees = {
        leaf: SplitTree.fit(points[root_tree.leaf_of(points) == leaf], depth=3)
        for leaf in range(4)
    }
    np.testing.assert_array_equal(
        root_tree.grafted(subtrees, 3).offsets, SplitTree.fit(points, depth=5).offsets
    )


def test_smote_interpolates_between_donor_and_neighbour(spark, tables):
    features = load_labelled_features(tables)
    balanced_df = smote_balance(spark, tables)
    originals = (
        balanced_df.where("NOT is_synthetic")
        .toPandas()
        .set_index("contact_id")
        .sort_index()
    )
    synthetic = balanced_df.join(
        minority_neighbours(spark, tables), ["contact_id", "neighbour_id"]
    ).toPandas()
    pd.testing.assert_frame_equal(originals[COLUMNS], features)
    assert originals[["neighbour_id", "gap"]].isna().all(axis=None)
    assert sorted(synthetic.contact_id) == list(
        features.query("will_donate == 1").index
    )
    assert balanced_df.count() == len(originals) + len(synthetic)
    start = features.loc[synthetic.contact_id].to_numpy()
    end = features.loc[synthetic.neighbour_id].to_numpy()
    np.testing.assert_allclose(
        synthetic[COLUMNS],
        start + synthetic[["gap"]].to_numpy() * (end - start),
        atol=1e-8,
    )
    assert (
        synthetic.gap.between(0, 1, inclusive="left").all()
        and abs(synthetic.gap.mean() - 0.5) < 0.15
    )
    assert set(synthetic.neighbour_rank) == {1, 2, 3, 4, 5}


def test_smote_samples_distinct_gap_per_copy(spark, tiny):
    synthetic = (
        smote_balance(spark, tiny, training=Training(synthetic_copies=3))
        .where("is_synthetic")
        .toPandas()
    )
    assert set(synthetic.groupby("contact_id").gap.nunique()) == {3}
