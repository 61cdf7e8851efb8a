"""K-means for a few standardised columns, with multiple initialisations at roughly the cost of one.

A single k-means run often converges to a poor local optimum, and each run takes dozens of passes.
The rows are therefore aggregated to a grid first, every initialisation runs on that small weighted
summary, and only the best result is refined on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from almoner.functions.columns import literal
from almoner.functions.numbers import signed_log

NUM_INITIALISATIONS = 30
MAX_ITERATIONS = 100
# Refinement stops once an iteration reassigns at most this fraction of the rows.
CONVERGENCE_THRESHOLD = 0.002
# The grid is refined until it has at least this many cells. With three columns, the initial grid has at most
# 30 ** 3 cells for up to 10 ** 12 rows, and a refined grid at most MIN_GRID_CELLS * GRID_REFINEMENT ** 3.
MIN_GRID_CELLS = 500
GRID_REFINEMENT = 5
MAX_GRID_LEVEL = 22


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> str:
    """Return a SQL expression for the zero-based index of the centre nearest to each row."""
    distances = _squared_distances_expr(columns, centres)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _squared_distances_expr(columns: Sequence[str], centres: np.ndarray) -> str:
    def squared_distance(centre: np.ndarray) -> str:
        diffs = [f"({name} - {literal(value)})" for name, value in zip(columns, centre)]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(squared_distance, centres))})"


def fit_kmeans(
    rows: DataFrame, columns: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Return the centres of ``k`` non-empty clusters, or fewer if there are fewer than ``k`` distinct rows.

    ``rows`` must not be empty, and is read several times.
    """
    cell_means, weights = _aggregate_to_grid(rows, columns)
    rng = np.random.default_rng(seed)
    runs = [
        _weighted_lloyd(
            cell_means, weights, _init_kmeans_plus_plus(cell_means, weights, k, rng)
        )
        for _ in range(NUM_INITIALISATIONS)
    ]
    return _refine_centres(rows, columns, min(runs, key=lambda run: run[0])[1])


def _aggregate_to_grid(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket the rows on a signed-log grid and return each cell's mean and row count."""
    for level in range(MAX_GRID_LEVEL):
        cell_keys = [
            expr(f"floor({signed_log(name)} * {GRID_REFINEMENT**level})")
            for name in columns
        ]
        has_multiple_values = expr(
            " OR ".join(f"min({name}) < max({name})" for name in columns)
        )
        cell_stats = np.array(
            sorted(
                rows.groupBy(*cell_keys)
                .agg(*map(avg, columns), count("*"), has_multiple_values)
                .collect()
            )
        )
        if len(cell_stats) >= MIN_GRID_CELLS or not cell_stats[:, -1].any():
            break
    return cell_stats[:, len(columns) : -2], cell_stats[:, -2]


def _pairwise_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (point_coords - centre_coords[:, None]) ** 2
        for point_coords, centre_coords in zip(points.T, centres.T)
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < k and sampling_weights.any():
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _pairwise_squared_distances(
            points, points[centre_indices]
        ).min(axis=0)
    return points[centre_indices]


def _weighted_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's algorithm from ``centres``. Return the sum of squared distances and the final centres."""
    previous_cost = np.inf
    for _ in range(MAX_ITERATIONS):
        distances = _pairwise_squared_distances(points, centres)
        cost = weights @ distances.min(axis=0)
        member_weights = (
            distances.argmin(axis=0) == np.arange(len(centres))[:, None]
        ) * weights
        if cost >= previous_cost or not member_weights.any(axis=1).all():
            break
        previous_cost = cost
        centres = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return cost, centres


def _refine_centres(
    rows: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on all rows. An empty cluster is reseeded with the row farthest from its nearest centre."""
    previous_cluster_expr = "-1"
    for _ in range(MAX_ITERATIONS):
        cluster_expr = nearest_centre(columns, centres)
        assigned_df = rows.selectExpr(
            *columns,
            f"{cluster_expr} AS cluster",
            f"{previous_cluster_expr} AS previous",
        )
        summary_df = assigned_df.groupBy("cluster").agg(
            count("*"), expr("count_if(cluster != previous)"), *map(avg, columns)
        )
        cluster_stats = np.array(sorted(summary_df.collect()))
        sizes = cluster_stats[:, 1]
        reassigned_counts = cluster_stats[:, 2]
        means = cluster_stats[:, 3:]
        if (
            len(means) == len(centres)
            and reassigned_counts.sum() <= CONVERGENCE_THRESHOLD * sizes.sum()
        ):
            return centres
        while len(means) < len(centres):
            min_distance = expr(f"array_min({_squared_distances_expr(columns, means)})")
            means = np.vstack(
                [
                    means,
                    rows.select(*columns)
                    .orderBy(min_distance.desc(), *columns)
                    .first(),
                ]
            )
        previous_cluster_expr = cluster_expr
        centres = means
    raise ArithmeticError(f"k-means did not settle in {MAX_ITERATIONS} passes")
