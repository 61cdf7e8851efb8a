"""Synthetic minority oversampling (SMOTE; Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from almoner.functions.draws import uniform
from almoner.operators.neighbours import nearest_neighbours
from almoner.runtime.staging import checkpoint_to_shared_dir


def minority_points(
    df: DataFrame, key: str, label: str, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the minority class of the 0/1 ``label`` (1 on a tie) as ``id`` and ``point``, and its row count."""
    num_negatives, num_positives = df.selectExpr(
        f"count_if({label} = 0)", f"count_if({label} = 1)"
    ).first()
    point_expr = f"array({', '.join(f'double({name})' for name in columns)})"
    minority_df = df.filter(f"{label} = {int(num_positives <= num_negatives)}")
    return minority_df.selectExpr(f"{key} AS id", f"{point_expr} AS point"), min(
        num_negatives, num_positives
    )


def oversample(
    df: DataFrame,
    key: str,
    label: str,
    columns: Sequence[str],
    *,
    neighbours: int,
    copies: int,
    seed: int,
    slack: float = 0.0,
) -> DataFrame:
    """Return ``df`` plus ``copies`` synthetic rows for each minority-class row.

    A synthetic row interpolates all ``columns`` by a random fraction, ``gap``, between its source row and
    one of that row's nearest ``neighbours`` in the same class. Distances use unscaled features.

    Returns:
        ``key``; ``copy``, which is 0 for an original row; ``neighbour_id`` and ``gap``, which are null for an
        original row; and ``columns`` as doubles. ``df`` is scanned more than once; synthetic rows are checkpointed.
    """
    original_df = df.selectExpr(
        key,
        "0 AS copy",
        "bigint(NULL) AS neighbour_id",
        "double(NULL) AS gap",
        *(f"double({name}) AS {name}" for name in columns),
    )
    if copies == 0:
        return original_df
    points, minority_count = minority_points(df, key, label, columns)
    points = checkpoint_to_shared_dir(points)
    # Duplicates of a frequent point share their neighbours. Join them to their own, identical point to avoid hot keys.
    target_id_expr = "if(distance > 0, neighbour_id, id) AS target_id"
    pairs_df = (
        nearest_neighbours(points, neighbours, slack)
        .selectExpr("*", f"explode(sequence(1, {copies})) AS copy")
        .filter(
            f"neighbour_rank = 1 + floor({uniform(seed, 'partner', 'id', 'copy')} * {min(neighbours, minority_count - 1)})"
        )
        .selectExpr(
            "id",
            "copy",
            "neighbour_id",
            target_id_expr,
            f"{uniform(seed, 'gap', 'id', 'copy')} AS gap",
        )
    )
    interpolation_exprs = (
        f"point[{i}] + gap * (target[{i}] - point[{i}]) AS {name}"
        for i, name in enumerate(columns)
    )
    # Force sort-merge joins: Spark sizes an array as one element, and would broadcast far more data than it estimates.
    synthetic_df = (
        pairs_df.join(points.hint("merge"), "id")
        .join(points.toDF("target_id", "target").hint("merge"), "target_id")
        .selectExpr(f"id AS {key}", "copy", "neighbour_id", "gap", *interpolation_exprs)
    )
    return original_df.unionByName(checkpoint_to_shared_dir(synthetic_df))
