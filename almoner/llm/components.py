"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.operators.skew import salted_join
from almoner.runtime.shipping import ship_package
from almoner.runtime.staging import StagingArea

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (``node``, ``root``) edges, return each node with the smallest node in its component as ``root``.

    The roots get no row of their own. In each iteration, tasks contract their local edges into stars,
    then each edge is rewired to the smallest neighbours of its endpoints, which halves every path.
    """
    ship_package(edges.sparkSession)
    staging = StagingArea()
    edges = staging.stage(edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_edges(buffer)
                buffer = []
        if buffer:
            yield _contract_edges(buffer)

    while True:
        num_partitions = edges.count() // links_per_task + 1
        star_edges = staging.replace(
            edges.select("node", "root")
            .coalesce(num_partitions)
            .mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        parents = star_edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_root_parents = salted_join(
            star_edges, parents.toDF("root", "above_root"), ["root"], ["node"], "left"
        )
        edges = staging.replace(
            with_root_parents.join(parents, "node")
            .selectExpr(
                "if(root = parent, node, parent) AS node",
                "coalesce(above_root, root) AS root",
                "root != parent OR above_root IS NOT NULL AS moved",
            )
            .distinct()
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 of an in-memory graph with the smallest node in their component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def build_star_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return one edge from each non-root node to its component's root. ``left`` and ``right`` index ``nodes``."""
    roots = nodes[local_connected_components(len(nodes), left, right)]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[name].to_numpy() for name in ("node", "root") for batch in batches]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return build_star_edges(nodes, *np.split(indices, 2))
