"""Partitioning of a vector space into cells, and nearest-neighbour search within one cell."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 512
QUERIES_PER_CHUNK = 1024
# Relative tolerance that keeps pruning conservative under floating-point rounding.
ROUNDING_MARGIN = 1e-12


def compute_tree_depth(num_rows: int, leaf_rows: float) -> int:
    """Return the number of binary splits needed to reduce ``num_rows`` to at most ``leaf_rows`` per leaf."""
    return math.ceil(math.log2(max(num_rows / leaf_rows, 1)))


@dataclass(frozen=True)
class SplitTree:
    """A complete binary tree of hyperplanes. Each splits its points at the median along their principal axis.

    Node ``i`` has the children ``2i + 1`` and ``2i + 2``. Leaves are numbered from 0.
    """

    depth: int
    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "SplitTree":
        num_nodes = 2**depth - 1
        normals = np.zeros((num_nodes, points.shape[1]))
        offsets = np.full(num_nodes, np.inf)
        points_by_node = {0: points}
        for node in range(num_nodes):
            node_points = points_by_node.pop(node)
            if len(node_points) > 1:
                normals[node] = _principal_axis(node_points)
                offsets[node] = np.median(node_points @ normals[node])
            above = node_points @ normals[node] > offsets[node]
            points_by_node[2 * node + 1], points_by_node[2 * node + 2] = (
                node_points[~above],
                node_points[above],
            )
        return cls(depth, normals, offsets)

    @property
    def width(self) -> int:
        return self.normals.shape[1]

    def grafted(self, subtrees: Mapping[int, "SplitTree"], levels: int) -> "SplitTree":
        """Return this tree extended with a subtree of depth ``levels`` at each leaf. A leaf without one is not split."""
        empty_subtree = SplitTree.fit(np.empty((0, self.width)), levels)
        ordered_subtrees = [
            subtrees.get(leaf, empty_subtree) for leaf in range(2**self.depth)
        ]
        level_slices = [
            (subtree, slice(2**level - 1, 2 ** (level + 1) - 1))
            for level in range(levels)
            for subtree in ordered_subtrees
        ]
        normals = np.concatenate(
            [
                self.normals,
                *(
                    subtree.normals[level_slice]
                    for subtree, level_slice in level_slices
                ),
            ]
        )
        offsets = np.concatenate(
            [
                self.offsets,
                *(
                    subtree.offsets[level_slice]
                    for subtree, level_slice in level_slices
                ),
            ]
        )
        return SplitTree(self.depth + levels, normals, offsets)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + 1 + (self._height(points, nodes) > 0)
        return nodes - len(self.offsets)

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row index, leaf) pairs for the leaves that may be within each point's radius."""
        padded_radii = radii + ROUNDING_MARGIN * (radii + np.abs(points).sum(axis=1))
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            signed_distances = self._height(points[rows], nodes)
            below = signed_distances <= padded_radii[rows]
            above = signed_distances > -padded_radii[rows]
            rows = np.concatenate([rows[below], rows[above]])
            nodes = np.concatenate([2 * nodes[below] + 1, 2 * nodes[above] + 2])
        return rows, nodes - len(self.offsets)

    def _height(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", points, self.normals[nodes]) - self.offsets[nodes]


def _principal_axis(points: np.ndarray) -> np.ndarray:
    """Return the first principal axis of the median-centred points, normalised so outliers get no extra weight."""
    centred = points - np.median(points, axis=0)
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    directions = centred / np.where(norms > 0, norms, 1.0)
    return np.linalg.eigh(directions.T @ directions)[1][:, -1]


class Matches(NamedTuple):
    """Parallel arrays of query row indices, neighbour ids and the distances between them."""

    rows: np.ndarray
    neighbours: np.ndarray
    distances: np.ndarray

    @classmethod
    def nearest(cls, partial_matches: list["Matches"], k: int) -> "Matches":
        """Merge ``partial_matches`` into each query's ``k`` nearest, sorted by row, distance and neighbour."""
        empty = cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        rows, neighbours, distances = map(np.concatenate, zip(empty, *partial_matches))
        order = np.lexsort((neighbours, distances, rows))
        top_k = order[
            np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        return cls(rows[top_k], neighbours[top_k], distances[top_k])


class CellIndex:
    """An in-memory index of one cell's points, with leaves small enough to search by matrix multiplication."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points = ids, points
        self.tree = SplitTree.fit(points, compute_tree_depth(len(ids), LEAF_ROWS))
        self.leaves = _group_by_leaf(np.arange(len(ids)), self.tree.leaf_of(points))

    def radii(self, k: int) -> np.ndarray:
        """Return, per point, a radius that covers ``k`` other points of its leaf, or infinity if there are too few."""
        radii = np.full(len(self.ids), np.inf)
        for members in self.leaves.values():
            if len(members) > k:
                for rows in _split_into_chunks(members):
                    sq_distances, error_bound = _approx_squared_distances(
                        self.points[rows], self.points[members]
                    )
                    radii[rows] = np.sqrt(
                        np.partition(sq_distances, k, axis=1)[:, k]
                        * (1 + ROUNDING_MARGIN)
                        + error_bound
                    )
        return radii

    def search(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        radii: np.ndarray,
        k: int,
        slack: float,
    ) -> Matches:
        """Return each query's ``k`` nearest points of this cell within its radius, excluding the query itself.

        Pairs are filtered by approximate distance, and exact distances are computed only for those candidates.
        """
        partial_matches = []
        queries_by_leaf = _group_by_leaf(
            *self.tree.leaves_within(points, radii / (1 + slack))
        )
        for leaf in queries_by_leaf.keys() & self.leaves.keys():
            members = self.leaves[leaf]
            for queries in _split_into_chunks(queries_by_leaf[leaf]):
                sq_distances, error_bound = _approx_squared_distances(
                    points[queries], self.points[members]
                )
                pair_indices = np.flatnonzero(
                    sq_distances
                    <= (radii[queries] ** 2 * (1 + ROUNDING_MARGIN) + error_bound)[
                        :, None
                    ]
                )
                rows = queries[pair_indices // len(members)]
                candidates = members[pair_indices % len(members)]
                distances = np.linalg.norm(
                    points[rows] - self.points[candidates], axis=1
                )
                not_self = ids[rows] != self.ids[candidates]
                partial_matches.append(
                    Matches.nearest(
                        [
                            Matches(
                                rows[not_self],
                                self.ids[candidates[not_self]],
                                distances[not_self],
                            )
                        ],
                        k,
                    )
                )
        return Matches.nearest(partial_matches, k)


def _approx_squared_distances(
    queries: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared distances computed by matrix multiplication, and a rounding error bound for each query."""
    queries = queries - members[0]
    members = members - members[0]
    sq_norms = np.einsum("ij,ij->i", queries, queries)
    # Two extra columns make the product add both squared norms, which saves two passes over the result.
    left = np.column_stack([queries, sq_norms, np.ones(len(queries))])
    right = np.column_stack(
        [-2 * members, np.ones(len(members)), np.einsum("ij,ij->i", members, members)]
    )
    return left @ right.T, ROUNDING_MARGIN * sq_norms


def _group_by_leaf(rows: np.ndarray, leaves: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return dict(zip(unique_leaves.tolist(), np.split(rows[order], starts[1:])))


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / QUERIES_PER_CHUNK))
