"""Exact nearest neighbours of every row, without comparing all pairs.

1. Equal points are thinned to the ``k + 1`` with the smallest keys; the rest take their neighbours
   from those. A point held by a third of all rows therefore costs no more than any other.
2. Bounded samples cut the space into cells of about equal size, and rows are shuffled to their cell.
3. A search at home gives each row a radius within which all its true neighbours lie.
4. The row visits the few nearest other cells whose bounding box that radius reaches.
5. A row that reached more cells now has a tighter radius, and visits those that are still within it.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, collect_list, expr, lit

from almoner.errors import InputError
from almoner.functions.columns import literal, named_columns
from almoner.functions.draws import uniform
from almoner.operators.keys import top_n_per_key
from almoner.operators.skew import salted_join
from almoner.operators.space import (
    ROUNDING_MARGIN,
    CellIndex,
    SplitTree,
    compute_tree_depth,
)
from almoner.runtime.shipping import ship_package
from almoner.runtime.staging import checkpoint_to_shared_dir

MIN_CELL_ROWS = 1024
MAX_CELL_ROWS = 125_000
PREFERRED_CELLS = 32
SAMPLE_ROWS_PER_CELL = 32
FIRST_VISITS = 4
ROWS_PER_BATCH = 4096
# One process fits this many levels of the tree, on about half a million rows. Deeper ones are fitted by branch.
LEVELS_PER_FIT = 14
# The planes and boxes of so many cells, which hold 65 billion rows, are 300 MB to broadcast for 24 columns.
MAX_CELLS = 2**19

# The digest only speeds up sorting by point.
POINT_KEY = ["digest", "point"]
ASSIGNED_SCHEMA = "cell bigint, id bigint, point array<double>"
# ``visited`` lists the cells that a row was sent to if it reaches yet others, and is null otherwise.
ROUTED_SCHEMA = (
    f"{ASSIGNED_SCHEMA}, is_visitor boolean, radius double, visited array<bigint>"
)
MATCH_SCHEMA = "id bigint, neighbour_id bigint, distance double, visited array<bigint>"


def nearest_neighbours(points: DataFrame, k: int, slack: float = 0.0) -> DataFrame:
    """The ``k`` nearest other rows of each row by Euclidean distance, or all others if there are fewer.

    Args:
        points: A unique bigint ``id`` and a ``point``, an array of finite doubles of one length.
            It is read more than once.
        k: Neighbours per row.
        slack: 0 gives the exact answer, with ties going to the smaller id. Above 0, fewer cells are
            visited, and no neighbour is more than ``1 + slack`` times as far as the true one of its rank.

    Returns:
        ``id``, ``neighbour_rank`` from 1, ``neighbour_id`` and ``distance``.
    """
    points = points.selectExpr("id", "point", "xxhash64(point) AS digest")
    before = (
        Window.partitionBy(*POINT_KEY)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thinned = checkpoint_to_shared_dir(
        top_n_per_key(points, POINT_KEY, ["id"], k + 1).withColumn(
            "earlier_copies", collect_list("id").over(before)
        )
    )
    census = thinned.select(
        *named_columns(
            rows="count(*)",
            width="max(size(point))",
            is_crowded=f"max(size(earlier_copies)) = {k}",
        )
    ).first()
    tree = _fit_tree(thinned, census.rows, census.width or 1)
    found = _search_neighbours(thinned.select("id", "point"), tree, k, slack)
    found = found.select("id", "neighbour_rank", "neighbour_id", "distance")
    return (
        found.unionByName(_neighbours_for_excess_duplicates(points, thinned, k))
        if census.is_crowded
        else found
    )


def _neighbours_for_excess_duplicates(
    points: DataFrame, thinned: DataFrame, k: int
) -> DataFrame:
    """Rows left out of the search share the neighbours of the last copy of their point that was kept."""
    last_kept = thinned.filter(f"size(earlier_copies) = {k}").withColumnRenamed(
        "id", "last_kept_id"
    )
    return (
        salted_join(points.hint("merge"), last_kept, POINT_KEY, ["id"])
        .filter("id > last_kept_id")
        .selectExpr("id", "posexplode(earlier_copies) AS (place, neighbour_id)")
        .selectExpr(
            "id", "place + 1 AS neighbour_rank", "neighbour_id", "0D AS distance"
        )
    )


def _fit_tree(points: DataFrame, rows: int, width: int) -> SplitTree:
    """A tree whose leaves, the cells, hold about ``MAX_CELL_ROWS`` rows at most."""
    depth = compute_tree_depth(
        rows, np.clip(rows / PREFERRED_CELLS, MIN_CELL_ROWS, MAX_CELL_ROWS)
    )
    if 2**depth > MAX_CELLS:
        raise InputError(
            f"{rows} different points are more than one neighbour search can take"
        )

    def sample(levels: int) -> DataFrame:
        rate = SAMPLE_ROWS_PER_CELL * 2**levels / rows
        return points.filter(
            f"{uniform(0, 'cell sample', 'id')} < {literal(rate)}"
        ).select("id", "point")

    def deepened(trunk: SplitTree, levels: int) -> SplitTree:
        def fit_branch(members: pa.Table) -> pa.Table:
            branch = SplitTree.fit(_to_matrix(members.sort_by("id"), width), levels)
            return pa.table(
                {"cell": members["cell"][:1], "branch": [pickle.dumps(branch)]}
            )

        by_leaf = _assign_cells(sample(trunk.depth + levels), trunk).groupBy("cell")
        fitted = by_leaf.applyInArrow(
            fit_branch, "cell bigint, branch binary"
        ).collect()
        return trunk.grafted(
            {leaf: pickle.loads(branch) for leaf, branch in fitted}, levels
        )

    top = min(depth, LEVELS_PER_FIT)
    tree = SplitTree.fit(
        (
            _to_matrix(sample(top).toArrow().sort_by("id"), width)
            if top
            else np.empty((0, width))
        ),
        top,
    )
    while tree.depth < depth:
        tree = deepened(tree, min(depth - tree.depth, LEVELS_PER_FIT))
    return tree


def _assign_cells(points: DataFrame, tree: SplitTree) -> DataFrame:
    if not tree.depth:
        return points.selectExpr("0L AS cell", "id", "point")
    ship_package(points.sparkSession)
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = shared.value.leaf_of(
                _to_matrix(pa.table(batch), shared.value.width)
            )
            yield pa.record_batch(
                {"cell": cells, "id": batch["id"], "point": batch["point"]}
            )

    return points.mapInArrow(place, ASSIGNED_SCHEMA)


@dataclass(frozen=True)
class _Layout:
    """The tree of cells, and the corners of each cell's bounding box."""

    tree: SplitTree
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def unbounded(cls, tree: SplitTree) -> "_Layout":
        far = np.full((2**tree.depth, tree.width), np.inf)
        return cls(tree, -far, far)

    @classmethod
    def measured(cls, tree: SplitTree, placed: DataFrame) -> "_Layout":
        def corner(extreme: str) -> str:
            return f"array({', '.join(f'{extreme}(point[{i}])' for i in range(tree.width))})"

        boxes = (
            placed.groupBy("cell")
            .agg(*named_columns(low=corner("min"), high=corner("max")))
            .toArrow()
        )
        # An empty cell keeps a box that is turned inside out, and so is infinitely far from everything.
        low, high = (
            np.full((2**tree.depth, tree.width), far) for far in (np.inf, -np.inf)
        )
        low[boxes["cell"]], high[boxes["cell"]] = (
            _to_matrix(boxes, tree.width, name) for name in ("low", "high")
        )
        return cls(tree, low, high)

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's row and a cell that may hold something within its radius, by row and nearest first."""
        rows, cells = self.tree.leaves_within(points, radii)
        outside = np.maximum(
            self.low[cells] - points[rows], points[rows] - self.high[cells]
        )
        gaps = np.linalg.norm(outside.clip(min=0), axis=1)
        order = np.lexsort((gaps, rows))
        order = order[
            (np.isfinite(gaps) & (gaps <= radii[rows] * (1 + ROUNDING_MARGIN)))[order]
        ]
        return rows[order], cells[order]


def _search_neighbours(
    points: DataFrame, tree: SplitTree, k: int, slack: float
) -> DataFrame:
    """The ranked matches of every row."""
    ship_package(points.sparkSession)
    context = points.sparkSession.sparkContext
    cells = 2**tree.depth
    tasks = cells if cells > PREFERRED_CELLS else min(cells, context.defaultParallelism)
    first_visits_suffice = cells <= FIRST_VISITS + 1
    placed = (
        _assign_cells(points, tree)
        if first_visits_suffice
        else checkpoint_to_shared_dir(_assign_cells(points, tree))
    )
    shared = context.broadcast(
        _Layout.unbounded(tree)
        if first_visits_suffice
        else _Layout.measured(tree, placed)
    )

    def by_cell(rows: DataFrame, *order: str) -> DataFrame:
        return rows.repartitionById(tasks, expr("int(cell)")).sortWithinPartitions(
            "cell", *order
        )

    def matches(routed: DataFrame) -> DataFrame:
        arrivals = by_cell(routed, "is_visitor", "id")
        return arrivals.mapInArrow(
            lambda batches: _search_cells(batches, shared.value.tree.width, k, slack),
            MATCH_SCHEMA,
        )

    def best(candidates: DataFrame) -> DataFrame:
        return top_n_per_key(
            candidates, ["id"], ["distance", "neighbour_id"], k, rank="neighbour_rank"
        )

    routed = by_cell(placed, "id").mapInArrow(
        lambda batches: _route_queries(batches, shared.value, k, slack), ROUTED_SCHEMA
    )
    if first_visits_suffice:
        return best(matches(routed))

    found = checkpoint_to_shared_dir(best(matches(routed)))
    unfinished = found.filter("visited IS NOT NULL").drop("neighbour_rank")
    standing = named_columns(
        radius=f"if(count(*) = {k}, max(distance), double('inf'))",
        visited="first(visited)",
    )
    pending = unfinished.groupBy("id").agg(*standing).join(points.hint("merge"), "id")
    visitors = checkpoint_to_shared_dir(
        pending.mapInArrow(
            lambda batches: _reroute_queries(batches, shared.value, slack),
            ROUTED_SCHEMA,
        )
    )
    hosts = placed.join(
        broadcast(visitors.select("cell").distinct()), "cell"
    ).withColumn("is_visitor", lit(False))
    further = matches(visitors.unionByName(hosts, allowMissingColumns=True))
    return found.filter("visited IS NULL").unionByName(
        best(unfinished.unionByName(further))
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch], layout: _Layout, k: int, slack: float
) -> Iterator[pa.RecordBatch]:
    """Find each row's radius at home, and address the row to its home and the nearest cells that it reaches."""
    for home, runs in _group_batches_by_cell(batches):
        residents = pa.concat_tables(runs)
        points = _to_matrix(residents, layout.tree.width)
        radii = CellIndex(residents["id"].to_numpy(), points).radii(k)
        residents = residents.append_column("radius", [radii])
        for start in range(0, len(points), ROWS_PER_BATCH):
            part = slice(start, start + ROWS_PER_BATCH)
            rows, cells = layout.cells_within(points[part], radii[part] / (1 + slack))
            rows = rows[cells != home]
            cells = cells[cells != home]
            turn = 1 + np.arange(len(rows)) - np.searchsorted(rows, rows)
            now = turn <= FIRST_VISITS
            stops = np.full((len(points[part]), 1 + FIRST_VISITS), -1)
            stops[:, 0], stops[rows[now], turn[now]] = home, cells[now]
            is_finished = pa.array(np.bincount(rows[~now], minlength=len(stops)) == 0)
            offsets = np.arange(0, stops.size + 1, stops.shape[1], dtype=np.int32)
            visited = pa.ListArray.from_arrays(offsets, stops.ravel(), mask=is_finished)
            sent, turns = np.nonzero(stops >= 0)
            leaving = residents[part].append_column("visited", visited)
            yield from _replicate_to_cells(
                leaving, sent, stops[sent, turns], is_visitor=turns > 0
            )


def _reroute_queries(
    batches: Iterator[pa.RecordBatch], layout: _Layout, slack: float
) -> Iterator[pa.RecordBatch]:
    """Address each row to the cells within its new radius that it has not visited."""
    for batch in map(pa.table, batches):
        rows, cells = layout.cells_within(
            _to_matrix(batch, layout.tree.width),
            batch["radius"].to_numpy() / (1 + slack),
        )
        is_new = (
            _to_matrix(batch, 1 + FIRST_VISITS, "visited")[rows] != cells[:, None]
        ).all(axis=1)
        yield from _replicate_to_cells(
            batch, rows[is_new], cells[is_new], is_new[is_new]
        )


def _replicate_to_cells(
    rows: pa.Table, sent: np.ndarray, cells: np.ndarray, is_visitor: np.ndarray
) -> list[pa.RecordBatch]:
    ids, points, radii, visited = (
        rows.select(["id", "point", "radius", "visited"]).take(sent).columns
    )
    copies = {
        "cell": cells,
        "id": ids,
        "point": points,
        "is_visitor": is_visitor,
        "radius": radii,
        "visited": visited,
    }
    return pa.table(copies).to_batches()


def _search_cells(
    batches: Iterator[pa.RecordBatch], width: int, k: int, slack: float
) -> Iterator[pa.RecordBatch]:
    """Search each cell for the rows that arrive with a radius. Only its residents are held in memory."""
    for _, runs in _group_batches_by_cell(batches):
        waiting = []
        for run in runs:
            waiting.append(run)
            if run["is_visitor"][-1].as_py():
                break
        arrived = pa.concat_tables(waiting)
        residents = arrived.filter(~arrived["is_visitor"].to_numpy())
        cell = CellIndex(residents["id"].to_numpy(), _to_matrix(residents, width))
        for rows in chain([arrived], runs):
            queries = rows.filter(rows["radius"].is_valid())
            ids = queries["id"].to_numpy()
            found = cell.search(
                ids, _to_matrix(queries, width), queries["radius"].to_numpy(), k, slack
            )
            columns = {
                "id": ids[found.rows],
                "neighbour_id": found.neighbours,
                "distance": found.distances,
            }
            yield from pa.table(
                columns | {"visited": queries["visited"].take(found.rows)}
            ).to_batches()


def _group_batches_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.Table]]]:
    """Batches sorted by cell, regrouped as each cell's number and the pieces that hold its rows."""

    def runs() -> Iterator[pa.Table]:
        for batch in batches:
            _, starts, lengths = np.unique(
                batch["cell"].to_numpy(), return_index=True, return_counts=True
            )
            for start, length in zip(starts, lengths):
                yield pa.table(batch.slice(start, length))

    return groupby(runs(), key=lambda run: run["cell"][0].as_py())


def _to_matrix(rows: pa.Table, width: int, column: str = "point") -> np.ndarray:
    return (
        rows[column].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, width)
    )
