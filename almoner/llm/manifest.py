"""Build a Merkle manifest of a dataset: one root hash covers every row, and each row has a short inclusion proof.

The leaves of each source, in ascending ``doc_id`` order, form a tree in which every 16 consecutive nodes share
a parent. The per-source subroots form a second such tree up to the root. Digests are hexadecimal strings.

A superblock is a complete subtree that fits in one task. In the bottom-up pass, it emits only its top node.
In the top-down pass, it is cogrouped with the outside nodes that its proofs require. A single function then
hashes the superblock, concatenates the inner and outer siblings, and recomputes the root from every proof.
No task processes more than one superblock at a time, whatever the size of a source, and no nodes are
collected to the driver.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    octet_length,
    overlay,
    sha2,
    size,
    struct,
    zip_with,
)

from almoner.operators.ranking import running_totals_in_order
from almoner.runtime.shipping import ship_package
from almoner.runtime.staging import StagingArea, staged

ARITY = 16
DIGEST_LENGTH = 64
SUPERBLOCK_LEVELS = 3
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

TOP_NODE_SCHEMA = "tree string, rank bigint, size bigint, node string"
PATH_SCHEMA = "subroot string, root string, siblings array<string>, places array<int>"


def leaf_hash(*fields: Column | str) -> Column:
    """Return the SHA-256 of a row's ``fields``, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    string_cols = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in string_cols
    ]
    return sha2(concat(*length_prefixed), 256)


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    presented: Column | None = None,
    levels: int = SUPERBLOCK_LEVELS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf`` hash of ``fields``, source ``subroot``, ``root`` and inclusion proof.

    For each level from the leaf to the root, ``siblings`` holds the concatenated sibling digests and ``places``
    holds the node's index among them. ``folded_root`` is the root recomputed from that proof and the
    ``presented`` leaf hash, which defaults to the row's own. ``verified`` is true if it matches the root.
    ``levels`` sets the height of a superblock and does not affect the result.

    Null sources form a single source that sorts first, and null ids sort first within a source. Null and empty
    texts have different leaves. Rows with the same id are ordered by leaf, and each duplicate row gets its own
    leaf. A source's only leaf is also its subroot, and an empty table produces no rows and no root.
    """
    if levels < 1:
        raise ValueError("a superblock needs at least one level")
    ship_package(documents.sparkSession)
    leaf = leaf_hash(*fields)
    hashed = documents.select(
        coalesce(concat(lit("+"), "source"), lit("")).alias("tree"),
        "doc_id",
        leaf.alias("node"),
        (leaf if presented is None else coalesce(presented, lit(""))).alias(
            "presented"
        ),
    )
    with StagingArea() as staging:
        ranked = _rank_nodes(staging.stage(hashed), ["doc_id", "node", "presented"])
        # Cast ids to strings, because pandas would round large integers in a column with nulls.
        leaves = staged(ranked.withColumn("doc_id", col("doc_id").cast("string")))

    def build_proofs(block: pd.DataFrame, outer_path: pd.DataFrame) -> pd.DataFrame:
        paths = _attach_proof_paths(block, outer_path, levels)
        return paths.assign(
            folded_root=list(
                map(
                    _fold_proof_path,
                    paths["presented"],
                    paths["siblings"],
                    paths["places"],
                )
            )
        )

    outer_paths = _build_outer_paths(
        leaves, levels, partial(_build_subroot_paths, levels)
    )
    schema = f"{leaves.schema.toDDL()}, {PATH_SCHEMA}, folded_root string"
    proofs = (
        _group_by_superblock(leaves, levels)
        .cogroup(outer_paths)
        .applyInPandas(build_proofs, schema)
    )
    return proofs.select(
        col("doc_id").cast(documents.schema["doc_id"].dataType),
        col("node").alias("leaf"),
        *("subroot", "root", "siblings", "places", "folded_root"),
        (col("folded_root") == col("root")).alias("verified"),
    )


def compute_root_from_proof(leaf: Column, siblings: Column, places: Column) -> Column:
    """Recompute the root from ``leaf`` and its proof, so that a single row can be verified against a trusted root."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(
            overlay(step["others"], node, step["place"] * DIGEST_LENGTH + 1, 0), 256
        )

    steps = zip_with(
        siblings,
        places,
        lambda digests, index: struct(digests.alias("others"), index.alias("place")),
    )
    return aggregate(steps, leaf, hash_parent)


def audit_copy(
    manifest: DataFrame,
    documents: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Find where ``documents`` differ from the dataset with the trusted ``root``. The manifest may be untrusted.

    Returns ``doc_id``, ``leaf`` and ``finding``: ``unproven`` for a row without a valid proof, and ``missing``
    for a verified leaf without a matching row. A modified row produces both. Duplicate rows count once.
    """
    is_valid = (
        compute_root_from_proof(col("leaf"), col("siblings"), col("places")) == root
    )
    expected = manifest.filter(is_valid).select(
        "doc_id", "leaf", lit("missing").alias("finding")
    )
    actual = documents.select(
        "doc_id", leaf_hash(*fields).alias("leaf"), lit("unproven").alias("finding")
    )
    findings = (
        expected.unionByName(actual)
        .groupBy("doc_id", "leaf")
        .agg(collect_set("finding").alias("findings"))
    )
    return findings.filter(size("findings") == 1).selectExpr(
        "doc_id", "leaf", "findings[0] AS finding"
    )


def _rank_nodes(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based ``rank`` within its ``tree``, and the ``size`` of that tree."""
    ranked = running_totals_in_order(nodes, ["tree"], order_by, rank="1")
    return ranked.withColumn("rank", col("rank") - 1).withColumnRenamed(
        "rank_overall", "size"
    )


def _group_by_superblock(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", expr(f"rank div {ARITY**levels}").alias("superblock"))


def _build_outer_paths(
    nodes: DataFrame, levels: int, build_root_paths: Callable[[DataFrame], DataFrame]
) -> GroupedData:
    """Return the proof path of each superblock's top node. ``build_root_paths`` extends it above a tree's root."""

    def compute_top_node(block: pd.DataFrame) -> pd.DataFrame:
        first_row = block[["tree", "rank", "size"]].head(1)
        block_size = ARITY**levels
        (node,) = _hash_superblock_levels(block.sort_values("rank"), levels)[-1]
        return first_row.assign(
            rank=first_row["rank"] // block_size,
            size=-(-first_row["size"] // block_size),
            node=node,
        )

    top_nodes = staged(
        _group_by_superblock(
            nodes.select("tree", "rank", "size", "node"), levels
        ).applyInPandas(compute_top_node, TOP_NODE_SCHEMA)
    )
    all_are_roots = top_nodes.filter("size > 1").isEmpty()
    paths = (
        build_root_paths(top_nodes)
        if all_are_roots
        else _build_proof_paths(top_nodes, levels, build_root_paths)
    )
    return staged(paths).groupBy("tree", "rank")


def _build_proof_paths(
    nodes: DataFrame, levels: int, build_root_paths: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the ``PATH_SCHEMA`` columns to ``nodes``."""
    cogrouped = _group_by_superblock(nodes, levels).cogroup(
        _build_outer_paths(nodes, levels, build_root_paths)
    )
    schema = f"{nodes.schema.toDDL()}, {PATH_SCHEMA}"
    return cogrouped.applyInPandas(
        lambda block, outer_path: _attach_proof_paths(block, outer_path, levels), schema
    )


def _build_subroot_paths(levels: int, subroots: DataFrame) -> DataFrame:
    """Build proof paths for the subroots as the leaves of a top-level tree, whose root has an empty path."""

    def build_empty_path(root: DataFrame) -> DataFrame:
        empty_path_exprs = (
            "cast(array() AS array<string>) AS siblings",
            "cast(array() AS array<int>) AS places",
        )
        return root.selectExpr(
            "tree", "rank", "node AS subroot", "node AS root", *empty_path_exprs
        )

    leaves = staged(
        _rank_nodes(
            subroots.selectExpr("tree AS source", "'' AS tree", "node"), ["source"]
        )
    )
    paths = _build_proof_paths(leaves, levels, build_empty_path)
    return paths.selectExpr(
        "source AS tree", "0L AS rank", "node AS subroot", "root", "siblings", "places"
    )


def _hash_superblock_levels(block: pd.DataFrame, levels: int) -> list[list[str]]:
    """Return a sorted superblock's digests by level. A single node is still hashed if its tree has others on that level."""
    layers = [block["node"].tolist()]
    level_size = block["size"].iloc[0]
    while level_size > 1 and len(layers) <= levels:
        children = layers[-1]
        layers.append(
            [
                _sha256_hex("".join(children[start : start + ARITY]))
                for start in range(0, len(children), ARITY)
            ]
        )
        level_size = -(-level_size // ARITY)
    return layers


def _attach_proof_paths(
    block: pd.DataFrame, outer_path: pd.DataFrame, levels: int
) -> pd.DataFrame:
    """Add each node's proof path: its siblings inside the superblock, followed by those of ``outer_path``."""
    block = block.sort_values("rank")
    outer_row = outer_path.iloc[0]
    siblings, places = [list(outer_row["siblings"])], [outer_row["places"].tolist()]
    for layer in reversed(_hash_superblock_levels(block, levels)[:-1]):
        sibling_groups = [
            layer[start : start + ARITY] for start in range(0, len(layer), ARITY)
        ]
        children = [
            (parent, group, index)
            for parent, group in enumerate(sibling_groups)
            for index in range(len(group))
        ]
        siblings = [
            ["".join(group[:index] + group[index + 1 :]), *siblings[parent]]
            for parent, group, index in children
        ]
        places = [[index, *places[parent]] for parent, _, index in children]
    return block.assign(
        subroot=outer_row["subroot"],
        root=outer_row["root"],
        siblings=siblings,
        places=places,
    )


def _fold_proof_path(node: str, siblings: Sequence[str], places: Sequence[int]) -> str:
    for digests, index in zip(siblings, places):
        node = _sha256_hex(
            digests[: index * DIGEST_LENGTH] + node + digests[index * DIGEST_LENGTH :]
        )
    return node


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
