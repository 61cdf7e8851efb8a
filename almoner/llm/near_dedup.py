"""Cluster and remove near-duplicate documents.

Exact duplicates are collapsed first. MinHash LSH banding puts similar texts into shared buckets, Odd
Sketches prune candidates that are too dissimilar, and the rest are verified on their full shingle sets.

The pairs in a bucket are never fully enumerated, because one near-duplicate cluster can be a third of the corpus.
Instead, each text is first compared with the leaders of its buckets, which connects such a cluster in linear work.
A bucket that still holds many different clusters, such as pages generated from one template, is split by
an exact prefix filter on its texts' rarest shingles. Every remaining cross-cluster pair is then checked,
in bounded-size tiles that return only spanning edges. As a result, no candidates are capped or skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from almoner.functions.columns import named_columns
from almoner.functions.draws import uniform
from almoner.llm.batches import make_text_udf
from almoner.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from almoner.llm.corpus import wrap_documents, content_hash, document_key, text_or_empty
from almoner.llm.prefix_filter import build_prefix_buckets, reach
from almoner.llm.sketches import SIGNATURE_SCHEMA, SimilarityConfig
from almoner.llm.tiles import BYTES_PER_TEXT, find_candidate_groups, assign_blocks
from almoner.operators.keys import top_n_per_key
from almoner.operators.skew import salted_join
from almoner.runtime.staging import (
    StagingArea,
    broadcast_if_small,
    releasing_shuffles,
    staged,
)

LEADERS_TRIED = 2


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle
    counts as one shingle. ``component_id`` is the smallest ``doc_id`` reachable through verified edges,
    and the document with that id is marked as ``kept``.

    Null texts and texts without words match nothing. Duplicate rows get the same result. Rows are matched
    on text only, even if their ids are shared or null. A cluster in which every id is null has a null
    ``component_id``, and all its rows are kept.
    """
    clustered = _cluster_versions(
        _current_versions(documents), similarity, link_blanks=False
    )
    min_doc_ids = clustered.groupBy("root").agg(
        F.min("document.doc_id").alias("smallest")
    )
    return (
        salted_join(clustered, min_doc_ids, ["root"], ["document"], "left")
        .selectExpr(
            "document.doc_id",
            "n_shingles",
            "coalesce(smallest, document.doc_id) AS component_id",
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the one with the smallest id, with nulls last.

    Identical texts are deduplicated even if they are blank or share an id. ``originals`` holds the same documents
    before line removal, which can reduce a set of duplicates to short fragments. If it is given, a document is
    also dropped when its original is a near duplicate, and each cluster keeps the document with the least text
    removed. An original is used only if it has the document's id and contains all its lines.
    """
    versions = _current_versions(documents)
    with StagingArea() as staging, releasing_shuffles(documents.sparkSession):
        if originals is not None:
            versions = versions.unionByName(
                _original_versions(documents, originals, staging)
            )
        decisions = _select_survivors(
            _cluster_versions(versions, similarity, link_blanks=True), staging
        )
        duplicate_keys = staged(
            decisions.filter("NOT kept OR is_repeated").drop("is_repeated")
        )
    rows = wrap_documents(documents)
    kept_rows = rows.join(broadcast_if_small(duplicate_keys), "document", "left_anti")
    kept_duplicate_keys = duplicate_keys.filter("kept")
    if not kept_duplicate_keys.isEmpty():
        deduplicated = rows.join(
            broadcast_if_small(kept_duplicate_keys), "document", "left_semi"
        ).dropDuplicates(["document"])
        kept_rows = kept_rows.unionByName(deduplicated)
    return kept_rows.select("row.*")


def _current_versions(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_key().alias("document"),
        lit(0).alias("lost"),
        text_or_empty().alias("text"),
    )


def _original_versions(
    documents: DataFrame, originals: DataFrame, staging: StagingArea
) -> DataFrame:
    """Return each shortened ``document`` with its original ``text`` and code points ``lost``, matched on line hashes."""

    def fingerprint(rows: DataFrame) -> DataFrame:
        line_hashes = transform(
            array_remove(split(text_or_empty(), "\n"), ""), lambda line: F.hash(line)
        )
        return rows.select(
            "doc_id", document_key(), length(text_or_empty()), line_hashes
        )

    original_fingerprints = fingerprint(originals).toDF(
        "doc_id", "original", "had", "had_lines"
    )
    current_fingerprints = staging.stage(
        fingerprint(documents).toDF("doc_id", "document", "has", "has_lines")
    )
    shortened = staging.stage(
        salted_join(
            current_fingerprints,
            top_n_per_key(original_fingerprints, ["doc_id"], [desc("had"), "original"]),
            ["doc_id"],
            ["document"],
        )
        .filter("had > has AND size(array_except(has_lines, had_lines)) = 0")
        .selectExpr("original", "document", "had - has AS lost")
        .distinct()
    )
    texts = originals.select(document_key().alias("original"), "text")
    return staging.stage(
        texts.join(broadcast_if_small(shortened), "original").drop("original")
    )


def _select_survivors(versions: DataFrame, staging: StagingArea) -> DataFrame:
    """Flag each ``document`` as ``is_repeated`` if it has duplicate rows, and ``kept`` if it ranks first in all its clusters."""
    document_aggs = named_columns(
        rank="struct(max(lost) AS lost, document.doc_id IS NULL AS is_nameless, document)",
        is_repeated="count_if(lost = 0) > 1",
        roots="collect_set(root)",
    )
    ranked = versions.groupBy("document").agg(*document_aggs)
    members = staging.stage(
        ranked.selectExpr("document", "rank", "is_repeated", "explode(roots) AS root")
    )
    min_ranks = members.groupBy("root").agg(F.min("rank").alias("first_rank"))
    with_min_rank = salted_join(members, min_ranks, ["root"], ["document"])
    return with_min_rank.groupBy("document", "is_repeated").agg(
        expr("bool_and(rank = first_rank) AS kept")
    )


def _cluster_versions(
    versions: DataFrame, similarity: SimilarityConfig, link_blanks: bool
) -> DataFrame:
    """Return a staged row per document version: ``document``, ``lost``, ``n_shingles`` and its cluster's ``root``.

    A text without words has a null root, unless ``link_blanks`` is set, which clusters it with its exact duplicates.
    """
    rows = versions.selectExpr("struct(document, lost) AS key", "text")
    signature_udf = make_text_udf(
        rows.sparkSession, similarity.signatures, SIGNATURE_SCHEMA
    )
    load = expr(f"octet_length(text) div {BYTES_PER_TEXT} + 1 AS load")
    content_aggs = named_columns(
        key="min(key)",
        sole_owner="if(count(*) = 1, min(xxhash64(key.document)), NULL)",
        **{
            name: f"first({name})"
            for name in ("load", "n_shingles", "buckets", "sketch", "parity")
        },
    )
    with StagingArea() as staging, releasing_shuffles(rows.sparkSession):
        signatures = rows.select(
            "key",
            content_hash(col("text")).alias("content"),
            load,
            signature_udf("text").alias("signature"),
        )
        signatures = staging.stage(
            signatures.select("key", "content", "load", "signature.*")
        )
        distinct_texts = (
            signatures.filter((col("n_shingles") > 0) | link_blanks)
            .groupBy("content")
            .agg(*content_aggs)
        )
        distinct_texts = staging.stage(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )

        roots = distinct_texts.join(
            _find_components(rows, distinct_texts, similarity, staging), "node", "left"
        )
        roots = roots.select("content", coalesce("root", "node").alias("root"))
        return staged(
            salted_join(signatures, roots, ["content"], ["key"], "left").select(
                "key.*", "n_shingles", "root"
            )
        )


def _find_shared_buckets(distinct_texts: DataFrame, staging: StagingArea) -> DataFrame:
    """Return staged ``node``, ``n_shingles`` and ``bucket`` rows for buckets with versions of more than one document."""
    banded = distinct_texts.select(
        "node",
        "n_shingles",
        *named_columns(owner="nvl(sole_owner, node)", bucket="explode(buckets)"),
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(expr("min(owner) != max(owner) AS is_shared"))
        .filter("is_shared")
    )
    return staging.stage(
        salted_join(
            banded.drop("owner"), shared_buckets.select("bucket"), ["bucket"], ["node"]
        )
    )


def _find_components(
    rows: DataFrame,
    distinct_texts: DataFrame,
    similarity: SimilarityConfig,
    staging: StagingArea,
) -> DataFrame:
    """Return each ``node`` that is connected to a smaller one, with the smallest in its component as ``root``."""
    members = _find_shared_buckets(distinct_texts, staging)
    candidates = staging.stage(
        distinct_texts.drop("content", "sole_owner", "buckets").join(
            members, "node", "left_semi"
        )
    )
    texts = rows.join(broadcast_if_small(candidates.select("key", "node")), "key")
    texts = staging.stage(texts.select("node", "text").dropDuplicates(["node"]))

    leader_components = connected_components(
        _confirm(
            _pair_with_leaders(members, candidates, similarity, staging),
            texts,
            similarity,
        )
    )
    clustered = candidates.join(leader_components, "node", "left").select(
        "node",
        "load",
        "n_shingles",
        coalesce("root", "node").alias("class"),
        *named_columns(
            reach=reach("n_shingles", similarity),
            earlier="cast(array() AS array<bigint>)",
        ),
    )
    blocks = staging.stage(
        assign_blocks(staging.stage(members.drop("n_shingles").join(clustered, "node")))
    )
    n_oversized, n_unresolved = blocks.agg(count_if("is_crowded"), count("*")).first()
    if not n_unresolved:
        return leader_components
    if n_oversized:
        oversized_members = (
            blocks.filter("is_crowded")
            .select("node", "class", "load")
            .distinct()
            .join(texts, "node")
        )
        prefix_blocks = assign_blocks(
            staging.stage(build_prefix_buckets(oversized_members, similarity, staging))
        )
        blocks = blocks.filter("NOT is_crowded").unionByName(prefix_blocks)
    edges = _confirm(
        find_candidate_groups(blocks, candidates, similarity), texts, similarity
    )
    return connected_components(leader_components.unionByName(edges))


def _pair_with_leaders(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    staging: StagingArea,
) -> DataFrame:
    """Pair each text with the leaders of its buckets whose sketches are closest to its own, as ``nodes`` arrays."""
    # Odd-numbered buckets use their shortest text as leader: among templated pages, it matches the most others.
    leader_expr = f"min_by(node, pmod(bucket, 2) * n_shingles + {uniform(0, 'leaders', 'node', 'bucket')}) AS leader"
    with_leader = salted_join(
        members, members.groupBy("bucket").agg(expr(leader_expr)), ["bucket"], ["node"]
    )
    sketches = candidates.select("node", "sketch")
    pairs = staging.stage(
        with_leader.filter("node != leader")
        .select("node", "leader")
        .distinct()
        .join(sketches, "node")
    )
    hamming_distance = "aggregate(zip_with(sketch, leader_sketch, (a, b) -> bit_count(a ^ b)), 0, (sum, n) -> sum + n)"
    close_pairs = (
        salted_join(
            pairs, sketches.toDF("leader", "leader_sketch"), ["leader"], ["node"]
        )
        .selectExpr("node", "leader", f"{hamming_distance} AS bits")
        .filter(col("bits") <= similarity.max_differing_bits())
    )
    return top_n_per_key(
        close_pairs, ["node"], ["bits", "leader"], LEADERS_TRIED
    ).selectExpr("array(node, leader) AS nodes")


def _confirm(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets within each group of ``nodes``, and return edges that span the similar texts.

    Each group is a pair or part of a tile, so its size in bytes is bounded.
    """

    def build_group_edges(members: pa.StructArray) -> pa.RecordBatch:
        is_similar = similarity.alike(members.field("text").cast(pa.string()))
        return build_star_edges(
            members.field("node").to_numpy(), *np.nonzero(is_similar)
        )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [build_group_edges(group.values) for group in batch["members"]]
            )

    distinct_groups = groups.select(sort_array("nodes").alias("nodes")).distinct()
    group_members = staged(
        distinct_groups.select(
            xxhash64("nodes").alias("group"), explode("nodes").alias("node")
        )
    )
    grouped_texts = salted_join(group_members, texts, ["node"], ["group"]).groupBy(
        "group"
    )
    return grouped_texts.agg(
        collect_list(struct("node", "text")).alias("members")
    ).mapInArrow(generate_edges, EDGE_SCHEMA)
