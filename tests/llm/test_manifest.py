"""Tests that manifests match an in-memory reference Merkle tree and that their proofs detect any change."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr, when

from almoner.cli import main
from almoner.llm import jobs
from almoner.llm.manifest import (
    DOCUMENT_FIELDS,
    audit_copy,
    build_manifest,
    compute_root_from_proof,
    leaf_hash,
)
from almoner.runtime.staging import staged
from tests.llm.corpora import make_corpus, sort_rows


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof, given as its (left, right) sibling hashes at each level."""
    nodes, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % 16
            proof.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + 16]),
                )
            )
        nodes, leaves_per_node = [
            sha256(*nodes[start : start + 16]) for start in range(0, len(nodes), 16)
        ], 16 * leaves_per_node
    return "".join(nodes), proofs


def reference_manifest(documents) -> list[tuple]:
    """Return a (row, subroot, root, proof) tuple for each document."""
    rows_by_source = defaultdict(list)
    rows = documents.select(*DOCUMENT_FIELDS).collect()
    for row in sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id, plain_leaf(row))
    ):
        rows_by_source[row.source].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, rows_by_source[source])))
        for source in sources
    ]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row, subroot, root, leaf_proof + subroot_proof)
        for source, (subroot, leaf_proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(rows_by_source[source], leaf_proofs)
    ]


def assert_matches_reference_manifest(manifest_df, documents) -> None:
    expected = [
        (row.doc_id, plain_leaf(row), subroot, root, list(map("".join, proof)))
        + ([len(left) // 64 for left, _ in proof], root, True)
        for row, subroot, root, proof in reference_manifest(documents)
    ]
    assert sort_rows(manifest_df.collect()) == sort_rows(expected)


def test_manifest_matches_reference_merkle_tree(documents):
    assert_matches_reference_manifest(build_manifest(documents), documents)


@pytest.mark.parametrize("levels", [1, 2])
def test_manifest_handles_fanout_boundaries_across_superblock_sizes(
    spark, many_partitions, levels
):
    source_sizes = {
        None: 257,
        "": 256,
        "é": 17,
        "\U0001f600": 16,
        "￿": 2,
        "hot": 700,
    } | dict.fromkeys("abcdefghijk", 1)
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    documents = make_corpus(
        spark,
        [
            (i * 7919 % 1300 - 50, str(i), "en", source)
            for i, source in enumerate(sources)
        ],
    )
    assert_matches_reference_manifest(
        build_manifest(documents.repartition(5), levels=levels), documents
    )


def test_root_equals_leaf_hash_for_single_document(spark):
    (row,) = build_manifest(make_corpus(spark, [(1, "é", None, "s", 1)])).collect()
    assert (
        row.leaf == row.subroot == row.root == sha256("1:1", "1:s", "-", "1:1", "2:é")
        and row.siblings == []
    )


def test_proof_verifies_only_unmodified_leaves(ordinary):
    # Deliberately corrupt every third document.
    presented_leaf = leaf_hash(
        *DOCUMENT_FIELDS[:-1], expr("if(doc_id % 3 = 0, concat(text, '!'), text)")
    )
    manifest_df = build_manifest(ordinary, presented=presented_leaf).join(
        ordinary, "doc_id"
    )
    for row in manifest_df.withColumn(
        "again", compute_root_from_proof(presented_leaf, col("siblings"), col("places"))
    ).collect():
        assert row.verified == (row.doc_id % 3 > 0) and row.folded_root == row.again


def test_audit_detects_modified_added_and_missing_rows_and_forged_manifest(spark):
    rows = [(i, f"text {i}", "en", f"source {i % 2}") for i in range(40)]
    manifest_df = staged(build_manifest(make_corpus(spark, rows)))
    root = manifest_df.first().root
    tampered_df = make_corpus(
        spark, [(1, "altered", "en", "source 1"), *rows[2:], (99, "added")]
    )
    findings = (
        audit_copy(manifest_df, tampered_df, root).select("doc_id", "finding").collect()
    )
    assert sort_rows(findings) == [
        (0, "missing"),
        (1, "missing"),
        (1, "unproven"),
        (99, "unproven"),
    ]

    forged_leaf = when(
        col("doc_id") == 1, plain_leaf([1, "source 1", "en", None, "altered"])
    )
    forged_manifest_df = manifest_df.withColumn(
        "leaf", forged_leaf.otherwise(col("leaf"))
    )
    assert (1, "unproven") in audit_copy(forged_manifest_df, tampered_df, root).select(
        "doc_id", "finding"
    ).collect()


def test_unmodified_copy_passes_cli_audit(spark, tiny, tmp_path):
    path_args = ["--source", str(tiny), "--output", str(tmp_path)]
    manifest_path = f"{tmp_path}/dataset_manifest_result"
    assert main(["dataset_manifest", *path_args], modules=[jobs]) == 0
    root = spark.read.parquet(manifest_path).first().root
    assert (
        main(
            ["manifest_audit", *path_args, "--manifest", manifest_path, "--root", root],
            modules=[jobs],
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/manifest_audit_result").isEmpty()
