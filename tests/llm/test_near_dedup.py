"""Tests that near-duplicate clusters match a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import near_dedup, tiles
from almoner.llm.components import EDGE_SCHEMA, connected_components
from almoner.llm.jobs import near_duplicates
from almoner.llm.prefix_filter import build_prefix_buckets
from almoner.llm.sketches import SimilarityConfig, symmetric_difference_lower_bound
from almoner.runtime.staging import StagingArea, create_local_dataframe, staged
from tests.llm.corpora import make_corpus, sort_rows, generate_text, words_of


def extract_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_pairs(documents, shingle_size: int) -> list[tuple]:
    rows = documents.select("doc_id", "text").collect()
    shingles = [extract_shingles(row.text, shingle_size) for row in rows]
    pairs = combinations((i for i in range(len(rows)) if shingles[i]), 2)
    candidate_pairs = (
        (a, b) for a, b in pairs if 0.75 < len(shingles[a]) / len(shingles[b]) < 1.3
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    expected = []
    for i, members in reference_connected_components(range(len(rows)), edges).items():
        min_doc_id = min(
            {rows[member].doc_id for member in members} - {None}, default=None
        )
        expected.append(
            (rows[i].doc_id, len(shingles[i]), min_doc_id, rows[i].doc_id == min_doc_id)
        )
    return sort_rows(expected)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_templated_pages(num_pages: int, suffix_word_counts: range) -> list[str]:
    """Generate pages with a shared 160-word template followed by page-specific text."""
    template = " ".join(f"frame{i}" for i in range(160))
    rng = random.Random(3)
    return [
        f"{template} {generate_text(page, rng.choice(suffix_word_counts))}"
        for page in range(num_pages)
    ]


@pytest.fixture
def copies(monkeypatch) -> Counter:
    """Track how many sketches and texts are sent for comparison, and the maximum number of texts per group."""
    metrics = Counter()
    original_copies = tiles._copies
    original_confirm = near_dedup._confirm

    def count_sketches(blocked_df):
        replicated_df = staged(original_copies(blocked_df))
        metrics["sketches"] += replicated_df.count()
        return replicated_df

    def count_texts(groups_df, *args):
        groups_df = staged(groups_df)
        group_sizes = [
            len(nodes)
            for nodes in {frozenset(row.nodes) for row in groups_df.collect()}
        ]
        metrics["texts"] += sum(group_sizes)
        metrics["largest group"] = max([metrics["largest group"], *group_sizes])
        return original_confirm(groups_df, *args)

    monkeypatch.setattr(tiles, "_copies", count_sketches)
    monkeypatch.setattr(near_dedup, "_confirm", count_texts)
    return metrics


def test_job_matches_brute_force_comparison(spark, documents):
    assert sort_rows(
        near_duplicates(spark, {"documents": documents}).collect()
    ) == brute_force_pairs(documents, 2)


@pytest.mark.parametrize("leaders", [0, 2])
def test_skewed_buckets_miss_no_matches_near_threshold(
    spark, many_partitions, monkeypatch, leaders
):
    monkeypatch.setattr(tiles, "TEXTS_PER_BLOCK", 24)
    monkeypatch.setattr(near_dedup, "LEADERS_TRIED", leaders)
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(0, 60), rng.randint(0, 6), rng)
        for _ in range(400)
    ] + [generate_text(1, 30)] * 300
    texts.append(generate_text(2, 80))
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    letters = "abcdefghijklmnopqrstuvwxyz"
    at_threshold = [letters[:5], letters[:6].upper()]
    below_threshold = [letters[10:14], letters[10:15]]
    texts += map(" ".join, at_threshold + below_threshold)
    texts += make_templated_pages(150, range(12, 40))
    rng.shuffle(texts)
    documents = make_corpus(spark, enumerate(texts))
    assert sort_rows(
        near_duplicates(spark, {"documents": documents}).collect()
    ) == brute_force_pairs(documents, 2)


def test_comparison_volume_scales_linearly_on_templated_pages(spark, copies):
    def collect_metrics(num_pages: int) -> Counter:
        copies.clear()
        clusters_df = near_duplicates(
            spark,
            {
                "documents": make_corpus(
                    spark, enumerate(make_templated_pages(num_pages, range(40, 41)))
                )
            },
        )
        assert clusters_df.filter("kept").count() == num_pages
        return copies.copy()

    small_metrics = collect_metrics(2000)
    large_metrics = collect_metrics(4000)
    assert large_metrics["texts"] <= min(2.5 * small_metrics["texts"], 4 * 4000)
    assert large_metrics["sketches"] <= 2.5 * small_metrics["sketches"]


def test_long_repetitive_texts_are_verified_in_groups_of_bounded_byte_size(
    spark, copies, monkeypatch
):
    monkeypatch.setattr(near_dedup, "LEADERS_TRIED", 0)
    monkeypatch.setattr(tiles, "TEXTS_PER_BLOCK", 24)
    documents = make_corpus(
        spark, [(i, "tick tock " * (10_000 + i)) for i in range(24)]
    )
    clusters_df = near_dedup.cluster_near_duplicates(
        documents, SimilarityConfig(bands=1)
    )
    assert {row.component_id for row in clusters_df.collect()} == {0} and copies[
        "largest group"
    ] <= 12


def test_prefix_filter_prunes_candidates_without_false_negatives(spark):
    rng = random.Random(4)
    config = SimilarityConfig(shingle_words=1)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 14))) for _ in range(200)
    ]
    nodes_df = create_local_dataframe(
        spark, enumerate(texts), "node long, text string"
    ).selectExpr("*", "node AS class", "1 AS load")
    rows_by_bucket = defaultdict(list)
    with StagingArea() as staging:
        for row in build_prefix_buckets(nodes_df, config, staging).collect():
            rows_by_bucket[row.bucket].append(row)
    candidate_pairs = {
        frozenset((a.node, b.node))
        for bucket in rows_by_bucket.values()
        for a, b in combinations(bucket, 2)
        if a.n_shingles <= b.reach
        and b.n_shingles <= a.reach
        and not {*a.earlier} & {*b.earlier}
    }
    shingles = [extract_shingles(text, 1) for text in texts]
    all_pairs = list(combinations(range(len(shingles)), 2))
    matching_pairs = {
        frozenset((a, b))
        for a, b in all_pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    }
    assert (
        matching_pairs
        and matching_pairs <= candidate_pairs
        and len(candidate_pairs) < len(all_pairs) / 5
    )


def test_parity_gives_close_lower_bound_on_symmetric_difference():
    config = SimilarityConfig(shingle_words=2)
    rng = random.Random(5)
    texts = [
        apply_random_edits(generate_text(0, num_words), num_words // 20, rng)
        for num_words in (1, 30, 31, 120, 135, 140, 2000, 2100, 2300)
    ]
    left, right = np.triu_indices(len(texts))
    bounds = symmetric_difference_lower_bound(
        config.signatures(pa.array(texts)).field("parity"), left, right
    )
    for a, b, bound in zip(
        *(
            [extract_shingles(texts[i], 2) for i in indices]
            for indices in (left, right)
        ),
        bounds,
    ):
        assert bound <= len(a ^ b) and (
            len(a ^ b) > len(a) / 2 or bound >= 0.6 * len(a ^ b)
        )


def test_dedup_with_originals_drops_stubs_and_keeps_full_document(spark):
    bodies = {
        base_id: "\n".join(generate_text(base_id + line, 40) for line in range(5))
        for base_id in (10, 20)
    }
    originals = [
        (base_id + i, f"{body}\nnote {i}")
        for base_id, body in bodies.items()
        for i in range(3)
    ]
    originals += [
        (30, bodies[10]),
        (31, bodies[20]),
        (40, bodies[10]),
        (None, bodies[10]),
    ]
    stubs = [(base_id + i, f"note {i}") for base_id in bodies for i in range(2)] + [
        (30, ""),
        (31, ""),
    ]
    # The last two rows each share an ID with an original but are not derived from it.
    expected = [
        originals[2],
        originals[5],
        (40, "rewritten from scratch"),
        (None, generate_text(10, 40)),
    ]
    deduplicated_df = near_dedup.drop_near_duplicates(
        make_corpus(spark, stubs + expected), originals=make_corpus(spark, originals)
    )
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, odd):
    long_text = odd.filter("doc_id = 6").first().text
    documents = odd.unionByName(
        make_corpus(spark, [(9, f"{long_text} more"), (10, "ONE")]),
        allowMissingColumns=True,
    )
    deduplicated_df = near_dedup.drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == odd.dtypes
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        odd.filter("text IS NOT NULL").distinct().collect()
    )


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    config = SimilarityConfig(shingle_words=2)
    rng = random.Random(1)
    errors = defaultdict(list)
    for seed in range(100):
        for num_edits in (2, 17):
            texts = [
                generate_text(seed, 300),
                apply_random_edits(generate_text(seed, 300), num_edits, rng),
            ]
            a, b = (extract_shingles(text, 2) for text in texts)
            sketch_a, sketch_b = np.array(
                config.signatures(pa.array(texts)).field("sketch").to_pylist()
            ).view(np.uint64)
            hamming_distance = int(np.bitwise_count(sketch_a ^ sketch_b).sum())
            assert hamming_distance <= config.max_differing_bits()
            errors[num_edits].append(
                config.estimate(hamming_distance) - len(a & b) / len(a | b)
            )
    assert (
        abs(np.mean(errors[17])) < 0.01
        and np.std(errors[2]) < 0.015 < np.std(errors[17]) < 0.035
    )


def test_connected_components_handles_chains_and_stars_across_tasks(
    spark, many_partitions
):
    rng = random.Random(2)
    nodes = rng.sample(range(10**6), 1500)
    edges = [*pairwise(nodes[:300]), *((nodes[300], node) for node in nodes[301:1200])]
    edges += [tuple(rng.sample(nodes[1200:], 2)) for _ in range(150)]
    rng.shuffle(edges)
    actual = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA).repartition(8),
        links_per_task=200,
    ).collect()
    root_by_node = {
        node: min(members)
        for node, members in reference_connected_components(nodes, edges).items()
    }
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )
