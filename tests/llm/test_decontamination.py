"""Test index-based decontamination against a sliding-window reference, using synthetic benchmark items."""

import hashlib
import random
import re
from collections import defaultdict

from almoner.cli import main
from almoner.llm import jobs
from almoner.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from almoner.llm.jobs import benchmark_overlap
from almoner.llm.phrase_index import PhraseIndex
from almoner.runtime import staging
from almoner.runtime.staging import create_local_dataframe
from tests.llm.corpora import FOOTER, LOWER_CASE, make_corpus, sort_rows, generate_text

ITEM_SCHEMA = "item_id bigint, text string"
EDGE_CASE_ITEMS = [
    (None, generate_text(2, 12)),
    (1000, None),
    (1001, " ... "),
    (1002, "ONE!"),
    (999, FOOTER),
    (1003, FOOTER),
    (1003, FOOTER),
    (1003, generate_text(4, 10)),
    (1004, "İstanbul ÉCOLE école \U0001f600\U0001f600"),
    (1005, "École École"),
    (1006, "x" * 200_000),
    (1007, " ".join(generate_text(line, 9) for line in range(100, 400))),
]


def extract_terms(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
        )
    )


def reference_contamination(documents, items) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        terms = extract_terms(text)
        for start in range(max(len(terms) - 9, bool(terms))):
            item_ids_by_ngram[terms[start : start + 10]].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    expected = []
    for doc_id, text in documents.select("doc_id", "text").collect():
        terms = extract_terms(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(terms) - width + 1):
                if ids := item_ids_by_ngram.get(terms[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(terms),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return sort_rows(expected)


def test_benchmark_overlap_matches_reference(spark, small, documents):
    items = [
        *spark.read.parquet(f"{small}/benchmark.parquet").collect(),
        *EDGE_CASE_ITEMS,
    ]
    benchmark = create_local_dataframe(spark, items, ITEM_SCHEMA).selectExpr(
        "*", "1 AS terms", "2 AS phrase", "3 AS doc_id"
    )
    actual = benchmark_overlap(
        spark, {"documents": documents, "benchmark": benchmark}
    ).collect()
    assert sort_rows(actual) == reference_contamination(documents, items)
    assert not actual or {row.contaminated for row in actual} == {True, False}


def test_handles_skewed_terms_and_passages_without_broadcast(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    items = [
        (i, " ".join(rng.choices("ab", k=rng.randint(7, 14)))) for i in range(12)
    ] + [(12, FOOTER)]
    documents = make_corpus(
        spark,
        [
            (i, " ".join([*rng.choices("aab", k=30), FOOTER * (i % 3)]))
            for i in range(600)
        ],
    )
    actual = benchmark_overlap(
        spark,
        {
            "documents": documents,
            "benchmark": create_local_dataframe(spark, items, ITEM_SCHEMA),
        },
    )
    assert sort_rows(actual.collect()) == reference_contamination(documents, items)


def test_proximity_search_matches_brute_force(spark):
    rng, slop = random.Random(1), 2
    texts = [rng.choices("aaabbcde", k=40) for _ in range(20)]
    phrases = [rng.choices("abcdez", k=rng.randint(1, 5)) for _ in range(30)]
    expected = []
    for doc_id, words in enumerate(texts):
        postings = set(enumerate(words))
        for phrase_id, terms in enumerate(phrases):
            for start in range(-slop, len(words)):
                term_positions = enumerate(terms, start)
                shifts = [
                    next((s for s in range(slop + 1) if (i + s, term) in postings), -1)
                    for i, term in term_positions
                ]
                if min(shifts) == 0:
                    end = (
                        max(
                            position + shift
                            for position, shift in enumerate(shifts, start)
                        )
                        + 1
                    )
                    expected.append((doc_id, phrase_id, start, end, max(shifts)))

    index = PhraseIndex.build(make_corpus(spark, enumerate(map(" ".join, texts))))
    actual = index.search(
        create_local_dataframe(
            spark, enumerate(phrases), "phrase int, terms array<string>"
        ),
        slop,
    )
    actual = (
        actual.join(index.documents(), "row")
        .select("doc_id", "phrase", "start", "end", "spread")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(expected) and {
        row.spread for row in actual
    } == {0, 1, 2}


def test_passage_with_inserted_word_matches_only_with_slop(spark):
    index = PhraseIndex.build(
        make_corpus(spark, [(1, "x a b c, d e; y y y A B C D"), (2, "a b new c d")])
    )
    benchmark = create_local_dataframe(spark, [(7, "a b c d e")], ITEM_SCHEMA)
    for slop, expected_spans in [(0, []), (1, [(0, 5)])]:
        actual = (
            find_contamination(
                index, benchmark, OverlapConfig(window_words=4, slop=slop)
            )
            .orderBy("doc_id")
            .collect()
        )
        assert [list(map(tuple, row.spans)) for row in actual] == [
            [(1, 6), (9, 13)],
            expected_spans,
        ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, odd):
    actual = drop_contaminated(
        odd,
        create_local_dataframe(
            spark, [(1, generate_text(5, 10)), (2, generate_text(2, 10))], ITEM_SCHEMA
        ),
    )
    expected = [
        row
        for row in odd.collect()
        if not any(generate_text(seed, 10) in (row.text or "") for seed in (2, 5))
    ]
    assert (
        sort_rows(actual.collect()) == sort_rows(expected)
        and len(expected) == odd.count() - 2
    )


def test_empty_benchmark_flags_no_documents(spark, odd):
    actual = benchmark_overlap(
        spark,
        {"documents": odd, "benchmark": create_local_dataframe(spark, [], ITEM_SCHEMA)},
    )
    assert sort_rows(actual.collect()) == reference_contamination(odd, [])


def test_cli_searches_stored_index_without_source_documents(spark, tmp_path):
    texts = [(1, "The quick fox, the QUICK brown fox"), (2, None)]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/corpus/documents.parquet")
    create_local_dataframe(spark, [(7, "brown fox")], ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert (
        main(
            [
                "corpus_postings",
                "--source",
                f"{tmp_path}/corpus",
                "--output",
                str(tmp_path),
            ],
            modules=[jobs],
        )
        == 0
    )

    def run_job(job: str, *options: str) -> list[tuple]:
        path_args = [
            "--source",
            tmp_path,
            "--output",
            tmp_path,
            "--postings",
            tmp_path / "corpus_postings_result",
        ]
        assert main([job, *map(str, path_args), *options], modules=[jobs]) == 0
        return sort_rows(spark.read.parquet(f"{tmp_path}/{job}_result").collect())

    actual = run_job(
        "phrase_matches",
        "--slop",
        "1",
        "--phrases",
        "Quick fox!",
        "Quick fox!",
        "...",
        "lazy dog",
    )
    assert actual == [("Quick fox!", 1, 1, 3, 0), ("Quick fox!", 1, 4, 7, 1)]
    assert [row[:4] for row in run_job("benchmark_overlap")] == [
        (1, 7, 2, 1),
        (2, 0, 0, 0),
    ]
