"""Tests that line deduplication keeps each repeated line in only one document and changes nothing else."""

import hashlib
from collections import defaultdict

from almoner.llm.jobs import repeated_lines
from almoner.llm.line_dedup import (
    LineDedupConfig,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from almoner.llm.plain_sql import REPEATED_LINES_SQL
from tests.llm.corpora import (
    FOOTER,
    LOWER_CASE,
    make_corpus,
    run_duckdb_query,
    sort_rows,
    generate_text,
)
from tests.support import assert_same_rows


def reference_report(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER_CASE)

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    report = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        digest = hashlib.sha256("\n".join(retained_lines).encode()).hexdigest()
        report.append((doc_id, len(lines), len(lines) - len(retained_lines), digest))
    return sort_rows(report)


def test_job_matches_sql_and_python_references(spark, documents):
    report = repeated_lines(spark, {"documents": documents}).toArrow()
    assert_same_rows(report, run_duckdb_query(REPEATED_LINES_SQL, documents))
    assert sort_rows(map(dict.values, report.to_pylist())) == reference_report(
        documents.select("doc_id", "text").collect()
    )


def test_skewed_line_split_across_partitions_is_kept_in_one_document(
    spark, many_partitions
):
    shared_footer_rows = [
        (i, f"{FOOTER}\n{generate_text(i % 700, 12)}") for i in range(3000)
    ]
    repetitive_doc_rows = [(5000, "\n".join([generate_text(-1, 12)] * 2000))]
    documents = make_corpus(spark, shared_footer_rows + repetitive_doc_rows)
    assert_same_rows(
        repeated_lines(spark, {"documents": documents}),
        run_duckdb_query(REPEATED_LINES_SQL, documents),
    )


def test_thresholds_count_code_points_and_distinct_documents(spark):
    at_min_length = "\U0001f600" * 40
    too_short = "é" * 39
    too_rare = "r" * 50
    rows = [
        (i, "\n".join([at_min_length, too_short, *[too_rare] * (2 * (i < 4))]))
        for i in range(5)
    ]
    cleaned_texts = dict(
        drop_repeated_lines(make_corpus(spark, rows)).select("doc_id", "text").collect()
    )
    assert cleaned_texts == {
        i: f"{too_short}\n{too_rare}\n{too_rare}" for i in range(4)
    } | {4: f"{at_min_length}\n{too_short}"}


def test_bitmaps_run_length_encode_kept_lines(spark):
    documents = make_corpus(
        spark, [(1, "a\nb\nXX\nxx\nc\nxx"), (2, "xx"), (3, "xx \nd"), (4, None)]
    )
    bitmaps = build_keep_bitmaps(
        documents, LineDedupConfig(min_chars=2, min_documents=3)
    ).collect()
    actual = {
        row.document.doc_id: (
            row.n_lines,
            row.n_dropped,
            list(map(tuple, row.kept_runs)),
        )
        for row in bitmaps
    }
    assert actual == {
        1: (6, 3, [(0, 2), (4, 1)]),
        2: (1, 1, []),
        3: (2, 0, [(0, 2)]),
        4: (1, 0, [(0, 1)]),
    }


def test_preserves_rows_and_other_columns(odd):
    cleaned_df = drop_repeated_lines(odd)
    assert cleaned_df.dtypes == odd.dtypes
    assert sort_rows(cleaned_df.drop("text", "n_chars").collect()) == sort_rows(
        odd.drop("text", "n_chars").collect()
    )
    rows = cleaned_df.select("doc_id", "text", "n_chars").collect()
    assert all(
        n_chars == (None if text is None else len(text)) for _, text, n_chars in rows
    )
    assert {doc_id for doc_id, text, _ in rows if FOOTER in (text or "")} == {2**63 - 1}
    assert {(0, None, None), (8, "", 0)} <= set(map(tuple, rows))
