"""Tests that each pipeline stage processes the previous stage's output and leaves clean documents unchanged."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import array, lit
from tokenizers import Tokenizer

import corpus_pipeline
from almoner import InputError
from almoner.cli import main
from almoner.llm import jobs
from almoner.llm.byte_pairs import resolve_tokenizer_path
from almoner.runtime.staging import staged
from tests.llm.corpora import FOOTER, make_corpus


def collect_stage_results(spark, documents, source_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        documents = results[name] = staged(stage(spark, documents, str(source_dir)))
    return results


@pytest.fixture(scope="module")
def lines(ordinary, labels) -> list[str]:
    """Return long lines from documents labelled as high quality."""
    high_quality_df = ordinary.join(labels.filter("quality = 1"), "doc_id").filter(
        "lang = 'en' AND NOT text RLIKE '[0-9]'"
    )
    return sorted(
        {
            line
            for row in high_quality_df.collect()
            for line in row.text.split("\n")
            if len(line) > 500
        }
    )[:12]


def test_each_stage_handles_its_injected_defect(spark, small, lines):
    # The password is a dummy value for this test.
    texts = [
        *(f"{line}\n{FOOTER}" for line in lines[:6]),
        lines[6].upper().replace(" ", "!! "),
        lines[7],
        f"{lines[7]} more",
        f"{lines[8]} password=made-up-for-a-test {lines[9]}",
        lines[10],
    ]
    results = collect_stage_results(spark, make_corpus(spark, enumerate(texts)), small)

    def collect_texts(stage: str) -> dict:
        return dict(results[stage].select("doc_id", "text").collect())

    expected = {i: text for i, text in enumerate(texts) if i != 6}
    assert collect_texts("quality_classifier") == expected
    expected |= dict(enumerate(lines[:5]))
    assert collect_texts("line_dedup") == expected
    del expected[8]
    assert collect_texts("near_dedup") == expected
    expected[9] = f"{lines[8]} [REDACTED] {lines[9]}"
    assert collect_texts("secret_scan") == expected
    assert {
        doc_id
        for row in results["best_fit_packing"].collect()
        for doc_id in row.doc_ids
    } == set(expected)


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_stages_preserve_columns_for_edge_case_and_empty_inputs(
    spark, small, request, name
):
    documents = request.getfixturevalue(name).withColumn(
        "n_chars", array(lit("no length"))
    )
    *filtered_dfs, packed_df = collect_stage_results(spark, documents, small).values()
    assert all(df.dtypes == documents.dtypes for df in filtered_dfs)
    assert all(
        row.n_chars == ["no length"]
        for row in filtered_dfs[-1].select("n_chars").collect()
    )
    assert (
        sum(row.pieces.count(0) for row in packed_df.collect())
        == filtered_dfs[-1].count()
        >= (name == "odd")
    )


def test_run_keeps_one_intact_duplicate_and_writes_densely_packed_sequences(
    spark, tiny, lines, tmp_path
):
    input_df = spark.read.parquet(f"{tiny}/documents.parquet")
    duplicates = {
        10**6 + i: "\n".join([*lines[:3], f"Filed under section {i}."])
        for i in range(8)
    }
    input_df.unionByName(make_corpus(spark, duplicates.items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.read.parquet(f"{tiny}/labels.parquet").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "output")

    cleaned_texts = dict(
        spark.read.parquet(f"{tmp_path}/output/cleaned_documents")
        .select("doc_id", "text")
        .collect()
    )
    assert {
        doc_id: text for doc_id, text in cleaned_texts.items() if doc_id in duplicates
    } == {max(duplicates): duplicates[max(duplicates)]}
    assert len(cleaned_texts) > 0.6 * input_df.count()

    sequences = spark.read.parquet(f"{tmp_path}/output/sequences").collect()
    pieces_by_doc = defaultdict(dict)
    for row in sequences:
        for doc_id, piece, start, end in zip(
            row.doc_ids, row.pieces, row.offsets, [*row.offsets[1:], None]
        ):
            pieces_by_doc[doc_id][piece] = row.ids[start:end]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in cleaned_texts.items()
    }
    assert {
        doc_id: [token for piece in sorted(pieces) for token in pieces[piece]]
        for doc_id, pieces in pieces_by_doc.items()
    } == expected
    assert max(len(row.ids) for row in sequences) <= 2048
    assert (
        result_df.count()
        == len(sequences)
        <= sum(map(len, expected.values())) / 2048 + 2
    )
    with pytest.raises(InputError, match="earlier run"):
        corpus_pipeline.run(spark, str(tmp_path), tmp_path / "output")


@pytest.mark.parametrize(
    "job", [jobs.repeated_lines, jobs.document_fingerprints, jobs.secret_findings]
)
def test_native_expression_jobs_use_no_python_udfs(spark, tiny, capsys, job):
    job(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Pandas")
    )


def test_cli_passes_options_to_job(spark, tiny, tmp_path):
    args = [
        "host_quality_rules",
        "--source",
        str(tiny),
        "--output",
        str(tmp_path),
        "--min-words",
        "1000000",
    ]
    assert main(args, modules=[jobs]) == 0
    assert {
        row.kept
        for row in spark.read.parquet(f"{tmp_path}/host_quality_rules_result").collect()
    } == {False}


def test_detects_edits_using_fingerprints_from_previous_run(spark, tmp_path):
    versions = {
        "old": [(1, "same"), (2, "one\ntwo"), (3, "gone")],
        "new": [(1, "same"), (2, "one\nthree")],
    }
    for name, rows in versions.items():
        make_corpus(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    output_args = ["--output", str(tmp_path)]
    earlier_args = ["--earlier", f"{tmp_path}/document_fingerprints_result"]
    assert (
        main(
            ["document_fingerprints", "--source", f"{tmp_path}/old", *output_args],
            modules=[jobs],
        )
        == 0
    )
    assert (
        main(
            [
                "edits_since_fingerprints",
                "--source",
                f"{tmp_path}/new",
                *output_args,
                *earlier_args,
            ],
            modules=[jobs],
        )
        == 0
    )
    edits = spark.read.parquet(f"{tmp_path}/edits_since_fingerprints_result").collect()
    assert sorted(map(tuple, edits)) == [
        (2, "added", 4, 9),
        (2, "removed", 4, 7),
        (3, "removed", 0, 4),
    ]
