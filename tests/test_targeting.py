"""End-to-end tests for campaign targeting, from source tables to the decision list."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest

from almoner import Appeal, InputError, Training
from almoner.cli import discover_jobs, main
from almoner.plans.inputs import FEATURE_TABLES
from almoner.plans.targeting import campaign_targeting, score_with_saved_models
from almoner.plans.training import holdout_errors, model_coefficients
from almoner.sources.decision_file import read_decision_file, write_decision_file
from almoner.sources.model_files import load_model
from almoner.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    sigmoid,
    run_reference_sql,
    with_ones,
    write_tables,
)


def read_decision_lines(output_dir) -> list[str]:
    return [
        line
        for file in sorted((output_dir / "decisions").glob("part-*"))
        for line in file.read_text().splitlines()
    ]


@pytest.fixture(scope="module")
def run(spark, small, tmp_path_factory):
    """Run the full targeting pipeline and return its output directory and scores."""
    output_dir = tmp_path_factory.mktemp("targeting")
    return output_dir, campaign_targeting(spark, small, output_dir).toArrow().sort_by(
        "contact_id"
    )


def test_scores_match_saved_model_predictions(spark, small, run):
    output_dir, scores = run[0], run[1].to_pandas()

    def compute_linear_predictor(model_name: str) -> np.ndarray:
        weights = load_model(spark, output_dir, model_name).weights
        design = (
            run_reference_sql(f"{model_name}_design", small)
            .to_pandas()
            .query("calibration == 0")
            .sort_values("contact_id")
        )
        return with_ones(design[list(weights)[1:]]) @ list(weights.values())

    np.testing.assert_allclose(
        scores.prob, sigmoid(compute_linear_predictor("response")), atol=1e-300
    )
    np.testing.assert_allclose(
        scores.amount, np.exp(compute_linear_predictor("amount"))
    )
    np.testing.assert_allclose(scores.score, scores.prob * scores.amount)
    np.testing.assert_array_equal(
        scores.solicit, np.where(scores.score.isna(), np.nan, scores.score >= 2)
    )
    assert scores.solicit.nunique(dropna=False) == 3


def test_run_writes_decisions_summary_and_quarantine(spark, small, run):
    output_dir, scores = run
    decisions = scores["solicit"].to_pylist()
    decision_to_text = {0: "0", 1: "1", None: "NA"}
    expected = [
        f"{contact_id}\t{decision_to_text[decision]}"
        for contact_id, decision in zip(scores["contact_id"], decisions)
    ]
    assert read_decision_lines(output_dir) == expected
    assert json.loads((output_dir / "summary.json").read_text())[
        "solicited"
    ] == decisions.count(1)
    assert_same_rows(
        spark.read.parquet(str(output_dir / "quarantine")),
        run_reference_sql("model_input_quarantine", small),
    )


def test_model_reports_match_saved_models(spark, small, run):
    saved_models = [load_model(spark, run[0], name) for name in ("response", "amount")]
    weights = [
        (model.model_name, model.penalty, *weight)
        for model in saved_models
        for weight in model.weights.items()
    ]
    errors = {
        (model.model_name, metric): value
        for model in saved_models
        for metric, value in model.holdout.items()
    }
    assert collect_sorted_rows(model_coefficients(spark, small)) == sorted(weights)
    assert {
        row[:2]: row.value for row in holdout_errors(spark, small).collect()
    } == pytest.approx(errors)


def test_later_run_scores_with_saved_models(spark, small, run):
    output_dir, scores = run
    assert_same_rows(score_with_saved_models(spark, small, models=output_dir), scores)
    higher_cost_df = score_with_saved_models(
        spark, small, models=output_dir, appeal=Appeal(cost=5)
    )
    assert higher_cost_df.where("solicit = 1").count() == np.sum(
        scores["score"].to_numpy() >= 5
    )


# Each case deliberately omits or corrupts the saved amount model.
@pytest.mark.parametrize(
    "damage, message",
    [
        (None, "no saved model"),
        (lambda text: text[: len(text) // 2], "incomplete"),
        (
            lambda text: json.dumps(json.loads(text) | {"weights": {"intercept": 1.0}}),
            "incomplete",
        ),
        (
            lambda text: json.dumps(json.loads(text) | {"run_id": "another"}),
            "different runs",
        ),
    ],
    ids=["missing", "cut off", "weights lost", "of another run"],
)
def test_invalid_saved_models_raise_without_writing_output(
    spark, small, run, tmp_path, damage, message
):
    shutil.copy(run[0] / "response_model.json", tmp_path)
    if damage:
        (tmp_path / "amount_model.json").write_text(
            damage((run[0] / "amount_model.json").read_text())
        )
    with pytest.raises(InputError, match=message):
        score_with_saved_models(spark, small, tmp_path / "output", models=tmp_path)
    assert not (tmp_path / "output").exists()


def test_rerun_after_failure_reproduces_outputs_regardless_of_row_order(
    spark, small, run
):
    output_dir, scores = run
    expected_lines = read_decision_lines(output_dir)
    (output_dir / "decisions" / "part-99999-left-by-a-stopped-run.csv").write_text(
        "1\t1\n"
    )
    shuffled_tables = {
        name: read_table(spark, small, name).repartition(7) for name in FEATURE_TABLES
    }
    assert (
        campaign_targeting(spark, shuffled_tables, output_dir)
        .toArrow()
        .sort_by("contact_id")
        == scores
    )
    assert read_decision_lines(output_dir) == expected_lines


def test_decisions_are_mostly_stable_across_seeds(spark, small, run):
    reseeded_scores = (
        campaign_targeting(spark, small, training=Training(seed=1))
        .toArrow()
        .sort_by("contact_id")
    )
    assert reseeded_scores["prob"] != run[1]["prob"]
    assert (
        np.mean(reseeded_scores["solicit"].to_numpy() == run[1]["solicit"].to_numpy())
        > 0.85
    )


def test_decision_list_is_ordered_across_files(spark, many_partitions, tmp_path):
    contact_ids = sorted([-(2**63), 2**63 - 1, *range(-500, 1500, 7)])
    decisions = [
        (contact_id, [0, 1, None][contact_id % 3]) for contact_id in contact_ids
    ]
    write_decision_file(
        spark.createDataFrame(decisions[::-1], "contact_id bigint, solicit int"),
        str(tmp_path),
    )
    assert len(list((tmp_path / "decisions").glob("part-*"))) > 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100)
    try:
        actual = collect_sorted_rows(read_decision_file(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [
        (*decision, line_number)
        for line_number, decision in enumerate(decisions, start=1)
    ]


def test_cli_runs_targeting_end_to_end(spark, awkward, tmp_path):
    cli_args = [
        "--as-of",
        "2019-01-01",
        "--cost",
        "3",
        "--seed",
        "4",
        "--season-months",
        "11",
        "12",
        "--export",
        "csv",
    ]
    assert (
        main(
            [
                "campaign_targeting",
                "--source",
                str(awkward),
                "--output",
                str(tmp_path),
                *cli_args,
            ]
        )
        == 0
    )
    summary = json.loads((tmp_path / "summary.json").read_text())
    exported = pd.concat(
        map(pd.read_csv, (tmp_path / "campaign_targeting_result").glob("*.csv"))
    )
    assert (summary["as_of"], summary["cost"]) == ("2019-01-01", 3)
    assert summary["solicited"] == np.sum(exported.score >= 3)


def test_cli_writes_report_and_fails_on_invalid_input(spark, tiny, tmp_path):
    assert (
        main(["donor_retention", "--source", str(tiny), "--output", str(tmp_path)]) == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "donor_retention_result")),
        run_reference_sql("donor_retention", tiny),
    )
    assert (
        main(
            [
                "donor_features",
                "--source",
                str(write_tables(tmp_path / "bad", cohort=[(1, 1), (1, 1)])),
            ]
        )
        == 1
    )


def test_cli_help_lists_all_jobs_and_shows_job_options(capsys):
    for cli_args in (["--help"], ["stream_rescoring", "--help"]):
        with pytest.raises(SystemExit):
            main(cli_args)
    help_text = capsys.readouterr().out
    assert (
        all(name in help_text for name in discover_jobs())
        and "--files-per-batch" in help_text
    )
