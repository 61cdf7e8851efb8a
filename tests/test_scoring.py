"""Tests for scorecards, probability recalibration and profit confidence intervals on hand-checkable cases."""

import math
import re

import numpy as np
import pytest

from almoner import Appeal
from almoner.models import rule_sets
from almoner.models.calibration import recalibrate_probabilities
from almoner.models.scoring import Scorecard, load_scorecard, score
from almoner.operators.bootstrap import bootstrap_sum_intervals
from almoner.plans.evaluation import profit_confidence_interval, scorecard_swap_sets
from almoner.plans.inputs import read_features
from almoner.plans.mailing import probability_recalibration
from almoner.plans.targeting import score_campaign
from almoner.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)


@pytest.mark.parametrize(
    "response, amount, expected",
    [
        ({}, {}, (0.5, 1.0, 0.5, 1)),
        ({"intercept": -1e-9}, {}, (0.5, 1.0, 0.5, 0)),
        ({"num_donations": 1e6}, {"log1p_num_donations": 1.0}, (1.0, 4.0, 4.0, 1)),
        ({"num_donations": -1e6}, {}, (0.0, 1.0, 0.0, 0)),
        ({}, {"num_donations": 300.0}, (0.5, None, None, None)),
        ({"log1p_consistency": 0.0}, {}, (None, 1.0, None, None)),
    ],
    ids=[
        "at the cost",
        "just below",
        "certain",
        "impossible",
        "overflow",
        "undefined at weight 0",
    ],
)
def test_solicit_decision_edge_cases(spark, response, amount, expected):
    features_df = spark.createDataFrame(
        [(1, 3, -1.0)], "contact_id bigint, num_donations bigint, consistency double"
    )
    models = {"response": response, "amount": amount, "ignored": {"intercept": 9.0}}
    rows = [
        ("current", model, *weight)
        for model, weights in models.items()
        for weight in weights.items()
    ]
    weights_df = spark.createDataFrame(make_arrow_table("scorecards", rows))
    single_df = score(features_df, load_scorecard(weights_df), cost=0.5)
    for df in (
        single_df,
        rule_sets.score_all_scorecards(
            features_df, weights_df, cost=0.5, keep=["contact_id"]
        ),
    ):
        assert tuple(
            df.select("prob", "amount", "score", "solicit").first()
        ) == pytest.approx(expected)


def test_filter_on_decision_does_not_duplicate_scoring_expression(spark, tiny, capsys):
    scorecard = Scorecard("rule", response={"num_donations": 0.123456})
    score(read_features(spark, tiny, Appeal()), scorecard, cost=2).where(
        "solicit = 1"
    ).explain("formatted")
    assert capsys.readouterr().out.count("0.123456") == 1


def test_missing_current_scorecard_gives_default_scores_and_no_swap_sets(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        cohort=[(1, 0), (2, 1)],
        scorecards=[("other", "amount", "intercept", 3.0)],
    )
    assert collect_sorted_rows(score_campaign(spark, source)) == [(1, 0.5, 1.0, 0.5, 0)]
    assert scorecard_swap_sets(spark, source).isEmpty()


@pytest.mark.parametrize(
    "limit", [0, rule_sets.MAX_BROADCAST_BYTES], ids=["in tiles", "broadcast"]
)
def test_tiled_and_broadcast_scoring_match_reference(
    spark, awkward, monkeypatch, limit
):
    monkeypatch.setattr(rule_sets, "MAX_BROADCAST_BYTES", limit)
    features_df = read_features(spark, awkward, Appeal())
    weights_df = read_table(spark, awkward, "scorecards")
    columns = ["scorecard", "contact_id", "prob", "amount", "score", "solicit"]
    scored_df = rule_sets.score_all_scorecards(
        features_df, weights_df, cost=2, keep=["contact_id"]
    )
    assert_same_rows(
        scored_df.select(columns),
        run_reference_sql("scorecard_scores", awkward).select(columns),
    )


def test_scoring_many_scorecards_does_not_shuffle_contacts(spark, capsys):
    features_df = spark.range(500).selectExpr(
        "id AS contact_id", "id % 5 AS num_donations"
    )
    weights_df = spark.range(2000).selectExpr(
        "string(id) AS scorecard",
        "'amount' AS model_name",
        "'num_donations' AS term_name",
        "id / 1000 AS weight",
    )
    scored_df = rule_sets.score_all_scorecards(
        features_df, weights_df, cost=2, keep=["contact_id"]
    )
    scored_df.explain()
    assert set(
        re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)
    ) == {"scorecard"}
    assert tuple(
        scored_df.selectExpr("count(*)", "sum(log_amount)").first()
    ) == pytest.approx((10**6, 1000 * 1999))


def test_recalibration_pools_adjacent_violators_into_step_function(spark):
    labelled = [(0.1, 0), (0.2, 1), (0.2, 1), (0.4, 0), (0.6, 1)]
    unlabelled = [0.05, 0.15, 0.2, 0.59, 0.99, None]
    rows = [(0, 1, label, prob) for prob, label in labelled] + [
        (i, 0, 1, prob) for i, prob in enumerate(unlabelled)
    ]
    scored_df = spark.createDataFrame(
        rows, "contact_id bigint, calibration int, will_donate int, prob double"
    )
    assert [
        row[2] for row in collect_sorted_rows(recalibrate_probabilities(scored_df))
    ] == pytest.approx([0, 0, 2 / 3, 2 / 3, 1, None])
    assert {
        row[2]
        for row in collect_sorted_rows(
            recalibrate_probabilities(scored_df.where("calibration = 0"))
        )
    } == {None}


def test_recalibration_matches_isotonic_max_min_formula(spark, tables):
    scores = (
        run_reference_sql("scorecard_scores", tables)
        .to_pandas()
        .query("scorecard == 'current'")
    )
    labelled = scores.query("calibration == 1").dropna(subset="prob")
    bins = labelled.groupby(np.floor(labelled.prob * 10000)).gave.agg(["sum", "size"])
    cum_donors, cum_rows = (np.r_[0, bins[name].cumsum()] for name in ("sum", "size"))
    rates = [
        (
            (cum_donors[i + 1 :] - cum_donors[: i + 1, None])
            / (cum_rows[i + 1 :] - cum_rows[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(bins))
    ]
    actual = probability_recalibration(spark, tables).toPandas()
    bin_idx = np.maximum(
        np.searchsorted(bins.index, np.floor(actual.prob * 10000), side="right") - 1, 0
    )
    assert len(actual) == len(scores.query("calibration == 0"))
    np.testing.assert_allclose(
        actual.calibrated_prob,
        np.where(actual.prob.isna(), np.nan, np.array(rates)[bin_idx]),
    )


def test_profit_interval_approximates_row_level_bootstrap(spark, tables):
    labelled = (
        run_reference_sql("scorecard_scores", tables)
        .to_pandas()
        .query("calibration == 1")
    )
    actual = collect_sorted_rows(profit_confidence_interval(spark, tables))
    assert [row[0] for row in actual] == sorted(set(labelled.scorecard))
    for scorecard, profit, *interval in actual:
        scores = labelled[labelled.scorecard == scorecard]
        row_profits = np.where(scores.solicit == 1, scores.gift - 2, 0)
        bootstrap_sums = (
            np.random.default_rng(0)
            .choice(row_profits, (5000, len(row_profits)))
            .sum(axis=1)
        )
        assert profit == pytest.approx(row_profits.sum())
        standard_error = row_profits.std() * math.sqrt(len(row_profits))
        assert interval == pytest.approx(
            np.quantile(bootstrap_sums, [0.025, 0.975]), abs=standard_error / 4
        )


def test_interval_is_asymmetric_with_outlier_and_zero_width_for_constant_values(spark):
    rows = [("skewed", 1000.0)] + [("skewed", 0.0)] * 999 + [("even", 0.1)] * 50
    intervals_df = bootstrap_sum_intervals(
        spark.createDataFrame(rows, "name string, value double"),
        "name",
        "value",
        0.95,
        seed=0,
    )
    assert collect_sorted_rows(intervals_df) == [("even", 0, 0), ("skewed", 1000, 2000)]
