"""Tests that backtesting and cross-validation avoid data leakage and that specification trials use the same splits."""

import json
from datetime import date, datetime
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from almoner import Appeal, InputError, Training
from almoner.features import past_appeals as past
from almoner.features.snapshots import payment_known_on, solicitation_known_on
from almoner.features.table import build_features
from almoner.functions.columns import is_in
from almoner.plans import backtest
from almoner.plans.inputs import FEATURE_TABLES
from almoner.plans.sampling import cv_folds
from almoner.plans.targeting import score_with_saved_models
from almoner.sources.tables import read_table
from tests.support import (
    compute_roc_auc,
    make_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    sigmoid,
    run_reference_sql,
    with_ones,
)


@pytest.fixture(scope="module")
def recent_appeals(spark, small):
    source = {
        name: read_table(spark, small, name)
        for name in ("acts", "actions", "contacts", "campaigns")
    }
    return source | {
        "campaigns": source["campaigns"].where(
            "year(launch_date) IN (2008, 2009, 2016, 2017, 2018)"
        )
    }


@pytest.fixture(scope="module")
def replays(spark, recent_appeals):
    return backtest.rolling_retrain_backtest(spark, recent_appeals).collect()


def test_backtest_evaluates_completed_appeal_of_following_year(small, replays):
    skipped, evaluated = replays
    assert (skipped.appeal_year, skipped.status, skipped.profit) == (
        2009,
        "too_few_donors",
        None,
    )
    assert (evaluated.train_year, evaluated.appeal_year, evaluated.status) == (
        2016,
        2017,
        "ok",
    )
    outcomes = (
        run_reference_sql("past_appeal_cohorts", small)
        .to_pandas()
        .query("appeal_year == 2017")
        .amount
    )
    assert (evaluated.num_contacts, evaluated.donors) == (
        len(outcomes),
        np.count_nonzero(outcomes),
    )
    assert evaluated.profit_if_all == pytest.approx(np.sum(outcomes - 2))
    assert evaluated.profit == pytest.approx(
        evaluated.revenue - 2 * evaluated.solicited
    )
    assert (
        0 < evaluated.solicited < evaluated.num_contacts
        and 0 < evaluated.profit < evaluated.best_profit
    )


def test_gifts_booked_after_next_launch_do_not_leak_into_training(
    spark, recent_appeals, replays
):
    appeal = recent_appeals["campaigns"].where(
        "trunc(launch_date, 'month') = '2016-06-01'"
    )
    solicited = (
        recent_appeals["actions"]
        .join(appeal, "campaign_id")
        .dropDuplicates(["contact_id"])
    )
    sampled_contacts = solicited.where("contact_id % 4 = 0")
    booked_at = "TIMESTAMP_NTZ'2017-07-01 00:00:00'"
    late_gifts = sampled_contacts.selectExpr(
        "-contact_id",
        "contact_id",
        "launch_date",
        "500D",
        "'DO'",
        "campaign_id",
        booked_at,
    )
    modified_source = recent_appeals | {
        "acts": recent_appeals["acts"].union(late_gifts)
    }
    assert late_gifts.count() > 100
    assert backtest.rolling_retrain_backtest(spark, modified_source).collect()[
        1
    ].asDict() == pytest.approx(replays[1].asDict())


def test_unrelated_input_errors_are_not_reported_as_too_few_donors(
    spark, recent_appeals
):
    with mock.patch.object(
        backtest, "train_both", side_effect=InputError("broken")
    ), pytest.raises(InputError):
        backtest.rolling_retrain_backtest(spark, recent_appeals)


def test_builds_point_in_time_features_for_all_years_in_one_scan(
    recent_appeals, capsys
):
    with mock.patch.object(past, "staged", wraps=past.staged) as staged_spy:
        appeals = past.build_past_appeals(**recent_appeals, appeal=Appeal())
    staged_spy.call_args.args[0].explain()
    assert [appeal.year for appeal in appeals] == [2008, 2009, 2016, 2017]
    assert staged_spy.call_count == 1 and capsys.readouterr().out.count(
        "FileScan"
    ) == len(["acts", "actions", "contacts"])

    _, settings, features, _ = appeals[2]
    cohort = features.selectExpr(
        "contact_id", "calibration", "will_donate AS donation", "final_amount AS amount"
    )
    acts = recent_appeals["acts"].where(payment_known_on(settings.as_of))
    actions = recent_appeals["actions"].where(solicitation_known_on(settings.as_of))
    assert_same_rows(
        features,
        build_features(cohort, acts, actions, recent_appeals["contacts"], settings),
    )


def test_cross_validation_uses_out_of_fold_predictions(spark, small, tmp_path):
    source = {name: read_table(spark, small, name) for name in FEATURE_TABLES}
    training = Training(folds=3)
    baseline_df = backtest.cross_validated_profit(
        spark, source, tmp_path, training=training
    )
    assert_same_rows(
        baseline_df.select("contact_id", "fold"),
        cv_folds(spark, small, training=training).drop("total_rows"),
    )
    rows = baseline_df.toPandas()
    np.testing.assert_allclose(
        rows.profit, (rows.solicit == 1) * (rows.final_amount - 2)
    )
    assert compute_roc_auc(rows.dropna().final_amount > 0, rows.dropna().prob) > 0.7
    report = json.loads((tmp_path / "cross_validated_profit.json").read_text())
    assert len(report) == 4 and report["total"]["profit"] == pytest.approx(
        rows.profit.sum()
    )

    in_first_fold = is_in("contact_id", rows.contact_id[rows.fold == 1])
    outcomes = {
        name: expr(f"if({in_first_fold}, 1, {name})") for name in ("donation", "amount")
    }
    modified_source = source | {"cohort": source["cohort"].withColumns(outcomes)}
    rerun_df = backtest.cross_validated_profit(
        spark, modified_source, training=training
    )
    assert_same_rows(
        *(
            df.where("fold = 1").drop("final_amount", "profit")
            for df in (rerun_df, baseline_df)
        )
    )


def test_trials_fit_specified_terms_on_shared_splits_and_save_models_for_scoring(
    spark, small, tmp_path
):
    terms = ["log1p_years_since_latest_donation", "num_donations"]
    weights = [
        ("a/b", "response", term, 9.0)
        for term in [*terms, "log1p_is_male", "shoe_size"]
    ]
    weights += [
        ("a/b", "amount", "log1p_average_do_amount", 0.0),
        ("bare", "amount", "intercept", 1.0),
    ]
    source = {name: read_table(spark, small, name) for name in FEATURE_TABLES}
    source["scorecards"] = spark.createDataFrame(
        make_arrow_table("scorecards", weights)
    )
    rows = backtest.model_specification_trials(spark, source, tmp_path).toPandas()

    splits_by_contact = rows.groupby(["model_name", "contact_id"]).split
    assert set(splits_by_contact.size()) == {4} and set(
        splits_by_contact.nunique()
    ) == {1}
    intercept_only = rows.query("scorecard == 'bare'")
    assert intercept_only.penalty.isna().all() and set(
        intercept_only.groupby("model_name").prediction.nunique()
    ) == {1}
    penalties = rows.query("scorecard == 'a/b'").pivot_table(
        "penalty", "model_name", "penalty_rule"
    )
    assert (penalties["1se"] > penalties["min"]).all()

    trial_filter = (
        "scorecard == 'a/b' and model_name == 'response' and penalty_rule == 'min'"
    )
    fitted = pd.read_parquet(tmp_path / "trial_coefficients").query(trial_filter)
    assert list(fitted.term_name) == ["intercept", *terms]
    test_rows = rows.query(f"{trial_filter} and split == 'test'")
    brier = (
        pd.read_parquet(tmp_path / "trial_errors")
        .query(f"{trial_filter} and figure == 'brier'")
        .value.item()
    )
    assert brier == pytest.approx(
        np.mean((test_rows.actual - test_rows.prediction) ** 2)
    )
    scored_df = score_with_saved_models(
        spark, source, models=tmp_path / "trials" / "scorecard=a%2Fb" / "rule=min"
    )
    predictions = pd.concat(
        [test_rows, scored_df.withColumnRenamed("prob", "prediction").toPandas()]
    )
    predictions = predictions.merge(
        run_reference_sql("response_design", small).to_pandas()
    )
    np.testing.assert_allclose(
        predictions.prediction,
        sigmoid(with_ones(predictions[terms]) @ fitted.coefficient),
    )


def test_incrementality_matches_manual_calculation(spark):
    gifts = [(contact, date(2016, 12, 1), 10.0) for contact in range(1, 6)] + [
        (1, date(2017, 1, 1), 30.0),
        (2, date(2017, 3, 3), 99.0),
        (3, date(2017, 3, 2), 8.0),
        (5, date(2016, 1, 1), 10.0),
        (6, date(2017, 1, 1), 99.0),
    ]
    tables = {
        "acts": [
            (i, *gift, "DO", None, datetime(2018, 1, 1)) for i, gift in enumerate(gifts)
        ]
        * 2,
        "actions": [(contact, None, "winter") for contact in (1, 1, 2, 5, 6)],
        "campaigns": [
            ("winter", date(2017, 1, 1)),
            ("unsent", date(2018, 4, 26)),
            ("running", date(2018, 4, 27)),
        ],
    }
    source = {
        name: spark.createDataFrame(make_arrow_table(name, rows))
        for name, rows in tables.items()
    }
    actual = collect_sorted_rows(backtest.solicitation_incrementality(spark, source))
    assert actual == [("unsent", 0, 0, 0, 0, 0), ("winter", 2, 2, 30, 8, 18)]
