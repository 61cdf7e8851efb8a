"""End-to-end training tests covering model quality, saved artifacts and data leakage."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from almoner import Appeal, InputError, Training
from almoner.config import AMOUNT_TERMS, RESPONSE_TERMS
from almoner.features.design import filter_response_examples
from almoner.functions.columns import is_in
from almoner.models.challenger import out_of_fold_probabilities
from almoner.models.stability import fit_resample, in_resample
from almoner.models.training import split_for_response, train_response_on
from almoner.plans import training
from almoner.plans.inputs import read_features
from almoner.runtime.staging import checkpoint_to_shared_dir, run_concurrently
from almoner.sources.model_files import load_model
from tests.support import (
    compute_roc_auc,
    fit_reference_logistic,
    query,
    load_training_rows,
    with_ones,
    write_tables,
)


def join_with_design_rows(predictions_df, model_name, source_dir) -> pd.DataFrame:
    joined = predictions_df.toPandas().merge(
        load_training_rows(model_name, source_dir), how="outer"
    )
    assert joined.notna().all(axis=None) and joined.contact_id.is_unique
    return joined


def predict_unpenalised_log_odds(
    train_rows: pd.DataFrame, scoring_rows: pd.DataFrame
) -> np.ndarray:
    terms = list(RESPONSE_TERMS)
    return with_ones(scoring_rows[terms]) @ fit_reference_logistic(
        train_rows[terms].to_numpy(), train_rows.will_donate.to_numpy()
    )


def test_response_model_ranks_well_and_is_saved(spark, small, tmp_path):
    rows = join_with_design_rows(
        training.train_response_model(spark, small, tmp_path), "response", small
    )
    train = rows.query("split == 'train'")
    test = rows.query("split == 'test'")
    assert list(train.will_donate.value_counts()) == [
        round(0.8 * size) for size in rows.will_donate.value_counts()
    ]

    baseline_auc = compute_roc_auc(
        rows.will_donate, predict_unpenalised_log_odds(train, rows)
    )
    assert compute_roc_auc(rows.will_donate, rows.prob) > baseline_auc - 0.03
    assert (
        abs(np.average(train.prob - train.will_donate, weights=1 + train.will_donate))
        < 0.02
    )

    model = load_model(spark, tmp_path, "response")
    log_odds = with_ones(rows[list(RESPONSE_TERMS)]) @ list(model.weights.values())
    np.testing.assert_allclose(rows.prob, 1 / (1 + np.exp(-log_odds)))
    assert model.penalty > 0 and model.holdout["brier"] == pytest.approx(
        np.mean((test.will_donate - test.prob) ** 2)
    )
    assert set(
        pd.read_parquet(tmp_path / "response_test_predictions").contact_id
    ) == set(test.contact_id)
    quarantined_ids = set(pd.read_parquet(tmp_path / "response_quarantine").contact_id)
    calibration_ids = query(
        "SELECT contact_id FROM cohort WHERE calibration = 1", small
    )["contact_id"].to_pylist()
    assert quarantined_ids and quarantined_ids == set(calibration_ids) - set(
        rows.contact_id
    )


def test_holdout_rows_do_not_leak_into_response_model(spark, tiny):
    split_df = split_for_response(read_features(spark, tiny, Appeal()), Training())
    perturbed_df = split_df.withColumns(
        {
            name: expr(f"if(split = 'test', 1, {name})")
            for name in ("will_donate", "num_donations", "consistency")
        }
    )
    assert (
        train_response_on(perturbed_df, Training()).model.weights
        == train_response_on(split_df, Training()).model.weights
    )


def test_amount_model_is_close_to_least_squares_and_is_saved(spark, small, tmp_path):
    rows = join_with_design_rows(
        training.train_amount_model(spark, small, tmp_path), "amount", small
    )
    train = rows.query("split == 'train'")
    test = rows.query("split == 'test'")
    residuals = np.log(train.final_amount / train.predicted_amount)
    ols_rss = np.linalg.lstsq(
        with_ones(train[list(AMOUNT_TERMS)]), train.log_final_amount
    )[1][0]
    assert abs(residuals.mean()) < 1e-9 and np.sum(residuals**2) < 1.2 * ols_rss

    holdout = load_model(spark, tmp_path, "amount").holdout
    assert holdout["mse_amount"] == pytest.approx(
        np.mean((test.final_amount - test.predicted_amount) ** 2)
    )
    assert holdout["mse_log"] == pytest.approx(
        np.mean(np.log(test.final_amount / test.predicted_amount) ** 2)
    )
    assert "final_amount" in set(
        pd.read_parquet(tmp_path / "amount_quarantine").column_name
    )


def test_too_few_training_rows_raise_input_error(spark, tmp_path):
    source_dir = write_tables(
        tmp_path, cohort=[(i, 1, int(i < 9), float(i < 14)) for i in range(100)]
    )
    with pytest.raises(InputError, match="10 rows in each class, found 9"):
        training.train_response_model(spark, source_dir)
    with pytest.raises(InputError, match="15 donors, found 14"):
        training.train_amount_model(spark, source_dir)


def test_oversampling_increases_probabilities_and_preserves_auc(spark, small, tmp_path):
    rows = join_with_design_rows(
        training.oversampling_comparison(spark, small, tmp_path), "response", small
    )
    train = rows.query("split == 'train'")
    test = rows.query("split == 'test'")
    assert train.plain_prob.mean() == pytest.approx(train.will_donate.mean(), abs=1e-4)
    assert train.oversampled_prob.mean() > 1.4 * train.plain_prob.mean()
    report = json.loads((tmp_path / "oversampling_comparison.json").read_text())
    baseline_auc = compute_roc_auc(
        rows.will_donate, predict_unpenalised_log_odds(train, rows)
    )
    for variant in ("plain", "oversampled"):
        assert (
            compute_roc_auc(rows.will_donate, rows[f"{variant}_prob"])
            > baseline_auc - 0.04
        )
        assert report[variant]["mean_prob"] == pytest.approx(
            test[f"{variant}_prob"].mean()
        )


def test_challenger_outperforms_linear_model_out_of_fold(spark, small):
    rows = join_with_design_rows(
        training.nonlinear_response_challenger(spark, small), "response", small
    )
    linear_log_odds = np.zeros(len(rows))
    for fold in range(1, 11):
        linear_log_odds[rows.fold == fold] = predict_unpenalised_log_odds(
            rows[rows.fold != fold], rows[rows.fold == fold]
        )
    assert np.ptp(rows.fold.value_counts()) <= 1
    assert compute_roc_auc(rows.will_donate, rows.prob) > compute_roc_auc(
        rows.will_donate, linear_log_odds
    )
    assert rows.prob.mean() == pytest.approx(rows.will_donate.mean(), abs=0.005)
    assert np.mean((rows.will_donate - rows.prob) ** 2) < rows.will_donate.var()


def score_challenger(features_df, label_expr: str) -> pd.DataFrame:
    labelled_df = features_df.withColumn("will_donate", expr(f"int({label_expr})"))
    return (
        out_of_fold_probabilities(labelled_df, Training())
        .toPandas()
        .set_index("contact_id")
        .sort_index()
    )


@pytest.mark.parametrize(
    "outcome",
    [
        "(is_female = 1) != (num_summer_donations > 0)",
        "num_solicitations BETWEEN 8 AND 20",
    ],
    ids=["interaction", "hump"],
)
def test_challenger_learns_nonlinear_patterns_despite_refund_outliers(
    spark, small, outcome
):
    amount_with_outliers = expr("if(contact_id % 500 = 0, -1e12, avg_overall_amount)")
    rows = score_challenger(
        read_features(spark, small, Appeal()).withColumn(
            "avg_overall_amount", amount_with_outliers
        ),
        outcome,
    )
    assert compute_roc_auc(rows.will_donate, rows.prob) > 0.85


def test_held_out_fold_labels_do_not_leak_into_challenger(spark, small):
    features_df = read_features(spark, small, Appeal())
    noise_scores = score_challenger(features_df, "hash(contact_id) > 0")
    assert 0.44 < compute_roc_auc(noise_scores.will_donate, noise_scores.prob) <= 0.54

    first_fold_ids = noise_scores.index[noise_scores.fold == 1]
    flipped_scores = score_challenger(
        features_df,
        f"(hash(contact_id) > 0) != ({is_in('contact_id', first_fold_ids)})",
    )
    np.testing.assert_allclose(
        flipped_scores.prob[first_fold_ids],
        noise_scores.prob[first_fold_ids],
        atol=1e-5,
    )
    assert (flipped_scores.prob - noise_scores.prob).abs().max() > 0.01


def test_held_out_fold_features_do_not_leak_into_challenger(spark, small):
    features_df = checkpoint_to_shared_dir(read_features(spark, small, Appeal()))
    before = score_challenger(features_df, "will_donate = 1")
    scaled_ids, unchanged_ids = np.array_split(before.index[before.fold == 1], 2)
    feature_names = (
        "num_donations",
        "num_solicitations",
        "average_do_amount",
        "max_overall_donation",
    )
    scaled_columns = {
        name: expr(f"{name} * if({is_in('contact_id', scaled_ids)}, 1000, 1)")
        for name in feature_names
    }
    after = score_challenger(features_df.withColumns(scaled_columns), "will_donate = 1")
    np.testing.assert_allclose(
        after.prob[unchanged_ids], before.prob[unchanged_ids], atol=1e-5
    )
    assert (after.prob - before.prob).abs().max() > 0.01


def test_recency_is_always_selected_and_some_terms_are_rarely_selected(spark, small):
    report = (
        training.term_selection_stability(spark, small)
        .toPandas()
        .set_index("term_name")
    )
    recency = report.loc["log1p_years_since_latest_donation"]
    assert list(report.index) == list(RESPONSE_TERMS)
    assert (
        recency.selection_rate,
        recency.positive_rate,
        recency.kept_on_all_rows,
    ) == (1, 0, True)
    assert (
        report.selection_rate.min() < 0.1
        and report.selection_rate.between(0.2, 0.8).any()
    )
    np.testing.assert_allclose(
        report.selection_rate, report.times_kept / report.resamples
    )


def test_resample_fit_ignores_out_of_sample_contacts(spark, small):
    examples_df = checkpoint_to_shared_dir(
        filter_response_examples(read_features(spark, small, Appeal()))
    )
    out_of_sample = f"NOT {in_resample(3, seed=0)}"
    perturbed_columns = {
        name: expr(f"if({out_of_sample}, 1 - {name}, {name})")
        for name in ("will_donate", "num_donations")
    }
    assert fit_resample(
        examples_df.withColumns(perturbed_columns), Training(), 3
    ) == fit_resample(examples_df, Training(), 3)


def test_terms_and_penalty_rules_are_configurable(spark, small):
    def fit_coefficients(rule: str) -> pd.DataFrame:
        config = Training(
            response_terms=terms,
            amount_terms=terms,
            response_rule=rule,
            amount_rule=rule,
        )
        return training.model_coefficients(spark, small, training=config).toPandas()

    terms = ("log1p_average_do_amount", "log1p_num_solicitations", "is_couple")
    coefs_min, coefs_1se = run_concurrently(
        spark, [lambda: fit_coefficients("min"), lambda: fit_coefficients("1se")]
    )
    assert (
        list(coefs_min.term_name) == ["intercept", *terms] * 2
        and (coefs_1se.penalty > coefs_min.penalty).all()
    )
    with pytest.raises(InputError, match="shoe_size"):
        training.train_amount_model(
            spark, small, training=Training(amount_terms=("shoe_size",))
        )
