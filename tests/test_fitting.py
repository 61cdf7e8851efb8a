"""Tests for penalised regression and cross-validation against MLlib and optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from almoner import InputError
from almoner.features.design import AMOUNT_TERMS, RESPONSE_TERMS
from almoner.models.examples import load_examples
from almoner.models.families import ElasticNet, LassoLogistic
from almoner.models.validation import ValidationCurve, fit_path, penalty_path
from almoner.operators import blocks
from almoner.operators.moments import moments_by_group
from almoner.plans import training
from almoner.sources.model_files import load_model
from tests.support import sigmoid, load_training_rows, with_ones, write_tables


class ResponseReference:
    """Reference objective function and MLlib estimator for the response model."""

    name, label, terms = "response", "will_donate", list(RESPONSE_TERMS)
    fit_job, curve_job, penalty = (
        training.response_lasso_fit,
        training.response_cv_curve,
        0.002,
    )
    predict = staticmethod(sigmoid)

    @staticmethod
    def objective(terms, labels, coefficients, penalty):
        log_odds = with_ones(terms) @ coefficients
        loss = np.mean(np.logaddexp(0, log_odds) - labels * log_odds)
        return loss + penalty * np.abs(coefficients[1:]) @ terms.std(axis=0)

    @staticmethod
    def estimator(penalty):
        return LogisticRegression(
            regParam=penalty, elasticNetParam=1.0, maxIter=200, tol=1e-10
        )


class AmountReference:
    """Reference objective function and MLlib estimator for the amount model."""

    name, label, terms = "amount", "log_final_amount", list(AMOUNT_TERMS)
    fit_job, curve_job, penalty = (
        training.amount_elastic_net_fit,
        training.amount_cv_curve,
        0.02,
    )
    predict = staticmethod(np.asarray)

    @staticmethod
    def objective(terms, labels, coefficients, penalty):
        scaled = coefficients[1:] * terms.std(axis=0)
        loss = np.mean((labels - with_ones(terms) @ coefficients) ** 2) / 2
        return loss + penalty * np.sum(
            0.6 * np.abs(scaled) + 0.2 * scaled**2 / labels.std()
        )

    @staticmethod
    def estimator(penalty):
        return LinearRegression(
            regParam=penalty, elasticNetParam=0.6, maxIter=1000, tol=1e-12
        )


parametrize_models = pytest.mark.parametrize(
    "model", [ResponseReference, AmountReference]
)


def fit_with_mllib(spark, model, train_pdf: pd.DataFrame, penalty: float) -> np.ndarray:
    df = spark.createDataFrame(train_pdf.assign(label=train_pdf[model.label])).coalesce(
        1
    )
    fitted = model.estimator(penalty).fit(
        VectorAssembler(inputCols=model.terms, outputCol="features").transform(df)
    )
    return np.array([fitted.intercept, *fitted.coefficients.toArray()])


@parametrize_models
def test_fitted_objective_is_no_worse_than_mllib(spark, tables, tmp_path, model):
    pdf = load_training_rows(model.name, tables)
    weights = dict(model.fit_job(spark, tables, tmp_path).collect())
    actual_coefficients = np.array(
        [weights[term] for term in ["intercept", *model.terms]]
    )
    objectives = [
        model.objective(
            pdf[model.terms].to_numpy(),
            pdf[model.label].to_numpy(),
            coefficients,
            model.penalty,
        )
        for coefficients in (
            actual_coefficients,
            fit_with_mllib(spark, model, pdf, model.penalty),
        )
    ]
    assert objectives[1] - 1e-3 < objectives[0] < objectives[1] + 1e-8
    saved_model = load_model(spark, tmp_path, model.name)
    assert (saved_model.weights, saved_model.penalty) == (weights, model.penalty)


def test_penalty_path_satisfies_kkt_conditions(spark, small):
    pdf = load_training_rows("response", small)
    terms = pdf[ResponseReference.terms].to_numpy()
    labels = pdf.will_donate.to_numpy()
    path_pdf = training.response_penalty_path(spark, small).toPandas()
    by_step = path_pdf.pivot(index="step", columns="term_name", values="coefficient")
    path = by_step[["intercept", *ResponseReference.terms]].to_numpy()
    penalties = path_pdf.groupby("step").penalty.max().to_numpy()[:, None]
    residuals = labels - sigmoid(path @ with_ones(terms).T)
    neg_grad = (
        residuals @ ((terms - terms.mean(axis=0)) / terms.std(axis=0)) / len(labels)
    )
    violation = np.where(
        path[:, 1:] == 0,
        np.abs(neg_grad) - penalties,
        np.abs(neg_grad - penalties * np.sign(path[:, 1:])),
    )
    assert path.shape == (100, 25)
    assert violation.max() < 5e-5 and np.abs(residuals.mean(axis=1)).max() < 5e-5
    assert not path[0, 1:].any() and sigmoid(path[0, 0]) == pytest.approx(labels.mean())


@parametrize_models
def test_cv_curve_matches_fold_losses_and_mllib_refit(spark, small, tmp_path, model):
    curve = (
        model.curve_job(spark, small, tmp_path)
        .toPandas()
        .set_index("step")
        .sort_index()
    )
    pdf = load_training_rows(model.name, small).merge(
        pd.read_parquet(tmp_path / f"{model.name}_folds"), how="outer"
    )
    losses = pd.read_parquet(tmp_path / f"{model.name}_fold_losses").pivot(
        index="fold", columns="step", values="loss"
    )
    fold_sizes = pdf.fold.value_counts().sort_index()
    assert (
        pdf.notna().all(axis=None)
        and len(fold_sizes) == 10
        and fold_sizes.max() - fold_sizes.min() <= 1
    )

    mean = np.average(losses, axis=0, weights=fold_sizes)
    np.testing.assert_allclose(curve.cvm, mean)
    np.testing.assert_allclose(
        curve.cvsd,
        np.sqrt(np.average((losses - mean) ** 2, axis=0, weights=fold_sizes) / 9),
    )
    assert (
        list(curve.index[curve.is_min]) == [mean.argmin()] and curve.is_1se.sum() == 1
    )

    for fold, step in [(1, 10), (7, 35)]:
        held_out = pdf[pdf.fold == fold]
        coefficients = fit_with_mllib(
            spark, model, pdf[pdf.fold != fold], curve.penalty[step]
        )
        errors = held_out[model.label] - model.predict(
            with_ones(held_out[model.terms]) @ coefficients
        )
        assert losses.loc[fold, step] == pytest.approx(np.mean(errors**2), rel=5e-4)


def test_selection_rules_prefer_larger_penalty():
    fold_losses = np.array(
        [[0.375, 0.2578125, 0.234375, 0.25], [0.375, 0.2578125, 0.265625, 0.25]]
    )
    curve = ValidationCurve(
        np.array([1, 0.1, 0.01, 0.001]), np.empty((4, 0)), np.array([8, 8]), fold_losses
    )
    assert (curve.best_step, curve.simplest_good_step) == (2, 1)


@pytest.mark.parametrize(
    "family", [LassoLogistic(), ElasticNet(0.6)], ids=["logistic", "linear"]
)
def test_fit_handles_constant_duplicate_and_outlier_terms(spark, family):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=400)
    labels = (rng.random(400) < sigmoid(2 * signal)).astype(float)
    terms = pd.DataFrame(
        {
            "signal": signal,
            "again": signal,
            "constant": 0.1,
            "spike": np.r_[1e9, np.zeros(399)],
        }
    )
    design_df = spark.createDataFrame(terms.assign(id=range(400), label=labels))
    with load_examples(design_df, ["id"], "label", list(terms)) as examples:
        path = fit_path(examples, family, penalty_path(examples, family, 20))
    predicted = with_ones(terms) @ path[-1]
    assert np.isfinite(path).all() and not path[:, 3].any()
    assert np.corrcoef(predicted[1:], signal[1:])[0, 1] > 0.999


def test_constant_amount_fits_intercept_only_and_single_class_raises(spark, tmp_path):
    source = write_tables(
        tmp_path, cohort=[(contact_id, 1, 1, 20.0) for contact_id in range(30)]
    )
    weights = dict(training.amount_elastic_net_fit(spark, source).collect())
    assert weights.pop("intercept") == pytest.approx(np.log(20)) and set(
        weights.values()
    ) == {0}
    assert training.train_amount_model(
        spark, source
    ).first().predicted_amount == pytest.approx(20)
    assert (
        training.penalty_grid(spark, source).isEmpty()
        and training.amount_cv_curve(spark, source).isEmpty()
    )
    with pytest.raises(InputError, match="both classes"):
        training.response_lasso_fit(spark, source)


def test_nan_term_raises(spark):
    design_df = spark.range(5).selectExpr(
        "id", "id % 2 AS label", "if(id = 3, double('nan'), id) AS term"
    )
    with pytest.raises(InputError, match="label or term"), load_examples(
        design_df, ["id"], "label", ["term"]
    ):
        pass


def test_moments_are_correct_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_TASK", 100)
    monkeypatch.setattr(blocks, "MAX_PARTIAL_RESULTS", 3)
    values = np.random.default_rng(0).normal(1e6, 1, (1500, 2))
    df = spark.createDataFrame(
        pd.DataFrame(values, columns=["x", "y"]).assign(id=range(1500), part=1)
    )
    with blocks.Blocks(df, ["id"], ["part", "x", "y"]) as row_blocks:
        moments = moments_by_group(row_blocks)[1]
    assert row_blocks.tasks > 9 and moments.count == 1500
    np.testing.assert_allclose(
        moments.covariance, np.cov(values.T, bias=True), rtol=1e-6
    )
