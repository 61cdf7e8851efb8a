"""Predictive accuracy and feature drift metrics for stored scorecards."""

from pyspark.sql import DataFrame

from almoner.features.design import IS_CALIBRATION, IS_TO_SCORE
from almoner.features.table import FEATURES
from almoner.functions.columns import named_columns, value_if
from almoner.functions.numbers import round_for_comparison
from almoner.models.losses import amount_losses
from almoner.operators.ranking import running_totals_by_value
from almoner.reports.trial import ScorecardEvaluation
from almoner.runtime.staging import create_local_dataframe


def compute_response_metrics(evaluation: ScorecardEvaluation) -> DataFrame:
    """Compute the Brier score, bias and exact ROC AUC of each scorecard.

    AUC is computed from a histogram of predicted probabilities: each donor outranks all non-donors
    with a lower probability and half of those tied with it. This avoids a pairwise join of contacts.
    """
    histogram = (
        evaluation.scores()
        .groupBy("scorecard", *named_columns(level=round_for_comparison("prob")))
        .agg(
            *named_columns(
                contacts="count(*)",
                donors="count_if(prob IS NOT NULL AND gave = 1)",
                others="count_if(prob IS NOT NULL AND gave = 0)",
                prob_sum="sum(prob)",
                squared_error="sum((gave - prob) * (gave - prob))",
            )
        )
    )
    scored_count = "sum(donors + others)"
    metrics = named_columns(
        scored=scored_count,
        unscored=f"sum(contacts) - {scored_count}",
        brier=f"try_divide(sum(squared_error), {scored_count})",
        mean_prob=f"try_divide(sum(prob_sum), {scored_count})",
        response_rate=f"try_divide(sum(donors), {scored_count})",
        auc="try_divide(sum(donors * (others_so_far - others / 2)), double(sum(donors)) * sum(others))",
    )
    cumulative = running_totals_by_value(
        histogram, ["scorecard"], "level", others_so_far="others"
    )
    return evaluation.for_every_rule(
        cumulative.groupBy("scorecard").agg(*metrics), ["scored", "unscored"]
    )


def compute_amount_errors(evaluation: ScorecardEvaluation) -> DataFrame:
    """Compute each scorecard's squared errors on the amounts of observed gifts."""
    gifts = evaluation.scores().filter("final_amount > 0 AND amount > 0")
    metrics = gifts.groupBy("scorecard").agg(
        *named_columns(donors="count(*)", **amount_losses("final_amount", "amount"))
    )
    return evaluation.for_every_rule(metrics, ["donors"])


def compute_reliability(evaluation: ScorecardEvaluation, num_bins: int) -> DataFrame:
    """Compute predicted and observed response rates in equal-width probability bins, numbered from 0."""
    bin_index = value_if(
        "prob IS NOT NULL", f"int(least(floor(prob * {num_bins}), {num_bins - 1}))"
    )
    metrics = named_columns(
        num_contacts="count(prob)",
        responders="sum(gave)",
        mean_prob="avg(prob)",
        response_rate="avg(gave)",
    )
    return (
        evaluation.scores()
        .groupBy("scorecard", *named_columns(band=bin_index))
        .agg(*metrics)
        .filter("num_contacts > 0")
    )


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Compare each feature between the training and scoring sets by mean and exact Kolmogorov-Smirnov distance."""
    unpivot_expr = f"posexplode(array({', '.join(f'double({name})' for name in FEATURES)})) AS (feature, value)"
    histogram = (
        features.selectExpr("calibration", unpivot_expr)
        .groupBy("feature", *named_columns(level=round_for_comparison("value")))
        .agg(
            *named_columns(
                training=f"count_if({IS_CALIBRATION})",
                scoring=f"count_if({IS_TO_SCORE})",
                training_sum=f"sum({value_if(IS_CALIBRATION, 'value')})",
                scoring_sum=f"sum({value_if(IS_TO_SCORE, 'value')})",
            )
        )
    )
    cumulative = running_totals_by_value(
        histogram, ["feature"], "level", trained="training", scored="scoring"
    )
    metrics = cumulative.groupBy("feature").agg(
        *named_columns(
            training_mean="try_divide(sum(training_sum), sum(training))",
            scoring_mean="try_divide(sum(scoring_sum), sum(scoring))",
            ks_distance="max(abs(try_divide(trained, trained_overall) - try_divide(scored, scored_overall)))",
        )
    )
    feature_names = create_local_dataframe(
        features.sparkSession, enumerate(FEATURES), "feature int, feature_name string"
    )
    return feature_names.join(metrics, "feature", "left").drop("feature")
