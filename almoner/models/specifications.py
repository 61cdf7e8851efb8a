"""Compare model specifications by training both models with different term lists on the same rows."""

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from almoner.config import Training
from almoner.errors import InputError
from almoner.functions.columns import is_in, named_columns, value_if
from almoner.models.scoring import MODEL_NAMES, TERM_NAMES
from almoner.models.training import (
    Prepared,
    TrainingResult,
    prepare_amount,
    prepare_response,
    split_for_response,
)
from almoner.runtime.staging import checkpoint_to_shared_dir, run_concurrently

MAX_TERM_LISTS = 256


class SpecificationTrial(NamedTuple):
    """A model trained on one scorecard's terms, with the penalty selected by ``penalty_rule``."""

    scorecard: str
    penalty_rule: str
    trained: TrainingResult


def train_specifications(
    features: DataFrame, weights: DataFrame, training: Training
) -> list[SpecificationTrial]:
    """Run a trial per scorecard, model and penalty rule, using the configured terms that the scorecard lists.

    All trials of a model share the same split, oversampling and fold assignment, and both penalty rules use the
    same cross-validation curve.
    """
    known_term = value_if(is_in("term_name", TERM_NAMES), "term_name")
    term_aggs = {
        name: f"collect_set({known_term}) FILTER (WHERE model_name = '{name}')"
        for name in MODEL_NAMES
    }
    scorecard_rows = sorted(
        weights.groupBy("scorecard")
        .agg(*named_columns(**term_aggs))
        .limit(MAX_TERM_LISTS + 1)
        .collect()
    )
    if len(scorecard_rows) > MAX_TERM_LISTS:
        raise InputError(
            f"each scorecard is trained anew, so try no more than {MAX_TERM_LISTS} in one run"
        )

    def checkpoint_folds(prepared: Prepared) -> Prepared:
        return replace(prepared, dealt=checkpoint_to_shared_dir(prepared.dealt))

    def run_trials(
        prepared: Prepared, scorecard: str, terms: list[str]
    ) -> list[SpecificationTrial]:
        selected_terms = tuple(
            term for term in prepared.specification.terms if term in terms
        )
        restricted = replace(
            prepared,
            specification=replace(prepared.specification, terms=selected_terms),
        )
        models = restricted.fit(training)
        return [
            SpecificationTrial(scorecard, rule, restricted.measure(model))
            for rule, model in models.items()
        ]

    spark = features.sparkSession
    prepare_jobs = [
        lambda: checkpoint_folds(
            prepare_response(split_for_response(features, training), training)
        ),
        lambda: checkpoint_folds(prepare_amount(features, training)),
    ]
    trial_jobs = [
        partial(run_trials, prepared, row.scorecard, row[prepared.specification.name])
        for prepared in run_concurrently(spark, prepare_jobs)
        for row in scorecard_rows
    ]
    return [trial for trials in run_concurrently(spark, trial_jobs) for trial in trials]
