"""Out-of-sample evaluation of the targeting job, by backtesting on past years and by cross-validation."""

import logging
from functools import partial, reduce
from itertools import pairwise
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from almoner.config import DEFAULT_APPEAL, DEFAULT_TRAINING, Appeal, Training
from almoner.errors import TooFewRowsError
from almoner.features.past_appeals import (
    PastAppeal,
    build_past_appeals,
    build_past_cohorts,
)
from almoner.functions.columns import literal, named_columns
from almoner.models.scoring import score
from almoner.models.specifications import train_specifications
from almoner.models.training import to_scorecard, train_both
from almoner.operators.sampling import deal_folds
from almoner.plans.inputs import read_calibration_features
from almoner.reports.incrementality import incremental_profit
from almoner.reports.profit import profit_aggregates
from almoner.runtime.staging import (
    checkpoint_to_shared_dir,
    run_concurrently,
    create_local_dataframe,
    staged,
)
from almoner.sources.model_files import new_run_id, write_model_file
from almoner.sources.outputs import (
    Location,
    output_folder,
    write_report,
    overwrite_table,
)
from almoner.sources.tables import Source, read_tables

log = logging.getLogger(__name__)

COLUMNS = {
    "train_year": "int",
    "appeal_year": "int",
    "as_of_date": "date",
    "status": "string",
    "num_contacts": "bigint",
    "donors": "bigint",
    "response_penalty": "double",
    "amount_penalty": "double",
    "brier": "double",
    "solicited": "bigint",
    "revenue": "double",
    "profit": "double",
    "expected_profit": "double",
    "profit_if_all": "double",
    "best_profit": "double",
}
TRIAL_SCHEMA = "scorecard string, model_name string, penalty_rule string"
PREDICTION_SCHEMA = f"{TRIAL_SCHEMA}, contact_id bigint, split string, penalty double, actual double, prediction double"


def past_appeal_cohorts(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Build the labelled cohort of every finished appeal, so that models can be trained and tested on past years.

    A year's appeal consists of the campaigns launched in the appeal's month, and its as-of date is the day before
    the first launch. Returns one row per year and solicited contact, with the gifts booked to the appeal, and
    the subset of those already booked by the day before the next year's appeal.
    """
    return build_past_cohorts(
        *read_tables(spark, source, "campaigns", "actions", "acts"), appeal
    )


def rolling_retrain_backtest(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Train on each past appeal and measure the profit that the decisions would have made on the next.

    The cohorts are those of ``past_appeal_cohorts``. Features use only data dated and recorded by the day
    before an appeal, and training labels only gifts booked by the day before the next. Returns one row per
    pair of consecutive years with an appeal; if the earlier year has too few donors to train on, the status is
    'too_few_donors' and the metrics are null.
    """
    acts, actions, contacts, campaigns = read_tables(
        spark, source, "acts", "actions", "contacts", "campaigns"
    )
    past_appeals = build_past_appeals(acts, actions, contacts, campaigns, appeal)
    pairs = [
        (earlier, later)
        for earlier, later in pairwise(past_appeals)
        if later.year == earlier.year + 1
    ]
    results = run_concurrently(
        spark, [partial(_run_backtest_period, *pair, training) for pair in pairs]
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())
    return create_local_dataframe(
        spark, [[result.get(name) for name in COLUMNS] for result in results], schema
    )


def cross_validated_profit(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Estimate the profit of the models' decisions from out-of-fold predictions for labelled contacts.

    The full training runs once per fold, on the other folds. Returns one row per calibration contact, and
    writes the expected and realised profit, per fold and in total, to ``cross_validated_profit.json``.
    """
    features = read_calibration_features(spark, source, appeal)
    folds_df = deal_folds(features, ["contact_id"], training.folds, training.seed)
    # Sort by fold so that the scan that scores one fold can skip the others.
    folds_df = staged(folds_df.sortWithinPartitions("fold"))
    columns = [
        "contact_id",
        "fold",
        "prob",
        "amount",
        "score",
        "solicit",
        "final_amount",
    ]
    profit_expr = f"if(solicit = 1, final_amount - {literal(appeal.cost)}, 0) AS profit"

    def score_fold(fold: int) -> DataFrame:
        # A scalar literal would be inlined in the generated code, so every fold would recompile all its scans.
        train_df = folds_df.filter(f"NOT array_contains(array({fold}), fold)")
        scorecard = to_scorecard(
            *train_both(train_df.select(*features.columns), training)
        )
        return score(
            folds_df.filter(f"fold = {fold}"), scorecard, appeal.cost
        ).selectExpr(*columns, profit_expr)

    scored_folds = run_concurrently(
        spark, [partial(score_fold, fold) for fold in range(1, training.folds + 1)]
    )
    scored_df = checkpoint_to_shared_dir(reduce(DataFrame.union, scored_folds))
    totals = (
        scored_df.rollup("fold")
        .agg(*named_columns(**profit_aggregates(appeal.cost)))
        .orderBy("fold")
        .collect()
    )
    metrics = {
        f"fold {row.fold}" if row.fold else "total": row.asDict() for row in totals
    }
    write_report(spark, metrics, output_folder(spark, output), "cross_validated_profit")
    return scored_df


def model_specification_trials(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Retrain both models on each scorecard's terms and under both penalty rules, for model selection.

    Returns one row per trial and contact in its training or test set. Writes ``trial_coefficients``,
    ``trial_errors`` on the test set, and each pair of models to ``trials/scorecard=<name>/rule=<rule>``,
    where ``score_with_saved_models`` can load it.
    """
    folder = output_folder(spark, output)
    run_id = new_run_id()
    features = read_calibration_features(spark, source, appeal)
    trials = train_specifications(
        features, *read_tables(spark, source, "scorecards"), training
    )
    predictions = [create_local_dataframe(spark, [], PREDICTION_SCHEMA)]
    coefficients = []
    errors = []
    for scorecard, rule, (model, predictions_df) in trials:
        trial_key = (scorecard, model.model_name, rule)
        write_model_file(
            spark,
            model,
            f"{folder}/trials/scorecard={quote(scorecard, safe='')}/rule={rule}",
            run_id,
        )
        coefficients += [(*trial_key, *weight) for weight in model.weights.items()]
        errors += [(*trial_key, *metric) for metric in model.holdout.items()]
        contact_col, actual_col, split_col, prediction_col = predictions_df.columns
        penalty_col = lit(model.penalty).cast("double")
        predictions.append(
            predictions_df.select(
                *map(lit, trial_key),
                contact_col,
                split_col,
                penalty_col,
                actual_col,
                prediction_col,
            )
        )
    tables = {
        "trial_coefficients": create_local_dataframe(
            spark, coefficients, f"{TRIAL_SCHEMA}, term_name string, coefficient double"
        ),
        "trial_errors": create_local_dataframe(
            spark, errors, f"{TRIAL_SCHEMA}, figure string, value double"
        ),
    }
    for name, table in tables.items():
        overwrite_table(table.coalesce(1), folder, name)
    return reduce(DataFrame.union, predictions)


def solicitation_incrementality(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Test the assumption that only solicited donors give, by comparing them with similar unsolicited donors.

    Returns one row per finished campaign. The groups were not randomised, so any selection bias in who
    was solicited is counted as the campaign's effect.
    """
    return incremental_profit(
        *read_tables(spark, source, "campaigns", "actions", "acts"), appeal
    )


def _run_backtest_period(
    earlier: PastAppeal, later: PastAppeal, training: Training
) -> dict[str, object]:
    period_fields = {
        "train_year": earlier.year,
        "appeal_year": later.year,
        "as_of_date": later.appeal.as_of,
    }
    try:
        response_model, amount_model = train_both(
            checkpoint_to_shared_dir(earlier.training_features), training
        )
    except TooFewRowsError as error:
        log.warning("the appeal of %d cannot be trained on: %s", earlier.year, error)
        return period_fields | {"status": "too_few_donors"}
    metric_aggs = named_columns(
        num_contacts="count(*)",
        donors="count_if(will_donate = 1)",
        brier="avg(pow(will_donate - prob, 2))",
        **profit_aggregates(later.appeal.cost),
    )
    metrics = (
        score(
            later.features,
            to_scorecard(response_model, amount_model),
            later.appeal.cost,
        )
        .agg(*metric_aggs)
        .first()
    )
    penalties = {
        "response_penalty": response_model.penalty,
        "amount_penalty": amount_model.penalty,
    }
    return period_fields | {"status": "ok"} | penalties | metrics.asDict()
