"""Streaming jobs that maintain one up-to-date row per contact.

Both are streaming aggregations of the summaries used for the batch features. Rows are pre-aggregated
before the shuffle, the state is one small row per contact, and a micro-batch emits only the contacts that
it changed. Duplicate rows are counted, as they are in the batch features.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from almoner.config import DEFAULT_APPEAL, Appeal
from almoner.features.design import IS_TO_SCORE
from almoner.features.summaries import (
    merge_summaries,
    payment_entries,
    solicitation_entries,
)
from almoner.features.table import (
    derive_features,
    feature_columns,
    build_member_backgrounds,
)
from almoner.functions.codes import SALUTATION_PREFIXES
from almoner.functions.columns import literal
from almoner.models.scoring import CURRENT, score_unlabelled_contacts, load_scorecard
from almoner.sources.outputs import Location, output_folder
from almoner.sources.stored import AppendOnlyTable, UpsertTable, require_same_settings
from almoner.sources.tables import read_tables
from almoner.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    run_update_stream,
    read_table_stream,
)

INITIAL_BATCH_LABEL = "at-start"
# State stores a salutation as its position in this array, because a string would force sort instead of hash aggregation.
SALUTATIONS_ARRAY_EXPR = f"array({', '.join(map(literal, SALUTATION_PREFIXES))})"


def stream_contact_profile(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a live summary of every contact in ``contact_profile/profiles``, from both feeds."""
    job_dir = f"{output_folder(spark, output)}/contact_profile"
    payments_df = payment_entries(
        read_table_stream(spark, source, "acts", pace), DEFAULT_APPEAL
    )
    solicitations_df = solicitation_entries(
        read_table_stream(spark, source, "actions", pace), DEFAULT_APPEAL
    )
    profiles_df = merge_summaries(
        payments_df.select(
            "contact_id", "last_gift_date", "gift_amounts", "gift_cents", "largest_gift"
        ),
        solicitations_df.select("contact_id", "solicitations", "last_solicited"),
    ).selectExpr(
        "contact_id",
        "last_gift_date",
        *feature_columns(
            DEFAULT_APPEAL,
            "num_donations",
            "average_do_amount",
            "max_do_donation",
            "num_solicitations",
        ),
        "last_solicited",
        *feature_columns(DEFAULT_APPEAL, "conversion_rate"),
    )
    profiles_table = UpsertTable(
        spark, f"{job_dir}/profiles", ["contact_id"], profiles_df.schema
    )
    run_update_stream(profiles_df, f"{job_dir}/progress", pace, profiles_table.upsert)
    return profiles_table.read()


def stream_rescoring(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Rescore contacts as their payments arrive, so that ``rescoring/scores`` is always ready for a mailing.

    The other tables are assumed to be static. They are summarised once and loaded into the streaming state with
    the first batch, which therefore scores all members, with or without payments. Later batches and restarted runs
    read only new payments. A run fails if the appeal or the weights have changed, to avoid mixing scoring rules.
    """
    job_dir = f"{output_folder(spark, output)}/rescoring"
    cohort_df, actions_df, contacts_df, weights_df = read_tables(
        spark, source, "cohort", "actions", "contacts", "scorecards"
    )
    loaded_scorecard = load_scorecard(weights_df, scorecard)
    require_same_settings(
        spark,
        job_dir,
        members="in state",
        appeal=asdict(appeal),
        scorecard=asdict(loaded_scorecard),
    )
    backgrounds_df = build_member_backgrounds(
        cohort_df.filter(IS_TO_SCORE), actions_df, contacts_df, appeal
    )
    members_table = AppendOnlyTable(spark, f"{job_dir}/members")
    members_table.append(
        INITIAL_BATCH_LABEL,
        backgrounds_df.withColumn(
            "salutation", expr(f"array_position({SALUTATIONS_ARRAY_EXPR}, salutation)")
        ),
    )
    # Spark can only resume a file stream whose directory has moved if the path is a glob pattern.
    glob_patterns = [
        f"{path}/*.parquet"
        for path in members_table.folders_of(INITIAL_BATCH_LABEL).values()
    ]
    member_streams = map(
        spark.readStream.schema(members_table.schema).parquet, glob_patterns
    )

    payments_df = payment_entries(
        read_table_stream(spark, source, "acts", pace), appeal
    )
    null_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in members_table.schema
        if field.name != "contact_id"
    }
    summaries_df = merge_summaries(
        payments_df.withColumns(null_cols), *member_streams, fixed=null_cols
    )
    summaries_df = summaries_df.withColumn(
        "salutation", expr(f"get({SALUTATIONS_ARRAY_EXPR}, int(salutation) - 1)")
    )
    scores_df = score_unlabelled_contacts(
        derive_features(summaries_df, appeal), loaded_scorecard, appeal.cost
    )
    scores_table = UpsertTable(
        spark, f"{job_dir}/scores", ["contact_id"], scores_df.schema
    )
    run_update_stream(scores_df, f"{job_dir}/progress", pace, scores_table.upsert)
    return scores_table.read()
