"""Streaming jobs that count each payment exactly once.

Payments are deduplicated against a stored table instead of Spark's state store. Each batch is reduced to
distinct rows before the shuffle, so a heavily duplicated payment cannot skew a single task, and the full
history of payment IDs stays in Parquet files instead of streaming state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, Appeal
from almoner.features.gifts import filter_gifts
from almoner.functions.codes import ACT_KIND, ascii_upper
from almoner.functions.columns import flag, literal, named_columns
from almoner.functions.numbers import total
from almoner.operators.intervals import sessionise_intervals
from almoner.sources.outputs import Location, output_folder
from almoner.sources.stored import UpsertTable, DeduplicatedTable, require_same_settings
from almoner.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    run_append_stream,
    read_table_stream,
)


def stream_act_ledger(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest the payment feed into ``act_ledger/payments``, deduplicated on ``act_id``."""
    job_dir = f"{output_folder(spark, output)}/act_ledger"
    payments_df = read_table_stream(spark, source, "acts", pace).selectExpr(
        "act_id",
        "contact_id",
        "act_date",
        "amount",
        f"{ascii_upper('act_type_id')} AS act_type_id",
        "campaign_id",
    )
    ledger_table = DeduplicatedTable(
        spark, f"{job_dir}/payments", ["act_id"], payments_df.schema
    )
    run_append_stream(payments_df, f"{job_dir}/progress", pace, ledger_table.admit)
    return ledger_table.read()


def stream_monthly_revenue(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    late_after_days: int = 30,
) -> DataFrame:
    """Maintain totals by month and payment type in ``monthly_revenue/totals``. Late payments update past months."""
    job_dir = f"{output_folder(spark, output)}/monthly_revenue"
    require_same_settings(spark, job_dir, late_after_days=late_after_days)
    key_cols = ["act_month", "act_kind"]
    revenue_cols = named_columns(
        act_month="trunc(act_date, 'month')",
        act_kind=ACT_KIND,
        num_acts="1",
        revenue="amount",
        late_acts=flag(f"datediff(date(booked_at), act_date) > {late_after_days}"),
    )
    payments_df = (
        read_table_stream(spark, source, "acts", pace)
        .filter("act_date IS NOT NULL")
        .select("act_id", *revenue_cols)
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        agg_cols = named_columns(
            num_acts="sum(num_acts)",
            revenue=total("revenue"),
            late_acts="sum(late_acts)",
        )
        return df.groupBy(*key_cols).agg(*agg_cols)

    dedup_table = DeduplicatedTable(
        spark, f"{job_dir}/counted", ["act_id"], payments_df.schema
    )
    totals_table = UpsertTable(
        spark, f"{job_dir}/totals", key_cols, aggregate_totals(payments_df).schema
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        delta_df = aggregate_totals(dedup_table.admit(label, batch_df))
        totals_table.upsert(
            label,
            aggregate_totals(totals_table.look_up(delta_df).unionByName(delta_df)),
        )

    run_append_stream(payments_df, f"{job_dir}/progress", pace, process_batch)
    return totals_table.read().selectExpr(
        *key_cols, "num_acts", "round(revenue, 2) AS revenue", "late_acts"
    )


def stream_giving_spells(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    lapse_days: int = 365,
) -> DataFrame:
    """Sessionise each donor's gifts into periods of activity in ``giving_spells/spells``, for win-back appeals.

    A gap of more than ``lapse_days`` between gifts ends a spell. A late gift can extend a spell or
    merge two. A batch writes only the spells of its own gifts, and the table merges them with the stored
    ones using ``join_spells``, so that a batch does not have to read the spells of all donors.
    """
    job_dir = f"{output_folder(spark, output)}/giving_spells"
    require_same_settings(
        spark, job_dir, batches="merged", as_of=appeal.as_of, lapse_days=lapse_days
    )
    stream_df = filter_gifts(
        read_table_stream(spark, source, "acts", pace), appeal.as_of
    )
    gifts_df = stream_df.select("act_id", "contact_id", "act_date", "amount")
    dedup_table = DeduplicatedTable(
        spark, f"{job_dir}/counted", ["act_id"], gifts_df.schema
    )
    merge_spells = partial(join_spells, lapse_days=lapse_days)
    spells_table = UpsertTable(
        spark,
        f"{job_dir}/spells",
        ["contact_id"],
        _aggregate_daily_spells(gifts_df).schema,
        merge=merge_spells,
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        spells_table.upsert(
            label,
            merge_spells(_aggregate_daily_spells(dedup_table.admit(label, batch_df))),
        )

    run_append_stream(gifts_df, f"{job_dir}/progress", pace, process_batch)
    return spells_table.read().selectExpr(
        "*",
        f"datediff({literal(appeal.as_of)}, last_date) > {lapse_days} AS has_lapsed",
    )


def join_spells(spells: DataFrame, lapse_days: int) -> DataFrame:
    """Merge each contact's ``spells`` that overlap or are at most ``lapse_days`` apart."""
    sessions_df = sessionise_intervals(
        spells,
        "contact_id",
        "unix_date(first_date)",
        "unix_date(last_date)",
        lapse_days,
    )
    agg_cols = named_columns(
        first_date="min(first_date)",
        last_date="max(last_date)",
        num_gifts="sum(num_gifts)",
        total_amount=total("total_amount"),
    )
    return sessions_df.groupBy("contact_id", "run").agg(*agg_cols).drop("run")


def _aggregate_daily_spells(gifts: DataFrame) -> DataFrame:
    grouped_by_day = gifts.groupBy(
        "contact_id", *named_columns(first_date="act_date", last_date="act_date")
    )
    return grouped_by_day.agg(
        *named_columns(num_gifts="count(*)", total_amount=total("amount"))
    )
