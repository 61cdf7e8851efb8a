"""Incrementally match gifts to solicitations from two input streams."""

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, Appeal
from almoner.features.gifts import filter_gifts
from almoner.operators.intervals import join_within_days
from almoner.sources.outputs import Location, output_folder
from almoner.sources.stored import (
    AppendOnlyTable,
    DeduplicatedTable,
    require_same_settings,
)
from almoner.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    run_append_stream,
    read_table_stream,
)

GIFT_COLUMNS = ["act_id", "act_date", "contact_id", "campaign_id", "amount"]
SOLICITATION_COLUMNS = ["action_date", "contact_id", "campaign_id"]


def stream_campaign_responses(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Stream gift-to-solicitation matches for running campaigns to ``campaign_responses/matches``.

    Either side can arrive first or arbitrarily late, so no record can be evicted. A stream-stream join
    would need unbounded state. Instead, both sides are stored in deduplicated tables, and each micro-batch
    reads only the dates near its own. A match is written by the batch in which its second record arrives.
    """
    folder = f"{output_folder(spark, output)}/campaign_responses"
    days = appeal.response_days
    require_same_settings(spark, folder, response_days=days)
    gift_stream = (
        filter_gifts(read_table_stream(spark, source, "acts", pace))
        .select(*GIFT_COLUMNS)
        .dropna()
    )
    solicitation_stream = (
        read_table_stream(spark, source, "actions", pace)
        .select(*SOLICITATION_COLUMNS)
        .dropna()
    )
    gifts = DeduplicatedTable(
        spark, f"{folder}/gifts", ["act_date", "act_id"], gift_stream.schema
    )
    solicitations = DeduplicatedTable(
        spark,
        f"{folder}/solicitations",
        SOLICITATION_COLUMNS,
        solicitation_stream.schema,
    )
    matches = AppendOnlyTable(
        spark,
        f"{folder}/matches",
        _match_gifts_to_solicitations(gift_stream, solicitation_stream, days).schema,
    )

    def process_batch(batch_label: str, rows: DataFrame) -> None:
        new_gifts = gifts.admit(batch_label, rows.select(*GIFT_COLUMNS).dropna())
        new_solicitations = solicitations.admit(
            batch_label, rows.select(*SOLICITATION_COLUMNS).dropna()
        )
        candidate_solicitations = solicitations.near(
            _expand_date_range(new_gifts, "act_date", -days).toDF("action_date")
        )
        prior_gifts = gifts.near(
            _expand_date_range(new_solicitations, "action_date", days).toDF("act_date"),
            before=batch_label,
        )
        new_matches = _match_gifts_to_solicitations(
            new_gifts, candidate_solicitations, days
        ).unionByName(
            _match_gifts_to_solicitations(prior_gifts, new_solicitations, days)
        )
        matches.append(batch_label, new_matches)

    run_append_stream(
        gift_stream.unionByName(solicitation_stream, allowMissingColumns=True),
        f"{folder}/progress",
        pace,
        process_batch,
    )
    return matches.read()


def _expand_date_range(rows: DataFrame, day: str, days: int) -> DataFrame:
    """Expand each distinct date in column ``day`` to all dates through ``days`` days later (earlier if negative)."""
    return (
        rows.select(day)
        .distinct()
        .selectExpr(f"explode(sequence({day}, date_add({day}, {days})))")
    )


def _match_gifts_to_solicitations(
    gifts: DataFrame, solicitations: DataFrame, days: int
) -> DataFrame:
    pairs = join_within_days(
        gifts,
        "act_date",
        solicitations,
        "action_date",
        ["contact_id", "campaign_id"],
        days,
    )
    days_to_gift = "datediff(act_date, action_date) AS days_to_gift"
    return pairs.selectExpr(
        "act_id", "action_date", "contact_id", "campaign_id", "amount", days_to_gift
    )
