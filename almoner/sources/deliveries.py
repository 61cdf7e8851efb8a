"""Incremental reads of append-only tables that have no row ID.

The recording timestamp cannot serve as a watermark: rows arrive late, and rows with the same timestamp can
span deliveries. Instead, a receipt tracks the ingested files. As long as those are unchanged, only new files
are read and all their rows are new. Any other source is compared with the receipt by recording date.
"""

import os
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_millis

from almoner.sources.stored import content_checksum_expr
from almoner.sources.tables import Source, read_table

RECORDED_AT_COLUMNS = {"acts": "booked_at", "actions": "logged_at"}


@dataclass(frozen=True)
class Receipt:
    """Ingestion state of a table: size and modification time per file, and row count and checksum per day."""

    files: dict[str, list[int]] = field(default_factory=dict)
    days: dict[str, list[int]] = field(default_factory=dict)

    def extends(self, previous: "Receipt") -> bool:
        """Return whether every day in ``previous`` is either unchanged or has more rows in this receipt."""
        stats_pairs = (
            (self.days.get(day, [0, 0]), stats) for day, stats in previous.days.items()
        )
        return all(new == old or new[0] > old[0] for new, old in stats_pairs)


class IncrementalBatch(NamedTuple):
    """New rows, and the updated receipt that applies once they are ingested."""

    rows: DataFrame
    receipt: Receipt


def next_delivery(
    spark: SparkSession, source: Source, name: str, taken: Receipt
) -> IncrementalBatch | None:
    """Return the rows not covered by ``taken``, or None if an ingested day changed and they cannot be identified."""
    df = read_table(spark, source, name)
    files = _get_file_metadata(df) if isinstance(source, (str, os.PathLike)) else {}
    is_append_only = bool(taken.files) and all(
        files.get(path) == metadata for path, metadata in taken.files.items()
    )
    if is_append_only:
        new_files = sorted(files.keys() - taken.files.keys())
        if not new_files:
            return IncrementalBatch(df.filter("false"), taken)
        reader = spark.read.option("basePath", f"{source}/{name}.parquet")
        df = read_table(spark, {name: reader.parquet(*new_files)}, name)

    day_expr = f"unix_date(date({RECORDED_AT_COLUMNS[name]}))"
    stats_rows = (
        df.groupBy(expr(day_expr))
        .agg(F.count("*"), expr(content_checksum_expr(*df.columns)))
        .collect()
    )
    daily_stats = {
        str(day): [count, int(checksum)] for day, count, checksum in stats_rows
    }
    if not is_append_only:
        if any(
            stats != taken.days.get(day, stats) for day, stats in daily_stats.items()
        ):
            return None
        daily_stats = {
            day: stats for day, stats in daily_stats.items() if day not in taken.days
        }
    totals = {
        day: list(map(sum, zip(stats, taken.days.get(day, [0, 0]))))
        for day, stats in daily_stats.items()
    }
    return IncrementalBatch(
        df.filter(f"{day_expr} IN ({', '.join(daily_stats) or 'NULL'})"),
        Receipt(files, taken.days | totals),
    )


def _get_file_metadata(df: DataFrame) -> dict[str, list[int]]:
    paths = [unquote(uri) for uri in df.inputFiles()]
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return {
        path: metadata
        for path, *metadata in files_df.select(
            "path", "length", unix_millis("modificationTime")
        ).collect()
    }
