"""Write tables and reports to job output directories."""

import json
import logging
import os
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.columns import is_in
from almoner.runtime.files import write_file
from almoner.runtime.staging import run_concurrently, get_checkpoint_dir, staged

log = logging.getLogger(__name__)

Location = str | os.PathLike

# Writer options by format. CSV uses a header and doubled quotes for spreadsheet compatibility.
EXPORT_FORMATS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def output_folder(spark: SparkSession, output: Location | None) -> str:
    """Return ``output`` as a string, or a unique path in the cluster's shared storage if it is None."""
    if output is None:
        return f"{get_checkpoint_dir(spark)}/almoner-{uuid.uuid4().hex}"
    return os.fspath(output).rstrip("/")


def overwrite_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in ``output_dir``, and return the written table.

    An existing table with that name is overwritten; the rest of the directory is left untouched.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(f"{output_dir}/{name}", partitionBy=list(partition_by))
    return _read_with_same_schema(df, f"{output_dir}/{name}")


def overwrite_partitions(
    df: DataFrame,
    output_dir: str,
    name: str,
    partition_col: str,
    days: Collection[date],
) -> DataFrame:
    """Overwrite the partitions for ``days`` and return their rows. Days with no rows in ``df`` are emptied."""
    staged_df = staged(df)

    def overwrite_day(day: date) -> None:
        overwrite_table(
            staged_df.filter(is_in(partition_col, [day])).drop(partition_col),
            f"{output_dir}/{name}",
            f"{partition_col}={day}",
        )

    run_concurrently(
        df.sparkSession, [partial(overwrite_day, day) for day in set(days)]
    )
    return _read_with_same_schema(df, f"{output_dir}/{name}").filter(
        is_in(partition_col, days)
    )


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def export_table(
    df: DataFrame, output_dir: str, name: str, file_format: str
) -> DataFrame:
    """Like ``overwrite_table``, but write in one of the ``EXPORT_FORMATS``."""
    path = f"{output_dir}/{name}"
    options = EXPORT_FORMATS[file_format]
    df.write.mode("overwrite").save(path, file_format, **options)
    return df.sparkSession.read.load(
        path, file_format, df.schema, multiLine="true", **options
    )


def write_report(
    spark: SparkSession, report: Mapping[str, object], output_dir: str, name: str
) -> None:
    """Log ``report`` and write it to ``<name>.json`` in ``output_dir``."""
    log.info("%s: %s", name, json.dumps(report))
    write_file(
        spark, f"{output_dir}/{name}.json", json.dumps(report, indent=2).encode()
    )
