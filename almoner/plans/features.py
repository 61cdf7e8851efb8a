"""Jobs that build model inputs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, Appeal
from almoner.features.design import amount_terms, find_invalid_values, response_terms
from almoner.features.snapshots import build_snapshots
from almoner.plans.inputs import read_amount_features, read_features
from almoner.runtime.staging import checkpoint_to_shared_dir
from almoner.sources.outputs import (
    Location,
    output_folder,
    overwrite_partitions,
    overwrite_table,
)
from almoner.sources.tables import Source, read_tables

SNAPSHOT_YEARS = 5


def donor_features(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
) -> DataFrame:
    """Build the labels and the recency, frequency, amount, season and salutation features of both cohorts.

    Writes ``features``, partitioned by ``calibration`` and sorted by ascending ``final_amount`` in each partition.
    """
    features = checkpoint_to_shared_dir(
        read_features(spark, source, appeal, check_key=True)
    )
    sorted_features = features.orderBy("calibration", "final_amount", "contact_id")
    return overwrite_table(
        sorted_features,
        output_folder(spark, output),
        "features",
        partition_by=["calibration"],
    )


def response_design(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Build the response model's design matrix: the label and 24 terms for every contact."""
    return response_terms(read_features(spark, source, appeal))


def amount_design(
    spark: SparkSession, source: Source, *, appeal: Appeal = DEFAULT_APPEAL
) -> DataFrame:
    """Build the amount model's design matrix: six terms, plus the log gift amount for past donors."""
    return amount_terms(read_amount_features(spark, source, appeal))


def model_input_quarantine(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
) -> DataFrame:
    """Find the invalid values that exclude a contact from training or scoring. Writes ``quarantine``."""
    invalid_values = find_invalid_values(read_features(spark, source, appeal))
    return overwrite_table(invalid_values, output_folder(spark, output), "quarantine")


def feature_snapshots(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Build point-in-time feature snapshots, each labelled with the gifts in the following response window.

    ``dates`` defaults to the as-of date in each of the previous five years. Writes ``snapshots``, partitioned
    by ``as_of_date``, overwriting only the partitions for those dates.
    """
    dates = dates or [
        appeal.years_earlier(years) for years in range(1, SNAPSHOT_YEARS + 1)
    ]
    snapshots = build_snapshots(
        *read_tables(spark, source, "acts", "actions"), dates, appeal.response_days
    )
    return overwrite_partitions(
        snapshots, output_folder(spark, output), "snapshots", "as_of_date", dates
    )
