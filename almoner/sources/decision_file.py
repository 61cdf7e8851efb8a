"""Read and write the decision list in the mailing house's format: tab-separated contact id and decision."""

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.ranking import BUCKET, running_totals_by_bucket
from almoner.runtime.staging import checkpoint_to_shared_dir

FOLDER_NAME = "decisions"
SCHEMA = "contact_id bigint, solicit int"
CSV_OPTIONS = {"sep": "\t", "header": "false", "nullValue": "NA"}


def write_decision_file(decisions: DataFrame, folder: str) -> None:
    """Write one line per contact, overwriting any existing decision list in ``folder``.

    The output is range-partitioned and sorted into several part files. Contact ids ascend within and
    across files, so concatenating the files in name order gives the fully sorted list.
    """
    sorted_decisions = decisions.select("contact_id", "solicit").orderBy("contact_id")
    sorted_decisions.write.mode("overwrite").options(
        **CSV_OPTIONS, compression="none"
    ).csv(f"{folder}/{FOLDER_NAME}")


def read_decision_file(spark: SparkSession, folder: str) -> DataFrame:
    """Read the decision list and add a global ``line_number`` across the part files in name order.

    Line numbers reflect physical position rather than content, so they reveal out-of-order rows.
    """
    lines = (
        spark.read.schema(SCHEMA)
        .options(**CSV_OPTIONS, mode="FAILFAST")
        .csv(f"{folder}/{FOLDER_NAME}")
    )
    lines_with_position = lines.selectExpr(
        "*",
        f"struct(_metadata.file_name, _metadata.file_block_start) AS {BUCKET}",
        "monotonically_increasing_id() AS read_order",
    )
    numbered_lines = running_totals_by_bucket(
        checkpoint_to_shared_dir(lines_with_position),
        [],
        ["read_order"],
        line_number="1",
    )
    return numbered_lines.select("contact_id", "solicit", "line_number")
