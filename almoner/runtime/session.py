"""Build a Spark session with defaults tuned for this package's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Per-contact aggregations immediately overflow the small first-level hash map, so it only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Args:
        local_cores: Run in local mode with this many cores. By default the master and all resource
            settings come from ``spark-submit``.
        settings: Spark settings that override the defaults.
    """
    conf = dict(SETTINGS)
    if local_cores is not None:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.ui.showConsoleProgress": "false",
        }
    return (
        SparkSession.builder.appName("almoner")
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )
