"""Checkpoint and stage intermediate results, and move small datasets in and out of Spark."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from almoner.runtime.files import TempFolder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_STEPS = 8
MAX_BROADCAST_BYTES = 16 * 2**20
BYTES_PER_VALUE = 8

# By default Parquet buffers 100 rows before checking the page size, which is too many when each row is several MB.
# Spark may read a whole row group of such rows as one batch, so row groups are kept small too.
WRITER_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 * 2**20),
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on a single machine that names none gets a temporary one. A cluster must name it.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if spark_context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="almoner-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet. Prefer this to ``checkpoint_to_shared_dir`` for column pruning or counts."""
    return StagingArea().stage(rows)


def materialise_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist yet, and read them back."""
    rows.write.options(**WRITER_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class StagingArea:
    """Manages short-lived staged tables. When used as a context manager, deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[TempFolder] = []

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary folder in the checkpoint directory and read them back."""
        spark = rows.sparkSession
        folder = TempFolder(spark, get_checkpoint_dir(spark))
        self._folders.append(folder)
        return materialise_parquet(rows, f"{folder.path}/rows")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Stage the next iteration's result, and only then delete earlier tables, since ``rows`` may depend on them."""
        staged_df = self.stage(rows)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return staged_df

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            self._folders.pop().remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Intended for steps whose results are staged.

    Otherwise shuffle files accumulate across loop iterations until the driver runs garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(stored: DataFrame) -> bool:
    """Return whether the estimated size of a materialised DataFrame is within the broadcast threshold.

    The estimate supports string, binary, fixed-width and struct columns.
    """
    return (
        stored.agg(F.sum(_estimate_value_bytes(stored, stored.schema))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def _estimate_value_bytes(value: DataFrame | Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(BYTES_PER_VALUE),
        )
    is_variable_length = kind.typeName() in ("string", "binary")
    return (
        zeroifnull(octet_length(value)) + BYTES_PER_VALUE
        if is_variable_length
        else lit(BYTES_PER_VALUE)
    )


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``stored`` if it passes ``is_small``.

    Spark does not know the size of a checkpoint, and would otherwise shuffle a large table to join a few rows to it.
    """
    return stored.hint("broadcast") if is_small(stored) else stored


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps in a thread pool, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(_inherit_job_group(spark, step)) for step in steps]
        return [future.result() for future in futures]


def _inherit_job_group(spark: SparkSession, step: Callable[[], T]) -> Callable[[], T]:
    """Wrap ``step`` to inherit the caller's job group and tags. This is a no-op without pinned thread mode."""
    decorator = inheritable_thread_target(spark)
    return decorator(step) if callable(decorator) else step


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
