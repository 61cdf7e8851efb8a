"""Read feeds and run streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from almoner.errors import InputError
from almoner.runtime.staging import checkpoint_to_shared_dir
from almoner.sources.outputs import Location
from almoner.sources.tables import read_table

BatchHandler = Callable[[str, DataFrame], object]

BATCH_BYTES_PER_CORE = 128 * 2**20
# By default Spark ignores a new file whose modification time is more than a week older than the latest file's.
MAX_FILE_AGE = "36500d"

# Use RocksDB because the state has one row per contact, which is too large for the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit options for a stream.

    Attributes:
        interval: Trigger interval, such as '1 hour'; the job then runs until it is stopped.
            By default it processes all available data and terminates.
        files_per_batch: Maximum number of files per feed and micro-batch. By default a batch holds
            about one input partition per core.
    """

    interval: str | None = None
    files_per_batch: int | None = None


DEFAULT_STREAM_OPTIONS = Pace()


def read_table_stream(
    spark: SparkSession, source: Location, name: str, options: Pace
) -> DataFrame:
    """Validate the table ``name`` in the ``source`` directory against its declared schema and read it as a stream."""
    if not isinstance(source, Location):
        raise InputError("a feed must be read from a folder of Parquet tables")
    reader = spark.readStream.schema(read_table(spark, source, name).schema).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if options.files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    # A glob pattern lets the path be either a single file or a directory.
    return reader.parquet(f"{source}/{{{name}.parquet}}")


def run_append_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    options: Pace,
    process_batch: BatchHandler,
) -> None:
    """Pass each micro-batch of new rows to ``process_batch``, with a label that is stable across replays.

    ``checkpoint_dir`` is the checkpoint location in which the query records its progress.
    """
    _run_streaming_query(stream_df, "append", checkpoint_dir, options, process_batch)


def run_update_stream(
    aggregated_df: DataFrame,
    checkpoint_dir: str,
    options: Pace,
    process_batch: BatchHandler,
) -> None:
    """Like ``run_append_stream``, but for the rows of a streaming aggregation that each micro-batch updates.

    State is only committed for partitions that are fully consumed. Every batch is therefore materialised
    first, even if the handler then skips it as a replay or reads only part of it.
    """
    _run_streaming_query(
        aggregated_df,
        "update",
        checkpoint_dir,
        options,
        lambda label, batch_df: process_batch(
            label, checkpoint_to_shared_dir(batch_df)
        ),
    )


def _run_streaming_query(
    stream_df: DataFrame,
    output_mode: str,
    checkpoint_dir: str,
    options: Pace,
    process_batch: BatchHandler,
) -> None:
    trigger = (
        {"availableNow": True}
        if options.interval is None
        else {"processingTime": options.interval}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    # The query ID survives restarts but changes if the checkpoint is lost, which also resets the batch IDs.
    query_id: Future[str] = Future()
    with _query_start_lock, _temporary_conf_defaults(
        stream_df.sparkSession, STATE_STORE_SETTINGS
    ):
        query = writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                f"feed-{query_id.result()}-{batch_id}", batch_df
            )
        ).start()
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are unset in the session, so that a starting query inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
