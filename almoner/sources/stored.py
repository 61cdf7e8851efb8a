"""Parquet tables with atomic, exactly-once batch writes.

Each batch is written to its own directory under a caller-supplied label, and is committed only once Spark
writes its success marker. A failed write therefore leaves the previous table state readable, and a label
that is already committed is skipped. Files are never modified or deleted. A table supports only one
writer at a time.

Within a batch, rows are range-partitioned by key. A later batch reads and rewrites only the partitions
that contain its keys. A lookup of keys spread across the whole range still scans every partition.
"""

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, rank
from pyspark.sql.types import DateType, StructType

from almoner.errors import InputError
from almoner.runtime.files import file_exists, glob_paths, read_file, write_file
from almoner.runtime.staging import checkpoint_to_shared_dir, create_local_dataframe

# These constants are part of the on-disk format.
SCHEMA_FILE = "_schema.json"
# Every Nth version of an UpsertTable partition is a full snapshot.
BATCHES_PER_SNAPSHOT = 16
# DeduplicatedTable compacts every N directories of a partition. The underscore hides the copies from Parquet readers.
FOLDERS_PER_MERGE = 16
COMPACTION_FOLDER = "_merges"
KEYS_PER_PART = 2**20
DAYS_PER_PARTITION = 128
# Partition IDs wrap around so that sparse keys cannot create one directory per key.
MAX_PARTITIONS = 4096


class AppendOnlyTable:
    """An append-only table, optionally range-partitioned by the integer or date column ``divided_by``.

    If ``schema`` is omitted, the schema of the first batch is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        divided_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.divided_by = divided_by
        self.labels: list[str] = []
        self._parts: dict[str, dict[int, str]] = {}
        for marker in glob_paths(spark, f"{path}/batch=*/label=*/attempt=*/_SUCCESS"):
            batch_dir, label_dir, attempt_dir, _ = marker.split("/")[-4:]
            self._count_in(
                label_dir.removeprefix("label="),
                f"{path}/{batch_dir}/{label_dir}/{attempt_dir}",
            )
        if self.labels and not file_exists(spark, f"{path}/{SCHEMA_FILE}"):
            raise InputError(
                f"the table at {path} has no {SCHEMA_FILE}, so its layout is unknown; build it anew"
            )
        if self.labels and schema is None:
            self.schema = StructType.fromJson(
                json.loads(read_file(spark, f"{path}/{SCHEMA_FILE}"))
            )

    def append(self, label: str, rows: DataFrame) -> None:
        """Append ``rows`` as the next batch, unless ``label`` is already committed."""
        if label in self.labels:
            return
        self.schema = self.schema or rows.schema
        if not self.labels:
            write_file(
                self.spark, f"{self.path}/{SCHEMA_FILE}", self.schema.json().encode()
            )
        partitioned_df = rows.withColumn("part", self._part_of(rows))
        if self.divided_by:
            partitioned_df = partitioned_df.hint(
                "rebalance", "part"
            ).sortWithinPartitions("part", self.divided_by)
        attempt_dir = f"{self.path}/batch={len(self.labels):08d}/label={label}/attempt={uuid.uuid4()}"
        writer = partitioned_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(attempt_dir, partitionBy="part")
        self._count_in(label, attempt_dir)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_folders(chain(*self.versions().values())).drop("batch")

    def read_batch(self, label: str) -> DataFrame:
        """Read the batch with the given label."""
        return self.read_folders(self.folders_of(label).values()).drop("batch")

    def folders_of(self, label: str) -> dict[int, str]:
        """Return the directories written by a batch, keyed by partition ID."""
        return self._parts[label]

    def read_folders(self, dirs: Iterable[str]) -> DataFrame:
        """Read directories returned by ``versions``, with the batch number in a ``batch`` column."""
        dirs = list(dirs)
        if not dirs:
            return create_local_dataframe(
                self.spark, [], self.schema.toDDL()
            ).withColumn("batch", lit(0))
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*dirs).drop("label", "attempt", "part")

    def versions(
        self, partitions: Collection[int] | None = None, batches: slice = slice(None)
    ) -> dict[int, list[str]]:
        """Return the directories that ``batches`` wrote for each of ``partitions``, oldest first. Defaults to all."""
        dirs_by_partition = defaultdict(list)
        for batch_dirs in map(self.folders_of, self.labels[batches]):
            for partition in (
                batch_dirs if partitions is None else batch_dirs.keys() & partitions
            ):
                dirs_by_partition[partition].append(batch_dirs[partition])
        return dirs_by_partition

    def locate(self, rows: DataFrame) -> tuple[list[int], Column]:
        """Return the partition IDs of ``rows`` and a min/max key filter for Parquet predicate pushdown."""
        key_col = col(self.divided_by)
        partitions, min_key, max_key = rows.agg(
            collect_set(self._part_of(rows)), F.min(key_col), F.max(key_col)
        ).first()
        return partitions, key_col.between(min_key, max_key)

    def _part_of(self, rows: DataFrame) -> Column:
        if self.divided_by is None:
            return lit(0)
        if rows.schema[self.divided_by].dataType == DateType():
            bucket_expr = f"unix_date({self.divided_by}) div {DAYS_PER_PARTITION}"
        else:
            bucket_expr = f"{self.divided_by} div {KEYS_PER_PART}"
        return expr(f"pmod(coalesce({bucket_expr}, 0), {MAX_PARTITIONS})")

    def _count_in(self, label: str, folder: str) -> None:
        partitions = [
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, f"{folder}/part=*")
        ]
        self.labels.append(label)
        self._parts[label] = {
            partition: f"{folder}/part={partition}" for partition in partitions
        }


class DeduplicatedTable(AppendOnlyTable):
    """An append-only table deduplicated on ``key`` and partitioned by the first key column.

    Rows with the same key must be identical. Every ``FOLDERS_PER_MERGE`` batches of a partition are compacted
    into one directory, the same number of those into one again, and so on. The directories opened per read and
    the copies of each row therefore grow logarithmically with the number of batches. If a failure left a
    compaction unwritten, its source directories are read instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
    ) -> None:
        super().__init__(spark, path, schema, divided_by=key[0])
        self.key = list(key)
        self._merges = AppendOnlyTable(
            spark, f"{path}/{COMPACTION_FOLDER}", schema, divided_by=key[0]
        )

    def admit(self, label: str, rows: DataFrame) -> DataFrame:
        """Append and return the ``rows`` whose keys are not yet stored. Replaying a label returns the same rows."""
        if label not in self.labels:
            new_df = rows.distinct()
            if self.labels:
                # The semi-join can broadcast a small batch, whereas the anti-join alone would shuffle the stored table.
                new_df = new_df.join(
                    self.near(rows).join(new_df, self.key, "left_semi"),
                    self.key,
                    "left_anti",
                )
            self.append(label, new_df.select(*rows.columns))
        self._merge_up_to(label)
        return self.read_batch(label)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read_merged(self.versions().values())

    def near(self, rows: DataFrame, before: str | None = None) -> DataFrame:
        """Return a superset of the stored rows that match ``rows`` on the first key column.

        If ``before`` is given, only the batches preceding that label are read.
        """
        partitions, range_filter = self.locate(rows)
        batches = slice(None if before is None else self.labels.index(before))
        return self._read_merged(self.versions(partitions, batches).values()).filter(
            range_filter
        )

    def _merge_up_to(self, label: str) -> None:
        """Write the compactions that end at this batch, using one job for all its partitions."""
        versions = self.versions(
            self.folders_of(label), slice(self.labels.index(label) + 1)
        ).values()
        dirs_to_compact = [
            dirs[-span:]
            for dirs in versions
            if (span := _compaction_span(len(dirs))) > 1
        ]
        if dirs_to_compact and label not in self._merges.labels:
            self._merges.append(label, self._read_merged(dirs_to_compact))

    def _read_merged(self, versions: Iterable[list[str]]) -> DataFrame:
        """Read ``versions`` from as few directories as possible. Each list must start at a compaction boundary."""
        compacted_by_last_dir = {
            self.folders_of(label)[partition]: compacted_dir
            for label in self._merges.labels
            for partition, compacted_dir in self._merges.folders_of(label).items()
        }
        compacted_dirs, uncompacted_dirs = [], []
        for dirs in versions:
            remaining = len(dirs)
            while remaining:
                if compacted_dir := compacted_by_last_dir.get(dirs[remaining - 1]):
                    compacted_dirs.append(compacted_dir)
                    remaining -= _compaction_span(remaining)
                else:
                    uncompacted_dirs.append(dirs[remaining - 1])
                    remaining -= 1
        df = self.read_folders(uncompacted_dirs)
        return (
            df.unionByName(self._merges.read_folders(compacted_dirs))
            if compacted_dirs
            else df
        ).drop("batch")


def _compaction_span(num_versions: int) -> int:
    """Return how many versions are covered by the compaction that ends at a partition's last version.

    This is the largest power of ``FOLDERS_PER_MERGE`` that divides ``num_versions``.
    """
    span = 1
    while num_versions % (span * FOLDERS_PER_MERGE) == 0:
        span *= FOLDERS_PER_MERGE
    return span


class UpsertTable:
    """A merge-on-read table in which a batch replaces all rows for its keys, partitioned by the first key column.

    A batch stores only its own rows, and reads apply these deltas to each partition's latest snapshot. A partition
    is rewritten once every ``BATCHES_PER_SNAPSHOT`` batches that touch it, which bounds read amplification.

    If writers and readers pass a ``merge`` function, a batch is merged with the existing rows for its keys instead,
    which avoids a lookup on write. The function must process each key independently, preserve the schema, and give
    the same result whether or not some of its input was already merged. Each batch must be pre-merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.key, self.merge = list(key), merge
        self._log = AppendOnlyTable(spark, path, schema, divided_by=key[0])

    @property
    def labels(self) -> list[str]:
        """Labels of the committed batches, oldest first."""
        return self._log.labels

    def upsert(self, label: str, rows: DataFrame) -> None:
        """Upsert ``rows`` by key, replacing or merging with existing rows, unless ``label`` is already committed."""
        snapshot_partitions = {
            partition
            for partition, dirs in self._log.versions().items()
            if len(dirs) % BATCHES_PER_SNAPSHOT == 0
        }
        if snapshot_partitions and label not in self.labels:
            rows = checkpoint_to_shared_dir(rows)
            current_df = self._current(
                snapshot_partitions.intersection(self._log.locate(rows)[0])
            )
            rows = self._laid_over(
                current_df, rows.withColumn("batch", lit(len(self.labels)))
            )
        self._log.append(label, rows)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._current(None)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key occurs in ``keys``. Note that ``keys`` is evaluated twice."""
        partitions, range_filter = self._log.locate(keys)
        versions_df = self._log.read_folders(
            chain(*self._since_snapshot(partitions))
        ).filter(range_filter)
        matched_df = versions_df.join(
            keys.select(*self.key).distinct(), self.key, "left_semi"
        )
        return self._resolved(matched_df.selectExpr(*versions_df.columns))

    def keys_written_since(self, label: str) -> DataFrame:
        """Return a superset of the keys changed by the batches after ``label``."""
        later_versions = self._log.versions(
            batches=slice(self.labels.index(label) + 1, None)
        )
        return self._log.read_folders(chain(*later_versions.values())).select(*self.key)

    def _current(self, partitions: Collection[int] | None) -> DataFrame:
        active_versions = self._since_snapshot(partitions)
        snapshot_df = self._log.read_folders(dirs[0] for dirs in active_versions).drop(
            "batch"
        )
        delta_dirs = [delta_dir for dirs in active_versions for delta_dir in dirs[1:]]
        return (
            self._laid_over(snapshot_df, self._log.read_folders(delta_dirs))
            if delta_dirs
            else snapshot_df
        )

    def _since_snapshot(self, partitions: Collection[int] | None) -> list[list[str]]:
        versions = self._log.versions(partitions).values()
        return [
            dirs[(len(dirs) - 1) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT :]
            for dirs in versions
        ]

    def _laid_over(self, earlier: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = earlier.join(changes_df, self.key, "left_anti")
        if self.merge:
            changes_df = changes_df.unionByName(
                earlier.join(changes_df, self.key, "left_semi"),
                allowMissingColumns=True,
            )
        return self._resolved(changes_df).unionByName(unchanged_df)

    def _resolved(self, versions_df: DataFrame) -> DataFrame:
        if self.merge:
            return self.merge(versions_df.drop("batch"))
        latest_first = Window.partitionBy(*self.key).orderBy(desc("batch"))
        return (
            versions_df.withColumn("_rank", rank().over(latest_first))
            .filter("_rank = 1")
            .drop("batch", "_rank")
        )


def content_checksum_expr(*columns: str) -> str:
    """Return a SQL aggregate for a checksum that is independent of row order and additive across disjoint subsets."""
    return f"coalesce(sum(cast(xxhash64({', '.join(columns)}) AS decimal(28, 0))), 0)"


def compute_batch_label(rows: DataFrame, key: str) -> str:
    """Compute a deterministic batch label from the keys in ``rows``, independent of row order."""
    count, checksum = rows.selectExpr("count(*)", content_checksum_expr(key)).first()
    return f"{count}-rows-{int(checksum) % 2**64:016x}"


def require_same_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Record the settings for the tables in ``folder`` on first use, and raise ``InputError`` if they later differ."""
    payload = json.dumps(settings, default=str, indent=2, sort_keys=True).encode()
    file_name = f"_settings-{hashlib.sha256(payload).hexdigest()[:16]}.json"
    existing_files = glob_paths(spark, f"{folder}/_settings-*.json")
    if not existing_files:
        write_file(spark, f"{folder}/{file_name}", payload)
    elif not existing_files[0].endswith(file_name):
        raise InputError(
            f"the stored tables were built with the settings in {existing_files[0]}; use those or a new folder"
        )
