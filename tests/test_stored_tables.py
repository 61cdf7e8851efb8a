"""Stored tables apply each batch exactly once and recover from mid-batch failures."""

import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from almoner.runtime.staging import create_local_dataframe
from almoner.sources import stored
from almoner.sources.stored import UpsertTable, DeduplicatedTable, compute_batch_label
from tests.support import collect_sorted_rows

SCHEMA = "key int, value string"


def extract_partition_ids(files: list[str]) -> set[int]:
    return {int(re.search(r"/part=(\d+)/", file)[1]) for file in files}


def folders_of(files: list[str]) -> set[str]:
    return {file.rpartition("/")[0] for file in files}


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_dataframe(spark, pairs, SCHEMA)


def test_upsert_replaces_all_rows_for_matching_keys_across_snapshots(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "BATCHES_PER_SNAPSHOT", 3)
    batches = [
        [(1, "a"), (2, "b"), (2, "c")],
        [(1, "d"), (1, "e")],
        [],
        [(3, "f")],
        [(2, "g")],
        [(2, "h"), (1, "i")],
        [],
    ]
    expected = []
    for batch_id, batch in enumerate(batches):
        table = UpsertTable(spark, str(tmp_path), ["key"])
        table.upsert(f"number-{batch_id}", rows(*batch))
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert collect_sorted_rows(table.read()) == sorted(expected)
    assert collect_sorted_rows(table.look_up(rows((3, ""), (9, "")))) == [(3, "f")]


@pytest.mark.parametrize("snapshot_every", [1, 3])
def test_merge_counts_each_batch_once_when_partitions_are_rewritten_at_different_times(
    spark, tmp_path, monkeypatch, snapshot_every
):
    def sum_counts(counts_df):
        return counts_df.groupBy("key").agg(F.sum("n").alias("n"))

    def make_counts_df(keys):
        return create_local_dataframe(spark, Counter(keys).items(), "key int, n bigint")

    monkeypatch.setattr(stored, "KEYS_PER_PART", 100)
    monkeypatch.setattr(stored, "BATCHES_PER_SNAPSHOT", snapshot_every)
    expected = Counter()
    for batch_id, keys in enumerate(
        [[1, 2, 2], [1, 101], [], [3], [1, 101, 102], [2, 101], [1, 102, 201]]
    ):
        for _ in range(2):
            table = UpsertTable(spark, str(tmp_path), ["key"], merge=sum_counts)
            table.upsert(f"number-{batch_id}", make_counts_df(keys))
        expected.update(keys)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(table.look_up(make_counts_df([1, 101, 999]))) == [
        (1, 4),
        (101, 3),
    ]


def test_upsert_is_atomic_and_idempotent(spark, rows, tmp_path):
    def open_table() -> UpsertTable:
        return UpsertTable(spark, str(tmp_path), ["key"], StructType.fromDDL(SCHEMA))

    assert open_table().read().isEmpty()
    open_table().upsert("first", rows((1, "a")))
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('stopped'), 'x') AS value"
    )
    with pytest.raises(PySparkException):
        open_table().upsert("second", failing_df)
    assert collect_sorted_rows(open_table().read()) == [(1, "a")]
    open_table().upsert("second", rows((1, "b")))
    open_table().upsert("first", rows((1, "a")))
    assert collect_sorted_rows(open_table().read()) == [
        (1, "b")
    ] and open_table().labels == ["first", "second"]


def test_deduplicated_table_returns_only_new_rows_and_same_rows_on_replay(
    spark, rows, tmp_path
):
    table = DeduplicatedTable(spark, str(tmp_path), ["key"])
    assert collect_sorted_rows(
        table.admit("first", rows((1, "a"), (1, "a"), (5, "b")))
    ) == [(1, "a"), (5, "b")]
    assert table.admit("empty", rows()).isEmpty()
    for _ in range(2):
        assert collect_sorted_rows(table.admit("second", rows((5, "b"), (7, "c")))) == [
            (7, "c")
        ]
    assert collect_sorted_rows(table.read()) == [(1, "a"), (5, "b"), (7, "c")]


def test_small_batch_reads_and_rewrites_only_affected_partitions(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "KEYS_PER_PART", 100)
    monkeypatch.setattr(stored, "BATCHES_PER_SNAPSHOT", 2)
    expected = dict.fromkeys(range(1000), "old")
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert("first", rows(*expected.items()))
    for label, batch in [("second", {5: "a", 905: "b"}), ("third", {6: "c", 506: "d"})]:
        assert extract_partition_ids(
            table.look_up(rows(*batch.items())).inputFiles()
        ) == {key // 100 for key in batch}
        table.upsert(label, rows(*batch.items()))
        expected |= batch
    partition_counts_df = (
        spark.read.parquet(f"{tmp_path}/batch=00000002").groupBy("part").count()
    )
    assert collect_sorted_rows(partition_counts_df) == [(0, 100), (5, 1)]
    assert collect_sorted_rows(
        UpsertTable(spark, str(tmp_path), ["key"]).read()
    ) == sorted(expected.items())


def test_outlier_date_does_not_prevent_partition_pruning(spark, tmp_path):
    days_df = spark.range(3650).selectExpr("date_add(DATE'2010-01-01', int(id)) AS day")
    table = DeduplicatedTable(spark, str(tmp_path), ["day"])
    table.admit("history", days_df)
    batch_df = days_df.filter("day IN (DATE'2010-02-01', DATE'2019-11-30')")
    assert (
        len(extract_partition_ids(table.near(batch_df).inputFiles()))
        == 2
        < 20
        < len(extract_partition_ids(table.read().inputFiles()))
    )
    assert table.admit("again", batch_df).isEmpty()


def test_compaction_limits_number_of_directories_read(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "KEYS_PER_PART", 100)
    monkeypatch.setattr(stored, "FOLDERS_PER_MERGE", 2)
    expected = []
    for batch_id in range(1, 9):
        # Only every third batch writes to the second partition, so it is compacted at different times.
        new_rows = (
            [(batch_id, "a"), (100 + batch_id, "b")]
            if batch_id % 3 == 0
            else [(batch_id, "a")]
        )
        table = DeduplicatedTable(spark, str(tmp_path), ["key"])
        assert (
            collect_sorted_rows(
                table.admit(f"number-{batch_id}", rows(*expected, *new_rows))
            )
            == new_rows
        )
        expected += new_rows
        assert collect_sorted_rows(table.read()) == sorted(expected)
        assert (
            len(folders_of(table.read().inputFiles()))
            == batch_id.bit_count() + (batch_id // 3).bit_count()
        )
    earlier_df = table.near(rows(*expected), before="number-6")
    assert collect_sorted_rows(earlier_df) == sorted(
        row for row in expected if row[0] % 100 < 6
    )
    assert collect_sorted_rows(table.admit("number-4", rows(*expected))) == [(4, "a")]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).select("key", "value")
    ) == sorted(expected)


@pytest.mark.parametrize("replayed, folders", [(True, 2), (False, 3)])
def test_failure_before_compaction_does_not_lose_or_duplicate_rows(
    spark, rows, tmp_path, monkeypatch, replayed, folders
):
    monkeypatch.setattr(stored, "FOLDERS_PER_MERGE", 2)
    table = DeduplicatedTable(spark, str(tmp_path), ["key"])
    table.admit("first", rows((1, "a")))
    table.append("second", rows((2, "b")))

    table = DeduplicatedTable(spark, str(tmp_path), ["key"])
    if replayed:
        assert collect_sorted_rows(table.admit("second", rows((2, "b")))) == [(2, "b")]
    assert collect_sorted_rows(
        table.admit("third", rows((1, "a"), (2, "b"), (3, "c")))
    ) == [(3, "c")]
    assert len(folders_of(table.read().inputFiles())) == folders
    table.admit("fourth", rows((4, "d")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    assert len(folders_of(table.read().inputFiles())) == 1


def test_batch_label_depends_on_content_but_not_row_order(rows):
    batch_df = rows((1, "a"), (2, "b"), (3, "c"))
    assert compute_batch_label(batch_df, "key") == compute_batch_label(
        batch_df.orderBy(desc("key")), "key"
    )
    assert compute_batch_label(batch_df, "key") != compute_batch_label(
        rows((1, "a"), (2, "b"), (4, "c")), "key"
    )
