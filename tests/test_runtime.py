"""Tests for staging of intermediate results and broadcast size limits."""

import time
from pathlib import Path
from unittest import mock

import pytest

from almoner.runtime import staging
from almoner.runtime.files import glob_paths
from tests.support import collect_sorted_rows


def make_mock_session(master: str, checkpoint_dir: str | None) -> mock.Mock:
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///scratch/")
    assert staging.get_checkpoint_dir(spark) == "hdfs:///scratch"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(make_mock_session(master, None))


def test_broadcasts_only_small_dataframes(spark, many_partitions, monkeypatch, capsys):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 1000)
    for num_rows, is_broadcast in [(10, True), (1000, False)]:
        spark.range(5000).join(
            staging.broadcast_if_small(spark.range(num_rows)), "id"
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_string_length_counts_towards_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 1000)
    for length, expected in [(10, True), (1000, False)]:
        assert (
            staging.is_small(
                spark.range(3).selectExpr(
                    f"if(id > 0, repeat('x', {length}), NULL) AS s"
                )
            )
            == expected
        )


def test_staging_area_deletes_only_its_own_tables_on_replace_and_exit(spark):
    def list_scratch_dirs() -> set[str]:
        return set(glob_paths(spark, f"{staging.get_checkpoint_dir(spark)}/scratch-*"))

    retained_df = staging.staged(spark.range(3))
    initial_dirs = list_scratch_dirs()
    with staging.StagingArea() as staging_area:
        df = retained_df
        for _ in range(3):
            df = staging_area.replace(df.selectExpr("id + 1 AS id"))
            assert len(list_scratch_dirs() - initial_dirs) == 1
        assert collect_sorted_rows(df) == [(3,), (4,), (5,)]
    assert list_scratch_dirs() == initial_dirs and retained_df.count() == 3


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "appeal")
    try:
        results = staging.run_concurrently(
            spark, [lambda: sc.getLocalProperty("spark.scheduler.pool"), lambda: 2]
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == ["appeal", 2]


def test_releasing_shuffles_deletes_shuffle_files_and_restores_config(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle*")
        }

    initial_files = list_shuffle_files()
    initial_setting = spark.conf.get(staging.SHUFFLE_CLEANUP_SETTING)
    with staging.releasing_shuffles(spark):
        staged_df = staging.staged(spark.range(1000).repartition(4))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files and len(staged_df.collect()) == 1000
    assert spark.conf.get(staging.SHUFFLE_CLEANUP_SETTING) == initial_setting


def test_struct_fields_count_towards_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 10_000)
    dfs = (
        spark.range(100).selectExpr(f"struct(id, repeat('x', {size}) AS text) AS key")
        for size in (60, 70)
    )
    assert list(map(staging.is_small, dfs)) == [True, False]
