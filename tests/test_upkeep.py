"""Merges and incremental refreshes produce the same tables regardless of batching, replays or interruptions."""

import os
import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from almoner import Appeal, InputError
from almoner.features.incremental import IncrementalFeatureTable
from almoner.plans.upkeep import (
    act_corrections_merge,
    contact_upsert,
    decision_changes,
    feature_table_refresh,
)
from almoner.sources.schemas import SCHEMAS
from almoner.sources.stored import AppendOnlyTable, UpsertTable
from almoner.sources.tables import read_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    query,
    collect_sorted_rows,
    run_reference_sql,
    stopping_before,
    unreadable,
    write_tables,
)

PAYMENT = (1, 7, date(2018, 5, 1), 10.0, "DO", None, datetime(2018, 5, 2))
SOLICITATION = (7, date(2018, 8, 9), "summer", datetime(2018, 8, 10))
# Booked before SOLICITATION was logged, but arrives in a later batch.
LATE_ARRIVING_PAYMENT = (2, 7, date(2016, 6, 1), 30.0, "DO", None, datetime(2018, 8, 9))


@pytest.fixture(scope="module")
def source(spark, awkward):
    return dict(zip(SCHEMAS, read_tables(spark, awkward, *SCHEMAS)))


def filter_tables(tables, **conditions):
    return tables | {
        name: tables[name].filter(condition) for name, condition in conditions.items()
    }


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


def read_stored_features(spark, output_dir):
    return IncrementalFeatureTable(
        spark, f"{output_dir}/features_as_of_2018-06-25", Appeal()
    ).read()


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_late_arriving_updates_do_not_overwrite_newer_values(
    spark, awkward, source, tmp_path, monkeypatch, snapshot_every
):
    monkeypatch.setattr("almoner.sources.stored.BATCHES_PER_SNAPSHOT", snapshot_every)
    monkeypatch.delattr(UpsertTable, "look_up")
    newer_tables = filter_tables(source, contact_updates="changed_at >= '2018-09-01'")
    older_tables = filter_tables(source, contact_updates="changed_at < '2018-09-01'")
    with stopping_before("contacts", batch=2):
        contact_upsert(spark, newer_tables, tmp_path)
    contact_upsert(spark, newer_tables, tmp_path)
    assert_same_rows(
        contact_upsert(spark, older_tables, tmp_path, batches=2),
        run_reference_sql("contact_upsert", awkward),
    )
    files = list_parquet_files(tmp_path)
    assert_same_rows(
        contact_upsert(spark, newer_tables, tmp_path),
        run_reference_sql("contact_upsert", awkward),
    )
    assert list_parquet_files(tmp_path) == files


def test_corrections_merge_handles_overlapping_batches(
    spark, awkward, source, tmp_path
):
    with stopping_before("payments", batch=1):
        act_corrections_merge(
            spark,
            filter_tables(source, act_corrections="corrected_at >= '2018-08-01'"),
            tmp_path,
        )
    for _ in range(2):
        merged_df = act_corrections_merge(
            spark,
            filter_tables(source, act_corrections="corrected_at <= '2018-08-01'"),
            tmp_path,
        )
        assert_same_rows(merged_df, run_reference_sql("act_corrections_merge", awkward))
    expected_unmatched = query(
        "SELECT DISTINCT correction_id FROM act_corrections ANTI JOIN acts USING (act_id)",
        awkward,
    )
    assert expected_unmatched.num_rows > 0
    assert_same_rows(
        AppendOnlyTable(spark, f"{tmp_path}/unmatched_corrections")
        .read()
        .select("correction_id"),
        expected_unmatched,
    )


def test_incremental_refresh_requires_only_new_rows(spark, awkward, source, tmp_path):
    before_august = filter_tables(
        source, acts="booked_at < '2018-08-01'", actions="logged_at < '2018-08-01'"
    )
    since_august = filter_tables(
        source, acts="booked_at >= '2018-08-01'", actions="logged_at >= '2018-08-01'"
    )
    with stopping_before("history", batch=1):
        feature_table_refresh(spark, before_august, tmp_path)
    initial_features = run_reference_sql(
        "donor_features",
        awkward,
        acts=query("FROM acts WHERE year(booked_at) < 2018", awkward),
        actions=query("FROM actions WHERE year(logged_at) < 2018", awkward),
    )
    assert_same_rows(read_stored_features(spark, tmp_path), initial_features)

    feature_table_refresh(spark, before_august, tmp_path)
    assert_same_rows(
        feature_table_refresh(spark, since_august, tmp_path),
        run_reference_sql("donor_features", awkward),
    )
    files = list_parquet_files(tmp_path)
    assert_same_rows(
        feature_table_refresh(spark, source, tmp_path),
        run_reference_sql("donor_features", awkward),
    )
    assert list_parquet_files(tmp_path) == files


def test_refresh_does_not_read_stored_history(spark, awkward, source, tmp_path):
    before_august = filter_tables(
        source, acts="booked_at < '2018-08-01'", actions="logged_at < '2018-08-01'"
    )
    feature_table_refresh(spark, before_august, tmp_path)
    with unreadable(tmp_path.glob("*/*/history/**/*.parquet")):
        refreshed_df = feature_table_refresh(spark, source, tmp_path)
    assert_same_rows(refreshed_df, run_reference_sql("donor_features", awkward))


def test_history_snapshot_does_not_double_count_aggregates(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr("almoner.sources.stored.BATCHES_PER_SNAPSHOT", 2)
    assert_same_rows(
        feature_table_refresh(spark, awkward, tmp_path),
        run_reference_sql("donor_features", awkward),
    )


def test_readers_see_previous_build_until_rebuild_completes(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source", cohort=[(7, 0)], acts=[PAYMENT])
    output_dir = tmp_path / "output"
    with stopping_before("history", batch=0):
        feature_table_refresh(spark, source_dir, output_dir)
    with pytest.raises(InputError, match="not been built"):
        read_stored_features(spark, output_dir)
    previous_features = feature_table_refresh(spark, source_dir, output_dir).toArrow()

    write_tables(source_dir, cohort=[(7, 0)], acts=[PAYMENT] * 2)
    with stopping_before("history", batch=0):
        feature_table_refresh(spark, source_dir, output_dir)
    assert_same_rows(read_stored_features(spark, output_dir), previous_features)
    assert_same_rows(
        feature_table_refresh(spark, source_dir, output_dir),
        run_reference_sql("donor_features", source_dir),
    )


def write_feed_batch(source_dir, batch_id, **tables):
    for name, rows in tables.items():
        (source_dir / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            source_dir / f"{name}.parquet" / f"delivery {batch_id}.parquet",
        )


def test_refresh_reads_only_new_files_and_ingests_late_arriving_rows(spark, tmp_path):
    def collect_counts(features_df) -> list[tuple]:
        return collect_sorted_rows(
            features_df.select("num_donations", "num_solicitations")
        )

    output_dir = tmp_path / "output"
    write_feed_batch(
        tmp_path,
        1,
        cohort=[(7, 0)],
        contacts=[],
        acts=[PAYMENT],
        actions=[SOLICITATION],
    )
    assert collect_counts(feature_table_refresh(spark, tmp_path, output_dir)) == [
        (1, 1)
    ]

    write_feed_batch(tmp_path, 2, acts=[LATE_ARRIVING_PAYMENT], actions=[SOLICITATION])
    full_tables = dict(
        cohort=[(7, 0)],
        acts=[PAYMENT, LATE_ARRIVING_PAYMENT],
        actions=[SOLICITATION] * 2,
    )
    expected = run_reference_sql(
        "donor_features", write_tables(tmp_path / "whole", **full_tables)
    )
    assert_same_rows(feature_table_refresh(spark, tmp_path, output_dir), expected)
    files = list_parquet_files(output_dir)
    assert_same_rows(feature_table_refresh(spark, tmp_path, output_dir), expected)
    assert list_parquet_files(output_dir) == files

    # Deliberately corrupt an already ingested file, preserving its size and modification time.
    ingested_file = tmp_path / "acts.parquet" / "delivery 2.parquet"
    original_stat = ingested_file.stat()
    ingested_file.write_bytes(bytes(original_stat.st_size))
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_feed_batch(tmp_path, 3, acts=[PAYMENT])
    assert collect_counts(feature_table_refresh(spark, tmp_path, output_dir)) == [
        (3, 2)
    ]


def test_refresh_applies_member_inserts_updates_and_deletes_without_source_history(
    spark, awkward, source, tmp_path
):
    def compute_expected(tables: dict):
        return run_reference_sql(
            "donor_features",
            awkward,
            **{name: tables[name].toArrow() for name in ("cohort", "contacts")},
        )

    initial_tables = filter_tables(source, cohort="contact_id % 3 != 0")
    assert_same_rows(
        feature_table_refresh(spark, initial_tables, tmp_path),
        compute_expected(initial_tables),
    )

    updated_tables = filter_tables(
        source,
        cohort="contact_id % 4 != 1",
        contacts="id % 11 != 0",
        acts="false",
        actions="false",
    )
    updated_tables["cohort"] = updated_tables["cohort"].withColumn(
        "amount", expr("if(contact_id % 5 = 0, 77D, amount)")
    )
    updated_tables["contacts"] = updated_tables["contacts"].withColumn(
        "prefix_id", expr("if(id % 7 = 0, 'MMME', prefix_id)")
    )
    assert_same_rows(
        feature_table_refresh(spark, updated_tables, tmp_path),
        compute_expected(updated_tables),
    )
    assert_same_rows(
        feature_table_refresh(spark, source, tmp_path), compute_expected(source)
    )


def test_rebuild_does_not_duplicate_history_of_contact_added_later(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    feature_table_refresh(
        spark, write_tables(source_dir, cohort=[(8, 0)], acts=[PAYMENT]), output_dir
    )
    feature_table_refresh(
        spark, write_tables(source_dir, cohort=[(8, 0)], acts=[PAYMENT] * 2), output_dir
    )
    write_tables(source_dir, cohort=[(7, 0)], acts=[PAYMENT] * 2)
    assert_same_rows(
        feature_table_refresh(spark, source_dir, output_dir),
        run_reference_sql("donor_features", source_dir),
    )


def test_refresh_from_overwritten_tables_does_not_lose_or_duplicate_rows(
    spark, tmp_path
):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    feature_table_refresh(
        spark,
        write_tables(
            source_dir, cohort=[(7, 0)], acts=[PAYMENT], actions=[SOLICITATION]
        ),
        output_dir,
    )
    write_tables(
        source_dir,
        cohort=[(7, 0)],
        acts=[PAYMENT, LATE_ARRIVING_PAYMENT],
        actions=[SOLICITATION] * 2,
    )
    for input_dir in (source_dir, shutil.copytree(source_dir, tmp_path / "moved")):
        assert_same_rows(
            feature_table_refresh(spark, input_dir, output_dir),
            run_reference_sql("donor_features", source_dir),
        )
    with pytest.raises(InputError, match="not the whole history"):
        feature_table_refresh(
            spark,
            write_tables(source_dir, cohort=[(7, 0)], actions=[SOLICITATION]),
            output_dir,
        )


def test_stored_decisions_reflect_applied_and_reverted_changes(
    spark, awkward, source, tmp_path
):
    def read_stored_decisions() -> dict:
        return dict(
            UpsertTable(spark, f"{tmp_path}/decision_list", ["contact_id"])
            .read()
            .collect()
        )

    old_scores = run_reference_sql(
        "score_campaign", awkward, acts=query("SELECT DISTINCT * FROM acts", awkward)
    )
    old_decisions = dict(
        zip(old_scores["contact_id"].to_pylist(), old_scores["solicit"].to_pylist())
    )
    changed_decisions = {
        row.contact_id: row.new_solicit
        for row in decision_changes(spark, source, tmp_path).collect()
    }
    assert (
        changed_decisions
        and read_stored_decisions() == old_decisions | changed_decisions
    )
    assert decision_changes(
        spark,
        filter_tables(source, act_corrections="false", contact_updates="false"),
        tmp_path,
    ).isEmpty()
    assert read_stored_decisions() == old_decisions
