"""Streaming jobs match their reference SQL regardless of input batching or interruptions."""

import os
import shutil
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from almoner import Appeal, InputError
from almoner.sources import stored
from almoner.streaming import contacts, payments, responses
from almoner.streaming.feeds import STATE_STORE_SETTINGS, Pace
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    stopping_before,
    unreadable,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
NUM_CHUNKS = 3
OLD_TIMESTAMP = datetime(2018, 7, 1).timestamp()

# Maps each job to its reference query and the last table it writes in a micro-batch.
JOBS = {
    payments.stream_act_ledger: ("act_ledger", "payments"),
    payments.stream_monthly_revenue: ("monthly_revenue", "totals"),
    payments.stream_giving_spells: ("giving_spells", "spells"),
    contacts.stream_contact_profile: ("contact_profile", "profiles"),
    contacts.stream_rescoring: ("score_campaign", "scores"),
    responses.stream_campaign_responses: ("campaign_responses", "matches"),
}


def write_feed_chunks(source_dir, feeds_dir, *chunk_ids, names=("acts", "actions")):
    """Split the unordered payments and solicitations into chunks and write the selected ones to the feeds."""
    for name in names:
        table = pq.read_table(source_dir / f"{name}.parquet")
        (feeds_dir / f"{name}.parquet").mkdir(exist_ok=True)
        for chunk_id in chunk_ids:
            row_indices = np.array_split(np.arange(table.num_rows), NUM_CHUNKS)[
                chunk_id
            ]
            pq.write_table(
                table.take(row_indices),
                feeds_dir / f"{name}.parquet" / f"part-{chunk_id}.parquet",
            )


@pytest.fixture
def feeds(awkward, tmp_path):
    """Return a source directory with the static tables and no streaming input yet."""
    return shutil.copytree(
        awkward,
        tmp_path / "feeds",
        ignore=lambda *_: ["acts.parquet", "actions.parquet"],
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_resumes_after_failures_and_ingests_new_files(
    spark, awkward, feeds, tmp_path, monkeypatch, job
):
    # Trigger compaction and snapshots within these few batches to simulate a long-running stream.
    monkeypatch.setattr(stored, "FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr(stored, "BATCHES_PER_SNAPSHOT", 2)
    query_name, last_table = JOBS[job]
    output_dir = tmp_path / "output"
    write_feed_chunks(awkward, feeds, 0, 1)

    with stopping_before(last_table, batch=1):
        job(spark, feeds, output_dir, pace=ONE_FILE_PER_BATCH)
    assert_same_rows(
        job(spark, feeds, output_dir, pace=ONE_FILE_PER_BATCH),
        run_reference_sql(query_name, feeds),
    )

    # A failure between writing a batch and committing it to the checkpoint makes Spark replay that batch.
    for commit_file in output_dir.glob("*/progress/commits/*1*"):
        commit_file.unlink()
    write_feed_chunks(awkward, feeds, 2)
    for backdated_file in feeds.glob("*/part-2.parquet"):
        os.utime(backdated_file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    assert_same_rows(
        job(spark, feeds, output_dir, pace=ONE_FILE_PER_BATCH),
        run_reference_sql(query_name, awkward),
    )
    assert not spark.streams.active
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_recovers_from_checkpoint_loss(spark, awkward, feeds, tmp_path, job):
    write_feed_chunks(awkward, feeds, 0)
    job(spark, feeds, tmp_path / "output")
    restored_dir = shutil.copytree(
        tmp_path / "output", tmp_path / "restored", ignore=lambda *_: ["progress"]
    )
    write_feed_chunks(awkward, feeds, 1, 2)
    assert_same_rows(
        job(spark, feeds, restored_dir), run_reference_sql(JOBS[job][0], awkward)
    )


@pytest.mark.parametrize(
    "job, untouched",
    [
        (payments.stream_giving_spells, ["spells"]),
        (contacts.stream_rescoring, ["members", "scores"]),
    ],
)
def test_incremental_batches_do_not_read_tables_covering_all_contacts(
    spark, awkward, feeds, tmp_path, job, untouched
):
    output_dir = tmp_path / "output"
    write_feed_chunks(awkward, feeds, 0)
    assert_same_rows(
        job(spark, feeds, output_dir), run_reference_sql(JOBS[job][0], feeds)
    )
    write_feed_chunks(awkward, feeds, 1, 2, names=["acts"])
    with unreadable(
        file
        for table in untouched
        for file in output_dir.glob(f"*/{table}/**/*.parquet")
    ):
        result_df = job(spark, feeds, output_dir, pace=ONE_FILE_PER_BATCH)
    assert_same_rows(result_df, run_reference_sql(JOBS[job][0], feeds))


def test_rescoring_does_not_duplicate_members_after_output_dir_moves(
    spark, awkward, feeds, tmp_path
):
    write_feed_chunks(awkward, feeds, 0)
    contacts.stream_rescoring(spark, feeds, tmp_path / "output")
    moved_dir = (tmp_path / "output").rename(tmp_path / "moved")
    write_feed_chunks(awkward, feeds, 1, names=["acts"])
    assert_same_rows(
        contacts.stream_rescoring(spark, feeds, moved_dir),
        run_reference_sql("score_campaign", feeds),
    )


def test_rescoring_rejects_restart_with_changed_settings(
    spark, awkward, feeds, tmp_path
):
    write_feed_chunks(awkward, feeds, 0)
    scores = contacts.stream_rescoring(spark, feeds, tmp_path / "output").toArrow()
    for overrides in [
        {"appeal": Appeal(cost=50)},
        {"appeal": Appeal(as_of=date(2019, 1, 1))},
        {"scorecard": "other"},
    ]:
        with pytest.raises(InputError, match="settings"):
            contacts.stream_rescoring(spark, feeds, tmp_path / "output", **overrides)
    assert_same_rows(
        contacts.stream_rescoring(
            spark, feeds, tmp_path / "output", appeal=Appeal(cost=2)
        ),
        scores,
    )
