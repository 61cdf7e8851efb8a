"""A persisted feature table that is refreshed incrementally, without rescanning ingested history.

The table is stored as cohort members plus a history summary per contact, and the features are a
projection of the two. Summaries are mergeable, so a refresh only writes summaries of the new rows
and does not look up existing ones.

Contacts outside the cohort are summarised too, so a contact who joins the cohort later has their
full history available, regardless of when it was ingested.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.config import Appeal
from almoner.errors import InputError
from almoner.features.summaries import merge_summaries, summarise_history
from almoner.features.table import derive_features, label_cohort, with_salutation
from almoner.functions.columns import flag, literal, named_columns
from almoner.functions.numbers import row_sum
from almoner.runtime.files import read_file, write_file
from almoner.runtime.staging import checkpoint_to_shared_dir, run_concurrently
from almoner.sources.deliveries import (
    RECORDED_AT_COLUMNS,
    IncrementalBatch,
    Receipt,
    next_delivery,
)
from almoner.sources.stored import AppendOnlyTable, UpsertTable, require_same_settings
from almoner.sources.tables import Source, read_tables

# Batch label prefixes: a full load (WHOLE) rebuilds the table, and an incremental load (ADDED) adds to it.
WHOLE, ADDED = "whole", "added"


class IncrementalFeatureTable:
    """Feature table at ``path``. Batches are staged as summaries, so an interrupted run can finish without the source."""

    def __init__(self, spark: SparkSession, path: str, appeal: Appeal) -> None:
        date_settings = {
            name: value
            for name, value in asdict(appeal).items()
            if name not in ("cost", "response_days")
        }
        require_same_settings(
            spark, path, kept_as="members and history", **date_settings
        )
        self._spark = spark
        self._path = path
        self._appeal = appeal
        self._members = UpsertTable(spark, f"{path}/members", ["contact_id"])
        self._deliveries = AppendOnlyTable(spark, f"{path}/deliveries")

    def read(self) -> DataFrame:
        """Return the current feature table.

        Raises:
            InputError: If the initial build has not completed.
        """
        history = next((table for table in self._histories() if table.labels), None)
        if history is None:
            raise InputError(
                f"the feature table at {self._path} has not been built yet"
            )
        members = self._members.read().filter("is_member")
        return derive_features(
            members.join(history.read(), "contact_id", "left"), self._appeal
        )

    def refresh(self, source: Source, cutoffs: Sequence[date]) -> None:
        """Ingest new rows from ``source`` in steps: those recorded before each of ``cutoffs``, then the remainder.

        Any changes to the cohort and contacts tables are synced first. Both must be full snapshots.
        """
        cohort, contacts = read_tables(self._spark, source, "cohort", "contacts")
        self._follow_members(
            with_salutation(label_cohort(cohort), contacts).selectExpr(
                "*", "true AS is_member"
            )
        )
        if self._deliveries.labels:
            self._apply_last_delivery()
        if self._accept_delivery(source, cutoffs):
            self._apply_last_delivery()

    def _accept_delivery(self, source: Source, cutoffs: Sequence[date]) -> bool:
        """Stage summaries of the new rows by contact and step, and return whether a batch was written."""
        previous_receipts = self._receipts()
        load_type, batches = (
            ADDED if self._deliveries.labels else WHOLE
        ), self._new_rows(source, previous_receipts)
        if None in batches.values():
            # Rebuild in a single step so that readers never see partial history.
            load_type, batches, cutoffs = (
                WHOLE,
                self._new_rows(source, dict.fromkeys(previous_receipts, Receipt())),
                (),
            )
            if not all(
                batches[name].receipt.extends(previous_receipts[name])
                for name in previous_receipts
            ):
                raise InputError(
                    "the source has other rows for a day that was already taken in, and is not the whole history;"
                    " deliver late rows as new files, or deliver the whole tables"
                )
        if load_type == ADDED and all(
            batches[name].receipt.days == previous_receipts[name].days
            for name in previous_receipts
        ):
            return False

        def with_step(name: str) -> DataFrame:
            cutoff_flags = (
                flag(f"date({RECORDED_AT_COLUMNS[name]}) >= {literal(cutoff)}")
                for cutoff in cutoffs
            )
            return batches[name].rows.selectExpr(
                "*", f"{row_sum('0', *cutoff_flags)} AS step"
            )

        label = f"{load_type}-{uuid.uuid4().hex}"
        receipts = {name: asdict(batch.receipt) for name, batch in batches.items()}
        write_file(
            self._spark, self._receipt_path(label), json.dumps(receipts).encode()
        )
        summaries = summarise_history(
            with_step("acts"), with_step("actions"), self._appeal, by=["step"]
        )
        self._deliveries.append(label, summaries)
        return True

    def _apply_last_delivery(self) -> None:
        label = self._deliveries.labels[-1]
        history = next(self._histories())
        summaries = self._deliveries.read_batch(label)
        steps = {step for (step,) in summaries.select("step").distinct().collect()}
        for step in sorted(steps | {0} if label.startswith(WHOLE) else steps):
            history.upsert(
                f"{label}-{step}", summaries.filter(f"step = {step}").drop("step")
            )

    def _histories(self) -> Iterator[UpsertTable]:
        """Yield the summary table started by each full load, newest first."""
        for label in reversed(self._deliveries.labels):
            if label.startswith(WHOLE):
                yield UpsertTable(
                    self._spark,
                    f"{self._path}/{label}/history",
                    ["contact_id"],
                    merge=merge_summaries,
                )

    def _follow_members(self, members: DataFrame) -> None:
        """Upsert contacts who joined or left the cohort, or whose labels or salutation changed."""
        label = f"members-{len(self._members.labels)}"
        if not self._members.labels:
            self._members.upsert(label, members)
            return
        existing = (
            self._members.read().filter("is_member").selectExpr("*", "-1 AS surplus")
        )
        combined = members.selectExpr("*", "1 AS surplus").unionByName(existing)
        diff = (
            combined.groupBy(*members.columns)
            .agg(*named_columns(surplus="sum(surplus)"))
            .filter("surplus != 0")
        )
        changed_ids = checkpoint_to_shared_dir(diff.select("contact_id").distinct())
        if not changed_ids.isEmpty():
            self._members.upsert(label, changed_ids.join(members, "contact_id", "left"))

    def _new_rows(
        self, source: Source, receipts: dict[str, Receipt]
    ) -> dict[str, IncrementalBatch | None]:
        tasks = [
            partial(next_delivery, self._spark, source, name, receipt)
            for name, receipt in receipts.items()
        ]
        return dict(zip(receipts, run_concurrently(self._spark, tasks)))

    def _receipts(self) -> dict[str, Receipt]:
        if not self._deliveries.labels:
            return dict.fromkeys(RECORDED_AT_COLUMNS, Receipt())
        raw_receipts = json.loads(
            read_file(self._spark, self._receipt_path(self._deliveries.labels[-1]))
        )
        return {name: Receipt(**receipt) for name, receipt in raw_receipts.items()}

    def _receipt_path(self, label: str) -> str:
        return f"{self._deliveries.path}/_receipts/{label}.json"
