"""Incremental maintenance jobs for stored tables.

Each job initialises its table from the source extract on its first run against an ``output`` folder.
Later runs apply only the changes that have not been applied yet.
"""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, Appeal
from almoner.features.design import IS_TO_SCORE
from almoner.features.incremental import IncrementalFeatureTable
from almoner.features.summaries import summarise_payments, summarise_solicitations
from almoner.features.table import derive_features, label_cohort, with_salutation
from almoner.models.scoring import CURRENT, score_unlabelled_contacts, load_scorecard
from almoner.operators.skew import salted_join
from almoner.plans.inputs import FEATURE_TABLES
from almoner.runtime.staging import broadcast_if_small, checkpoint_to_shared_dir
from almoner.sources import changes
from almoner.sources.outputs import Location, output_folder
from almoner.sources.stored import (
    AppendOnlyTable,
    UpsertTable,
    DeduplicatedTable,
    compute_batch_label,
    require_same_settings,
)
from almoner.sources.tables import Source, read_tables

EXTRACT = "extract"


def contact_upsert(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored ``contacts`` table and return the active contacts.

    Updates are merged in ``batches`` equal-width ranges of update id. Each stored contact is versioned by
    the update that produced it, so the result does not depend on update order or batching, and a batch
    can be written without looking up the stored contacts.
    """
    contacts, updates = read_tables(spark, source, "contacts", "contact_updates")
    snapshot = changes.snapshot_to_versions(contacts)
    path = f"{output_folder(spark, output)}/contacts"
    contacts_table = UpsertTable(
        spark, path, ["id"], snapshot.schema, merge=changes.newest_versions
    )
    contacts_table.upsert(EXTRACT, snapshot)

    batch_label = compute_batch_label(updates, "update_id")
    min_id, max_id = updates.selectExpr(
        "coalesce(min(update_id), 0)", "coalesce(max(update_id), 0)"
    ).first()
    bounds = sorted(
        {min_id + (max_id + 1 - min_id) * i // batches for i in range(batches + 1)}
    )
    for start, end in pairwise(bounds):
        incoming = changes.updates_to_versions(
            updates.filter(f"update_id BETWEEN {start} AND {end - 1}")
        )
        contacts_table.upsert(
            f"{batch_label}-ids-{start}-to-{end - 1}", changes.newest_versions(incoming)
        )
    return changes.get_active_contacts(contacts_table.read())


def act_corrections_merge(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Apply corrections to the stored ``payments`` table and return the payments that are not void.

    Corrections are stored in ``corrections``. A payment with a new correction is recomputed from its full
    correction history. Corrections for unknown payments are appended to ``unmatched_corrections``.
    """
    folder = output_folder(spark, output)
    acts, corrections = read_tables(spark, source, "acts", "act_corrections")
    snapshot = changes.apply_corrections(
        changes.deduplicate_payments(acts), corrections.limit(0)
    )
    payments_table = UpsertTable(
        spark, f"{folder}/payments", ["act_id"], snapshot.schema
    )
    payments_table.upsert(EXTRACT, snapshot)

    corrections_table = DeduplicatedTable(
        spark, f"{folder}/corrections", ["act_id", "correction_id"], corrections.schema
    )
    corrections_table.admit(
        compute_batch_label(corrections, "correction_id"), corrections
    )
    unmatched_table = AppendOnlyTable(spark, f"{folder}/unmatched_corrections")
    for batch_label in corrections_table.labels:
        if batch_label not in payments_table.labels:
            batch = corrections_table.read_batch(batch_label)
            affected_payments = checkpoint_to_shared_dir(payments_table.look_up(batch))
            unmatched_table.append(
                batch_label, batch.join(affected_payments, "act_id", "left_anti")
            )
            payments_table.upsert(
                batch_label,
                changes.apply_corrections(
                    affected_payments, corrections_table.near(batch)
                ),
            )
    return payments_table.read().filter("NOT is_void").drop("is_void")


def feature_table_refresh(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Incrementally refresh a stored feature table with newly recorded payments and solicitations.

    The table, ``features_as_of_<date>``, tracks what it has ingested from each source table. For a folder
    with appended files, only the new files are read, including any late-arriving rows. Any other source is
    compared by recording date: it may omit dates already ingested, but if it has extra rows for one of
    them, it must contain the full history, and the table is rebuilt from it. No rows are skipped.

    New rows are upserted in batches ending at each of ``dates`` (by default 1 January, 1 April and 1 July
    of the as-of year), plus a final batch for all later rows. The very first batch creates the table.
    Batches are written without looking up the stored history. Contacts who have since joined or left the
    cohort, or whose labels or salutation changed, are also upserted.
    """
    feature_table = IncrementalFeatureTable(
        spark, f"{output_folder(spark, output)}/features_as_of_{appeal.as_of}", appeal
    )
    feature_table.refresh(
        source, dates or [date(appeal.as_of.year, month, 1) for month in (1, 4, 7)]
    )
    return feature_table.read()


def decision_changes(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
) -> DataFrame:
    """Return the solicitation decisions changed by late corrections, so they can be caught before mailing.

    Payments are deduplicated for both the old and the new scores. The stored ``decision_list`` is
    initialised with every contact's decision before the changes. Only contacts affected by a change, in
    this run or an earlier one, are rescored, and only decisions that differ from the list are upserted.
    """
    cohort, acts, actions, contacts, weights, corrections, updates = read_tables(
        spark,
        source,
        *FEATURE_TABLES,
        "scorecards",
        "act_corrections",
        "contact_updates",
    )
    model = load_scorecard(weights, scorecard)
    path = f"{output_folder(spark, output)}/decision_list"
    require_same_settings(spark, path, appeal=asdict(appeal), scorecard=asdict(model))
    decisions_table = UpsertTable(spark, path, ["contact_id"])
    affected_ids = changes.get_affected_contact_ids(acts, corrections, updates)
    if decisions_table.labels:
        affected_ids = affected_ids.union(decisions_table.keys_written_since(EXTRACT))
    affected_ids = broadcast_if_small(checkpoint_to_shared_dir(affected_ids.distinct()))

    def filter_affected(df: DataFrame, key: str = "contact_id") -> DataFrame:
        return df.join(affected_ids.toDF(key), key, "left_semi")

    def score_cohort(
        cohort_df: DataFrame, payments_df: DataFrame, contacts_df: DataFrame
    ) -> DataFrame:
        summaries = with_salutation(cohort_df, contacts_df).join(
            summarise_payments(payments_df, appeal), "contact_id", "left"
        )
        return score_unlabelled_contacts(
            derive_features(summaries, appeal), model, appeal.cost
        ).select("contact_id", "score", "solicit")

    solicitation_summary = summarise_solicitations(actions, appeal)
    scoring_cohort = checkpoint_to_shared_dir(
        label_cohort(cohort.filter(IS_TO_SCORE)).join(
            solicitation_summary, "contact_id", "left"
        )
    )
    decisions_table.upsert(
        EXTRACT,
        score_cohort(scoring_cohort, changes.deduplicate_payments(acts), contacts).drop(
            "score"
        ),
    )

    payments = checkpoint_to_shared_dir(
        changes.deduplicate_payments(
            salted_join(acts, affected_ids, ["contact_id"], ["act_id"])
        )
    )
    corrected_payments = changes.apply_corrections(payments, corrections).filter(
        "NOT is_void"
    )
    affected_cohort = filter_affected(scoring_cohort)
    affected_contacts = filter_affected(contacts, "id")
    old = score_cohort(affected_cohort, payments, affected_contacts)
    new = score_cohort(
        affected_cohort,
        corrected_payments,
        changes.apply_contact_updates(affected_contacts, updates),
    )
    old = old.toDF("contact_id", "old_score", "old_solicit")
    new = new.toDF("contact_id", "new_score", "new_solicit")
    comparison = checkpoint_to_shared_dir(old.join(new, "contact_id"))
    _sync_decisions(
        decisions_table, comparison.selectExpr("contact_id", "new_solicit AS solicit")
    )
    changed = comparison.filter("old_solicit IS DISTINCT FROM new_solicit")
    return changed.select(
        "contact_id", "old_score", "new_score", "old_solicit", "new_solicit"
    )


def _sync_decisions(table: UpsertTable, decisions: DataFrame) -> None:
    """Upsert the decisions that differ from ``table``. Diffing against the stored rows makes this idempotent."""
    changed = checkpoint_to_shared_dir(decisions.subtract(table.look_up(decisions)))
    if not changed.isEmpty():
        table.upsert(f"changes-{len(table.labels)}", changed)
