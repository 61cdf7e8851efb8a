"""Change data capture (CDC) merge logic for contact updates and payment corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from almoner.functions.columns import named_columns, value_if
from almoner.operators.keys import top_n_per_key
from almoner.sources.schemas import CONTACT_FIELDS, PAYMENT_FIELDS

CONTACT_VERSION_COLUMNS = ("changed_at", "update_id")


def snapshot_to_versions(contacts: DataFrame) -> DataFrame:
    """Convert a contacts snapshot to baseline versions that any update supersedes."""
    version_defaults = named_columns(
        is_deleted="false",
        changed_at="cast(NULL AS timestamp_ntz)",
        update_id="bigint(NULL)",
    )
    return contacts.select("id", *CONTACT_FIELDS, *version_defaults)


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert updates to the contact version schema."""
    return updates.selectExpr(
        "contact_id AS id", *CONTACT_FIELDS, "is_deleted", "changed_at", "update_id"
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each contact's latest version. Deletes are kept as tombstones, so that an older update cannot undo them."""
    return top_n_per_key(
        versions, ["id"], [desc(name) for name in CONTACT_VERSION_COLUMNS]
    )


def get_active_contacts(versions: DataFrame) -> DataFrame:
    """Build the contacts table from the latest versions by dropping tombstones and version metadata."""
    return versions.filter("NOT is_deleted").select("id", *CONTACT_FIELDS)


def apply_contact_updates(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge upserts and deletes into ``contacts``, tolerating out-of-order and duplicate ``updates``."""
    return get_active_contacts(
        newest_versions(
            snapshot_to_versions(contacts).unionByName(updates_to_versions(updates))
        )
    )


def get_affected_contact_ids(
    acts: DataFrame, corrections: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the ``contact_id`` of contacts that are updated, have a corrected payment or are assigned one by a correction."""
    payer_ids = acts.join(
        corrections.select("act_id").distinct(), "act_id", "left_semi"
    ).select("contact_id")
    return payer_ids.union(corrections.select("contact_id").dropna()).union(
        updates.select("contact_id")
    )


def deduplicate_payments(acts: DataFrame) -> DataFrame:
    """Return one row per ``act_id`` with the columns that a correction can change."""
    return acts.select("act_id", *PAYMENT_FIELDS).distinct()


def apply_corrections(payments: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to each payment, and add ``is_void`` and ``num_corrections``.

    Each column takes its latest non-null corrected value, and voiding a payment is permanent.
    Idempotent: reapplying all of a payment's corrections to a corrected row gives the same result.
    """
    latest_value_aggregates = {
        f"new_{name}": f"max({value_if(f'{name} IS NOT NULL', f'struct(corrected_at, correction_id, {name})')}).{name}"
        for name in PAYMENT_FIELDS
    }
    aggregates = named_columns(
        voided="bool_or(is_void)", corrections="count(*)", **latest_value_aggregates
    )
    net_corrections = corrections.distinct().groupBy("act_id").agg(*aggregates)
    return payments.join(net_corrections, "act_id", "left").selectExpr(
        "act_id",
        *(f"coalesce(new_{name}, {name}) AS {name}" for name in PAYMENT_FIELDS),
        "coalesce(voided, false) AS is_void",
        "coalesce(corrections, 0) AS num_corrections",
    )
