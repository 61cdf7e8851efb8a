"""Data quality checks for the four source tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from almoner.functions.codes import ACT_KIND, NO_SALUTATION, salutation_from_prefix
from almoner.functions.columns import literal, named_columns
from almoner.functions.numbers import coalesce_zero
from almoner.operators.skew import deduplicate_with_counts


def audit_sources(
    cohort: DataFrame,
    acts: DataFrame,
    actions: DataFrame,
    contacts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one count per table and check, including zeros. Inputs may have null keys or duplicates."""

    def date_checks(date_col: str) -> dict[str, str]:
        return {
            "null_date": f"{date_col} IS NULL",
            "after_as_of": f"{date_col} > {literal(as_of)}",
        }

    cohort_checks = {
        "bad_flag": "calibration IS NULL OR calibration NOT IN (0, 1) OR donation NOT IN (0, 1)",
        "label_conflict": "calibration = 1 AND (coalesce(donation, 0) = 1) != (coalesce(amount, 0) > 0)",
    }
    payment_checks = date_checks("act_date") | {
        "null_amount": "amount IS NULL",
        "negative_amount": "amount < 0",
        "unknown_type": f"{ACT_KIND} = 'other'",
    }
    contact_checks = {
        "unknown_prefix": f"{salutation_from_prefix('prefix_id')} = '{NO_SALUTATION}'"
    }
    contact_ids = contacts.selectExpr(
        "id AS contact_id", "true AS has_contact"
    ).distinct()
    reports = [
        _audit_table("cohort", cohort, cohort_checks, contact_ids),
        _audit_table(
            "contacts",
            contacts.withColumnRenamed("id", "contact_id"),
            contact_checks,
            None,
        ),
        _audit_table("acts", acts, payment_checks, contact_ids),
        _audit_table("actions", actions, date_checks("action_date"), contact_ids),
    ]
    return reduce(DataFrame.unionByName, reports)


def _audit_table(
    table_name: str,
    df: DataFrame,
    row_checks: dict[str, str],
    contact_ids: DataFrame | None,
) -> DataFrame:
    """Run one table's checks. Rows are shuffled once, deduplicated, then aggregated per contact and overall."""
    counts = {"rows": "sum(copies)", "repeated_rows": "sum(copies - 1)"}
    counts |= {
        check: f"sum(if({condition}, copies, 0))"
        for check, condition in row_checks.items()
    }
    by_contact = (
        deduplicate_with_counts(df, ["contact_id"])
        .groupBy("contact_id")
        .agg(*named_columns(**counts))
    )

    totals = {check: f"sum({check})" for check in counts}
    totals |= {
        "distinct_keys": "count(contact_id)",
        "null_keys": "sum(if(contact_id IS NULL, rows, 0))",
    }
    if contact_ids is not None:
        by_contact = by_contact.join(contact_ids, "contact_id", "left")
        totals["no_contact"] = "sum(if(has_contact, 0, rows))"
    map_entries = ", ".join(
        f"{literal(check)}, {coalesce_zero(count)}" for check, count in totals.items()
    )
    results = by_contact.agg(*named_columns(checks=f"map({map_entries})"))
    return results.selectExpr(
        f"{literal(table_name)} AS table_name", "explode(checks) AS (check_name, found)"
    )
