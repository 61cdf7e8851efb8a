"""Jobs with deterministic output match their reference SQL."""

import pyarrow as pa
import pytest

from almoner.plans import features, upkeep
from almoner.runtime.staging import run_concurrently
from almoner.streaming import contacts
from tests.support import assert_same_rows, query, run_reference_sql


def test_decision_changes_match_diff_of_two_full_runs(spark, tables):
    old_scores = run_reference_sql(
        "score_campaign", tables, acts=query("SELECT DISTINCT * FROM acts", tables)
    )
    updated_tables = {
        "acts": run_reference_sql("act_corrections_merge", tables),
        "contacts": run_reference_sql("contact_upsert", tables),
    }
    new_scores = run_reference_sql("score_campaign", tables, **updated_tables)
    old_by_contact = {row["contact_id"]: row for row in old_scores.to_pylist()}
    expected_changes = [
        {
            "contact_id": new_row["contact_id"],
            "old_score": old_by_contact[new_row["contact_id"]]["score"],
            "new_score": new_row["score"],
            "old_solicit": old_by_contact[new_row["contact_id"]]["solicit"],
            "new_solicit": new_row["solicit"],
        }
        for new_row in new_scores.to_pylist()
        if new_row["solicit"] != old_by_contact[new_row["contact_id"]]["solicit"]
    ]
    actual = upkeep.decision_changes(spark, tables).toArrow()
    assert expected_changes
    assert_same_rows(actual, pa.Table.from_pylist(expected_changes, actual.schema))
