"""Tests for the feature table: expected values, input validation, output layout and query plan."""

import re
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from almoner import Appeal, InputError
from almoner.features.table import FEATURES
from almoner.plans.features import donor_features, feature_snapshots
from almoner.plans.inputs import FEATURE_TABLES, read_features
from almoner.sources.tables import Catalog, read_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)

BOOKED_AT = datetime(2018, 7, 1)
PAYMENTS = [
    (1, "2016-06-25", 20.0, "DO"),
    (1, "2017-06-25", 40.0, "do"),
    (2, "2017-12-25", 50.0, "DO"),
    (3, "2017-06-05", 0.1, "PA"),
    (3, "2017-07-05", 0.2, "PA"),
    (3, "2017-09-05", -0.3, "PA"),
    (5, "2014-06-26", 30.0, "DO"),
    (5, "2018-05-26", 60.0, "DO"),
    (5, "2018-01-10", 90.0, "PA"),
    (6, "2016-06-01", 0.0, "PA"),
    (6, "2017-08-31", None, "DO"),
    (99, "2017-06-01", 500.0, "DO"),
]
SOLICITATIONS = [
    (1, "2016-06-01"),
    (1, "2017-05-15"),
    (1, "2017-11-01"),
    (1, "2018-05-20"),
    (2, "2014-06-30"),
]

# Expected non-zero features, keyed by contact ID.
EXPECTED_FEATURES = {
    1: {
        "years_since_latest_donation": 1,
        "years_since_first_donation_ever": 2,
        "average_do_amount": 30,
        "num_donations": 2,
        "num_solicitations": 4,
        "conversion_rate": 0.5,
        "time_todonate_ratio": 2,
        "consistency": 0.5,
        "max_do_donation": 40,
        "max_overall_donation": 40,
        "avg_overall_amount": 30,
        "max_summer_donation": 40,
        "avg_summer_donations": 30,
        "num_summer_donations": 2,
        "may_june_conversion": 2 / 3,
        "is_male": 1,
        "donated_june16": 1,
        "donated_june17": 1,
    },
    2: {
        "years_since_latest_donation": 182 / 365,
        "years_since_first_donation_ever": 182 / 365,
        "average_do_amount": 50,
        "num_donations": 1,
        "num_solicitations": 1,
        "conversion_rate": 1,
        "max_do_donation": 50,
        "max_overall_donation": 50,
        "avg_overall_amount": 50,
        "is_female": 1,
    },
    3: {
        "max_overall_donation": 0.2,
        "max_summer_donation": 0.2,
        "avg_summer_donations": 0.15,
        "num_summer_donations": 2,
        "donated_june17": 1,
    },
    4: {"is_gender_unkown": 1},
    5: {
        "years_since_latest_donation": 30 / 365,
        "years_since_first_donation_ever": 4,
        "average_do_amount": 45,
        "num_donations": 2,
        "pa_doner": 1,
        "time_todonate_ratio": 30 / 715,
        "consistency": 715 / 365,
        "max_do_donation": 60,
        "max_overall_donation": 90,
        "avg_overall_amount": 60,
        "max_summer_donation": 60,
        "avg_summer_donations": 45,
        "num_summer_donations": 2,
        "is_couple": 1,
    },
    6: {
        "years_since_latest_donation": 298 / 365,
        "years_since_first_donation_ever": 298 / 365,
        "num_summer_donations": 2,
    },
}


@pytest.fixture
def six_contacts(tmp_path):
    return write_tables(
        tmp_path / "tables",
        cohort=[(1, 1, 1, 30.0), (2, 1, 0), (3, 1, 0), (4, 1), (5, 1, 1, 60.0), (6, 0)],
        contacts=[(1, "MR"), (2, "Mlle"), (3, "ME"), (4, None), (5, "MMME")],
        acts=[
            (
                act_id,
                contact_id,
                date.fromisoformat(day),
                amount,
                act_type,
                None,
                BOOKED_AT,
            )
            for act_id, (contact_id, day, amount, act_type) in enumerate(PAYMENTS)
        ],
        actions=[
            (contact_id, date.fromisoformat(day), None, BOOKED_AT)
            for contact_id, day in SOLICITATIONS
        ]
        + [(6, None, None, BOOKED_AT)],
    )


def test_features_match_hand_computed_values(spark, six_contacts):
    actual = {
        row.contact_id: row for row in donor_features(spark, six_contacts).collect()
    }
    assert actual.keys() == EXPECTED_FEATURES.keys()
    for contact, expected in EXPECTED_FEATURES.items():
        assert {
            name: actual[contact][name]
            for name in FEATURES
            if actual[contact][name] != 0
        } == pytest.approx(expected)


def test_date_features_are_relative_to_as_of_date(spark, six_contacts):
    donor = (
        read_features(spark, six_contacts, Appeal(as_of=date(2019, 6, 25)))
        .filter("contact_id = 1")
        .first()
    )
    assert (
        donor.years_since_latest_donation,
        donor.donated_june16,
        donor.donated_june17,
    ) == (2, 1, 0)


@pytest.mark.parametrize(
    "cohort, message",
    [([(1, 1), (1, 0)], "1 is repeated"), ([(None, 1), (2, 1)], "is null")],
)
def test_duplicate_or_null_cohort_key_raises(spark, tmp_path, cohort, message):
    with pytest.raises(InputError, match=message):
        donor_features(spark, write_tables(tmp_path, cohort=cohort))


def test_missing_columns_and_type_mismatches_raise(spark, six_contacts):
    acts = pa.table({"contact_id": [1], "amount": ["ten"], "act_type_id": ["DO"]})
    pq.write_table(acts, six_contacts / "acts.parquet")
    with pytest.raises(InputError, match="act_date is missing.*amount is string"):
        donor_features(spark, six_contacts)


def test_builds_features_from_catalog_without_metadata_columns(spark, six_contacts):
    for name in FEATURE_TABLES:
        pruned_df = read_table(spark, six_contacts, name).drop(
            "act_id", "campaign_id", "booked_at", "logged_at"
        )
        pruned_df.createOrReplaceGlobalTempView(
            "appeal_members" if name == "cohort" else name
        )
    catalog = Catalog("global_temp", {"cohort": "appeal_members"})
    assert_same_rows(
        donor_features(spark, catalog),
        run_reference_sql("donor_features", six_contacts),
    )


def test_cohort_partitions_are_sorted_and_overwritten_on_rerun(
    spark, awkward, tiny, tmp_path
):
    donor_features(spark, awkward, tmp_path)
    donor_features(spark, tiny, tmp_path)
    partition_dirs = sorted((tmp_path / "features").glob("calibration=*"))
    amounts = [
        pq.read_table(sorted(path.glob("*.parquet")))["final_amount"].to_pylist()
        for path in partition_dirs
    ]
    assert [path.name for path in partition_dirs] == ["calibration=0", "calibration=1"]
    assert all(column == sorted(column) for column in amounts)
    assert sum(map(len, amounts)) == pq.read_metadata(tiny / "cohort.parquet").num_rows


def test_plan_scans_each_table_once_and_prunes_columns(spark, small, capsys):
    read_features(spark, small, Appeal()).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == len(
        FEATURE_TABLES
    )
    assert not re.search(
        "Python|NestedLoop|Cartesian|SortAggregate|town_clean|booked_at|campaign_id",
        plan,
    )


def test_snapshot_rebuild_overwrites_only_its_partition(spark, tiny, tmp_path):
    def list_partition_files(as_of: str) -> list[str]:
        return sorted(
            file.name
            for file in (tmp_path / "snapshots" / f"as_of_date={as_of}").glob(
                "*.parquet"
            )
        )

    all_rows = collect_sorted_rows(feature_snapshots(spark, tiny, tmp_path))
    files_2014 = list_partition_files("2014-06-25")
    files_2016 = list_partition_files("2016-06-25")
    rebuilt_rows = collect_sorted_rows(
        feature_snapshots(spark, tiny, tmp_path, dates=[date(2016, 6, 25)])
    )
    assert rebuilt_rows == [row for row in all_rows if row[0] == date(2016, 6, 25)]
    assert (
        list_partition_files("2014-06-25") == files_2014
        and list_partition_files("2016-06-25") != files_2016
    )


def test_empty_snapshot_rebuild_removes_stale_rows(spark, tiny, tmp_path):
    source = {name: read_table(spark, tiny, name) for name in ("acts", "actions")}
    dates = [date(2014, 6, 25), date(2016, 6, 25)]
    feature_snapshots(spark, source, tmp_path, dates=dates)
    recent_source = {
        "acts": source["acts"].filter("year(act_date) > 2014"),
        "actions": source["actions"].limit(0),
    }
    rebuilt_rows = collect_sorted_rows(
        feature_snapshots(spark, recent_source, tmp_path, dates=dates)
    )
    assert {row[0] for row in rebuilt_rows} == {dates[1]}
    assert rebuilt_rows == collect_sorted_rows(
        feature_snapshots(spark, recent_source, dates=dates)
    )
