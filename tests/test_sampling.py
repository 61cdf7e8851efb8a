"""Tests that train/test splits and cross-validation folds are exactly sized, random and reproducible."""

from collections import Counter

import numpy as np
import pytest

from almoner import Training
from almoner.plans.sampling import amount_split, cv_folds, response_split
from almoner.sources.tables import read_table
from tests.support import collect_sorted_rows, write_tables


def write_cohort(output_dir, outcomes):
    """Write a cohort of calibration contacts with the given (donation, amount) outcomes, plus one contact to score."""
    return write_tables(
        output_dir,
        cohort=[
            (-1, 0, 1, 5.0),
            *((i, 1, *outcome) for i, outcome in enumerate(outcomes)),
        ],
    )


def test_response_split_assigns_80_percent_of_each_class_to_train(spark, tmp_path):
    rows = response_split(
        spark, write_cohort(tmp_path, [(0,)] * 85 + [(None,)] * 5 + [(1,)] * 10)
    ).collect()
    assert Counter(
        (row.will_donate, row.stratum_rows, row.train_rows, row.split) for row in rows
    ) == {
        (0, 90, 80, "train"): 72,
        (0, 90, 80, "test"): 18,
        (1, 10, 80, "train"): 8,
        (1, 10, 80, "test"): 2,
    }


def test_amount_split_rounds_quotas_half_to_even(spark, tmp_path):
    sizes = {-4.0: 1, 10.0: 5, 20.0: 15, 30.0: 45, 0.0: 3, None: 3}
    rows = amount_split(
        spark,
        write_cohort(tmp_path, [(0, amount) for amount in Counter(sizes).elements()]),
    ).collect()
    assert Counter(row.final_amount for row in rows if row.split == "train") == {
        -4.0: 1,
        10.0: 4,
        20.0: 10,
        30.0: 31,
    }
    assert len(rows) == 66 and {row.train_rows for row in rows} == {46}


@pytest.mark.parametrize(
    "amounts, train_rows", [([1, *range(1, 12)], 8), ([5] * 5, 3), ([5], 0)]
)
def test_degenerate_strata_fall_back_to_simple_random_sampling(
    spark, tmp_path, amounts, train_rows
):
    rows = amount_split(
        spark, write_cohort(tmp_path, [(1, float(amount)) for amount in amounts])
    ).collect()
    assert sum(row.split == "train" for row in rows) == train_rows
    assert all(
        (row.train_rows, row.stratum_rows)
        == (train_rows, amounts.count(row.final_amount))
        for row in rows
    )


def test_remainder_rows_are_assigned_to_first_folds(spark, tmp_path):
    rows = cv_folds(spark, write_cohort(tmp_path, [(0,)] * 43)).collect()
    assert Counter(row.fold for row in rows) == {
        fold: 5 if fold <= 3 else 4 for fold in range(1, 11)
    }
    assert {row.total_rows for row in rows} == {43}


@pytest.mark.parametrize("job", [response_split, amount_split, cv_folds])
def test_sampling_depends_on_seed_not_row_order(spark, small, many_partitions, job):
    shuffled_source = {
        "cohort": read_table(spark, small, "cohort")
        .repartition(5)
        .sortWithinPartitions("amount")
    }
    baseline = collect_sorted_rows(job(spark, small))
    assert collect_sorted_rows(job(spark, shuffled_source)) == baseline
    assert collect_sorted_rows(job(spark, small, training=Training(seed=1))) != baseline


def test_assignments_are_uncorrelated_with_ids_labels_and_each_other(spark, small):
    pdf = (
        response_split(spark, small)
        .join(cv_folds(spark, small), "contact_id")
        .toPandas()
        .sort_values("contact_id")
    )
    in_train = pdf.split == "train"
    columns = [
        pdf.contact_id,
        pdf.will_donate,
        in_train,
        np.roll(in_train, 1),
        pdf.fold,
        np.roll(pdf.fold, 1),
    ]
    correlations = np.corrcoef(np.array(columns, dtype=float)) - np.eye(len(columns))
    assert np.abs(correlations[2:]).max() < 4 / np.sqrt(len(pdf))
