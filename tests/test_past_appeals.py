"""Tests that past-appeal features are aggregated in partitions of bounded size."""

from datetime import date, datetime
from unittest import mock

from almoner import Appeal
from almoner.features import past_appeals as past
from almoner.features.snapshots import payment_known_on, solicitation_known_on
from almoner.features.table import build_features
from almoner.sources.tables import read_tables
from tests.support import assert_same_rows, get_explicit_partition_counts, write_tables


def test_partitions_scale_with_history_and_skewed_contact_is_fully_aggregated(
    spark, tmp_path, rows_per_task
):
    campaigns = [(str(year), date(year, 6, 1)) for year in (2013, 2014, 2017)]
    contact_ids = [*range(300), *[7] * 700]
    actions = [
        (contact, day, name, datetime(day.year, 6, 2))
        for contact in contact_ids
        for name, day in campaigns
    ]
    payments = [
        (i, contact, day, i % 9 + 0.5, "DO", name, ts)
        for i, (contact, day, name, ts) in enumerate(actions[::2])
    ]
    source = write_tables(
        tmp_path,
        acts=payments,
        actions=actions,
        campaigns=campaigns,
        contacts=[(7, "MME")],
    )
    acts_df, actions_df, contacts_df, campaigns_df = read_tables(
        spark, source, "acts", "actions", "contacts", "campaigns"
    )
    with mock.patch.object(past, "staged", wraps=past.staged) as staged_spy:
        _, appeal, features_df, _ = past.build_past_appeals(
            acts_df, actions_df, contacts_df, campaigns_df, Appeal()
        )[-1]
    assert set(get_explicit_partition_counts(staged_spy.call_args.args[0])) == {
        len(payments) * past.PAYMENT_WEIGHT // rows_per_task
    }

    cohort_df = features_df.selectExpr(
        "contact_id", "calibration", "will_donate AS donation", "final_amount AS amount"
    )
    as_of_dfs = acts_df.filter(payment_known_on(appeal.as_of)), actions_df.filter(
        solicitation_known_on(appeal.as_of)
    )
    assert features_df.count() == 300
    assert_same_rows(
        features_df, build_features(cohort_df, *as_of_dfs, contacts_df, appeal)
    )
