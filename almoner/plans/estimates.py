"""Jobs that compute approximate aggregates in a single scan, with a small, bounded error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from almoner.config import DEFAULT_APPEAL, Appeal
from almoner.models.scoring import CURRENT
from almoner.plans.inputs import read_scores
from almoner.reports import estimates
from almoner.sources.tables import Source, read_table, read_tables


def approx_gift_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate quantiles of payment amounts.

    One row per year, payment type and percentile. Suggested amounts on a reply form should be close to typical
    gifts, and a few large outliers make the mean unsuitable for that.
    """
    return estimates.payment_quantiles(read_table(spark, source, "acts"), percents)


def approx_solicitation_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct contacts solicited over time.

    One row per month. If solicitations grow while the twelve-month and all-time distinct counts do not, the
    same contacts are being solicited more often.
    """
    return estimates.reach_by_month(read_table(spark, source, "actions"))


def approx_campaign_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the audience overlap between campaigns.

    One row per campaign pair. A large overlap means that the campaigns compete for the same donors.
    """
    return estimates.audience_overlaps(
        *read_tables(spark, source, "campaigns", "actions")
    )


def approx_heavy_contacts(
    spark: SparkSession, source: Source, *, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: contacts with at least ``share`` of the rows in ``acts`` or ``actions``.

    Anonymous gifts and collections are booked to shared contact records, whose features then fall far outside
    the training distribution.
    """
    acts, actions = read_tables(spark, source, "acts", "actions")
    payment_heavy_hitters = estimates.find_heavy_hitters(acts, "acts", share)
    return payment_heavy_hitters.unionByName(
        estimates.find_heavy_hitters(actions, "actions", share)
    )


def approx_score_cutoffs(
    spark: SparkSession,
    source: Source,
    *,
    appeal: Appeal = DEFAULT_APPEAL,
    scorecard: str = CURRENT,
    percents: Sequence[int] = range(1, 100),
) -> DataFrame:
    """Estimate the score threshold for each mailing size, without a global sort.

    One row per percentage. Soliciting contacts at or above the cutoff reaches approximately that share of the
    scored contacts.
    """
    return estimates.score_cutoffs(
        read_scores(spark, source, appeal, scorecard), percents
    )
