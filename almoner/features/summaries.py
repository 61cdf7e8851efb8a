"""Per-contact summaries of the payment and solicitation fact tables.

Summaries contain only sums, minima and maxima. Spark can therefore aggregate them map-side, even for
skewed contacts, and summaries of old and new rows can be merged. The batch features, their incremental
refresh and the streaming profiles all share these definitions.

``by`` lists grouping columns in addition to ``contact_id``. If it includes ``APPEAL_YEAR``, that
column is used instead of the year of the as-of date.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from almoner.config import Appeal
from almoner.functions.codes import IS_DEDUCTION, IS_ONE_OFF
from almoner.functions.columns import flag, named_columns, value_if
from almoner.functions.dates import in_month, in_season, in_window
from almoner.functions.numbers import cents

APPEAL_YEAR = "appeal_year"

# Summary columns that are merged with min or max instead of sum.
MIN_MAX_AGGREGATES = {
    "first_gift_date": "min",
    "last_gift_date": "max",
    "largest_gift": "max",
    "largest_payment": "max",
    "largest_in_season": "max",
    "gave_year_before": "max",
    "gave_two_years_before": "max",
    "last_solicited": "max",
}


def payment_entries(
    acts: DataFrame, appeal: Appeal, by: Sequence[str] = ()
) -> DataFrame:
    """Map each payment to a partial summary. Duplicate, undated and future-dated rows are all included."""
    year = _resolve_appeal_year(appeal, by)
    year_before, two_years_before = (
        in_month("act_date", year, appeal.month, years_ago) for years_ago in (1, 2)
    )
    flagged_acts = acts.select(
        "*",
        *named_columns(
            one_off=IS_ONE_OFF,
            in_season=in_season("act_date", appeal),
            cents=cents("amount"),
        ),
    )
    return flagged_acts.select(
        "contact_id",
        *by,
        *named_columns(
            first_gift_date=value_if("one_off", "act_date"),
            last_gift_date=value_if("one_off", "act_date"),
            gift_amounts=flag("one_off AND amount IS NOT NULL"),
            gift_cents=value_if("one_off", "cents"),
            largest_gift=value_if("one_off", "amount"),
            deduction_cents=value_if(IS_DEDUCTION, "cents"),
            payment_amounts=flag("amount IS NOT NULL"),
            payment_cents="cents",
            largest_payment="amount",
            season_payments=flag("in_season"),
            season_amounts=flag("in_season AND amount IS NOT NULL"),
            season_cents=value_if("in_season", "cents"),
            largest_in_season=value_if("in_season", "amount"),
            window_payments=flag(in_window("act_date", appeal, year)),
            gave_year_before=flag(f"amount > 0 AND {year_before}"),
            gave_two_years_before=flag(f"amount > 0 AND {two_years_before}"),
        ),
    )


def solicitation_entries(
    actions: DataFrame, appeal: Appeal, by: Sequence[str] = ()
) -> DataFrame:
    """Map each solicitation to a partial summary. Undated rows contribute 0 to the counts."""
    return actions.select(
        "contact_id",
        *by,
        *named_columns(
            solicitations=flag("action_date IS NOT NULL"),
            window_solicitations=flag(
                in_window("action_date", appeal, _resolve_appeal_year(appeal, by))
            ),
            last_solicited="action_date",
        ),
    )


def merge_summaries(
    first: DataFrame,
    *others: DataFrame,
    by: Sequence[str] = (),
    fixed: Collection[str] = (),
) -> DataFrame:
    """Merge partial summaries, which may have different columns, into one summary per contact.

    Columns in ``fixed`` are constant per contact, so their value is kept rather than summed.
    """
    combined, agg_functions = first, MIN_MAX_AGGREGATES | dict.fromkeys(fixed, "max")
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)
    group_keys = ["contact_id", *by]
    agg_exprs = {
        name: f"{agg_functions.get(name, 'sum')}({name})"
        for name in combined.columns
        if name not in group_keys
    }
    return combined.groupBy(*group_keys).agg(*named_columns(**agg_exprs))


def summarise_payments(acts: DataFrame, appeal: Appeal) -> DataFrame:
    """Aggregate payments into one summary per contact."""
    return merge_summaries(payment_entries(acts, appeal))


def summarise_solicitations(actions: DataFrame, appeal: Appeal) -> DataFrame:
    """Aggregate solicitations into one summary per contact."""
    return merge_summaries(solicitation_entries(actions, appeal))


def summarise_history(
    acts: DataFrame, actions: DataFrame, appeal: Appeal, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate payments and solicitations into one summary per contact found in either table."""
    payment_summaries = merge_summaries(payment_entries(acts, appeal, by), by=by)
    return payment_summaries.join(
        merge_summaries(solicitation_entries(actions, appeal, by), by=by),
        ["contact_id", *by],
        "full",
    )


def _resolve_appeal_year(appeal: Appeal, by: Sequence[str]) -> int | str:
    return APPEAL_YEAR if APPEAL_YEAR in by else appeal.as_of.year
