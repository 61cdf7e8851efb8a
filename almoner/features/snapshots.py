"""Point-in-time feature snapshots for backtesting."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from almoner.functions.codes import IS_ONE_OFF
from almoner.functions.columns import literal, named_columns, value_if
from almoner.functions.dates import years_since
from almoner.functions.numbers import cents, coalesce_zero, safe_divide


def payment_known_on(day: date) -> str:
    """Return a predicate matching payments both dated and booked by the end of ``day``."""
    return _is_known_as_of("act_date", "booked_at", day)


def solicitation_known_on(day: date) -> str:
    """Return a predicate matching solicitations both dated and logged by the end of ``day``."""
    return _is_known_as_of("action_date", "logged_at", day)


def _is_known_as_of(event_date_col: str, recorded_at_col: str, day: date) -> str:
    return f"({event_date_col} <= {literal(day)} AND {recorded_at_col} <= {literal(datetime.combine(day, time.max))})"


def build_snapshots(
    acts: DataFrame, actions: DataFrame, dates: Sequence[date], response_days: int
) -> DataFrame:
    """Return the main features and next ``response_days`` days' gift total per date and contact known by that date.

    Each table is aggregated once, with a set of conditional aggregates per date, so fact rows are never
    duplicated. Only the per-contact aggregates are then exploded by date.
    """
    payment_aggs = {}
    solicitation_aggs = {}
    snapshot_structs = []
    for i, day in enumerate(sorted(set(dates))):
        is_known = payment_known_on(day)
        in_response_window = (
            f"datediff(act_date, {literal(day)}) BETWEEN 1 AND {response_days}"
        )
        snapshot_aggs = {
            "payments": f"count_if({is_known})",
            "first_gift_date": f"min({value_if(is_known, 'gift_date')})",
            "last_gift_date": f"max({value_if(is_known, 'gift_date')})",
            "gifts": f"count({value_if(is_known, 'gift_cents')})",
            "cents": f"sum({value_if(is_known, 'gift_cents')})",
            "next_cents": f"sum({value_if(f'gift_cents > 0 AND {in_response_window}', 'gift_cents')})",
        }
        payment_aggs |= {
            f"{name}_{i}": agg_expr for name, agg_expr in snapshot_aggs.items()
        }
        solicitation_aggs[f"solicitations_{i}"] = (
            f"count_if({solicitation_known_on(day)})"
        )
        fields = ", ".join(
            f"{name}_{i} AS {name}" for name in (*snapshot_aggs, "solicitations")
        )
        snapshot_structs.append(f"struct({literal(day)} AS as_of_date, {fields})")

    gift_columns = named_columns(
        gift_date=value_if(IS_ONE_OFF, "act_date"),
        gift_cents=value_if(IS_ONE_OFF, cents("amount")),
    )
    payment_summaries = (
        acts.select("*", *gift_columns)
        .groupBy("contact_id")
        .agg(*named_columns(**payment_aggs))
    )
    solicitation_summaries = actions.groupBy("contact_id").agg(
        *named_columns(**solicitation_aggs)
    )
    return (
        payment_summaries.join(solicitation_summaries, "contact_id", "full")
        .selectExpr("contact_id", f"inline(array({', '.join(snapshot_structs)}))")
        .filter("payments > 0 OR solicitations > 0")
        .select(
            "as_of_date",
            "contact_id",
            *named_columns(
                years_since_latest_donation=coalesce_zero(
                    years_since("last_gift_date", "as_of_date")
                ),
                years_since_first_donation_ever=coalesce_zero(
                    years_since("first_gift_date", "as_of_date")
                ),
                num_donations=coalesce_zero("gifts"),
                average_do_amount=safe_divide("cents", "100 * gifts"),
                num_solicitations=coalesce_zero("solicitations"),
                conversion_rate=safe_divide("gifts", "solicitations"),
                next_amount=coalesce_zero("next_cents / 100"),
            ),
        )
    )
