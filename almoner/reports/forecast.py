"""Revenue forecasts for running campaigns, based on the cumulative revenue curves of earlier campaigns."""

from pyspark.sql import DataFrame

from almoner.config import Appeal
from almoner.functions.codes import IS_ONE_OFF
from almoner.functions.columns import literal, named_columns, value_if
from almoner.functions.numbers import cents, coalesce_zero
from almoner.runtime.staging import checkpoint_to_shared_dir


def revenue_forecast(
    campaigns: DataFrame, acts: DataFrame, appeal: Appeal
) -> DataFrame:
    """Forecast final revenue for each launched campaign and day of its response period, up to the as-of date.

    Each forecast uses the campaigns whose response period ended before this campaign's launch. Their revenue
    is pre-aggregated by launch date, so each window partition is bounded by the number of calendar days.
    """
    response_days = appeal.response_days
    curves = checkpoint_to_shared_dir(
        _cumulative_revenue_curves(campaigns, acts, response_days)
    )
    history_window = f"PARTITION BY age_days ORDER BY launch_date RANGE BETWEEN UNBOUNDED PRECEDING AND {response_days + 1} PRECEDING"
    share_expr = f"try_divide(sum(booked) OVER ({history_window}), sum(final) OVER ({history_window}))"
    expected_shares = (
        curves.groupBy("launch_date", "age_days")
        .agg(*named_columns(booked="sum(booked)", final="sum(final)"))
        .select("launch_date", "age_days", *named_columns(expected_share=share_expr))
    )
    days_since_launch = f"datediff({literal(appeal.as_of)}, launch_date)"
    metrics = named_columns(
        booked_revenue="booked / 100",
        expected_share="expected_share",
        forecast_revenue="try_divide(booked / 100, expected_share)",
        final_revenue=value_if(
            f"{days_since_launch} >= {response_days}", "final / 100"
        ),
    )
    curves_to_date = curves.filter(f"age_days <= {days_since_launch}")
    return curves_to_date.join(expected_shares, ["launch_date", "age_days"]).select(
        "campaign_id", "age_days", *metrics
    )


def _cumulative_revenue_curves(
    campaigns: DataFrame, acts: DataFrame, response_days: int
) -> DataFrame:
    """Return each campaign's cumulative ``booked`` revenue by ``age_days`` and its ``final`` total, in cents."""
    launched = campaigns.filter("launch_date IS NOT NULL").select(
        "campaign_id", "launch_date"
    )
    daily_revenue = (
        acts.filter(f"{IS_ONE_OFF} AND amount > 0 AND campaign_id IS NOT NULL")
        .selectExpr("act_id", "campaign_id", "amount", "date(booked_at) AS day")
        .distinct()
        .groupBy("campaign_id", "day")
        .agg(*named_columns(cents=f"sum({cents('amount')})"))
    )
    totals = named_columns(
        booked=coalesce_zero(
            "sum(cents) OVER (PARTITION BY campaign_id ORDER BY age_days)"
        ),
        final=coalesce_zero("sum(cents) OVER (PARTITION BY campaign_id)"),
    )
    return (
        launched.selectExpr("*", f"explode(sequence(0, {response_days})) AS age_days")
        .selectExpr("*", "date_add(launch_date, age_days) AS day")
        .join(daily_revenue, ["campaign_id", "day"], "left")
        .select("campaign_id", "launch_date", "age_days", *totals)
    )
