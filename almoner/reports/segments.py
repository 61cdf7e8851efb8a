"""Donor segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from almoner.features.design import IS_CALIBRATION
from almoner.functions.columns import literal, named_columns
from almoner.functions.numbers import round_for_comparison, total
from almoner.operators.clustering import fit_kmeans, nearest_centre
from almoner.operators.ranking import running_totals_by_value
from almoner.runtime.staging import checkpoint_to_shared_dir

RFM_MEASURES = {
    "recency": "years_since_latest_donation",
    "frequency": "num_donations",
    "amount": "average_do_amount",
}


def response_by_rfm_quintile(features: DataFrame, cost: float) -> DataFrame:
    """Aggregate past donors' response and revenue by exact quintile of each RFM measure. Ties share a quintile."""
    measure_columns = named_columns(
        **{
            measure: round_for_comparison(f"double({feature})")
            for measure, feature in RFM_MEASURES.items()
        }
    )
    donors = checkpoint_to_shared_dir(
        features.filter(f"{IS_CALIBRATION} AND num_donations > 0").select(
            "will_donate", "final_amount", *measure_columns
        )
    )
    histogram = (
        donors.unpivot([], list(RFM_MEASURES), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    lower_bounds = (
        running_totals_by_value(histogram, ["measure"], "value", rank="count")
        .groupBy(
            "measure", *named_columns(fifth="1 + 5 * (rank - count) div rank_overall")
        )
        .agg(F.min("value"))
        .collect()
    )

    def build_quintile_expr(measure: str) -> str:
        measure_bounds = [
            (quintile, lower_bound)
            for name, quintile, lower_bound in lower_bounds
            if name == measure
        ]
        threshold_exprs = [
            f"if({measure} >= {literal(lower_bound)}, {quintile}, 1)"
            for quintile, lower_bound in measure_bounds
        ]
        return f"array_max(array({', '.join(['1', *threshold_exprs])}))"

    return (
        donors.groupBy(
            *named_columns(
                **{
                    f"{measure}_fifth": build_quintile_expr(measure)
                    for measure in RFM_MEASURES
                }
            )
        )
        .agg(
            *named_columns(
                num_contacts="count(*)",
                responders="count_if(will_donate = 1)",
                revenue=f"round({total('final_amount')}, 2)",
            )
        )
        .selectExpr(
            "*", f"revenue >= {literal(float(cost))} * num_contacts AS covers_cost"
        )
    )


class Segmentation(NamedTuple):
    """Clustering result: each donor's ``segment``, and each segment's size and centre."""

    members: DataFrame
    centres: DataFrame


def segment_donors(
    profiles: DataFrame, as_of: date, num_segments: int, seed: int
) -> Segmentation:
    """Cluster donors with k-means on the standardised, log-transformed RFM measures. Segment 1 is the largest.

    Centres are reported both as z-scores and as means of the raw measures.
    """
    donors = profiles.filter(
        f"last_gift_date <= {literal(as_of)} AND average_do_amount > 0"
    )
    log_columns = named_columns(
        **{measure: f"log1p({feature})" for measure, feature in RFM_MEASURES.items()}
    )
    points = _standardise(
        checkpoint_to_shared_dir(
            donors.select("contact_id", *RFM_MEASURES.values(), *log_columns)
        )
    )
    measure_names = list(RFM_MEASURES)
    cluster_expr = (
        "0"
        if points.isEmpty()
        else nearest_centre(
            measure_names, fit_kmeans(points, measure_names, num_segments, seed)
        )
    )
    assignments = points.withColumn("cluster", expr(cluster_expr))

    mean_aggregates = {
        f"{measure}_centre": f"avg({measure})" for measure in RFM_MEASURES
    }
    mean_aggregates |= {
        f"mean_{feature}": f"avg({feature})" for feature in RFM_MEASURES.values()
    }
    size_rank_expr = "row_number() OVER (ORDER BY num_donors DESC, first_id)"
    centres = checkpoint_to_shared_dir(
        assignments.groupBy("cluster")
        .agg(
            *named_columns(
                num_donors="count(*)", first_id="min(contact_id)", **mean_aggregates
            )
        )
        .selectExpr(
            "cluster", f"{size_rank_expr} AS segment", "num_donors", *mean_aggregates
        )
    )
    members = assignments.join(broadcast(centres), "cluster").select(
        "contact_id", "segment"
    )
    return Segmentation(members, centres.drop("cluster"))


def _standardise(points: DataFrame) -> DataFrame:
    column_stats = points.selectExpr(
        *(
            f"struct(min({name}) < max({name}), avg({name}), stddev_pop({name}))"
            for name in RFM_MEASURES
        )
    ).first()
    return points.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (has_variance, mean, stddev) in zip(RFM_MEASURES, column_stats)
        }
    )
