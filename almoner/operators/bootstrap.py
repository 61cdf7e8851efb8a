"""Bootstrap confidence intervals for sums, computed from a histogram instead of resampling rows."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from almoner.functions.columns import named_columns
from almoner.functions.numbers import signed_log
from almoner.runtime.shipping import ship_package

BINS_PER_LOG_UNIT = 500
RESAMPLES_PER_BATCH = 500
NUM_RESAMPLE_BATCHES = 20


def bootstrap_sum_intervals(
    df: DataFrame, group_col: str, value_col: str, confidence: float, seed: int
) -> DataFrame:
    """Return each group's bootstrap interval for the sum of ``value_col``, as margins ``below`` and ``above`` that sum.

    Sampling n rows with replacement only determines how often each value occurs. The rows are
    therefore aggregated into a histogram with bins 0.2% wide (a few thousand bins regardless of row
    count), and each resample is one multinomial draw over the bins. Unlike a normal approximation,
    this preserves the skew caused by a few very large values.
    """
    ship_package(df.sparkSession)
    grouped = df.groupBy(
        group_col,
        *named_columns(bin=f"rint({signed_log(value_col)} * {BINS_PER_LOG_UNIT})"),
    )
    histogram_df = grouped.agg(
        *named_columns(
            size="count(*)",
            centre=f"avg({value_col})",
            variance=f"var_pop({value_col})",
        )
    )

    def compute_interval(pdf: pd.DataFrame) -> pd.DataFrame:
        tail_prob = (1 - confidence) / 2
        lower, upper = np.quantile(
            _bootstrap_deviations(pdf.sort_values("bin"), seed),
            [tail_prob, 1 - tail_prob],
        )
        return pd.DataFrame(
            {group_col: pdf[group_col].iloc[:1], "below": -lower, "above": upper}
        )

    schema = f"{group_col} {df.schema[group_col].dataType.simpleString()}, below double, above double"
    return histogram_df.groupBy(group_col).applyInPandas(compute_interval, schema)


def _bootstrap_deviations(histogram: pd.DataFrame, seed: int) -> np.ndarray:
    """Return resampled sums minus the observed sum. The small within-bin variance is added as Gaussian noise."""
    sizes, centres, variances = (
        histogram[name].to_numpy() for name in ("size", "centre", "variance")
    )
    rng = np.random.default_rng(seed)
    deviations = []
    for _ in range(NUM_RESAMPLE_BATCHES):
        counts = rng.multinomial(sizes.sum(), sizes / sizes.sum(), RESAMPLES_PER_BATCH)
        deviations.append(
            rng.normal((counts - sizes) @ centres, np.sqrt(counts @ variances))
        )
    return np.concatenate(deviations)
