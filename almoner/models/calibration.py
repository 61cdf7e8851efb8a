"""Probability calibration and bias correction based on observed outcomes."""

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from almoner.features.design import IS_CALIBRATION, IS_TO_SCORE
from almoner.functions.columns import flag, literal, named_columns, value_if
from almoner.models.scoring import decision_expr
from almoner.runtime.staging import checkpoint_to_shared_dir, create_local_dataframe

PROBABILITY_BINS = 10_000


def recalibrate_probabilities(scored_df: DataFrame) -> DataFrame:
    """Return ``prob`` and the calibrated probability for each contact to score.

    Calibrated probabilities come from an isotonic regression on the calibration contacts' outcomes, which
    preserves the ranking. Contacts are first aggregated into probability bins, which limits the regression
    input and the broadcast lookup table to ``PROBABILITY_BINS + 1`` rows.
    """
    bin_expr = f"floor(prob * {PROBABILITY_BINS}) AS cell"
    contacts_df = checkpoint_to_shared_dir(
        scored_df.selectExpr(
            "contact_id", "calibration", "will_donate", "prob", bin_expr
        )
    )
    bin_stats_df = (
        contacts_df.filter(f"{IS_CALIBRATION} AND cell IS NOT NULL")
        .groupBy(expr("double(cell) AS cell"))
        .agg(
            *named_columns(
                rate=f"avg({flag('will_donate = 1')})", contacts="double(count(*))"
            )
        )
    )
    rates_df = create_local_dataframe(
        scored_df.sparkSession,
        _fit_rate_by_bin(bin_stats_df),
        "cell bigint, calibrated_prob double",
    )
    recalibrated_df = contacts_df.filter(IS_TO_SCORE).join(
        broadcast(rates_df), "cell", "left"
    )
    return recalibrated_df.select("contact_id", "prob", "calibrated_prob")


def _fit_rate_by_bin(bin_stats_df: DataFrame) -> list[tuple[int, float]]:
    """Fit an isotonic regression and assign every bin the rate of the nearest observed bin at or below it."""
    model = IsotonicRegression(
        featuresCol="cell", labelCol="rate", weightCol="contacts"
    ).fit(bin_stats_df)
    boundaries = model.boundaries.toArray()
    rates = model.predictions.toArray()
    if not len(boundaries):
        return []
    boundary_indices = (
        np.searchsorted(boundaries, np.arange(PROBABILITY_BINS + 1), side="right") - 1
    )
    return list(enumerate(rates[np.maximum(boundary_indices, 0)].tolist()))


def correct_known_biases(
    scored_df: DataFrame, cost: float, odds_inflation: float
) -> DataFrame:
    """Return the decision for each contact to score, before and after correcting two training biases.

    Oversampling multiplies the odds of donating by ``odds_inflation``. Predicting on the log scale
    underestimates the mean donation, which is corrected with the smearing factor of Duan (1983): the mean
    ratio of actual to predicted amount among past donors.
    """
    columns = ("contact_id", "calibration", "final_amount", "prob", "amount", "solicit")
    contacts_df = checkpoint_to_shared_dir(scored_df.select(*columns))
    amount_ratio = value_if(
        f"{IS_CALIBRATION} AND final_amount > 0 AND amount > 0", "final_amount / amount"
    )
    (smearing_factor,) = contacts_df.selectExpr(
        f"coalesce(avg({amount_ratio}), 1)"
    ).first()
    inflation = literal(float(odds_inflation))
    return contacts_df.filter(IS_TO_SCORE).selectExpr(
        "contact_id",
        "solicit",
        f"prob / ({inflation} - ({inflation} - 1) * prob) AS corrected_prob",
        f"amount * {literal(smearing_factor)} AS corrected_amount",
        f"{decision_expr('corrected_prob * corrected_amount', cost)} AS corrected_solicit",
    )
