"""Evaluate stored scorecards on contacts with known outcomes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from almoner.features.design import IS_CALIBRATION
from almoner.functions.columns import flag
from almoner.models.rule_sets import score_all_scorecards

RESPONSE_FLAG = flag("will_donate = 1")


@dataclass(frozen=True)
class ScorecardEvaluation:
    """Evaluation inputs: the feature table, the scorecard weights and the cost per solicitation."""

    features: DataFrame
    weights: DataFrame
    cost: float

    def scores(self, *extra_columns: str) -> DataFrame:
        """Return one scored row per calibration contact and scorecard, with outcomes ``gave`` and ``final_amount``."""
        labelled_features = self.features.filter(IS_CALIBRATION).selectExpr(
            "*", f"{RESPONSE_FLAG} AS gave"
        )
        return score_all_scorecards(
            labelled_features,
            self.weights,
            self.cost,
            ["contact_id", "gave", "final_amount", *extra_columns],
        )

    def for_every_rule(
        self, metrics: DataFrame, zero_fill_columns: Sequence[str]
    ) -> DataFrame:
        """Left-join ``metrics`` onto all scorecards, filling nulls in ``zero_fill_columns`` with 0."""
        scorecard_names = self.weights.select("scorecard").distinct()
        return scorecard_names.join(metrics, "scorecard", "left").fillna(
            0, list(zero_fill_columns)
        )
