"""Scorecard explainability: term ablation and per-contact reason codes. Both use each term's mean as the baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from almoner.features.design import IS_CALIBRATION, IS_TO_SCORE, term_columns
from almoner.functions.columns import literal, named_columns
from almoner.functions.numbers import round_for_comparison
from almoner.models.scoring import Scorecard, decision_expr, probability, score
from almoner.reports.trial import RESPONSE_FLAG
from almoner.runtime.staging import checkpoint_to_shared_dir, create_local_dataframe


def _with_contributions(
    scored: DataFrame, scorecard: Scorecard, required_col: str, *extra_cols: str
) -> DataFrame:
    """Filter to rows where ``required_col`` is not null and add each term's contribution to the log odds.

    ``contributions`` is an array in response term order. Each element is the term's weight times its
    deviation from its mean over the filtered rows.
    """
    terms = scorecard.response_terms
    df = checkpoint_to_shared_dir(
        scored.selectExpr(required_col, *extra_cols, *term_columns(terms))
    ).filter(f"{required_col} IS NOT NULL")
    _, *means = df.agg(count("*"), *map(avg, terms)).first()
    exprs = [
        f"{literal(scorecard.response[term])} * ({term} - {literal(mean or 0.0)})"
        for term, mean in zip(terms, means)
    ]
    return df.withColumn(
        "contributions", expr(f"cast(array({', '.join(exprs)}) AS array<double>)")
    ).drop(*terms)


def ablate_terms(features: DataFrame, scorecard: Scorecard, cost: float) -> DataFrame:
    """Compute the Brier score and number of changed decisions when each response term is replaced by its mean."""
    scored = score(features.filter(IS_CALIBRATION), scorecard, cost)
    contributions = _with_contributions(
        scored,
        scorecard,
        "solicit",
        "log_odds",
        "prob",
        "amount",
        f"{RESPONSE_FLAG} AS gave",
    )
    metrics = (
        contributions.selectExpr(
            "*", "posexplode(contributions) AS (term, contribution)"
        )
        .selectExpr("*", f"{probability('log_odds - contribution')} AS ablated_prob")
        .groupBy("term")
        .agg(
            *named_columns(
                base_brier="avg((gave - prob) * (gave - prob))",
                ablated_brier="avg((gave - ablated_prob) * (gave - ablated_prob))",
                changed_decisions=f"count_if(solicit != {decision_expr('ablated_prob * amount', cost)})",
            )
        )
    )
    term_names = create_local_dataframe(
        features.sparkSession,
        enumerate(scorecard.response_terms),
        "term int, term_name string",
    )
    return (
        term_names.join(metrics, "term", "left")
        .drop("term")
        .fillna(0, ["changed_decisions"])
    )


def top_score_reasons(
    features: DataFrame, scorecard: Scorecard, cost: float, num_reasons: int
) -> DataFrame:
    """Return the terms with the largest absolute log-odds contributions for each contact in the scoring set.

    Terms are sorted within each row to avoid a shuffle. Ties are broken by term name.
    """
    contributions = _with_contributions(
        score(features.filter(IS_TO_SCORE), scorecard, cost),
        scorecard,
        "prob",
        "contact_id",
    )
    reason_struct = f"struct(-{round_for_comparison('abs(contribution)')} AS weakness, term AS term, contribution AS contribution)"
    top_reasons = f"slice(sort_array(transform(contributions, (contribution, term) -> {reason_struct})), 1, {num_reasons})"
    term_names = f"cast(array({', '.join(map(literal, scorecard.response_terms))}) AS array<string>)"
    return contributions.selectExpr(
        "contact_id", f"posexplode({top_reasons}) AS (place, reason)"
    ).selectExpr(
        "contact_id",
        "place + 1 AS reason_rank",
        f"{term_names}[reason.term] AS term_name",
        "reason.contribution",
    )
