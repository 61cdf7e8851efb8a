"""Score every contact with every scorecard in a weights table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from almoner.features.design import KNOWN_TERMS, term_columns
from almoner.functions.columns import is_in, literal, named_columns, value_if
from almoner.functions.numbers import coalesce_zero, row_sum
from almoner.models.scoring import INTERCEPT, MODEL_NAMES, with_scores
from almoner.runtime.staging import (
    BYTES_PER_VALUE,
    MAX_BROADCAST_BYTES,
    shuffle_partitions,
)

TERM_BITS = {term: f"{1 << position}L" for position, term in enumerate(KNOWN_TERMS)}


def score_all_scorecards(
    features: DataFrame, weights: DataFrame, cost: float, keep: Sequence[str]
) -> DataFrame:
    """Return one row per feature row and ``scorecard``, with the ``keep`` columns and those added by ``score``.

    Each scorecard is pivoted to one row of weights and joined to each contact's terms, so the query plan is the
    same for any number of scorecards. Scorecards are broadcast if their estimated size is small enough. Otherwise
    the join is salted: contacts are hashed evenly into buckets, and the scorecards are replicated to each bucket.

    Null terms are recorded in a bitmask and then coalesced to 0, because a null check on every product
    would make the generated code too large for the JVM to compile.
    """
    is_known = (
        f"{is_in('model_name', MODEL_NAMES)} AND {is_in('term_name', KNOWN_TERMS)}"
    )
    model_term_pairs, num_scorecards, max_name_bytes = weights.selectExpr(
        f"collect_set({value_if(is_known, 'struct(model_name, term_name)')})",
        "count(DISTINCT scorecard)",
        coalesce_zero("max(octet_length(scorecard))"),
    ).first()
    terms_by_model = {
        model: [term for term in KNOWN_TERMS if (model, term) in model_term_pairs]
        for model in MODEL_NAMES
    }
    scorecards_df = _pivot_weights(weights, terms_by_model)
    can_broadcast = (
        num_scorecards * (max_name_bytes + BYTES_PER_VALUE * len(scorecards_df.columns))
        <= MAX_BROADCAST_BYTES
    )
    num_buckets = 1 if can_broadcast else shuffle_partitions(features.sparkSession)
    replicated_df = scorecards_df.selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS tile"
    )

    def build_predictor_expr(model: str) -> str:
        products = (f"{model}_{term} * {term}" for term in terms_by_model[model])
        return value_if(
            f"({model}_listed & undefined) = 0",
            row_sum(f"{model}_{INTERCEPT}", *products),
        )

    terms = sorted({term for _, term in model_term_pairs})
    null_mask = row_sum(
        "0L", *(f"if({term} IS NULL, {TERM_BITS[term]}, 0)" for term in terms)
    )
    joined_df = (
        features.selectExpr(*keep, *term_columns(terms))
        .selectExpr(
            *keep,
            f"{null_mask} AS undefined",
            *(f"{coalesce_zero(term)} AS {term}" for term in terms),
        )
        .selectExpr("*", f"pmod(hash({', '.join(keep)}), {num_buckets}) AS tile")
        .join(replicated_df.hint("broadcast" if can_broadcast else "merge"), "tile")
    )
    return with_scores(
        joined_df,
        build_predictor_expr("response"),
        build_predictor_expr("amount"),
        cost,
        keep=["scorecard", *keep],
    )


def _pivot_weights(
    weights: DataFrame, terms_by_model: dict[str, list[str]]
) -> DataFrame:
    """Pivot to one row per scorecard, with ``<model>_<term>`` weight columns and a ``<model>_listed`` term bitmask."""
    columns = {}
    for model, terms in terms_by_model.items():
        condition_prefix = f"model_name = {literal(model)} AND term_name = "
        weight_exprs = {
            term: f"max({value_if(condition_prefix + literal(term), 'weight')})"
            for term in (INTERCEPT, *terms)
        }
        bit_exprs = (
            f"if({weight_exprs[term]} IS NULL, 0, {TERM_BITS[term]})" for term in terms
        )
        columns |= {
            f"{model}_{term}": coalesce_zero(expr)
            for term, expr in weight_exprs.items()
        }
        columns[f"{model}_listed"] = row_sum("0L", *bit_exprs)
    return weights.groupBy("scorecard").agg(*named_columns(**columns))
