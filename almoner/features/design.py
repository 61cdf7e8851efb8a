"""Model term expressions, and checks for rows where they are undefined.

A term is either a feature name (the raw value) or a feature name prefixed with ``log1p_`` (``ln(1 + value)``).
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from almoner.config import AMOUNT_TERMS, RESPONSE_TERMS
from almoner.features.table import FEATURES
from almoner.functions.columns import value_if
from almoner.functions.numbers import has_log1p, log1p

LOG_PREFIX = "log1p_"
KNOWN_TERMS = (*FEATURES, *(LOG_PREFIX + feature for feature in FEATURES))

RESPONSE_LABEL = "will_donate"
AMOUNT_LABEL = "log_final_amount"

IS_CALIBRATION = "calibration = 1"
IS_TO_SCORE = "calibration = 0"
IS_LABELLED = f"{IS_CALIBRATION} AND will_donate IN (0, 1)"
IS_PAST_DONOR = f"{IS_CALIBRATION} AND final_amount != 0"


def term_expr(term: str) -> str:
    """Return a SQL expression for ``term`` as a double, null where its logarithm is undefined."""
    return (
        log1p(term.removeprefix(LOG_PREFIX))
        if term.startswith(LOG_PREFIX)
        else f"double({term})"
    )


def term_columns(terms: Iterable[str]) -> list[str]:
    """Return select expressions that derive ``terms`` from the feature columns."""
    return [f"{term_expr(term)} AS {term}" for term in terms]


def get_required_features(terms: Iterable[str]) -> list[str]:
    """Return the features that ``terms`` depend on."""
    feature_names = {term.removeprefix(LOG_PREFIX) for term in terms}
    return [feature for feature in FEATURES if feature in feature_names]


def get_log_features(terms: Iterable[str]) -> list[str]:
    """Return the features that are log-transformed in ``terms``."""
    return [
        term.removeprefix(LOG_PREFIX) for term in terms if term.startswith(LOG_PREFIX)
    ]


def terms_not_null(terms: Iterable[str]) -> str:
    """Return a predicate matching feature rows where none of ``terms`` is null."""
    return " AND ".join(["true", *map(has_log1p, get_log_features(terms))])


def response_terms(features: DataFrame) -> DataFrame:
    """Select the response model's label and terms, for both training and scoring."""
    return features.selectExpr(
        "contact_id", "calibration", RESPONSE_LABEL, *term_columns(RESPONSE_TERMS)
    )


def amount_terms(features: DataFrame) -> DataFrame:
    """Select the amount model's terms for past donors and contacts to score, plus the log label for donors."""
    label_expr = value_if(f"{IS_CALIBRATION} AND final_amount > 0", "ln(final_amount)")
    return features.filter(f"{IS_TO_SCORE} OR {IS_PAST_DONOR}").selectExpr(
        "contact_id",
        "calibration",
        f"{label_expr} AS {AMOUNT_LABEL}",
        *term_columns(AMOUNT_TERMS),
    )


def filter_response_examples(
    features: DataFrame, terms: Iterable[str] = RESPONSE_TERMS
) -> DataFrame:
    """Filter to valid training examples for the response model."""
    return features.filter(f"{IS_LABELLED} AND {terms_not_null(terms)}")


def filter_amount_examples(
    features: DataFrame, terms: Iterable[str] = AMOUNT_TERMS
) -> DataFrame:
    """Filter to valid training examples for the amount model. The donation flag is ignored."""
    return features.filter(
        f"{IS_CALIBRATION} AND final_amount > 0 AND {terms_not_null(terms)}"
    )


def find_invalid_values(
    features: DataFrame,
    terms: Iterable[str] = RESPONSE_TERMS + AMOUNT_TERMS,
    labels: Iterable[str] = ("final_amount", "will_donate"),
) -> DataFrame:
    """Return one row per contact and column whose value is invalid for one of ``terms`` or ``labels``."""
    invalid_label_conditions = {
        "final_amount": "final_amount < 0",
        "will_donate": "will_donate NOT IN (0, 1)",
    }
    invalid_conditions = {
        feature: f"NOT {has_log1p(feature)}" for feature in get_log_features(terms)
    }
    invalid_conditions |= {
        label: f"{IS_CALIBRATION} AND {invalid_label_conditions[label]}"
        for label in labels
    }
    value_exprs = [
        f"{value_if(condition, f'double({column})')} AS {column}"
        for column, condition in invalid_conditions.items()
    ]
    return (
        features.filter(" OR ".join(invalid_conditions.values()))
        .selectExpr("contact_id", "calibration", *value_exprs)
        .unpivot(
            ["contact_id", "calibration"],
            list(invalid_conditions),
            "column_name",
            "bad_value",
        )
        .filter("bad_value IS NOT NULL")
        .select("contact_id", "column_name", "calibration", "bad_value")
    )
