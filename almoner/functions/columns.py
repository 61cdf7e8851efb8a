"""Helpers that convert SQL expressions to columns and Python values to SQL literals."""

import math
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape "$" because Spark applies ${name} variable substitution even inside string literals.
STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for ``select`` or ``agg``, e.g. ``named_columns(total="sum(amount)")``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: str | float | int | date) -> str:
    """Format ``value`` as a SQL literal. Floats are typed as doubles so they are not parsed as decimals."""
    if isinstance(value, str):
        return f"'{value.translate(STRING_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def is_in(expression: str, values: Iterable[str | int | date]) -> str:
    """Return a predicate that is true where ``expression`` equals one of ``values``."""
    return f"{expression} IN ({', '.join(map(literal, values))})"


def flag(condition: str) -> str:
    """Return an indicator expression: 1 where ``condition`` is true, 0 where it is false or null."""
    return f"if({condition}, 1, 0)"


def value_if(condition: str, value: str) -> str:
    """Return ``value`` where ``condition`` is true and null otherwise, so aggregates skip non-matching rows."""
    return f"CASE WHEN {condition} THEN {value} END"
