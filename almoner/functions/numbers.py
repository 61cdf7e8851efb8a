"""Arithmetic SQL expressions that are safe for any input and independent of row order."""

from almoner.functions.columns import literal, value_if

SMALLEST_LOG_ARGUMENT = 1e-9


def coalesce_zero(value: str) -> str:
    """Replace a null ``value`` with 0 of the same type."""
    return f"coalesce({value}, 0)"


def row_sum(*values: str) -> str:
    """Return the row-wise sum of ``values``, or null if any of them is null."""
    return f"({' + '.join(values)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if either operand is null or the denominator is 0."""
    return coalesce_zero(f"try_divide({numerator}, {denominator})")


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is infinite or NaN."""
    return value_if(f"abs({value}) < double('inf')", value)


def has_log1p(value: str) -> str:
    """Check whether ``ln(1 + value)`` can be computed safely."""
    return f"(1 + {value} > {literal(SMALLEST_LOG_ARGUMENT)})"


def log1p(value: str) -> str:
    """Return ``ln(1 + value)``, or null where it is undefined."""
    return value_if(has_log1p(value), f"log1p({value})")


def signed_log(value: str) -> str:
    """Apply a symmetric log transform: monotonic, linear near 0 and logarithmic for large magnitudes."""
    return f"(signum({value}) * log1p(abs({value})))"


def cents(euros: str) -> str:
    """Convert euros to cents, as a double that is integer-valued if the amount has at most two decimals.

    Integer-valued doubles sum exactly, so totals do not depend on partitioning and a refund offsets its
    payments to exactly 0, without the overhead of decimal arithmetic. Fractions of a cent are preserved.
    """
    rounded_cents = f"rint(({euros}) * 100)"
    return f"if({rounded_cents} / 100 = ({euros}), {rounded_cents}, ({euros}) * 100)"


def total(euros: str) -> str:
    """Aggregate euro amounts by summing them in cents. The result is in euros, or 0 if there are no amounts."""
    return coalesce_zero(f"sum({cents(euros)}) / 100")


def round_for_comparison(value: str) -> str:
    """Round ``value`` to nine decimals so that floating-point noise cannot break a tie."""
    return f"if(abs({value}) < 1e15, rint(({value}) * 1e9) / 1e9, {value})"
