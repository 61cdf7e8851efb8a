"""Payment type and salutation codes. Matching is case-insensitive but does not trim whitespace."""

import string
from itertools import product

from almoner.functions.columns import is_in

# Values of act_type_id: a one-off gift and an automatic monthly deduction.
ONE_OFF = "DO"
DEDUCTION = "PA"

# Values of prefix_id, grouped by salutation.
SALUTATION_PREFIXES = {
    "female": ("MME", "MLLE"),
    "male": ("MR",),
    "couple": ("MMME",),
    "unknown": ("AU", "DR", "NA", "0"),
}
NO_SALUTATION = "none"


def has_code(column: str, *codes: str) -> str:
    """Return a predicate that matches ``column`` against ``codes`` case-insensitively.

    Enumerating the case variants instead of calling ``upper`` allows predicate pushdown.
    """
    case_variants = {
        "".join(chars)
        for code in codes
        for chars in product(*zip(code.upper(), code.lower()))
    }
    return is_in(column, sorted(case_variants))


IS_ONE_OFF = has_code("act_type_id", ONE_OFF)
IS_DEDUCTION = has_code("act_type_id", DEDUCTION)
ACT_KIND = f"CASE WHEN {IS_ONE_OFF} THEN '{ONE_OFF}' WHEN {IS_DEDUCTION} THEN '{DEDUCTION}' ELSE 'other' END"


def salutation_from_prefix(prefix: str) -> str:
    """Map an existing contact's prefix to a salutation: 'unknown' if it is null, 'none' if it is unrecognised."""
    when_clauses = " ".join(
        f"WHEN {has_code(prefix, *codes)} THEN '{name}'"
        for name, codes in SALUTATION_PREFIXES.items()
    )
    return f"CASE WHEN {prefix} IS NULL THEN 'unknown' {when_clauses} ELSE '{NO_SALUTATION}' END"


def ascii_upper(text: str) -> str:
    """Uppercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
