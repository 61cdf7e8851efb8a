"""Parse the lines of raw payment files.

Each line has four tab-separated, unquoted fields: contact, date, amount and type. An empty field
or a backslash followed by N is parsed as null.
"""

from pyspark.sql import DataFrame

from almoner.functions.codes import ascii_upper
from almoner.functions.columns import literal, named_columns, value_if
from almoner.sources.schemas import PAYMENT_FIELDS

NULL_MARKER = r"\N"
MIN_YEAR = 1900

CONTACT_ID_PATTERN = r"[0-9]{1,18}"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}"
AMOUNT_PATTERN = r"-?[0-9]{1,12}(\.[0-9]{1,2})?"


def parse_payment_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``status`` and the four payment columns, which are null unless the status is 'ok'.

    Any other status identifies the first failed check: 'bad_shape', 'bad_contact', 'bad_date' or 'bad_amount'.
    """
    line_expr = (
        r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    split_df = lines_df.selectExpr(
        "*", rf"split({line_expr}, '\t', {len(PAYMENT_FIELDS) + 1}) AS fields"
    )
    fields_df = split_df.select(
        "*",
        *named_columns(
            **{
                f"raw_{name}": _field_expr(index)
                for index, name in enumerate(PAYMENT_FIELDS)
            }
        ),
    )

    date_digits = "replace(raw_act_date, '-')"
    iso_date = f"concat_ws('-', left({date_digits}, 4), substr({date_digits}, 5, 2), right({date_digits}, 2))"
    is_date = f"{_full_match_expr('raw_act_date', DATE_PATTERN)} AND raw_act_date >= '{MIN_YEAR}'"
    parsed_df = fields_df.select(
        "*",
        *named_columns(
            contact_id=value_if(
                _full_match_expr("raw_contact_id", CONTACT_ID_PATTERN),
                "try_cast(raw_contact_id AS bigint)",
            ),
            act_date=value_if(is_date, f"try_cast({iso_date} AS date)"),
            amount=value_if(
                _full_match_expr("raw_amount", AMOUNT_PATTERN),
                "try_cast(raw_amount AS double)",
            ),
            act_type_id=ascii_upper("raw_act_type_id"),
        ),
    )
    status_expr = f"""CASE WHEN raw_line IS NULL OR size(fields) != {len(PAYMENT_FIELDS)} THEN 'bad_shape'
                      WHEN contact_id IS NULL THEN 'bad_contact'
                      WHEN act_date IS NULL AND raw_act_date IS NOT NULL THEN 'bad_date'
                      WHEN amount IS NULL AND raw_amount IS NOT NULL THEN 'bad_amount'
                      ELSE 'ok' END"""
    payment_cols = named_columns(
        **{name: value_if("status = 'ok'", name) for name in PAYMENT_FIELDS}
    )
    return parsed_df.select("*", *named_columns(status=status_expr)).select(
        *lines_df.columns, "status", *payment_cols
    )


def _field_expr(index: int) -> str:
    trimmed = f"trim(get(fields, {index}))"
    return value_if(f"{trimmed} NOT IN ('', {literal(NULL_MARKER)})", trimmed)


def _full_match_expr(column: str, pattern: str) -> str:
    anchored = rf"\A(?:{pattern})\z"
    return f"{column} RLIKE {literal(anchored)}"
