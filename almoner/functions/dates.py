"""SQL expression builders for dates."""

from datetime import date

from almoner.config import Appeal
from almoner.functions.columns import is_in, literal

DAYS_PER_YEAR = 365


def years_since(date_col: str, as_of: date | str) -> str:
    """Return the 365-day years from ``date_col`` to ``as_of`` (a date or a date column); negative for later dates."""
    end = literal(as_of) if isinstance(as_of, date) else as_of
    return f"(datediff({end}, {date_col}) / {DAYS_PER_YEAR})"


def in_season(date_col: str, appeal: Appeal) -> str:
    """Check whether the date falls in the appeal's season, in any year."""
    return is_in(f"month({date_col})", appeal.season_months)


def in_month(date_col: str, year: int | str, month: int, years_ago: int = 0) -> str:
    """Check whether the date falls in a calendar month. A constant year gives a range that allows data skipping."""
    is_constant = isinstance(year, int)
    month_start = (
        literal(date(year - years_ago, month, 1))
        if is_constant
        else f"make_date({year} - {years_ago}, {month}, 1)"
    )
    return f"({date_col} >= {month_start} AND {date_col} <= last_day({month_start}))"


def in_window(date_col: str, appeal: Appeal, last_year: int | str | None = None) -> str:
    """Check whether the date falls in the appeal's window months up to ``last_year`` (not a contiguous range)."""
    if isinstance(last_year, str):
        is_recent = (
            f"{last_year} - year({date_col}) BETWEEN 0 AND {appeal.window_years - 1}"
        )
        return f"({is_in(f'month({date_col})', appeal.window_months)} AND {is_recent})"
    year = last_year or appeal.as_of.year
    year_offsets = reversed(range(appeal.window_years))
    predicates = (
        in_month(date_col, year, month, offset)
        for offset in year_offsets
        for month in appeal.window_months
    )
    return f"({' OR '.join(predicates)})"


def month_number(date_col: str) -> str:
    """Return a month index that increases by one with each calendar month."""
    return f"(year({date_col}) * 12 + month({date_col}))"
