"""Birth-date parsing and age arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_whitespace

# The four accepted layouts, tried in this order; the first that fits wins.
# Each entry: (pattern, group of day, group of month, group of year).
DATE_LAYOUTS: tuple[tuple[str, int, int, int], ...] = (
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 1, 2, 3),  # day-month-year
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 2, 1, 3),  # month/day/year
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 3, 2, 1),  # year-month-day
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 1, 2, 3),  # day/month/year
)


def _calendar_date(text: Column, pattern: str, d: int, m: int, y: int) -> Column:
    day = F.regexp_extract(text, pattern, d).cast("int")
    month = F.regexp_extract(text, pattern, m).cast("int")
    year = F.regexp_extract(text, pattern, y).cast("int")
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    # try_to_date with a strict pattern rejects dates that do not exist (31-02);
    # year 0 parses in Spark, so it is excluded explicitly.
    return F.when(
        text.rlike(pattern) & (year >= 1), F.try_to_date(iso, "yyyy-MM-dd")
    )


def parse_birth_date(col: Column) -> Column:
    """Free-form birth-date text to a date, or null when no layout fits."""
    text = strip_whitespace(col)
    return F.coalesce(*[_calendar_date(text, *layout) for layout in DATE_LAYOUTS])


def whole_years_before(date_col: Column, as_of: str) -> Column:
    """floor(days from ``date_col`` to ``as_of`` / 365) as double; null stays null."""
    days = F.datediff(F.to_date(F.lit(as_of)), date_col)
    return F.floor(days / F.lit(365.0)).cast("double")
