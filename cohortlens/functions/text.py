"""Column expressions for raw text fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_token(col: Column, tokens: Iterable[str]) -> Column:
    """Null when the whole value equals one of ``tokens``; other text is kept as is."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def strip_whitespace(col: Column) -> Column:
    """Removes leading and trailing spaces, tabs, newlines and other ASCII white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def equals_flag(col: Column, value: str) -> Column:
    """0/1 int: 1 only when ``col`` equals ``value`` exactly; null gives 0."""
    return col.eqNullSafe(F.lit(value)).cast("int")


def in_flag(col: Column, values: Iterable[str]) -> Column:
    """0/1 int: 1 only when ``col`` is one of ``values``; null gives 0."""
    return F.when(col.isin(list(values)), F.lit(1)).otherwise(F.lit(0))
