"""Parsing of money typed as text, like ``$300,385.62``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after '$' and ',' are removed: sign, digits, fraction, exponent,
# optional surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_money(col: Column, column_name: str, missing_tokens: Iterable[str]) -> Column:
    """Money text to double.

    Null and missing tokens give null. Otherwise every ``$`` and ``,`` is
    removed and the rest must be a decimal number; anything else stops the job
    with an error naming ``column_name`` (a bare cast would read ``12d`` as 12).
    """
    tokens = list(missing_tokens)
    bare = F.regexp_replace(col, r"[$,]", "")
    return (
        F.when(col.isNull() | col.isin(tokens), F.lit(None).cast("double"))
        .when(bare.rlike(NUMBER_PATTERN), F.trim(bare).cast("double"))
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"column {column_name}: not a number: "), col)
            ).cast("double")
        )
    )


def nan_to_null(col: Column) -> Column:
    """Floating NaN becomes null so that aggregates skip it."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
