"""Numeric column expressions: rounding and fixed-width vector arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    """Scale by 10**places, round halves to even, scale back.

    Rounds the scaled binary value, so 0.125 gives 0.12 and 1.015 (stored as
    1.01499...) gives 1.01.
    """
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def clamp(col: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null."""
    return (
        F.when(col < F.lit(lo), F.lit(lo))
        .when(col > F.lit(hi), F.lit(hi))
        .otherwise(col)
    )


def double_array(values: Sequence[float]) -> Column:
    """A literal array<double>."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length array<double> columns."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length array<double> columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def elementwise(a: Column, b: Column, fn) -> Column:
    """Array of fn(a[i], b[i])."""
    return F.zip_with(a, b, fn)
