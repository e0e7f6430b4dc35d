"""Checks of the incoming feeds: late transactions and buyers with differing records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def late_share(listings: DataFrame, days: int = 30) -> DataFrame:
    """(property_type, transactions, late, late_share): how many transactions were
    recorded ``days`` or more full days after the sale, repeats counted."""
    delay = F.unix_micros("recorded_at") - F.unix_micros("sale_date")
    return listings.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(delay >= days * DAY_MICROS).alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("transactions"))


def differing_records(records: DataFrame, key: str, answers: Sequence[str]) -> DataFrame:
    """Every distinct record of the keys whose records differ in one of ``answers``, with
    its number of copies and the names of the answers that differ.

    Null equals null and differs from any value. Rows without a key are left out."""
    distinct = records.where(F.col(key).isNotNull()).groupBy(*records.columns).agg(
        F.count(F.lit(1)).alias("copies")
    )
    differing = F.array_compact(F.array(*[
        F.when(
            (F.min(a) != F.max(a)) | ((F.count(a) > 0) & (F.count(a) < F.count(F.lit(1)))), F.lit(a)
        ) for a in answers
    ]))
    conflicts = distinct.groupBy(key).agg(differing.alias("differing_fields")).where(
        F.size("differing_fields") > 0
    )
    return distinct.join(conflicts, key).select(*records.columns, "copies", "differing_fields")
