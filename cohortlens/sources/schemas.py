"""Declared schemas of the workflow's inputs.

Types are declared, never inferred: money and birth dates arrive as text and
are parsed by the preparation operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

BUYERS = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("client_type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("acquisition_purpose", T.StringType()),
    T.StructField("loan_applied", T.StringType()),
    T.StructField("referral_channel", T.StringType()),
    T.StructField("satisfaction_score", T.DoubleType()),
    T.StructField("registered_at", T.TimestampType()),
])

LISTINGS_RAW = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("client_ref", T.StringType()),
    T.StructField("sale_price", T.StringType()),
    T.StructField("floor_area_sqft", T.DoubleType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("sale_date", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("listing_note", T.StringType()),
])

SELECTIONS = T.StructType([
    T.StructField("selection_id", T.LongType()),
    T.StructField("selected_at", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("acquisition_purpose", T.StringType()),
    T.StructField("client_type", T.StringType()),
    T.StructField("segment", T.StringType()),
])

# Numeric types that may be widened to the declared type without losing values.
_WIDENING = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(), T.IntegerType(), T.LongType()),
    T.TimestampType(): (T.TimestampNTZType(),),
}


def conform(df, schema: T.StructType, table: str):
    """Check ``df`` against ``schema`` by column name and return it with the
    declared types; extra columns pass through after the declared ones.

    A missing column, or one whose type can not be widened to the declared
    type, raises ``ValueError`` naming the table and column.
    """
    from pyspark.sql import functions as F

    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in actual:
            raise ValueError(f"{table}: missing column {field.name!r}")
        have = actual[field.name]
        if have == field.dataType:
            cols.append(F.col(field.name))
        elif have in _WIDENING.get(field.dataType, ()):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(
                f"{table}: column {field.name!r} has type {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    declared = {f.name for f in schema.fields}
    extra = [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols, *extra)
