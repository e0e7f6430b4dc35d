"""Reading the workflow's inputs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import DEFAULT_CONFIG, SegmentationConfig
from cohortlens.functions.money import nan_to_null, parse_money
from cohortlens.functions.text import null_if_token
from cohortlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of an input folder, by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    missing_tokens: tuple[str, ...] = DEFAULT_CONFIG.missing_tokens,
    multi_line: bool = False,
) -> DataFrame:
    """A headed, comma-separated file; quoted fields may contain doubled quotes, and
    with ``multi_line`` line ends, at the price of one task per file.

    With ``schema`` the columns are typed by name, otherwise types are inferred.
    String fields equal to a missing token become null.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if schema is None:
        df = reader.option("inferSchema", True).csv(path)
        return df.select(*[
            null_if_token(F.col(f.name), missing_tokens).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ])
    df = reader.csv(path)
    return df.select(*[
        null_if_token(F.col(f.name), missing_tokens).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def typed_buyers(raw: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Buyer records with the declared schema; string fields equal to a missing
    token become null. Nothing is trimmed or case-folded; extra columns pass through."""
    df = schemas.conform(raw, schemas.BUYERS, "buyers")
    strings = {f.name for f in schemas.BUYERS.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[
        null_if_token(F.col(c), config.missing_tokens).alias(c) if c in strings else F.col(f"`{c}`")
        for c in df.columns
    ])


def typed_listings(raw: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transactions with the declared schema: price text becomes a double (a
    malformed price stops the job), NaN floor areas become null."""
    df = schemas.conform(raw, schemas.LISTINGS_RAW, "listings")
    return df.withColumns({
        "sale_price": parse_money(F.col("sale_price"), "sale_price", config.missing_tokens),
        "floor_area_sqft": nan_to_null(F.col("floor_area_sqft")),
    })


def typed_selections(raw: DataFrame) -> DataFrame:
    """Saved dashboard filter selections with the declared schema."""
    return schemas.conform(raw, schemas.SELECTIONS, "dashboard_selections")


def load_buyers(spark: SparkSession, data_dir: str, config: SegmentationConfig = DEFAULT_CONFIG):
    return typed_buyers(read_parquet_table(spark, data_dir, "buyers"), config)


def load_listings(spark: SparkSession, data_dir: str, config: SegmentationConfig = DEFAULT_CONFIG):
    return typed_listings(read_parquet_table(spark, data_dir, "listings"), config)


def load_selections(spark: SparkSession, data_dir: str):
    return typed_selections(read_parquet_table(spark, data_dir, "dashboard_selections"))
