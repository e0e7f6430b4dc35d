"""Keeps the per-buyer transaction rollup current while transactions arrive.

Transactions land as Parquet files in a folder (one or more per delivery, in
arrival order). A Structured Streaming query reads new files, types them like
the batch reader (a malformed price stops the query), and keeps running totals
per buyer reference in the state store. Each micro-batch writes the totals of
the buyers it changed into ``<table>/batch=<id>``, and the checkpoint records which
files and batches are done. Reading the table takes one row per buyer from its latest
batch, so the equal rows that a replayed batch adds change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.config import DEFAULT_CONFIG, SegmentationConfig
from cohortlens.operators.prepare import owned_listings
from cohortlens.sources import schemas
from cohortlens.sources.tables import typed_listings

ROLLUP_SCHEMA = (
    "client_id string, num_properties bigint, avg_sale_price double, "
    "total_investment double, avg_sqft double"
)


def running_totals(listings: DataFrame) -> DataFrame:
    """Per buyer reference: counts and sums from which the rollup follows."""
    return owned_listings(listings).groupBy(F.col("client_ref").alias("client_id")).agg(
        F.count("listing_id").alias("num_properties"),
        F.sum("sale_price").alias("price_sum"),
        F.count("sale_price").alias("price_n"),
        F.sum("floor_area_sqft").alias("area_sum"),
        F.count("floor_area_sqft").alias("area_n"),
    )


def check_feed_schema(spark: SparkSession, source_dir: str, file_glob: str) -> None:
    """Fails before starting when files already in the feed lack a declared
    column or carry an incompatible type."""
    existing = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir)
    schemas.conform(existing, schemas.LISTINGS_RAW, "listings feed")


def start_listing_rollup(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    config: SegmentationConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Starts the rollup stream; with ``available_now`` it stops once every
    file present at start has been processed."""
    check_feed_schema(spark, source_dir, file_glob)
    reader = spark.readStream.schema(schemas.LISTINGS_RAW).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = running_totals(typed_listings(reader.parquet(source_dir), config))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{table_dir}/batch={batch_id}")

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds"
    )
    return writer.start()


def read_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rollup: each buyer's totals from the latest batch that changed them."""
    parts = spark.read.parquet(table_dir)
    latest = parts.groupBy("client_id").agg(
        F.max_by(F.struct("num_properties", "price_sum", "price_n", "area_sum", "area_n"),
                 F.col("batch")).alias("t")
    )
    return latest.select(
        "client_id",
        F.col("t.num_properties").cast("long").alias("num_properties"),
        F.when(F.col("t.price_n") > 0, F.col("t.price_sum") / F.col("t.price_n"))
        .alias("avg_sale_price"),
        F.coalesce(F.col("t.price_sum"), F.lit(0.0)).alias("total_investment"),
        F.when(F.col("t.area_n") > 0, F.col("t.area_sum") / F.col("t.area_n")).alias("avg_sqft"),
    )
