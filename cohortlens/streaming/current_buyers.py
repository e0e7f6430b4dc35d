"""Keeps one current record per buyer while versions of buyer records arrive.

The version with the highest number counts, whenever it arrives; a withdrawal is a
version too. Each micro-batch adds the newest version it saw of each buyer to the
table, and reading takes the newest of these. A replayed batch adds the same rows
again, which changes nothing, so restarts give the same table without any state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.sources.schemas import BUYERS

VALUES = [f.name for f in BUYERS.fields if f.name != "client_id"]


def newest_versions(versions: DataFrame) -> DataFrame:
    """Each buyer's version with the highest ``version_id``, withdrawals included."""
    columns = ["version_id", "is_deleted", *VALUES]
    newest = F.max_by(F.struct(*columns), "version_id").alias("newest")
    return versions.groupBy("client_id").agg(newest).select("client_id", "newest.*")


def start_current_buyers(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the stream; with ``available_now`` it stops once every file present is read."""
    feed = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest_versions(batch).write.mode("append").parquet(table_dir)

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()


def read_current_buyers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current record of every buyer who is not withdrawn."""
    current = newest_versions(spark.read.parquet(table_dir)).where(~F.col("is_deleted"))
    return current.select("client_id", "version_id", *VALUES)
