"""Named queries of the streaming tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import work_dir
from cohortlens.streaming.current_buyers import read_current_buyers, start_current_buyers
from cohortlens.streaming.listing_rollup import read_rollup, start_listing_rollup


def listing_stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the rollup stream over the transaction files of ``data_dir`` until
    every file present is processed, then returns the rollup table."""
    base = work_dir(spark, "listing_stream_rollup")
    # As a pattern, the path may name one file as well as a folder of part files.
    feed = f"{data_dir.rstrip('/')}/listings.parque[t]"
    query = start_listing_rollup(spark, feed, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_rollup(spark, f"{base}/table")


def current_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the feed of record versions to its end, then returns each buyer's current record."""
    base = work_dir(spark, "current_buyers")
    feed = f"{data_dir.rstrip('/')}/buyer_versions.parque[t]"
    query = start_current_buyers(spark, feed, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_current_buyers(spark, f"{base}/table")
