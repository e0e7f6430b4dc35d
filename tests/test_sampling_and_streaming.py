"""Exact seeded sampling, and the streaming transaction rollup across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.prepare import entity_rollup, owned_listings
from cohortlens.sources.tables import typed_listings
from cohortlens.streaming.listing_rollup import read_rollup, start_listing_rollup
from helpers import row_counter


LISTING_DDL = (
    "listing_id bigint, client_ref string, sale_price string, floor_area_sqft double, "
    "property_type string, sale_date timestamp, recorded_at timestamp, listing_note string"
)


def delivery(spark, rows):
    return spark.createDataFrame(
        [(i, ref, price, area, "House", None, None, None) for i, ref, price, area in rows],
        LISTING_DDL,
    ).withColumns({"sale_date": F.current_timestamp(), "recorded_at": F.current_timestamp()})


def test_stream_rollup_survives_restart(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    table = os.path.join(scratch_dir, "table")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    batches = [
        [(1, "B1", "$300,000.50", 1000.0), (2, "B1", "$100,000.50", 2000.0),
         (3, "B2", "$500,000.00", None), (4, None, "$999.00", 10.0)],
        [(5, "B2", "N/A", 700.0), (None, "B3", "$250,000", 800.0), (6, "B1", "$1,000", float("nan"))],
        [(7, "B3", None, None), (8, "B4", "$10", 1.0)],
    ]
    for n, rows in enumerate(batches):
        delivery(spark, rows).coalesce(1).write.parquet(os.path.join(feed, f"part{n}"))
        files = [f for f in os.listdir(os.path.join(feed, f"part{n}")) if f.endswith(".parquet")]
        os.rename(os.path.join(feed, f"part{n}", files[0]), os.path.join(feed, f"delivery{n}.parquet"))
        query = start_listing_rollup(spark, feed, table, checkpoint, file_glob="delivery*.parquet")
        query.awaitTermination()
        assert query.exception() is None
    # A restart with nothing new must not change the table.
    query = start_listing_rollup(spark, feed, table, checkpoint, file_glob="delivery*.parquet")
    query.awaitTermination()

    everything = typed_listings(
        delivery(spark, [r for b in batches for r in b]).select(*[f.split()[0] for f in LISTING_DDL.split(", ")])
    )
    want = entity_rollup(owned_listings(everything))
    got = read_rollup(spark, table)
    assert got.columns == want.columns
    assert row_counter(got.collect()) == row_counter(want.collect())


def test_stream_rejects_malformed_feed(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    spark.createDataFrame([(1, "x")], "listing_id bigint, other string").write.parquet(feed)
    with pytest.raises(Exception):
        start_listing_rollup(spark, feed, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c"))
