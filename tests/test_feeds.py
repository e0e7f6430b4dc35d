"""Feed checks, current records from a stream, and reports that need buyers alone."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.operators.feed_checks import differing_records, late_share
from cohortlens.plans import preparation_queries, segment_queries
from cohortlens.sources.schemas import BUYERS
from cohortlens.streaming.current_buyers import read_current_buyers, start_current_buyers


def test_exactly_thirty_days_is_late(spark):
    sold = dt.datetime(2020, 1, 1)
    month = dt.timedelta(days=30)
    rows = [("Villa", sold, sold + month), ("Villa", sold, sold + month - dt.timedelta(microseconds=1)), ("Land", sold, sold)]
    found = late_share(spark.createDataFrame(rows, "property_type string, sale_date timestamp, recorded_at timestamp"))
    assert {tuple(r) for r in found.collect()} == {("Villa", 2, 1, 0.5), ("Land", 1, 0, 0.0)}


def test_only_differing_answers_are_listed(spark):
    rows = [
        ("a", "Yes", 1.0, 1), ("a", "Yes", 1.0, 1), ("a", None, 1.0, 2),  # null differs from a value
        ("b", "No", 2.0, 1), ("b", "No", 2.0, 2),  # differs only outside the answers
        ("c", None, 3.0, 1), ("c", None, 4.0, 1), (None, "x", 1.0, 1), (None, "y", 1.0, 1),
    ]
    records = spark.createDataFrame(rows, "id string, loan string, score double, at int")
    found = {tuple(r[:5]): r["differing_fields"] for r in differing_records(records, "id", ["loan", "score"]).collect()}
    assert found == {
        ("a", "Yes", 1.0, 1, 2): ["loan"], ("a", None, 1.0, 2, 1): ["loan"],
        ("c", None, 3.0, 1, 1): ["score"], ("c", None, 4.0, 1, 1): ["score"],
    }


def test_the_highest_version_counts_in_any_order_and_after_a_restart(spark, scratch_dir):
    others = [
        f"cast(null as {f.dataType.simpleString()}) {f.name}"
        for f in BUYERS.fields if f.name not in ("client_id", "gender")
    ]

    def deliver(*rows):
        given = spark.createDataFrame(list(rows), "client_id string, version_id long, is_deleted boolean, gender string")
        given.selectExpr("*", *others).write.mode("append").parquet(f"{scratch_dir}/feed")
        start_current_buyers(spark, f"{scratch_dir}/feed", f"{scratch_dir}/table", f"{scratch_dir}/progress").awaitTermination()
        current = read_current_buyers(spark, f"{scratch_dir}/table")
        return {(r["client_id"], r["version_id"], r["gender"]) for r in current.collect()}

    assert deliver(("a", 5, False, "F"), ("b", 2, True, None), ("c", 1, False, "X")) == {("a", 5, "F"), ("c", 1, "X")}
    # Late versions change nothing; a record saved after its withdrawal is current again.
    assert deliver(("a", 4, True, None), ("b", 1, False, "M"), ("c", 3, False, None)) == {("a", 5, "F"), ("c", 3, None)}
    assert deliver(("b", 7, False, "M")) == {("a", 5, "F"), ("b", 7, "M"), ("c", 3, None)}


def test_buyer_reports_need_no_listings(spark, data_root, scratch_dir):
    buyers = spark.read.parquet(f"{data_root}/sf0.001/buyers.parquet")
    buyers.write.parquet(f"{scratch_dir}/buyers.parquet")
    assert segment_queries.cluster_sizes(spark, scratch_dir).agg({"clients": "sum"}).first()[0] == buyers.count()
    for query in (segment_queries.top_countries, segment_queries.referral_channel_counts,
                  preparation_queries.gender_codes, preparation_queries.dummy_levels, preparation_queries.feature_names):
        assert query(spark, scratch_dir).count() > 0


def test_audit_after_preparation_finds_filled_columns(spark, data_root):
    found = {r["column_name"]: r for r in preparation_queries.prepared_audit(spark, f"{data_root}/sf0.001").collect()}
    assert {found[c]["null_count"] for c in ("num_properties", "total_investment", "age", "avg_sale_price", "avg_sqft")} == {0}
    assert found["country"]["null_count"] > 0
    assert {r["column_count"] for r in found.values()} == {len(found)}
