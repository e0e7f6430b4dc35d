"""Scalar cleaning functions and small aggregates on edge-case values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG
from cohortlens.functions.dates import parse_birth_date, whole_years_before
from cohortlens.functions.money import parse_money
from cohortlens.functions.numeric import clamp, round_half_even
from cohortlens.operators.encode import (
    feature_moments,
    moments_table,
    ordinal_codes,
    sorted_levels,
    standardize,
)
from cohortlens.operators.medians import approx_medians, exact_medians
from cohortlens.operators.profile import group_mode, percent_where


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_money_text(spark):
    df = one_column(spark, ["$300,385.62", "-$5.00", "1e3", None, "nan", "NA"])
    got = [r[0] for r in df.select(parse_money(F.col("v"), "v", DEFAULT_CONFIG.missing_tokens)).collect()]
    assert got == [300385.62, -5.0, 1000.0, None, None, None]


@pytest.mark.parametrize("junk", ["(500)", "abc", "12d"])
def test_money_junk_fails(spark, junk):
    df = one_column(spark, [junk])
    with pytest.raises(Exception, match="not a number"):
        df.select(parse_money(F.col("v"), "v", DEFAULT_CONFIG.missing_tokens)).collect()


@pytest.mark.parametrize("text,want", [
    ("05-03-1980", dt.date(1980, 3, 5)),
    ("5-3-1980", dt.date(1980, 3, 5)),
    ("1980-03-05", dt.date(1980, 3, 5)),
    ("1980-3-5", dt.date(1980, 3, 5)),
    (" 1980-03-05\t", dt.date(1980, 3, 5)),
    ("05/03/1980", dt.date(1980, 5, 3)),
    ("25/03/1980", dt.date(1980, 3, 25)),
    ("31-02-1980", None),
    ("03-25-1980", None),
    ("05-03-80", None),
    ("1980-03-05 00:00:00", None),
    ("05-03-0000", None),
    ("unknown", None),
    (None, None),
])
def test_birth_date_layouts(spark, text, want):
    got = one_column(spark, [text]).select(parse_birth_date(F.col("v"))).first()[0]
    assert got == want


def test_whole_years_floor(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2),), (dt.date(1980, 3, 5),), (None,)], "d date")
    got = [r[0] for r in df.select(whole_years_before(F.col("d"), "2024-01-01")).collect()]
    assert got == [-1.0, 43.0, None]


def test_clamp_keeps_nulls(spark):
    df = one_column(spark, [9.0, 50.0, 124.0, None], "v double")
    assert [r[0] for r in df.select(clamp(F.col("v"), 18.0, 90.0)).collect()] == [18.0, 50.0, 90.0, None]


def test_rounding_half_to_even(spark):
    df = one_column(spark, [0.125, 0.545, 1.015, 2.5], "v double")
    assert [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()] == [0.12, 0.55, 1.01, 2.5]


def test_ordinal_codes_sort_by_code_point(spark):
    df = one_column(spark, ["b", "a", "c", "B", None, "a"])
    levels = sorted_levels(df, "v", max_levels=10)
    assert ordinal_codes(levels) == {"B": 0, "a": 1, "b": 2, "c": 3}


def test_too_many_levels_fail(spark):
    with pytest.raises(ValueError):
        sorted_levels(one_column(spark, ["a", "b", "c"]), "v", max_levels=2)


def test_percent_where_counts_nulls_as_no(spark):
    df = one_column(spark, ["Yes", "No", None, "Yes"])
    assert df.agg(percent_where("v", "Yes")).first()[0] == 50.0


def test_mode_ties_to_smallest(spark):
    df = one_column(spark, ["b", "a", "b", "a", None, None, None])
    assert df.agg(group_mode("v")).first()[0] == "a"


def test_median_interpolates(spark):
    df = one_column(spark, [1.0, 2.0, 3.0, 10.0, None], "v double")
    assert exact_medians(df, ["v"]) == {"v": 2.5}


def test_median_of_many_values_with_a_hot_value(spark):
    # A third of the rows share one value; the bracketing rounds must still land on the exact middle.
    values = [float(i % 997) for i in range(30_000)] + [500.5] * 15_000
    df = one_column(spark, values, "v double")
    ordered = sorted(values)
    n = len(ordered)
    want = (ordered[n // 2 - 1] + ordered[n // 2]) / 2 if n % 2 == 0 else ordered[n // 2]
    assert exact_medians(df, ["v"], max_candidates=500, accuracy=100)["v"] == want


def test_empty_median_is_none(spark):
    df = one_column(spark, [None, None], "v double")
    assert exact_medians(df, ["v"]) == {"v": None}


def test_exact_median_survives_many_narrowings(spark):
    df = spark.range(2001).selectExpr("cast(id as double) v")
    assert exact_medians(df, ["v"], max_candidates=20, accuracy=6) == {"v": 1000.0}


def test_approx_median_within_rank_error(spark):
    values = [float(i) for i in range(10_001)]
    df = one_column(spark, values, "v double")
    got = approx_medians(df, ["v"], accuracy=1000)["v"]
    assert abs(got - 5000.0) <= 10_001 / 1000 + 1


def test_feature_moments_use_population_deviation(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    m = feature_moments(df, ["a", "b"])
    assert m.means == pytest.approx((2.0, 5.0))
    assert m.stds == pytest.approx((0.8164966, 0.0))
    scaled = [r[0] for r in df.select(standardize(F.col("features"), m)).collect()]
    assert [s[0] for s in scaled] == pytest.approx([-1.2247449, 0.0, 1.2247449])
    assert all(s[1] == 0.0 for s in scaled)
    table = {r["position"]: (r["name"], r["mean"], r["std"]) for r in moments_table(df, ["a", "b"]).collect()}
    assert table[0][0] == "a" and table[1] == ("b", 5.0, 0.0)
