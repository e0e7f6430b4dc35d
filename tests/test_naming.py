"""Segment naming over every placement of the top company and top loan
segments among four price-ranked segments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.profile import name_segments

G, L, F_, C = "Global Investors", "Luxury Investors", "First-Time Buyers", "Corporate Buyers"
CODE = {"G": G, "L": L, "F": F_, "C": C}

# Names of the segments in price-rank order, keyed by
# (rank with the most companies, rank with the most loans).
TRUTH = {
    (1, 1): "FLGC", (1, 2): "CFGL", (1, 3): "CLFG", (1, 4): "CLFG",
    (2, 1): "FCGL", (2, 2): "GFCL", (2, 3): "GCFL", (2, 4): "GCFL",
    (3, 1): "FLCG", (3, 2): "GFCL", (3, 3): "GLFC", (3, 4): "GLCF",
    (4, 1): "FLGC", (4, 2): "GFCL", (4, 3): "GLFC", (4, 4): "GLFC",
}


def profile(spark, top_company: int, top_loan: int):
    # Cluster ids run against price rank so the id order cannot stand in for the rank.
    rows = []
    for rank in range(1, 5):
        rows.append((
            10 - rank,
            float(500 - 100 * rank),
            90.0 if rank == top_company else 10.0,
            80.0 if rank == top_loan else 20.0,
        ))
    return spark.createDataFrame(rows, "cluster int, avg_price double, pct_company double, pct_loan double")


@pytest.mark.parametrize("placement", sorted(TRUTH), ids=[f"c{a}-l{b}" for a, b in sorted(TRUTH)])
def test_names_follow_the_rule(spark, placement):
    names = name_segments(profile(spark, *placement)).orderBy("price_rank").collect()
    assert [r["price_rank"] for r in names] == [1, 2, 3, 4]
    assert [r["cluster"] for r in names] == [9, 8, 7, 6]
    assert [r["label"] for r in names] == [CODE[c] for c in TRUTH[placement]]


def test_ties_go_to_the_smaller_cluster(spark):
    df = spark.createDataFrame(
        [(0, 100.0, 50.0, 50.0), (1, 100.0, 50.0, 50.0), (2, 50.0, 0.0, 0.0), (3, 10.0, 0.0, 0.0)],
        "cluster int, avg_price double, pct_company double, pct_loan double",
    )
    names = {r["cluster"]: (r["price_rank"], r["label"]) for r in name_segments(df).collect()}
    assert names[0][0] == 1 and names[1][0] == 2
    assert names[0][1] == F_


def test_wrong_number_of_segments_fails(spark):
    df = profile(spark, 1, 1).where(F.col("cluster") != 6)
    with pytest.raises(Exception, match="exactly 4"):
        name_segments(df).collect()
