"""Scoring with a saved model, and results published as versions."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG
from cohortlens.plans.scoring_queries import NEW_FROM, YEAR_ENDS, score_new_buyers, segment_moves

QUICK = replace(DEFAULT_CONFIG, n_init=2)


def test_new_rows_change_no_other(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    buyers = spark.read.parquet(f"{folder}/buyers.parquet")
    is_new = F.col("registered_at") >= F.lit(NEW_FROM).cast("timestamp")
    # Made up: new buyers with values that no earlier one has.
    strange = buyers.filter(is_new).limit(5).withColumns({
        "client_id": F.concat(F.lit("new-"), "client_id"), "region": F.lit("Nowhere"), "gender": F.lit("?"), "date_of_birth": F.lit("1-1-1700"),
    })
    buyers.unionByName(strange).write.parquet(f"{scratch_dir}/buyers.parquet")
    spark.read.parquet(f"{folder}/listings.parquet").write.parquet(f"{scratch_dir}/listings.parquet")

    def rows(where):
        return sorted((r["client_id"], r["registered_at"], r["is_new"], r["cluster_label"], round(r["sq_distance"], 6))
                      for r in score_new_buyers(spark, where, QUICK).collect())

    alone, beside = rows(folder), rows(scratch_dir)
    assert len(alone) == buyers.count() and len(beside) == len(alone) + 5
    assert [r for r in beside if not r[0].startswith("new-")] == alone
    assert {r[2] for r in alone} == {True, False} and len({r[3] for r in alone}) == 4


def test_moves_between_year_ends(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = {r["client_id"]: r for r in segment_moves(spark, folder, QUICK).collect()}
    known = []
    for moment in YEAR_ENDS:
        newest = {}
        seen = spark.read.parquet(f"{folder}/buyer_versions.parquet").filter(F.col("changed_at") < F.lit(moment).cast("timestamp"))
        for r in seen.select("client_id", "version_id", "is_deleted").collect():
            newest[r["client_id"]] = max(newest.get(r["client_id"], (0, True)), (r["version_id"], r["is_deleted"]))
        known.append({c: v for c, (v, gone) in newest.items() if not gone})
    before, after = known
    assert out.keys() == before.keys() | after.keys()
    assert {c for c, r in out.items() if r["change"] == "joined"} == after.keys() - before.keys()
    assert {c for c, r in out.items() if r["change"] == "left"} == before.keys() - after.keys()
    bought = spark.read.parquet(f"{folder}/listings.parquet").filter(F.col("recorded_at") >= F.lit(YEAR_ENDS[0]).cast("timestamp"))
    active = {r["client_ref"] for r in bought.select("client_ref").distinct().collect()}
    same = [r for c, r in out.items() if c not in active and before.get(c) == after.get(c)]
    assert same and all(r["change"] == "kept" and np.isclose(r["before_sq_distance"], r["after_sq_distance"]) for r in same)
