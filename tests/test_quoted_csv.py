"""Quoted CSV with line breaks, cut into splits in the middle of values."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from cohortlens.sources.quoted import read_quoted, read_records

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType())])


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write(path: str, columns: list[str], rows: list[dict], end: str = "\n") -> None:
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.DictWriter(f, columns, lineterminator=end)
        out.writeheader()
        out.writerows(rows)


def test_records_survive_borders_in_any_place(spark, scratch_dir, small_splits):
    rng = random.Random(3)
    piece = ["a", "é", " ", '"', '""', ",", "\n", "\n\n", "\r\n", "\t", "word"]
    notes = ["".join(rng.choices(piece, k=rng.choice([1, 5, 60]))) for _ in range(150)] + ["long\n" * 300, "x"]
    rows = [{"id": i, "note": n, "more": "m"} for i, n in enumerate(notes)]
    # Files differ in the order of their columns and in their line ends.
    write(f"{scratch_dir}/1.csv", ["id", "note", "more"], rows[:70])
    write(f"{scratch_dir}/2.csv", ["more", "note", "id"], rows[70:], "\r\n")
    assert read_records(spark, scratch_dir).filter("not header").count() == len(rows)
    found = {r["id"]: r["note"] for r in read_quoted(spark, scratch_dir, SCHEMA).collect()}
    assert found == dict(enumerate(notes))


def test_missing_columns_and_empty_files(spark, scratch_dir):
    write(f"{scratch_dir}/1.csv", ["id", "text"], [{"id": 1, "text": "a"}])
    with pytest.raises(ValueError, match="missing column 'note'"):
        read_quoted(spark, f"{scratch_dir}/1.csv", SCHEMA)
    write(f"{scratch_dir}/2.csv", ["note", "id"], [])
    assert read_quoted(spark, f"{scratch_dir}/2.csv", SCHEMA).count() == 0
