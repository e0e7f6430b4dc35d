"""Inputs as they arrive: changed between runs, in part files, with columns in any order."""

from __future__ import annotations

from pyspark.sql import types as T
from cohortlens.plans.preparation_queries import buyer_rollup, prepared_buyers
from cohortlens.plans.stream_queries import listing_stream_rollup
from cohortlens.sources.tables import read_delimited


def test_new_rows_and_part_files_are_seen(spark, data_root, scratch_dir):
    for name in ("buyers", "listings"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    before = prepared_buyers(spark, scratch_dir).count()
    more = spark.read.parquet(f"{data_root}/sf0.001/buyers.parquet").limit(50)
    more.write.mode("append").parquet(f"{scratch_dir}/buyers.parquet")
    assert prepared_buyers(spark, scratch_dir).count() == before + 50
    streamed, batch = listing_stream_rollup(spark, scratch_dir), buyer_rollup(spark, scratch_dir)
    assert streamed.count() == batch.count() > 0


def test_delimited_columns_go_by_name(spark, scratch_dir):
    with open(f"{scratch_dir}/in.csv", "w") as f:
        f.write('b,a,more\n"say ""hi""",1,x\nNA,2,y\n')
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    rows = read_delimited(spark, f"{scratch_dir}/in.csv", schema).orderBy("a").collect()
    assert [tuple(r) for r in rows] == [(1, 'say "hi"'), (2, None)]
