"""Headed CSV whose quoted values may hold line breaks, read in parallel within a file.

A line break ends a record only where the quotes before it are even in number. So one
pass over the lines counts the quotes of each split of a file, which tells the splits that
begin inside a value. A second pass puts the lines of each split together to records. What
a border cuts, one record per split at most, is joined afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import work_dir

WHOLE, END, BEGINNING = 0, 1, 2
RECORDS = "file string, start bigint, part int, header boolean, record string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        # Else the splits would follow the executors at hand, and differ between the passes.
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )


def _splits_inside_values(lines: DataFrame) -> dict[tuple[str, int], bool]:
    """For each split, whether it begins inside a quoted value; one entry per split."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    inside = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1
    return {(r["file"], r["start"]): r["inside"] for r in splits.select("file", "start", inside.alias("inside")).collect()}


def _records(inside: dict[tuple[str, int], bool]):
    """Kernel that joins the lines of each split to records, in their order."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, held, is_open, part, header, out = None, [], False, WHOLE, False, []

        def done(kind: int) -> None:
            if held:
                out.append((*split, kind, header, "\n".join(held)))
                held.clear()

        for batch in batches:
            for value, file, start in zip(batch["value"], batch["file"], batch["start"]):
                if split != (file, start):
                    done(BEGINNING if part == WHOLE else part)
                    split, header = (file, start), start == 0
                    is_open = inside[split]
                    part = END if is_open else WHOLE
                held.append(value)
                is_open ^= value.count('"') % 2 == 1
                if not is_open:
                    done(part)
                    part, header = WHOLE, False
            if out:
                yield pd.DataFrame(out, columns=["file", "start", "part", "header", "record"])
                out.clear()
        done(BEGINNING if part == WHOLE else part)
        if out:
            yield pd.DataFrame(out, columns=["file", "start", "part", "header", "record"])

    return run


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, header, record``: the text of every record of the files at ``path``; ``header``
    marks the first one of each file."""
    lines = _lines(spark, path)
    found = lines.mapInPandas(_records(_splits_inside_values(lines)), RECORDS)
    # A cut record is its beginning and all that follows up to the next beginning.
    in_order = Window.partitionBy("file").orderBy("start", "part")
    cut = found.filter(F.col("part") != WHOLE).withColumn("nth", F.sum((F.col("part") == BEGINNING).cast("int")).over(in_order))
    pieces = F.sort_array(F.collect_list(F.struct("start", "part", "record")))
    joined = cut.groupBy("file", "nth").agg(F.bool_or("header").alias("header"), F.array_join(pieces["record"], "\n").alias("record"))
    records = found.filter(F.col("part") == WHOLE).select("file", "header", "record").unionByName(joined.drop("nth"))
    records = records.withColumn("record", F.regexp_replace("record", "\r$", "")).filter("record != ''")
    # Written once: headers and values are read from the same records.
    out = f"{work_dir(spark, 'csv-records')}/table"
    records.write.parquet(out)
    return spark.read.schema(records.schema).parquet(out)


def read_quoted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from headed, comma-separated files, found by name in each file's
    own header. Empty fields are null, other text is kept as it is; a missing column raises."""
    records = read_records(spark, path)
    layouts = [r["record"] for r in records.filter("header").select("record").distinct().collect()]
    read = None
    for layout in layouts:
        names = next(csv.reader([layout]))
        missing = [f.name for f in schema.fields if f.name not in names]
        if missing:
            raise ValueError(f"{path}: missing column {missing[0]!r}")
        fields = F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(names))), {"escape": '"'})
        row = F.struct(*[F.col("fields")[f"c{names.index(f.name)}"].cast(f.dataType).alias(f.name) for f in schema.fields])
        own = records
        if len(layouts) > 1:
            own = records.join(records.filter(F.col("header") & (F.col("record") == layout)).select("file"), "file", "left_semi")
        rows = own.filter(~F.col("header")).select(fields.alias("fields")).select(row.alias("row")).select("row.*")
        read = rows if read is None else read.unionByName(rows)
    return spark.createDataFrame([], schema) if read is None else read
