"""Shared helpers of the corpus operators: tables staged in the shared folder and
reading one text column whatever else a table holds."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import staged

#: A table that is broadcast passes whole through the driver's memory, so only small ones are.
BROADCAST_ROWS = 100_000


def join_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` as one side of a join: beyond ``BROADCAST_ROWS`` rows, both sides are sorted.

    Spark judges by bytes on disk, and well packed ids take many times that in memory.
    ``rows`` is an upper bound of the rows; without it they are counted, which is cheap for
    a staged table alone."""
    return df.hint("merge") if (df.count() if rows is None else rows) > BROADCAST_ROWS else df


def texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text columns alone, named ``doc_id`` and ``text``; a null text is empty."""
    return documents.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )


def slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, a few hundred at a time: what a task makes of long texts is
    passed on before it fills the memory."""
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.iloc[low : low + rows]


def read_bytes(path: str) -> bytes:
    """A small local model file, read by the driver and shipped to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
