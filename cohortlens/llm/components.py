"""Connected components of a graph of links, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import join_side, staged


def _stars(edges: DataFrame, larger: bool, rows: int) -> DataFrame:
    """Links neighbours to the smallest node among a node and its neighbours: the larger
    neighbours of every node, or the smaller ones and the node itself. ``rows`` is about the
    number of links."""
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("hub"), F.least("a", "least").alias("least")
    )
    near = both.join(join_side(least, rows), F.col("a") == F.col("hub"))
    if larger:
        made = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        made = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("hub").alias("a"), F.col("least").alias("b"))
        )
    return made.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``) but the smallest of each
    component, whose number is its own. Repeated links, loops and either direction are fine.

    Alternates two contractions until every node hangs on its smallest; the rounds grow with
    the logarithm of the size of a component. Each round is written to the shared folder, and
    no node's links meet in one task: they are aggregated before the shuffle, and joined."""
    current = staged(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(),
        "links",
    )
    before = None
    while True:
        sizes = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if not sizes["n"] or sizes == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = sizes
        current = staged(_stars(_stars(current, True, sizes["n"]), False, sizes["n"]), "links")
