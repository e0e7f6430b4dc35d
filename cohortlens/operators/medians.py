"""Exact and approximate medians that scale past one executor's memory.

``F.median`` keeps every value of a group in one buffer, so the exact median
here brackets the middle ranks with ``percentile_approx`` first and ranks only
the distinct values inside the bracket. Each round is one aggregation job; at
small scale the first round already fits and a single ranking pass remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v"))
        for i, c in enumerate(columns)
    ])
    return (
        df.select(F.explode(cells).alias("x"))
        .select("x.i", "x.v")
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    )


def _per_index(values: dict[int, float | None], default: float) -> Column:
    """Literal lookup by column index, as a JVM-side map."""
    pairs = []
    for i, v in values.items():
        pairs += [F.lit(i), F.lit(float(default if v is None else v))]
    return F.element_at(F.create_map(*pairs), F.col("i"))


def exact_medians(
    df: DataFrame,
    columns: Sequence[str],
    max_candidates: int = 200_000,
    accuracy: int = 10_000,
) -> dict[str, float | None]:
    """Exact median of each column over its non-null values.

    An even count gives the mean of the two middle values (1, 2, 3, 10 give
    2.5); no values give None.
    """
    long = _long(df, columns)
    slack = 2.0 / accuracy
    first = (
        long.groupBy("i")
        .agg(
            F.count("v").alias("n"),
            F.approx_count_distinct("v").alias("nd"),
            F.percentile_approx("v", [max(0.0, 0.5 - slack), min(1.0, 0.5 + slack)], accuracy)
            .alias("q"),
        )
        .collect()
    )
    stats = {r["i"]: r for r in first}
    state: dict[int, dict] = {}
    for i in range(len(columns)):
        r = stats.get(i)
        if r is None or r["n"] == 0:
            continue
        n = r["n"]
        # lo, hi, below and inb always describe a bracket that was counted and holds the middle.
        state[i] = {"lo": None, "hi": None, "below": 0, "inb": n, "r1": (n + 1) // 2, "r2": n // 2 + 1,
                    "slack": slack, "next": tuple(r["q"]) if r["nd"] > max_candidates // 2 else None}

    lo_inf, hi_inf = float("-inf"), float("inf")
    while probing := {i: s for i, s in state.items() if s["next"]}:
        lo = _per_index({i: s["next"][0] for i, s in probing.items()}, lo_inf)
        hi = _per_index({i: s["next"][1] for i, s in probing.items()}, hi_inf)
        inside = (F.col("v") >= lo) & (F.col("v") <= hi)
        rows = (
            long.where(F.col("i").isin(list(probing)))
            .groupBy("i")
            .agg(
                F.count_if(F.col("v") < lo).alias("below"),
                F.count_if(inside).alias("inb"),
                F.approx_count_distinct(F.when(inside, F.col("v"))).alias("nd"),
            )
            .collect()
        )
        for r in rows:
            s = state[r["i"]]
            (lo_v, hi_v), s["next"] = s["next"], None
            if r["below"] < s["r1"] and r["below"] + r["inb"] >= s["r2"]:
                narrower = r["inb"] < s["inb"]
                s.update(lo=lo_v, hi=hi_v, below=r["below"], inb=r["inb"])
                if r["nd"] <= max_candidates // 2 or not narrower:
                    continue
            else:
                # The sketch missed the middle: look further around it in the last bracket.
                s["slack"] *= 4
                if s["slack"] >= 0.5:
                    continue
            # percentile_approx needs constant percentages, so refine one column at a time.
            p1 = max(0.0, (s["r1"] - s["below"]) / s["inb"] - s["slack"])
            p2 = min(1.0, (s["r2"] - s["below"]) / s["inb"] + s["slack"])
            lo_v = lo_inf if s["lo"] is None else s["lo"]
            hi_v = hi_inf if s["hi"] is None else s["hi"]
            sub = long.where((F.col("i") == r["i"]) & (F.col("v") >= lo_v) & (F.col("v") <= hi_v))
            s["next"] = tuple(sub.agg(F.percentile_approx("v", [p1, p2], accuracy * 10).alias("q")).first()["q"])

    if not state:
        return {c: None for c in columns}
    lo = _per_index({i: s["lo"] for i, s in state.items()}, lo_inf)
    hi = _per_index({i: s["hi"] for i, s in state.items()}, hi_inf)
    below = _per_index({i: s["below"] for i, s in state.items()}, 0)
    r1 = _per_index({i: s["r1"] for i, s in state.items()}, 0)
    r2 = _per_index({i: s["r2"] for i, s in state.items()}, 0)
    ordered = Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    picks = (
        long.where(F.col("i").isin(list(state)) & (F.col("v") >= lo) & (F.col("v") <= hi))
        .groupBy("i", "v")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("last", F.sum("c").over(ordered) + below)
        .withColumn("first", F.col("last") - F.col("c") + 1)
        .groupBy("i")
        .agg(
            F.max(F.when((F.col("first") <= r1) & (F.col("last") >= r1), F.col("v"))).alias("v1"),
            F.max(F.when((F.col("first") <= r2) & (F.col("last") >= r2), F.col("v"))).alias("v2"),
        )
        .collect()
    )
    found = {r["i"]: (r["v1"] + r["v2"]) / 2.0 for r in picks}
    return {c: found.get(i) for i, c in enumerate(columns)}


def approx_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> dict[str, float | None]:
    """One-pass approximate medians: each result is an input value whose rank
    is within ``n / accuracy`` of the middle, from a bounded-size sketch."""
    row = df.agg(*[
        F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m{i}")
        for i, c in enumerate(columns)
    ]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}
