"""Segment profiles, price ranks, leading segments and segment names.

Profiles are one grouped aggregation over the buyer rows: partial aggregates
per task collapse the rows to one per cluster before the shuffle. Everything
after that runs on the k-row profile, so unpartitioned windows and a single
fold are safe there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, SegmentationConfig
from cohortlens.functions.numeric import round_half_even

PROFILE_COLUMNS = (
    "cluster", "count", "pct_investment", "pct_loan", "pct_company", "avg_age",
    "avg_satisfaction", "avg_price", "avg_properties", "avg_total_inv", "top_country",
)


def percent_where(column: str, value: str):
    """Aggregate: percentage of rows whose ``column`` equals ``value``; nulls
    and other spellings count as no and stay in the denominator."""
    return F.avg(F.col(column).eqNullSafe(F.lit(value)).cast("double")) * F.lit(100.0)


def group_mode(column: str):
    """Aggregate: most frequent non-null value, ties to the smallest."""
    return F.mode(F.col(column), deterministic=True)


def segment_profile(
    df: DataFrame, by: str = "cluster", config: SegmentationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per ``by`` value with size, three rates, five means and the top
    country; doubles rounded to 2 places, halves to even."""
    def r(c):
        return round_half_even(c, 2)

    return df.groupBy(F.col(by).cast("int").alias("cluster")).agg(
        F.count("client_id").alias("count"),
        r(percent_where("acquisition_purpose", config.investment_value)).alias("pct_investment"),
        r(percent_where("loan_applied", config.loan_value)).alias("pct_loan"),
        r(percent_where("client_type", config.company_value)).alias("pct_company"),
        r(F.avg("age")).alias("avg_age"),
        r(F.avg("satisfaction_score")).alias("avg_satisfaction"),
        r(F.avg("avg_sale_price")).alias("avg_price"),
        r(F.avg("num_properties")).alias("avg_properties"),
        r(F.avg("total_investment")).alias("avg_total_inv"),
        group_mode("country").alias("top_country"),
    )


def rank_segments(profile: DataFrame, metric: str = "avg_price") -> DataFrame:
    """(cluster, metric, price_rank): 1-based rank by ``metric`` descending,
    ties to the smaller cluster. Runs on the k-row profile."""
    order = Window.orderBy(F.col(metric).desc(), F.col("cluster"))
    return profile.select(
        "cluster", metric, F.row_number().over(order).cast("int").alias("price_rank")
    )


def leading_segment(profile: DataFrame, metrics=("pct_company", "pct_loan")) -> DataFrame:
    """(metric, cluster, value): the cluster with the highest value of each
    metric, ties to the smaller cluster."""
    best = profile.agg(*[
        F.max_by(F.struct(F.col("cluster"), F.col(m).alias("value")),
                 F.struct(F.col(m), -F.col("cluster"))).alias(m)
        for m in metrics
    ])
    cells = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}.cluster").alias("cluster"),
                 F.col(f"{m}.value").alias("value"))
        for m in metrics
    ])
    return best.select(F.inline(cells))


def name_segments(profile: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """(cluster, price_rank, label): a unique business name per cluster.

    Ranks by rounded average price give the first names; the cluster with the
    most companies, then the one with the most loans, are renamed; a walk in
    price order replaces any name already used by the first unused fallback
    name. Needs exactly as many clusters as names, else the job fails.
    """
    names = list(config.price_rank_names)
    fallback = F.array(*[F.lit(n) for n in config.fallback_names])
    by_rank = F.array(*[F.lit(n) for n in names])
    summary = profile.agg(
        F.sort_array(F.collect_list(F.struct(
            (-F.col("avg_price")).alias("neg_price"), F.col("cluster").alias("cluster")
        ))).alias("order"),
        F.max_by(F.col("cluster"), F.struct(F.col("pct_company"), -F.col("cluster"))).alias("topc"),
        F.max_by(F.col("cluster"), F.struct(F.col("pct_loan"), -F.col("cluster"))).alias("topl"),
    )
    order = F.when(
        F.size("order") == len(names), F.col("order")
    ).otherwise(F.raise_error(F.format_string(
        f"segment naming needs exactly {len(names)} clusters, got %d", F.size("order")
    )).cast("array<struct<neg_price:double,cluster:int>>"))
    initial = F.transform(order, lambda x, i: F.struct(
        x["cluster"].alias("cluster"),
        (i + 1).alias("price_rank"),
        F.when(x["cluster"] == F.col("topl"), F.lit(config.loan_segment_name))
        .when(x["cluster"] == F.col("topc"), F.lit(config.company_segment_name))
        .otherwise(F.element_at(by_rank, i + 1)).alias("label"),
    ))
    start = F.struct(
        F.array().cast("array<string>").alias("used"),
        F.array().cast("array<struct<cluster:int,price_rank:int,label:string>>").alias("out"),
    )

    def step(acc, x):
        taken = F.array_contains(acc["used"], x["label"])
        free = F.filter(fallback, lambda n: ~F.array_contains(acc["used"], n))
        label = F.when(taken, F.element_at(free, 1)).otherwise(x["label"])
        return F.struct(
            F.concat(acc["used"], F.array(label)).alias("used"),
            F.concat(acc["out"], F.array(F.struct(
                x["cluster"].alias("cluster"), x["price_rank"].alias("price_rank"),
                label.alias("label"),
            ))).alias("out"),
        )

    return summary.select(F.inline(F.aggregate(initial, start, step)["out"])).select(
        F.col("cluster").cast("int"), F.col("price_rank").cast("int"), "label"
    )


def attach_labels(df: DataFrame, names: DataFrame, key: str = "cluster",
                  out: str = "cluster_label") -> DataFrame:
    """Looks up each row's segment name. ``names`` has exactly one row per
    cluster (k rows), so it is broadcast."""
    return df.join(F.broadcast(names.select(key, F.col("label").alias(out))), on=key, how="left")


def standin_clusters(flagged: DataFrame) -> DataFrame:
    """A fixed clustering from two flags: 2 * purpose_enc + loan_enc (0..3)."""
    return flagged.withColumn(
        "cluster", (F.lit(2) * F.col("purpose_enc") + F.col("loan_enc")).cast("int")
    )


def named_summary(profile: DataFrame, names: DataFrame) -> DataFrame:
    """Profile columns, cluster first, then the segment label."""
    return profile.join(names.select("cluster", "label"), "cluster").select(
        *PROFILE_COLUMNS, "label"
    )


def segment_sales(labeled: DataFrame, listings: DataFrame) -> DataFrame:
    """``label, sale_year, property_type, transactions, total_price, avg_price`` of each segment.

    Transactions are summed per buyer, year and type before they meet the segments, so a buyer
    with a large share of them is a few rows. A buyer counts once in each segment that holds
    one of the buyer's rows; years are those of UTC."""
    year = F.year(F.to_utc_timestamp("sale_date", F.current_timezone()))
    bought = listings.groupBy(F.col("client_ref").alias("client_id"), year.alias("sale_year"), "property_type").agg(
        F.count("*").alias("transactions"), F.sum("sale_price").alias("price"), F.count("sale_price").alias("priced")
    )
    owners = labeled.select("client_id", F.col("cluster_label").alias("label")).distinct()
    return bought.join(owners, "client_id").groupBy("label", "sale_year", "property_type").agg(
        F.sum("transactions").alias("transactions"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"),
        (F.sum("price") / F.nullif(F.sum("priced"), F.lit(0))).alias("avg_price"),
    )
