"""Preparation: roll transactions up to buyers, attach them, fill gaps, derive ages.

The rollup aggregates before the join, so the join sees one row per buyer
reference. A hot buyer with a large share of all transactions is folded by the
map-side partial aggregate and never reaches one reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, SegmentationConfig
from cohortlens.functions.dates import parse_birth_date, whole_years_before
from cohortlens.functions.numeric import clamp
from cohortlens.operators.medians import exact_medians
from cohortlens.session import work_dir

ROLLUP_MEASURES = ("num_properties", "avg_sale_price", "total_investment", "avg_sqft")


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``columns`` are all non-null; repeats are kept."""
    return df.na.drop(how="any", subset=list(columns))


def owned_listings(listings: DataFrame, buyer_key: str = "client_ref") -> DataFrame:
    """Transactions that name a buyer; unattributable ones are dropped."""
    return drop_null_keys(listings, [buyer_key])


def entity_rollup(
    facts: DataFrame,
    key: str = "client_ref",
    out_key: str = "client_id",
    id_col: str = "listing_id",
    price_col: str = "sale_price",
    area_col: str = "floor_area_sqft",
) -> DataFrame:
    """One row per distinct ``key``: count of non-null ids, mean and sum of
    price (sum 0.0 when no price is known), mean area."""
    return facts.groupBy(F.col(key).alias(out_key)).agg(
        F.count(id_col).alias("num_properties"),
        F.avg(price_col).alias("avg_sale_price"),
        F.coalesce(F.sum(price_col), F.lit(0.0)).alias("total_investment"),
        F.avg(area_col).alias("avg_sqft"),
    )


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replaces nulls in the named columns by constants."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def enrich(entities: DataFrame, rollup: DataFrame, key: str = "client_id") -> DataFrame:
    """Every entity row, repeats included, with its rollup measures; entities
    without transactions get 0 counts and 0.0 totals, their means stay null.
    Rollup rows whose key matches no entity are dropped."""
    joined = entities.join(rollup, on=key, how="left")
    return fill_constant(joined, {"num_properties": 0, "total_investment": 0.0}).withColumn(
        "num_properties", F.col("num_properties").cast("long")
    )


def with_birth_dates(df: DataFrame, text_col: str = "date_of_birth", out: str = "dob_parsed"):
    return df.withColumn(out, parse_birth_date(F.col(text_col)))


def with_raw_age(df: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG,
                 date_col: str = "dob_parsed", out: str = "age_raw") -> DataFrame:
    return df.withColumn(out, whole_years_before(F.col(date_col), config.as_of))


def fill_and_clip_age(df: DataFrame, median_age: float | None,
                      config: SegmentationConfig = DEFAULT_CONFIG,
                      raw_col: str = "age_raw", out: str = "age") -> DataFrame:
    """Unknown ages take the median of the unclamped ages, then all are clamped."""
    filled = F.coalesce(F.col(raw_col), F.lit(median_age).cast("double"))
    return df.withColumn(out, clamp(filled, config.min_age, config.max_age))


@dataclass
class Preparation:
    """The prepared buyer table and the statistics used to fill it."""

    table: DataFrame
    medians: dict[str, float | None]


def fill_medians(enriched_with_age: DataFrame) -> dict[str, float | None]:
    """Fill values: medians over the joined buyer rows (orphan references never count)."""
    found = exact_medians(enriched_with_age, ["avg_sale_price", "avg_sqft", "age_raw"])
    return {
        "median_sale_price": found["avg_sale_price"],
        "median_sqft": found["avg_sqft"],
        "median_age": found["age_raw"],
    }


def enriched_buyers(buyers: DataFrame, listings: DataFrame) -> DataFrame:
    """Typed buyers with their transaction rollup attached."""
    return enrich(buyers, entity_rollup(owned_listings(listings)))


def prepare_buyers(
    buyers: DataFrame,
    listings: DataFrame,
    config: SegmentationConfig = DEFAULT_CONFIG,
    medians: Mapping[str, float | None] | None = None,
    cache: bool = False,
) -> Preparation:
    """Records, rollup, median-filled price and area, parsed birth date and age.

    Computes the fill medians unless ``medians`` is given (one job per
    bracketing round, then the literals go into the plan). With ``cache`` the
    joined buyer rows are written to a new shared folder, so that the median
    rounds and later fitting passes read them instead of repeating the scan and
    join, while another run on the same inputs sees what they hold by then.
    """
    staged = with_raw_age(with_birth_dates(enriched_buyers(buyers, listings)), config)
    if cache:
        path = f"{work_dir(staged.sparkSession, 'joined-buyers')}/table"
        staged.write.parquet(path)
        staged = staged.sparkSession.read.schema(staged.schema).parquet(path)
    found = dict(medians) if medians is not None else fill_medians(staged)
    table = staged.withColumns({
        "avg_sale_price": F.coalesce(
            F.col("avg_sale_price"), F.lit(found["median_sale_price"]).cast("double")),
        "avg_sqft": F.coalesce(F.col("avg_sqft"), F.lit(found["median_sqft"]).cast("double")),
    })
    table = fill_and_clip_age(table, found["median_age"], config).drop("age_raw")
    return Preparation(table=table, medians=found)


def table_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Shape and null count per column, from one aggregation pass:
    (table_name, column_name, row_count, column_count, null_count)."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ])
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.inline(cells),
        F.col("__rows").alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
    ).select("table_name", "column_name", "row_count", "column_count", "null_count")
