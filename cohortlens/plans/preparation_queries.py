"""Named queries of reading, preparation and feature encoding.

Each takes a session and the folder holding the input tables
(``buyers.parquet``, ``listings.parquet``, ``dashboard_selections.parquet``)
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import encode, feed_checks, prepare
from cohortlens.operators.medians import approx_medians, exact_medians
from cohortlens.plans.stages import PREPARED_COLUMNS, BuyerStages
from cohortlens.sources import tables
from cohortlens.sources.quoted import read_quoted
from cohortlens.sources.schemas import BUYERS, LISTINGS_RAW


def typed_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer records with the declared schema and missing tokens as nulls."""
    return BuyerStages(spark, data_dir).buyers


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with the declared schema and prices as numbers."""
    return BuyerStages(spark, data_dir).listings


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and nulls per column of both typed inputs."""
    st = BuyerStages(spark, data_dir)
    return prepare.table_audit(st.buyers, "buyers").unionByName(
        prepare.table_audit(st.listings, "listings")
    )


def prepared_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and nulls per column of the buyers after preparation."""
    return prepare.table_audit(BuyerStages(spark, data_dir).prepared, "prepared").drop("table_name")


def late_listing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions recorded 30 or more days after the sale, per property type."""
    return feed_checks.late_share(BuyerStages(spark, data_dir).listings)


def buyer_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of buyers who are registered with differing answers, and what differs."""
    names = [f.name for f in BUYERS.fields]
    answers = [c for c in names if c not in ("client_id", "registered_at")]
    return feed_checks.differing_records(
        BuyerStages(spark, data_dir).buyers.select(*names), "client_id", answers
    )


def owned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that name a buyer."""
    return prepare.owned_listings(BuyerStages(spark, data_dir).listings)


def buyer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer reference: count, mean and total price, mean floor area."""
    return prepare.entity_rollup(prepare.owned_listings(BuyerStages(spark, data_dir).listings))


def enriched_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer row with its rollup; unmatched buyers get zero counts."""
    return BuyerStages(spark, data_dir).enriched


def _aged(st: BuyerStages) -> DataFrame:
    return prepare.with_raw_age(prepare.with_birth_dates(st.enriched), st.config)


def buyer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fill medians of price, area and unclamped age over joined buyer rows."""
    st = BuyerStages(spark, data_dir)
    m = prepare.fill_medians(_aged(st))
    return spark.createDataFrame(
        [(m["median_sale_price"], m["median_sqft"], m["median_age"])],
        "median_sale_price double, median_sqft double, median_age double",
    )


def approx_buyer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three fill medians from one pass of bounded-size quantile sketches
    (rank error at most n / 10000)."""
    st = BuyerStages(spark, data_dir)
    m = approx_medians(_aged(st), ["avg_sale_price", "avg_sqft", "age_raw"], accuracy=10_000)
    return spark.createDataFrame(
        [(m["avg_sale_price"], m["avg_sqft"], m["age_raw"])],
        "median_sale_price double, median_sqft double, median_age double",
    )


def parsed_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth-date text and the date it parses to, if any."""
    st = BuyerStages(spark, data_dir)
    return prepare.with_birth_dates(st.buyers).select("client_id", "date_of_birth", "dob_parsed")


def buyer_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw age in whole years at the as-of date, and the filled, clamped age."""
    st = BuyerStages(spark, data_dir)
    aged = prepare.with_raw_age(prepare.with_birth_dates(st.buyers), st.config)
    median = exact_medians(aged, ["age_raw"])["age_raw"]
    return prepare.fill_and_clip_age(aged, median, st.config).select(
        "client_id", "dob_parsed", "age_raw", "age"
    )


def prepared_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean buyer table feature encoding starts from."""
    return BuyerStages(spark, data_dir).prepared


def prepared_buyers_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same from headed CSV: ``buyers.csv`` and ``listings.csv``, each a file or a folder of files."""
    raw = {name: read_quoted(spark, f"{data_dir.rstrip('/')}/{name}.csv", schema)
           for name, schema in (("buyers", BUYERS), ("listings", LISTINGS_RAW))}
    buyers, listings = tables.typed_buyers(raw["buyers"]), tables.typed_listings(raw["listings"])
    return BuyerStages(spark, data_dir, buyers=buyers, listings=listings).prepared


def buyer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four 0/1 buyer traits."""
    return BuyerStages(spark, data_dir).flagged.select("client_id", *encode.FLAG_COLUMNS)


def gender_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gender spelling with its code in sorted order; null, if present, last."""
    genders = BuyerStages(spark, data_dir).buyers.select("gender").distinct()
    order = Window.orderBy(F.col("gender").asc_nulls_last())
    return genders.select("gender", (F.row_number().over(order) - 1).cast("int").alias("gender_enc"))


def dummy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and referral-channel levels; all but the first become features."""
    st = BuyerStages(spark, data_dir)
    return encode.level_table(st.buyers, {
        "region": st.config.region_prefix, "referral_channel": st.config.channel_prefix,
    })


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and name of each element of the feature vector."""
    names = BuyerStages(spark, data_dir).space.names
    return spark.createDataFrame(list(enumerate(names)), "position int, name string")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector per buyer row; fails early on a null feature."""
    st = BuyerStages(spark, data_dir)
    encode.check_features_not_null(st.encoded, list(st.config.base_features))
    return st.encoded.select("client_id", "features")


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each feature."""
    st = BuyerStages(spark, data_dir)
    return encode.moments_table(st.encoded, st.space.names)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised feature vectors."""
    return BuyerStages(spark, data_dir).scaled.select("client_id", "scaled")


__all__ = [
    "typed_buyers", "typed_listings", "input_audit", "prepared_audit", "late_listing_share",
    "buyer_repeats", "owned_listings", "buyer_rollup",
    "enriched_buyers", "buyer_medians", "approx_buyer_medians", "parsed_birth_dates",
    "buyer_ages", "prepared_buyers", "buyer_flags", "gender_codes", "dummy_levels",
    "feature_names", "feature_matrix", "feature_moments", "scaled_features", "PREPARED_COLUMNS",
]
