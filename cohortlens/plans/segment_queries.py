"""Named queries of segment profiles and dashboard reports.

These run over a fixed stand-in clustering (2 * investment flag + loan flag),
so every report can be checked without fitting a model; the k-means workflow
produces the same reports over its own assignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import encode, profile, reports, selections
from cohortlens.operators.quality import inertia_by_cluster, silhouette_scores
from cohortlens.plans.stages import BuyerStages
from cohortlens.session import checkpoint_root
from cohortlens.sources import sinks
from cohortlens.sources.versions import publish

# Rows scored exactly by the silhouette estimate; the rest are reached through them.
SILHOUETTE_ANCHORS = 4000


def standin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer row's stand-in cluster and segment name."""
    return BuyerStages(spark, data_dir).standin_labeled.select("client_id", "cluster", "cluster_label")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, rates, means and top country of each stand-in segment."""
    return BuyerStages(spark, data_dir).standin_profile.select(*profile.PROFILE_COLUMNS)


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business name of each stand-in segment."""
    return BuyerStages(spark, data_dir).standin_names


def segment_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments ranked by rounded average price, highest first."""
    return profile.rank_segments(BuyerStages(spark, data_dir).standin_profile, "avg_price")


def leading_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segments with the highest company rate and loan rate."""
    return profile.leading_segment(BuyerStages(spark, data_dir).standin_profile)


def segment_summary_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named profile; also published as headed CSV, where readers find the newest one."""
    summary = BuyerStages(spark, data_dir).standin_summary
    publish(spark, f"{checkpoint_root(spark)}/segment_summary_file", lambda path: sinks.write_summary(summary, path))
    return summary


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten profile figures per named segment under display names."""
    return reports.comparison_table(BuyerStages(spark, data_dir).standin_summary)


def segment_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six metrics rescaled to 0..1 across segments, beside raw values."""
    return reports.minmax_profile(BuyerStages(spark, data_dir).standin_summary)


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's percentage of all buyer rows."""
    return reports.segment_share(BuyerStages(spark, data_dir).standin_summary)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer rows per stand-in cluster."""
    flagged = encode.buyer_flags(BuyerStages(spark, data_dir).buyers)
    return reports.cluster_sizes(profile.standin_clusters(flagged))


def _labels(st: BuyerStages) -> list[str]:
    return list(st.config.price_rank_names)


def country_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled buyer counts by country and segment."""
    st = BuyerStages(spark, data_dir)
    return reports.crosstab(st.standin_labeled, "country", "cluster_label", _labels(st)).select(
        "country", "label", "clients"
    )


def top_country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment breakdown of the ten countries with the most buyers."""
    st = BuyerStages(spark, data_dir)
    return reports.top_crosstab(
        st.standin_labeled, "country", "cluster_label", _labels(st), st.config.top_country_breakdown
    )


def segment_loan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled buyer counts by segment and loan answer."""
    st = BuyerStages(spark, data_dir)
    return reports.crosstab(st.standin_labeled, "loan_applied", "cluster_label", _labels(st)).select(
        "label", "loan_applied", "clients"
    )


def segment_purpose_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled buyer counts by segment and acquisition purpose."""
    st = BuyerStages(spark, data_dir)
    return reports.crosstab(
        st.standin_labeled, "acquisition_purpose", "cluster_label", _labels(st)
    ).select("label", "acquisition_purpose", "clients")


def age_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age against average price in thousands, per segment."""
    labeled = BuyerStages(spark, data_dir).standin_labeled
    return labeled.select(
        F.col("cluster_label").alias("label"), "client_id", "age",
        (F.col("avg_sale_price") / F.lit(1000.0)).alias("price_k"),
    )


def referral_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer rows per referral channel, most common first."""
    counts = reports.value_counts(BuyerStages(spark, data_dir).buyers, "referral_channel")
    return counts.select("referral_channel", "clients", "rank")


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen countries with the most buyer rows."""
    st = BuyerStages(spark, data_dir)
    return reports.top_values(st.buyers, "country", st.config.top_countries)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted choices of the five dashboard filters."""
    labeled = BuyerStages(spark, data_dir).standin_labeled
    return reports.distinct_values(
        labeled,
        ["country", "region", "acquisition_purpose", "client_type", "cluster_label"],
        ["country", "region", "acquisition_purpose", "client_type", "segment"],
    )


def standin_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the scaled features per stand-in cluster."""
    st = BuyerStages(spark, data_dir)
    return inertia_by_cluster(st.scaled_standin, "scaled", "cluster", st.space.width)


def standin_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean Euclidean silhouette of the stand-in clustering."""
    st = BuyerStages(spark, data_dir)
    return silhouette_scores(st.scaled_standin, "scaled", ["cluster"]).select("silhouette", "points")


def standin_silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette estimated from a seeded sample of anchor rows scored exactly
    against all rows; linear in the row count."""
    st = BuyerStages(spark, data_dir)
    return silhouette_scores(
        st.scaled_standin, "scaled", ["cluster"], anchors=SILHOUETTE_ANCHORS, seed=st.config.seed
    ).select("silhouette", "points", "anchors", "is_estimate")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, segments, silhouette, feature count and transactions, in one row."""
    st = BuyerStages(spark, data_dir)
    sil = silhouette_scores(st.scaled_standin, "scaled", ["cluster"]).first()["silhouette"]
    return st.standin.agg(
        F.count(F.lit(1)).alias("total_clients"),
        F.count_distinct("cluster").alias("segments"),
    ).select(
        "total_clients", "segments",
        F.lit(sil).cast("double").alias("silhouette"),
        F.lit(st.space.width).cast("long").alias("features"),
        st.listings.agg(F.count(F.lit(1))).scalar().alias("properties"),
    )


# -- saved dashboard selections ----------------------------------------------

def selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer rows matching each saved selection."""
    st = BuyerStages(spark, data_dir)
    return selections.selection_counts(st.standin_labeled, st.selections)


def selection_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen most frequent countries among each selection's matches."""
    st = BuyerStages(spark, data_dir)
    return selections.selection_top_values(
        st.standin_labeled, st.selections, "country", st.config.top_countries
    ).select("selection_id", "rank", "country", "clients")


def selection_country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment breakdown of each selection's ten largest countries."""
    st = BuyerStages(spark, data_dir)
    return selections.selection_country_segments(
        st.standin_labeled, st.selections, _labels(st), st.config.top_country_breakdown
    )


def selection_loan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts by segment and loan answer per selection."""
    st = BuyerStages(spark, data_dir)
    return selections.selection_crosstab(
        st.standin_labeled, st.selections, "loan_applied", _labels(st)
    )


def selection_purpose_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts by segment and purpose per selection."""
    st = BuyerStages(spark, data_dir)
    return selections.selection_crosstab(
        st.standin_labeled, st.selections, "acquisition_purpose", _labels(st)
    )


def selection_referral_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and ranks of referral channels per selection."""
    st = BuyerStages(spark, data_dir)
    return selections.selection_top_values(
        st.standin_labeled, st.selections, "referral_channel", None
    ).select("selection_id", "referral_channel", "clients", "rank")


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching buyers, segments and transactions of each saved selection."""
    st = BuyerStages(spark, data_dir)
    return selections.selection_kpis(st.standin_labeled, st.listings, st.selections)


def segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and money of each segment per year and property type."""
    st = BuyerStages(spark, data_dir)
    return profile.segment_sales(st.standin_labeled, st.listings)
