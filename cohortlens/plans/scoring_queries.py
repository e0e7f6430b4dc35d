"""Named queries that score buyers with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, SegmentationConfig
from cohortlens.plans.scoring import learn_segments, load_model, save_model, score_buyers
from cohortlens.session import work_dir
from cohortlens.sources import tables
from cohortlens.sources.versions import publish, version_path
from cohortlens.streaming.current_buyers import newest_versions

#: Buyers registered from this moment on are new to the model.
NEW_FROM = "2023-01-01T00:00:00Z"
YEAR_ENDS = ("2023-01-01T00:00:00Z", "2024-01-01T00:00:00Z")


def score_new_buyers(spark: SparkSession, data_dir: str, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Segment of every buyer row, from a model that only saw those registered before 2023."""
    buyers, listings = tables.load_buyers(spark, data_dir, config), tables.load_listings(spark, data_dir, config)
    is_new = ~F.coalesce(F.col("registered_at") < F.lit(NEW_FROM).cast("timestamp"), F.lit(False))
    root = work_dir(spark, "segment-model")
    save_model(spark, learn_segments(spark, buyers.filter(~is_new), listings, config), root)
    scored = score_buyers(buyers, listings, load_model(spark, root), config)
    return scored.select("client_id", "registered_at", is_new.alias("is_new"), "cluster", "cluster_label", "sq_distance")


def _as_of(versions: DataFrame, listings: DataFrame, moment: str, config: SegmentationConfig) -> tuple[DataFrame, DataFrame]:
    """Buyers and transactions as they were known at a moment; withdrawn buyers are not."""
    at = F.lit(moment).cast("timestamp")
    newest = newest_versions(versions.filter(F.col("changed_at") < at)).filter(~F.col("is_deleted"))
    return tables.typed_buyers(newest.drop("version_id", "is_deleted"), config), listings.filter(F.col("recorded_at") < at)


def segment_moves(spark: SparkSession, data_dir: str, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Buyers who joined, left, changed or kept their segment between two year-ends.

    The earlier snapshot teaches the model. Both snapshots' segments are published as versions
    of one table and read back from there."""
    versions = tables.read_parquet_table(spark, data_dir, "buyer_versions")
    listings = tables.load_listings(spark, data_dir, config)
    snapshots = [_as_of(versions, listings, moment, config) for moment in YEAR_ENDS]
    models, segments = work_dir(spark, "segment-model"), work_dir(spark, "buyer-segments")
    save_model(spark, learn_segments(spark, *snapshots[0], config), models)
    model = load_model(spark, models)
    before, after = (
        publish(spark, segments, score_buyers(*s, model, config).select("client_id", "cluster_label", "sq_distance").write.parquet)
        for s in snapshots
    )

    def read(version: int, name: str) -> DataFrame:
        return spark.read.parquet(version_path(spark, segments, version)).select(
            "client_id", F.col("cluster_label").alias(f"{name}_label"), F.col("sq_distance").alias(f"{name}_sq_distance")
        )

    change = (
        F.when(F.col("before_label").isNull(), "joined").when(F.col("after_label").isNull(), "left")
        .when(F.col("before_label") != F.col("after_label"), "moved").otherwise("kept")
    )
    return read(before, "before").join(read(after, "after"), "client_id", "full").withColumn("change", change)
