"""The buyer workflow's intermediate tables, built on demand for one input folder.

Each property is computed once per ``BuyerStages`` object. Fitted statistics
(medians, vocabularies, moments) are small and are collected when first
needed; the tables themselves stay lazy DataFrames, except where a
model-fitting step reads them many times, where they are written to
the shared folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, SegmentationConfig
from cohortlens.operators import encode, prepare, profile
from cohortlens.session import staged
from cohortlens.sources import tables

PREPARED_COLUMNS = (
    "client_id", "client_type", "gender", "country", "region", "date_of_birth",
    "acquisition_purpose", "loan_applied", "referral_channel", "satisfaction_score",
    "registered_at", "num_properties", "avg_sale_price", "total_investment", "avg_sqft",
    "dob_parsed", "age",
)


class BuyerStages:
    """Lazily built stages of the segmentation workflow over one input folder, or over typed
    ``buyers`` and ``listings`` that are given instead of the folder's."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 config: SegmentationConfig = DEFAULT_CONFIG,
                 buyers: DataFrame | None = None, listings: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        if buyers is not None:
            self.buyers = buyers
        if listings is not None:
            self.listings = listings

    # -- inputs ------------------------------------------------------------
    @cached_property
    def buyers(self) -> DataFrame:
        return tables.load_buyers(self.spark, self.data_dir, self.config)

    @cached_property
    def listings(self) -> DataFrame:
        return tables.load_listings(self.spark, self.data_dir, self.config)

    @cached_property
    def selections(self) -> DataFrame:
        return tables.load_selections(self.spark, self.data_dir)

    # -- preparation -------------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        return prepare.enriched_buyers(self.buyers, self.listings)

    @cached_property
    def preparation(self) -> prepare.Preparation:
        return prepare.prepare_buyers(self.buyers, self.listings, self.config, cache=True)

    @cached_property
    def prepared(self) -> DataFrame:
        return self.preparation.table.select(*PREPARED_COLUMNS)

    @cached_property
    def flagged(self) -> DataFrame:
        return encode.buyer_flags(self.prepared, self.config)

    # -- features ----------------------------------------------------------
    @cached_property
    def space(self) -> encode.FeatureSpace:
        return encode.fit_feature_space(self.buyers, self.config)

    @cached_property
    def encoded(self) -> DataFrame:
        return encode.encode(self.prepared, self.space)

    @cached_property
    def moments(self) -> encode.Moments:
        encode.check_features_not_null(self.encoded, list(self.config.base_features))
        return encode.feature_moments(self.encoded, self.space.names)

    @cached_property
    def scaled(self) -> DataFrame:
        return self.encoded.withColumn(
            "scaled", encode.standardize(F.col("features"), self.moments)
        )

    @cached_property
    def scaled_stable(self) -> DataFrame:
        """The scaled table written to the shared folder: model fits read its
        vectors many times and must not recompute the joins."""
        return staged(self.scaled, "scaled-buyers")

    # -- stand-in segments ---------------------------------------------------
    @cached_property
    def standin(self) -> DataFrame:
        return profile.standin_clusters(self.flagged)

    @cached_property
    def standin_profile(self) -> DataFrame:
        return profile.segment_profile(self.standin, "cluster", self.config)

    @cached_property
    def standin_names(self) -> DataFrame:
        return profile.name_segments(self.standin_profile, self.config)

    @cached_property
    def standin_labeled(self) -> DataFrame:
        return profile.attach_labels(self.standin, self.standin_names)

    @cached_property
    def standin_summary(self) -> DataFrame:
        return profile.named_summary(self.standin_profile, self.standin_names)

    @cached_property
    def scaled_standin(self) -> DataFrame:
        """Scaled rows with the stand-in cluster and its name."""
        return profile.attach_labels(
            profile.standin_clusters(self.scaled_stable), self.standin_names
        )
