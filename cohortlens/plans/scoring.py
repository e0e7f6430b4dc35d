"""Segments as a saved model: learned once, then applied to buyers it has not seen.

All that a run learns is small: fill values, codes, levels, moments, centres and names.
It is saved as one JSON record. Scoring reads that record and passes over the buyers
once, so what else is scored beside a buyer never changes that buyer's segment.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, SegmentationConfig
from cohortlens.operators import encode, prepare, profile
from cohortlens.operators.kmeans import assign, kmeans
from cohortlens.operators.medians import exact_medians
from cohortlens.plans.stages import BuyerStages
from cohortlens.sources.versions import publish, version_path


@dataclass(frozen=True)
class SegmentModel:
    """``labels`` and ``centres`` go by cluster; ``means`` and ``stds`` by feature."""

    medians: dict[str, float | None]
    gender_levels: list[str]
    region_levels: list[str]
    channel_levels: list[str]
    means: list[float]
    stds: list[float]
    centres: list[list[float]]
    labels: list[str]


def _without_gaps(buyers: DataFrame, satisfaction: float | None) -> DataFrame:
    return buyers.withColumn("satisfaction_score", F.coalesce("satisfaction_score", F.lit(satisfaction).cast("double")))


def learn_segments(spark: SparkSession, buyers: DataFrame, listings: DataFrame,
                   config: SegmentationConfig = DEFAULT_CONFIG) -> SegmentModel:
    """Clusters typed ``buyers`` as the batch run does and keeps what that taught.

    A missing satisfaction score takes the median of the others."""
    satisfaction = exact_medians(buyers, ["satisfaction_score"])["satisfaction_score"]
    stages = BuyerStages(spark, "", config, _without_gaps(buyers, satisfaction), listings)
    scaled = stages.scaled_stable
    fit = kmeans(scaled, "scaled", stages.space.width, config.k, config.n_init, config.seed, config.max_iter)
    names = profile.name_segments(profile.segment_profile(assign(scaled, "scaled", fit.centres), "cluster", config), config)
    return SegmentModel(
        medians={**stages.preparation.medians, "satisfaction": satisfaction},
        gender_levels=list(stages.space.gender_levels), region_levels=list(stages.space.region_levels),
        channel_levels=list(stages.space.channel_levels), means=list(stages.moments.means), stds=list(stages.moments.stds),
        centres=[list(c) for c in fit.centres], labels=[r["label"] for r in names.orderBy("cluster").collect()],
    )


def save_model(spark: SparkSession, model: SegmentModel, root: str) -> int:
    """Publishes the model under ``root`` and returns its version."""
    record = spark.createDataFrame([(json.dumps(asdict(model)),)], "value string").coalesce(1)
    return publish(spark, root, record.write.text)


def load_model(spark: SparkSession, root: str, version: int | None = None) -> SegmentModel:
    """A published model, the newest by default."""
    return SegmentModel(**json.loads(spark.read.text(version_path(spark, root, version)).first()["value"]))


def score_buyers(buyers: DataFrame, listings: DataFrame, model: SegmentModel,
                 config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Prepared rows of typed ``buyers`` with ``cluster``, ``sq_distance`` to its centre and
    ``cluster_label``, one for each row.

    A region or channel that the model does not know counts as none of those it knows; an
    unknown gender gets the next free code."""
    space = encode.FeatureSpace(tuple(model.gender_levels), tuple(model.region_levels), tuple(model.channel_levels), config)
    moments = encode.Moments(tuple(space.names), tuple(model.means), tuple(model.stds))
    given = _without_gaps(buyers, model.medians["satisfaction"])
    prepared = prepare.prepare_buyers(given, listings, config, medians=model.medians).table
    scaled = encode.encode(prepared, space).withColumn("scaled", encode.standardize(F.col("features"), moments))
    labels = F.array(*[F.lit(label) for label in model.labels])
    return assign(scaled, "scaled", model.centres).withColumn("cluster_label", F.get(labels, F.col("cluster")))
