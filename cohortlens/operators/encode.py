"""Feature encoding: flags, ordinal codes, one-hot levels, the feature vector,
its moments and standardisation.

Vocabularies are fitted with one distinct-value aggregation each and come back
to the driver as short sorted lists (the same thing ``StringIndexer.fit`` does),
capped by ``max_levels``; the per-row encoding then runs as JVM expressions.
The feature vector is an ``array<double>``, which keeps wide rows inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, SegmentationConfig
from cohortlens.functions.numeric import double_array
from cohortlens.functions.text import equals_flag, in_flag

FLAG_COLUMNS = ("purpose_enc", "loan_enc", "corp_enc", "high_income_country")


def flag_equals(df: DataFrame, rules: dict[str, tuple[str, str]]) -> DataFrame:
    """Adds 0/1 columns: ``{out: (column, value)}``, exact comparison, null gives 0."""
    return df.withColumns({out: equals_flag(F.col(c), v) for out, (c, v) in rules.items()})


def flag_in(df: DataFrame, column: str, values: Sequence[str], out: str) -> DataFrame:
    """Adds a 0/1 column: 1 when ``column`` is one of ``values``."""
    return df.withColumn(out, in_flag(F.col(column), values))


def buyer_flags(df: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Investment purpose, loan, company and high-income-country flags."""
    flagged = flag_equals(df, {
        "purpose_enc": ("acquisition_purpose", config.investment_value),
        "loan_enc": ("loan_applied", config.loan_value),
        "corp_enc": ("client_type", config.company_value),
    })
    return flag_in(flagged, "country", config.high_income_countries, "high_income_country")


def sorted_levels(df: DataFrame, column: str, max_levels: int) -> list[str]:
    """Distinct non-null values of ``column`` in code-point order.

    Raises when there are more than ``max_levels``: one-hot columns must stay
    a bounded width.
    """
    rows = (
        df.where(F.col(column).isNotNull())
        .select(column).distinct()
        .orderBy(column)
        .limit(max_levels + 1)
        .collect()
    )
    if len(rows) > max_levels:
        raise ValueError(f"column {column!r} has more than {max_levels} distinct values")
    return [r[0] for r in rows]


def ordinal_codes(levels: Sequence[str]) -> dict[str, int]:
    """0-based positions of sorted levels."""
    return {v: i for i, v in enumerate(levels)}


def ordinal_encode(col: Column, levels: Sequence[str]) -> Column:
    """Code of ``col`` among ``levels``; null (or an unseen value) gets ``len(levels)``."""
    if not levels:
        return F.lit(0)
    pairs = []
    for v, i in ordinal_codes(levels).items():
        pairs += [F.lit(v), F.lit(i)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(len(levels))).cast("int")


def level_table(df: DataFrame, sources: dict[str, str]) -> DataFrame:
    """(source, level, position) for the distinct non-null values of each
    column in ``sources`` (column -> feature prefix), computed in Spark."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("source"), F.col(c).alias("level")) for c in sources
    ])
    levels = (
        df.select(F.explode(cells).alias("x")).select("x.*")
        .where(F.col("level").isNotNull())
        .distinct()
    )
    position = F.row_number().over(Window.partitionBy("source").orderBy("level")) - 1
    prefix = F.create_map(*[x for c, p in sources.items() for x in (F.lit(c), F.lit(p))])
    return levels.select(
        "source", "level", position.cast("int").alias("position"),
        (position > 0).alias("kept"),
        F.concat(F.element_at(prefix, F.col("source")), F.col("level")).alias("feature"),
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted encoding: gender vocabulary and the kept one-hot levels."""

    gender_levels: tuple[str, ...]
    region_levels: tuple[str, ...]
    channel_levels: tuple[str, ...]
    config: SegmentationConfig = DEFAULT_CONFIG

    @property
    def kept_regions(self) -> tuple[str, ...]:
        return self.region_levels[1:]

    @property
    def kept_channels(self) -> tuple[str, ...]:
        return self.channel_levels[1:]

    @property
    def names(self) -> list[str]:
        return (
            list(self.config.base_features)
            + [self.config.region_prefix + v for v in self.kept_regions]
            + [self.config.channel_prefix + v for v in self.kept_channels]
        )

    @property
    def width(self) -> int:
        return len(self.names)


def fit_feature_space(prepared: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG):
    """Fits the vocabularies of gender, region and referral channel."""
    return FeatureSpace(
        gender_levels=tuple(sorted_levels(prepared, "gender", config.max_levels)),
        region_levels=tuple(sorted_levels(prepared, "region", config.max_levels)),
        channel_levels=tuple(sorted_levels(prepared, "referral_channel", config.max_levels)),
        config=config,
    )


def with_gender_code(df: DataFrame, space: FeatureSpace, out: str = "gender_enc") -> DataFrame:
    return df.withColumn(out, ordinal_encode(F.col("gender"), space.gender_levels))


def _required(col_name: str) -> Column:
    c = F.col(col_name)
    return F.when(
        c.isNull(), F.raise_error(F.lit(f"feature column {col_name} is null"))
    ).otherwise(c).cast("double")


def feature_vector(space: FeatureSpace) -> Column:
    """The feature ``array<double>`` of an encoded row (flags and gender code present).

    A null base feature stops the job with an error naming the column.
    """
    cfg = space.config
    base = [_required(c) for c in cfg.base_features]
    regions = [F.col("region").eqNullSafe(F.lit(v)).cast("double") for v in space.kept_regions]
    channels = [
        F.col("referral_channel").eqNullSafe(F.lit(v)).cast("double") for v in space.kept_channels
    ]
    return F.array(*base, *regions, *channels)


def check_features_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Fails early, naming the first column that holds a null, before any rows are produced."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = [c for c in columns if row[c]]
    if bad:
        raise ValueError(f"feature column {bad[0]} is null in {row[bad[0]]} rows")


def encode(prepared: DataFrame, space: FeatureSpace) -> DataFrame:
    """Prepared rows with flags, gender code and the ``features`` vector."""
    flagged = with_gender_code(buyer_flags(prepared, space.config), space)
    return flagged.withColumn("features", feature_vector(space))


@dataclass(frozen=True)
class Moments:
    """Per-feature mean and population standard deviation."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]


def _element_moments(df: DataFrame, col: str) -> DataFrame:
    """(position, mean, std) per vector element: the vector is exploded to
    (position, value) and grouped by position, so each task combines its rows
    into one partial row per element before the shuffle."""
    return (
        df.select(F.posexplode(F.col(col)).alias("position", "x"))
        .groupBy("position")
        .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    )


def feature_moments(df: DataFrame, names: Sequence[str], col: str = "features") -> Moments:
    """Mean and population deviation of each vector element, in one aggregation
    job; only one row per element reaches the driver."""
    rows = {r["position"]: r for r in _element_moments(df, col).collect()}

    def value(i: int, field: str) -> float:
        r = rows.get(i)
        return float(r[field]) if r is not None and r[field] is not None else 0.0

    means = tuple(value(i, "mean") for i in range(len(names)))
    stds = tuple(value(i, "std") for i in range(len(names)))
    return Moments(tuple(names), means, stds)


def moments_table(df: DataFrame, names: Sequence[str], col: str = "features") -> DataFrame:
    """(position, name, mean, std) per vector element, as one lazy aggregation."""
    name_of = F.array(*[F.lit(n) for n in names])
    return _element_moments(df, col).select(
        F.col("position").cast("int").alias("position"),
        F.element_at(name_of, F.col("position") + 1).alias("name"),
        "mean", "std",
    )


def standardize(col: Column, moments: Moments) -> Column:
    """(x - mean) / std element-wise with population deviations; a constant
    feature (std 0) becomes 0."""
    means = double_array(moments.means)
    stds = double_array(moments.stds)
    return F.transform(
        col,
        lambda x, i: F.when(F.element_at(stds, i + 1) == 0.0, F.lit(0.0)).otherwise(
            (x - F.element_at(means, i + 1)) / F.element_at(stds, i + 1)
        ),
    )
