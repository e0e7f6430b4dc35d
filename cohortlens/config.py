"""Settings of the buyer segmentation workflow.

Every buyer-specific constant lives here so that operators stay generic: they
take column names and values as arguments, and the workflow passes this
configuration down.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text values that stand for a missing value in delimited source files.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A",
)

# Countries flagged as high-income buyers' home markets.
HIGH_INCOME_COUNTRIES: tuple[str, ...] = (
    "USA", "UK", "Germany", "France", "Australia", "Canada", "Belgium", "Denmark",
)

# Segment names given by average-price rank, highest price first.
PRICE_RANK_NAMES: tuple[str, ...] = (
    "Global Investors", "Luxury Investors", "First-Time Buyers", "Corporate Buyers",
)

# Order in which unused names are handed out when a name is already taken.
FALLBACK_NAMES: tuple[str, ...] = (
    "Global Investors", "First-Time Buyers", "Corporate Buyers", "Luxury Investors",
)

# Name given to the segment with the most companies, and to the one with the most loans.
COMPANY_SEGMENT_NAME = "Corporate Buyers"
LOAN_SEGMENT_NAME = "First-Time Buyers"

# The numeric buyer features, in vector order, ahead of the region and channel dummies.
BASE_FEATURES: tuple[str, ...] = (
    "age", "satisfaction_score", "num_properties", "avg_sale_price",
    "total_investment", "avg_sqft", "purpose_enc", "loan_enc", "corp_enc",
    "gender_enc", "high_income_country",
)


@dataclass(frozen=True)
class SegmentationConfig:
    """Parameters of one segmentation run."""

    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    as_of: str = "2024-01-01"
    min_age: float = 18.0
    max_age: float = 90.0
    investment_value: str = "Investment"
    loan_value: str = "Yes"
    company_value: str = "Company"
    high_income_countries: tuple[str, ...] = HIGH_INCOME_COUNTRIES
    price_rank_names: tuple[str, ...] = PRICE_RANK_NAMES
    fallback_names: tuple[str, ...] = FALLBACK_NAMES
    company_segment_name: str = COMPANY_SEGMENT_NAME
    loan_segment_name: str = LOAN_SEGMENT_NAME
    base_features: tuple[str, ...] = BASE_FEATURES
    region_prefix: str = "reg_"
    channel_prefix: str = "ch_"
    # Largest vocabulary a one-hot encoded column may have before the run stops.
    max_levels: int = 5000
    k: int = 4
    k_range: tuple[int, ...] = field(default_factory=lambda: tuple(range(2, 9)))
    n_init: int = 15
    seed: int = 42
    max_iter: int = 300
    # Rows whose silhouette the k sweep averages, drawn at random; each is compared with all rows.
    silhouette_anchors: int = 20_000
    sample_size: int = 300
    max_leaves: int = 300
    cut_fraction: float = 0.6
    top_countries: int = 15
    top_country_breakdown: int = 10

    @property
    def segment_names(self) -> tuple[str, ...]:
        return self.price_rank_names


DEFAULT_CONFIG = SegmentationConfig()
