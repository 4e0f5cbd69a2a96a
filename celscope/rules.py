"""Business rules for the catalogue: labels, bands, lookup tables and report defaults."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Band(NamedTuple):
    """A labelled bucket for values up to ``upper``. The first matching band applies."""

    label: str
    upper: float = math.inf
    includes_upper: bool = True


UNKNOWN = "Unknown"
ALL_TYPES = "All"

# Ages use a fixed reference year so that results do not depend on the run date.
CURRENT_YEAR = 2026

# Strings treated as null. They are matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Release eras by year, oldest first.
ERAS = (
    Band("Classic (Pre-2000)", 2000, includes_upper=False),
    Band("Golden Age (2000-2010)", 2010),
    Band("Modern (2011-2020)", 2020),
    Band("Current (2021+)"),
)

# Watch time categories by total hours. Upper bounds are inclusive, regardless of the label text.
BINGE_BANDS = (
    Band(UNKNOWN, 0),
    Band("Quick Watch (< 2h)", 2),
    Band("Weekend Watch (2-5h)", 5),
    Band("Week Binge (5-13h)", 13),
    Band("Standard Series (13-50h)", 50),
    Band("Long Commitment (50+ h)"),
)

# Source material classes and their keywords. The first matching class takes precedence,
# so visual novels and picture books are classified as "Printed Text".
SOURCE_KEYWORDS = {
    "Printed Text": ("manga", "novel", "book", "4-koma"),
    "Digital/Game": ("game",),
    "Original": ("original",),
    "Other Media": ("music", "radio"),
}
OTHER_SOURCE = "Other"

# Typical minutes per episode, looked up by exact match on type.
EPISODE_MINUTES = {
    "TV": 24,
    "Movie": 90,
    "OVA": 25,
    "ONA": 25,
    "Special": 20,
    "Music": 4,
    "TV Short": 5,
    "CM": 1,
    "PV": 2,
}
DEFAULT_EPISODE_MINUTES = 24

# Top-tier studios, matched case-insensitively.
TOP_TIER_STUDIOS = (
    "Madhouse",
    "Ufotable",
    "Kyoto Animation",
    "MAPPA",
    "Bones",
    "Studio Ghibli",
    "Wit Studio",
    "Production I.G",
)

# Columns included in each report, in display order.
SCALING_FEATURES = (
    "score",
    "members",
    "favorites",
    "episodes",
    "engagement_ratio",
    "completion_ratio",
    "drop_rate",
)
PROFILED_COLUMNS = ("score", "year", "year_clean", "episodes", "members", "favorites")
CORRELATED_COLUMNS = (
    "score",
    "scored_by",
    "members",
    "favorites",
    "episodes",
    "rank",
    "popularity",
    "watching",
    "completed",
    "dropped",
)
EXPLORER_COLUMNS = (
    "title",
    "type",
    "score",
    "episodes",
    "year_clean",
    "members",
    "engagement_ratio",
    "completion_ratio",
    "drop_rate",
    "binge_category",
)

# Default filter ranges used when the catalogue has no scores or no years.
FALLBACK_SCORE_RANGE = (0.0, 10.0)
FALLBACK_YEAR_RANGE = (1960, CURRENT_YEAR)

# Report sizes and minimum sample size thresholds.
TOP_N = 12
MIN_SCORED_TITLES = 10
SAMPLE_SIZE = 2000
SEED = 42
HISTOGRAM_BINS = 40
TREND_POINTS = 100
MIN_CORRELATION_VALUES = 25
MIN_CORRELATION_PERCENT = 10


@dataclass(frozen=True, eq=False)
class FeatureRules:
    """Configuration for derived features, for catalogues that need to override the defaults above.

    ``date_formats`` are fallback Spark datetime patterns for start dates that are not ``YYYY-MM-DD``.
    """

    current_year: int = CURRENT_YEAR
    date_formats: Sequence[str] = ()
    binge_bands: Sequence[Band] = BINGE_BANDS
    top_tier_studios: Sequence[str] = TOP_TIER_STUDIOS
    source_keywords: Mapping[str, Sequence[str]] = field(
        default_factory=SOURCE_KEYWORDS.copy
    )
    episode_minutes: Mapping[str, float] = field(default_factory=EPISODE_MINUTES.copy)


DEFAULT_FEATURE_RULES = FeatureRules()
