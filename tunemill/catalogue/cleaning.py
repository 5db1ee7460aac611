"""Clean raw track listings and chart entries and cast their string fields to typed columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import (
    MS_PER_MINUTE,
    parse_counter,
    parse_number,
    true_unless_denied,
    whole_or_zero,
)
from tunemill.functions.text import null_if_missing
from tunemill.operators.groups import first_per_key
from tunemill.schemas import AUDIO_FEATURES, LISTING_FIELDS

LINE_ORDER_COLUMNS = ("line_no",)

# Listing defaults, applied only when the whole column is missing from the source.
MISSING_COLUMN_DEFAULTS = {"explicit": "false", "duration_ms": "0"}

# A chart column is a counter if its name contains one of these.
COUNTER_KEYWORDS = ("stream", "view", "like")

COMPLETENESS_PREDICATE = "artists IS NOT NULL AND track_name IS NOT NULL"

_LISTING_TEXT_COLUMNS = (
    "track_id",
    "artists",
    "album_name",
    "track_name",
    "track_genre",
)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names and replace spaces with underscores."""
    return df.toDF(*(name.lower().replace(" ", "_") for name in df.columns))


def _require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    if missing := sorted(set(required) - set(df.columns)):
        raise ValueError(f"{dataset_name} lack the column(s) {', '.join(missing)}")


def standardize_listings(
    listings: DataFrame, order: Sequence[str] = LINE_ORDER_COLUMNS
) -> DataFrame:
    """Add missing listing columns and convert missing-value markers in text columns to null."""
    listings = normalize_columns(listings)
    _require_columns(
        listings, ["track_id", "artists", "track_name", *order], "Track listings"
    )
    missing = set(LISTING_FIELDS) - set(listings.columns)
    return (
        listings.withColumns(
            {f: F.lit(MISSING_COLUMN_DEFAULTS.get(f)).cast("string") for f in missing}
        )
        .withColumns(
            {field: null_if_missing(F.col(field)) for field in _LISTING_TEXT_COLUMNS}
        )
        .select(*order, *LISTING_FIELDS)
    )


def first_listings(
    listings: DataFrame, order: Sequence[str] = LINE_ORDER_COLUMNS
) -> DataFrame:
    """Deduplicate by ``track_id``, keeping the first listing. Null IDs count as one track."""
    return first_per_key(standardize_listings(listings, order), ["track_id"], order)


def clean_listings(
    listings: DataFrame, order: Sequence[str] = LINE_ORDER_COLUMNS
) -> DataFrame:
    """Deduplicate listings, drop those missing an artist or title, and cast the columns.

    Deduplication runs before the completeness check, so a later listing never replaces an
    incomplete first one. ``audits.find_dedup_losses`` reports the tracks dropped as a result.
    """
    return cast_listing_columns(
        first_listings(listings, order).filter(COMPLETENESS_PREDICATE)
    )


def cast_listing_columns(listings: DataFrame) -> DataFrame:
    """Cast numeric and boolean columns. Invalid numbers become null, or 0 for popularity."""
    parsed_features = {
        feature: parse_number(F.col(feature)) for feature in AUDIO_FEATURES
    }
    return listings.withColumns(
        {
            "popularity": whole_or_zero(parse_number(F.col("popularity"))),
            "duration_ms": parse_number(F.col("duration_ms")) / MS_PER_MINUTE,
            "explicit": true_unless_denied(F.col("explicit")),
            **parsed_features,
        }
    ).withColumnRenamed("duration_ms", "duration_min")


def clean_chart_entries(
    entries: DataFrame, counter_keywords: Sequence[str] = COUNTER_KEYWORDS
) -> DataFrame:
    """Parse formatted counters and drop entries without a title. Duplicates are kept."""
    entries = normalize_columns(entries)
    _require_columns(entries, ["track"], "Chart entries")
    converted = {}
    for name, data_type in entries.dtypes:
        if data_type == "string":
            is_counter = any(keyword in name for keyword in counter_keywords)
            converted[name] = (parse_counter if is_counter else null_if_missing)(
                F.col(f"`{name}`")
            )
    return entries.withColumns(converted).filter(F.col("track").isNotNull())
