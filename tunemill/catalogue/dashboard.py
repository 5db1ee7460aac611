"""Per-artist dashboard metrics combining catalogue, chart and listening data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.catalogue.marts import AUDIO_FEATURE_COLUMNS, weighted_mean
from tunemill.catalogue.merge import Catalogue
from tunemill.functions import measures
from tunemill.functions.dates import utc_day
from tunemill.functions.numbers import percent, sum_or_zero
from tunemill.sources.scratch import materialize


def _compute_engagement_metrics(plays: DataFrame) -> DataFrame:
    """Compute plays, completion rate and DAU/MAU ratio (active days only) per ``primary_artist``.

    Each listener-month is aggregated to a bitmask of active days, used for both DAU and MAU.
    """
    day = utc_day("listened_at")
    totals = measures.sum_columns("plays", "completed_plays")
    return (
        plays.groupBy("primary_artist", F.trunc(day, "month").alias("month"), "user_id")
        .agg(
            measures.plays(),
            measures.completed_plays(),
            measures.active_days_bitmask(F.dayofmonth(day)),
        )
        .groupBy("primary_artist", "month")
        .agg(
            *totals,
            F.sum(F.bit_count("days")).alias("daily"),
            (F.count("*") * F.bit_count(F.bit_or("days"))).alias("monthly"),
        )
        .groupBy("primary_artist")
        .agg(
            F.sum("plays").alias("plays"),
            percent(F.sum("completed_plays"), F.sum("plays")).alias("completion_rate"),
            percent(F.sum("daily"), F.sum("monthly")).alias("dau_mau_ratio"),
        )
    )


def compute_artist_metrics(
    catalogue: Catalogue, roster: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return one row of metrics per primary artist in the catalogue, including those with no plays.

    Means and ``total_streams`` describe the merged table and are not rounded. Each play of an
    artist's selected tracks is counted once. Both rates are null for artists with no plays.
    """
    tracks = materialize(catalogue.weighted())
    profile = tracks.groupBy("primary_artist").agg(
        weighted_mean("popularity").alias("avg_popularity"),
        sum_or_zero("chart_streams").alias("total_streams"),
        *(weighted_mean(name).alias(f"avg_{name}") for name in AUDIO_FEATURE_COLUMNS),
    )
    roster_names = roster.select(F.lower("roster_name").alias("tracked")).distinct()
    engagement = _compute_engagement_metrics(
        plays.join(tracks.select("track_id", "primary_artist"), "track_id")
    )
    return (
        profile.join(engagement, "primary_artist", "left")
        .join(roster_names, F.lower("primary_artist") == F.col("tracked"), "left")
        .select(
            "primary_artist",
            F.col("tracked").isNotNull().alias("on_roster"),
            *profile.columns[1:],
            F.zeroifnull("plays").alias("plays"),
            "completion_rate",
            "dau_mau_ratio",
        )
    )
