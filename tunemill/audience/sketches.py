"""Approximate aggregations using sketches that are built per task and merged cheaply."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions import measures
from tunemill.functions.dates import utc_day, year_and_month

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB.
HLL_PRECISION = 14

DURATION_PERCENTILES = (10, 50, 90, 99)


def build_daily_listener_sketches(
    plays: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Return the exact play count and an HLL ``sketch`` of listeners per artist and ``day``."""
    # Hash the ID first because HLL sketches ignore empty strings, which are valid IDs.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), precision).alias("sketch")
    return plays.groupBy("artist_id", utc_day("listened_at").alias("day")).agg(
        measures.plays(), sketch
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Return each artist's plays and estimated listeners by month (``YYYY-MM``) and for ``all`` days.

    Filter the sketches by day first to get the reach of any other period.
    """
    periods = F.array(F.date_format("day", "yyyy-MM"), F.lit("all"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners")
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("artist_id", "period")
        .agg(*measures.sum_columns("plays"), estimate)
    )


def estimate_duration_percentiles(
    plays: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate play duration percentiles per artist and source, within ``rank_error`` in rank."""
    quantiles = [percentile / 100 for percentile in DURATION_PERCENTILES]
    estimates = F.percentile_approx("duration_ms", quantiles, math.ceil(1 / rank_error))
    return (
        plays.filter(F.col("duration_ms").isNotNull())
        .groupBy("artist_id", "source")
        .agg(measures.plays(), estimates.alias("found"))
        .withColumns(
            {f"p{p}_ms": F.col("found")[i] for i, p in enumerate(DURATION_PERCENTILES)}
        )
        .drop("found")
    )


def find_heavy_hitter_tracks(
    plays: DataFrame, min_share: float = 0.002, max_error: float = 0.00025
) -> DataFrame:
    """Return all tracks with at least ``min_share`` of a month's plays.

    No track below ``min_share - max_error`` is returned. Each task keeps one frequent-items
    sketch per month, so the long tail of tracks is never shuffled. ``plays`` is never
    underestimated, and is overestimated by at most ``max_error`` of the month's plays.
    """
    # The sketch's count error is at most 3.5 / sketch_size of the total item count.
    top_k = math.ceil(1 / (min_share - max_error))
    sketch_size = math.ceil(3.5 / max_error)
    monthly_top_tracks = plays.groupBy(*year_and_month(utc_day("listened_at"))).agg(
        F.expr(f"approx_top_k(track_id, {top_k}, {sketch_size}) AS leaders"),
        F.count("*").alias("month_plays"),
    )
    candidates = monthly_top_tracks.select(
        "year", "month", F.inline("leaders").alias("track_id", "plays"), "month_plays"
    )
    return candidates.filter(F.col("plays") / F.col("month_plays") >= min_share)
