"""Summary statistics for audio features by genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.ordered import exact_medians
from tunemill.schemas import AUDIO_FEATURES
from tunemill.sources.scratch import materialize

# Groups with absolute values above the threshold are scaled down to avoid overflow when squaring.
LARGE_VALUE_THRESHOLD = 1e100
LARGE_VALUE_SCALE = 2.0**600


def _compute_moments(scale: float) -> Column:
    scaled_value = F.col("value") / scale
    # In ANSI mode, Spark's corr raises an error when either column is constant.
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("popularity") < F.max("popularity")
    )
    correlation = F.try_divide(
        F.covar_pop(scaled_value, "popularity"),
        F.stddev_pop(scaled_value) * F.stddev_pop("popularity"),
    )
    return F.struct(
        (F.avg(scaled_value) * scale).alias("mean_value"),
        (F.stddev_samp(scaled_value) * scale).alias("std_dev"),
        F.when(has_variance, correlation).alias("popularity_corr"),
    )


def profile_audio_features(cleaned_tracks: DataFrame) -> DataFrame:
    """Compute mean, exact median, stddev and correlation with popularity per genre and feature."""
    keys = ["genre", "feature"]
    tracks = cleaned_tracks.select(
        F.lower("track_genre").alias("genre"), "popularity", *AUDIO_FEATURES
    )
    feature_values = (
        materialize(tracks.filter(F.col("genre").isNotNull()))
        .unpivot(["genre", "popularity"], list(AUDIO_FEATURES), "feature", "value")
        .filter(F.col("value").isNotNull())
    )
    moments_expr = F.when(
        F.max(F.abs("value")) > LARGE_VALUE_THRESHOLD,
        _compute_moments(LARGE_VALUE_SCALE),
    ).otherwise(_compute_moments(1.0))
    moments = (
        feature_values.groupBy(*keys)
        .agg(F.count("*").alias("tracks"), moments_expr.alias("measured"))
        .select(*keys, "tracks", "measured.*")
    )
    return moments.join(
        exact_medians(feature_values, keys, "value", "median_value"), keys
    ).select(
        *keys, "tracks", "mean_value", "median_value", "std_dev", "popularity_corr"
    )
