"""The four catalogue marts and the run summary. All of them describe the merged table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.catalogue.merge import Catalogue
from tunemill.functions.numbers import round_half_even, sum_or_zero
from tunemill.functions.text import comparable
from tunemill.operators.groups import top_per_key, union_all

TOP_TRACKS_LIMIT = 50

AUDIO_FEATURE_COLUMNS = ("danceability", "energy", "valence", "tempo")


def weighted_mean(column: str) -> Column:
    """Return a column's weighted mean over ``weighted`` tracks, equal to its merged-table mean."""
    value = F.col(column).cast("double")
    weight = F.col("weight")
    return F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))


def _count_and_means(*columns: str, places: int) -> list[Column]:
    means = (
        round_half_even(weighted_mean(name), places).alias(f"avg_{name}")
        for name in columns
    )
    return [F.sum("weight").alias("track_count"), *means]


def _popularity_sort_order() -> list[Column]:
    return [F.desc("popularity"), F.asc_nulls_last("track_id")]


def top_tracks(catalogue: Catalogue, count: int = TOP_TRACKS_LIMIT) -> DataFrame:
    """Return the ``count`` most popular merged rows, in rank order.

    Only the top tracks and their top chart entries can qualify, so both are limited before the join.
    """
    plays_desc = F.desc_nulls_last("platform_streams")
    entries = catalogue.chart.select("match_key", "platform_streams")
    return (
        catalogue.tracks.orderBy(*_popularity_sort_order())
        .limit(count)
        .join(
            top_per_key(entries, ["match_key"], [plays_desc], count),
            "match_key",
            "left",
        )
        .orderBy(*_popularity_sort_order(), plays_desc)
        .limit(count)
        .select(
            "track_name",
            "primary_artist",
            "popularity",
            "platform_streams",
            *AUDIO_FEATURE_COLUMNS,
            "track_genre",
        )
    )


def artist_profile(catalogue: Catalogue) -> DataFrame:
    """Aggregate row count, mean popularity and audio features, and chart plays per primary artist.

    Results are sorted by chart plays, descending.
    """
    total_streams = round_half_even(sum_or_zero("chart_streams"), 3).alias(
        "total_streams"
    )
    return (
        catalogue.weighted()
        .groupBy("primary_artist")
        .agg(
            *_count_and_means("popularity", *AUDIO_FEATURE_COLUMNS, places=3),
            total_streams,
        )
        .orderBy(F.desc("total_streams"), "primary_artist")
    )


def genre_profile(catalogue: Catalogue) -> DataFrame:
    """Aggregate row count and mean popularity, danceability and energy per unnormalized genre."""
    return (
        catalogue.weighted()
        .filter(F.col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(*_count_and_means("popularity", "danceability", "energy", places=3))
        .orderBy("track_genre")
    )


def explicit_analysis(catalogue: Catalogue) -> DataFrame:
    """Aggregate row count and mean popularity per primary artist and ``explicit`` flag."""
    keys = ["primary_artist", "explicit"]
    aggregations = _count_and_means("popularity", places=2)
    return catalogue.weighted().groupBy(*keys).agg(*aggregations).orderBy(*keys)


MARTS = {
    "mart_top_tracks": top_tracks,
    "mart_artist_profile": artist_profile,
    "mart_genre_profile": genre_profile,
    "mart_explicit_analysis": explicit_analysis,
}


def compute_artist_chart_plays(catalogue: Catalogue) -> DataFrame:
    """Return each charted artist's plays deduplicated by song, alongside the merged table's total.

    Each song contributes its maximum play count, however many track IDs or chart entries it has.
    Artist names are grouped ignoring case and leading or trailing whitespace.
    """
    artist = comparable(F.col("primary_artist")).alias("artist")
    songs = catalogue.tracks.groupBy("match_key", artist).count()
    return (
        songs.join(catalogue.chart_totals().filter("counted_rows > 0"), "match_key")
        .groupBy("artist")
        .agg(
            F.count("*").alias("songs"),
            F.sum("peak_streams").alias("chart_plays"),
            F.sum(F.col("count") * F.col("chart_streams")).alias("merged_plays"),
        )
    )


def build_run_summary(catalogue: Catalogue) -> DataFrame:
    """Summarize size, coverage, plays, top track and top artist in one row, even for empty input."""
    totals = catalogue.weighted().agg(
        sum_or_zero("weight").alias("track_rows"),
        sum_or_zero("counted_rows").alias("matched_rows"),
        F.count_distinct("primary_artist").alias("artist_count"),
        sum_or_zero("chart_streams").alias("total_streams"),
    )
    top_track = catalogue.tracks.orderBy(*_popularity_sort_order()).limit(1)
    top_artist = artist_profile(catalogue).limit(1)
    summary_parts = union_all(
        [
            totals,
            top_track.selectExpr(
                "track_name AS top_track_name",
                "primary_artist AS top_track_artist",
                "popularity AS top_track_popularity",
            ),
            top_artist.selectExpr(
                "primary_artist AS top_artist",
                "track_count AS top_artist_tracks",
                "avg_popularity AS top_artist_avg_popularity",
            ),
        ]
    )
    return summary_parts.agg(
        *(F.max(name).alias(name) for name in summary_parts.columns)
    )
