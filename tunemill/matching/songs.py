"""Match songs across misspelt titles and multiple track ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.catalogue.cleaning import standardize_listings
from tunemill.catalogue.merge import Catalogue
from tunemill.functions.text import comparable, match_key, primary_artist
from tunemill.operators.graphs import connected_components, build_star_edges
from tunemill.operators.joins import join_aggregate
from tunemill.operators.spelling import find_fuzzy_matches
from tunemill.sources.scratch import materialize


def _with_match_keys(df: DataFrame, title_col: str) -> DataFrame:
    return df.withColumns(
        {
            "artist": comparable(F.col("primary_artist")),
            title_col: comparable(F.col("track_name")),
        }
    )


def match_misspelt_entries(catalogue: Catalogue) -> DataFrame:
    """Fuzzy-match each unmatched chart entry to the same artist's track with the closest title.

    Entries with no close match are dropped. Each distinct title is compared once, regardless of
    how many tracks or entries share it.
    """
    songs = materialize(
        _with_match_keys(catalogue.tracks, "title")
        .groupBy("match_key", "artist", "title")
        .agg(
            F.count("track_id").alias("tracks"),
            F.min("track_id").alias("track_id"),
            F.min_by("track_name", "track_id").alias("track_name"),
        )
    )
    unmatched = materialize(
        _with_match_keys(
            catalogue.chart.join(songs, "match_key", "left_anti"), "charted"
        ).select(
            "line_no", F.col("track_name").alias("chart_title"), "artist", "charted"
        )
    )
    songs = songs.filter("tracks > 0")
    best_matches = (
        find_fuzzy_matches(unmatched, songs, "charted", "title", scope=["artist"])
        .join(songs, ["artist", "title"])
        .groupBy("artist", "charted")
        .agg(
            F.min(F.struct("edits", "track_id", "track_name")).alias("best"),
            F.sum("tracks").alias("candidates"),
        )
    )
    return join_aggregate(unmatched, best_matches, ["artist", "charted"]).select(
        "line_no",
        "chart_title",
        "best.track_id",
        "best.track_name",
        "best.edits",
        "candidates",
    )


def group_tracks_into_songs(listings: DataFrame) -> DataFrame:
    """Assign each track a ``song_id``: the minimum track id in its connected component.

    Tracks are connected when they share a title and primary artist.
    """
    key = match_key(F.col("track_name"), primary_artist(F.col("artists"))).alias(
        "match_key"
    )
    valid_listings = standardize_listings(listings).dropna(
        subset=["track_id", "artists", "track_name"]
    )
    track_keys = materialize(valid_listings.select("track_id", key).distinct())
    songs = connected_components(build_star_edges(track_keys, "track_id", "match_key"))
    return songs.toDF("track_id", "song_id", "group_size")
