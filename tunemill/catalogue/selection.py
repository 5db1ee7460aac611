"""Filters that select which tracks and chart entries to include in the catalogue."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.catalogue.roster import Roster
from tunemill.functions.numbers import parse_integer
from tunemill.functions.text import primary_artist

# Default genres to include; can be overridden per run.
TRACKED_GENRES = ("hip-hop", "uk-rap", "grime", "afroswing", "trap")

# Output columns for selected tracks.
TRACK_COLUMNS = (
    "track_id",
    "primary_artist",
    "track_name",
    "album_name",
    "popularity",
    "duration_min",
    "explicit",
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "valence",
    "tempo",
    "track_genre",
)

_OPTIONAL_CHART_COLUMNS = {
    "artist": "string",
    "platform_streams": "double",
    "release_date": "string",
    "released_year": "string",
}


@dataclass(frozen=True)
class Selection:
    """Selects tracks that are in a tracked genre or credit a roster artist, even as a guest."""

    roster: Roster
    genres: Sequence[str] = TRACKED_GENRES

    def with_tests(self, tracks: DataFrame) -> DataFrame:
        """Add the flags ``by_genre`` and ``by_roster``, which are never null."""
        is_tracked_genre = F.lower("track_genre").isin(
            [genre.lower() for genre in self.genres]
        )
        tracks = tracks.withColumn(
            "by_genre", F.coalesce(is_tracked_genre, F.lit(False))
        )
        return self.roster.with_flag(tracks, "artists", "by_roster")

    def tracks(self, cleaned_tracks: DataFrame) -> DataFrame:
        """Return one row per track matching the genre or roster filter, with its primary artist."""
        return (
            self.with_tests(cleaned_tracks)
            .filter("by_genre OR by_roster")
            .withColumn("primary_artist", primary_artist(F.col("artists")))
            .select(*TRACK_COLUMNS)
        )

    def chart(self, cleaned_entries: DataFrame) -> DataFrame:
        """Return the cleaned chart entries that credit a roster artist.

        Entries from a source with no artist column cannot be matched, so they are all kept.
        """
        input_columns = cleaned_entries.columns
        defaults = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _OPTIONAL_CHART_COLUMNS.items()
        }
        defaults["has_artist"] = F.lit("artist" in input_columns)
        cleaned_entries = cleaned_entries.withColumns(
            {n: v for n, v in defaults.items() if n not in input_columns}
        )
        return (
            self.roster.with_flag(cleaned_entries, "artist", "by_roster")
            .filter("by_roster OR NOT has_artist")
            .select(
                *(["line_no"] if "line_no" in input_columns else []),
                F.col("track").alias("track_name"),
                primary_artist(F.col("artist")).alias("primary_artist"),
                "platform_streams",
                "release_date",
                parse_integer(F.trim("released_year")).alias("released_year"),
            )
        )
