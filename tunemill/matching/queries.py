"""Matching jobs that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill.catalogue.merge import Catalogue
from tunemill.matching.artists import extract_credits, resolve_credits
from tunemill.matching.songs import match_misspelt_entries, group_tracks_into_songs
from tunemill.sources.tables import InputTables


def chart_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match chart entries missed by the merge to tracks within one or two edits."""
    return match_misspelt_entries(Catalogue.of(InputTables(spark, data_dir)))


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track ids into songs so that a song's chart plays are not double-counted."""
    return group_tracks_into_songs(InputTables(spark, data_dir).listings)


def artist_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name credited in the catalogue or chart with its artist id and match method."""
    tables = InputTables(spark, data_dir)
    credits = extract_credits(tables.listings, tables.chart)
    return resolve_credits(credits, tables.artists, tables.snapshots, tables.tracks)
