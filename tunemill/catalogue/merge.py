"""Join selected tracks to selected chart entries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.catalogue.cleaning import (
    LINE_ORDER_COLUMNS,
    clean_chart_entries,
    clean_listings,
)
from tunemill.catalogue.roster import Roster
from tunemill.catalogue.selection import TRACKED_GENRES, Selection
from tunemill.functions.numbers import sum_or_zero
from tunemill.functions.text import match_key
from tunemill.operators.joins import join_aggregate, left_join_many_to_many
from tunemill.session import run_concurrently
from tunemill.sources.scratch import materialize
from tunemill.sources.tables import InputTables


@dataclass(frozen=True)
class Catalogue:
    """The selected tracks and chart entries, each with the join key ``match_key``.

    The join is many-to-many, so the merged table has one row per matching pair. Only that table
    needs the row-level join; all of its aggregates are computed from ``weighted``.
    """

    tracks: DataFrame
    chart: DataFrame
    stored_weights: DataFrame | None = None

    @classmethod
    def select(
        cls,
        listings: DataFrame,
        entries: DataFrame,
        selection: Selection,
        order: Sequence[str] = LINE_ORDER_COLUMNS,
    ) -> Catalogue:
        """Clean both inputs and apply the selection."""
        cleaned = clean_listings(listings, order), clean_chart_entries(entries)
        return cls.of_cleaned(*cleaned, selection)

    @classmethod
    def of_cleaned(
        cls, listings: DataFrame, entries: DataFrame, selection: Selection
    ) -> Catalogue:
        """Apply the selection to already cleaned inputs and add the join key."""
        join_key = match_key(F.col("track_name"), F.col("primary_artist"))
        return cls(
            selection.tracks(listings).withColumn("match_key", join_key),
            selection.chart(entries).withColumn("match_key", join_key),
        )

    @classmethod
    def of(
        cls, tables: InputTables, genres: Sequence[str] = TRACKED_GENRES
    ) -> Catalogue:
        """Build a catalogue from the listings, chart and roster input tables."""
        return cls.select(
            tables.listings, tables.chart, Selection(Roster(tables.roster), genres)
        )

    def materialized(self) -> Catalogue:
        """Return a copy with tracks and chart entries materialized for reuse across outputs."""
        spark = self.tracks.sparkSession
        return Catalogue(
            *run_concurrently(
                spark, lambda: materialize(self.tracks), lambda: materialize(self.chart)
            )
        )

    def with_stored_weights(self) -> Catalogue:
        """Return a copy with ``weighted`` materialized for reuse across marts."""
        return replace(self, stored_weights=materialize(self.weighted()))

    def merged(self) -> DataFrame:
        """Left join tracks to chart entries, adding each entry's plays and release date.

        Both sides are read more than once, so call this on a ``materialized`` catalogue.
        """
        entries = self.chart.select("match_key", "platform_streams", "release_date")
        return left_join_many_to_many(self.tracks, entries, "match_key").drop(
            "match_key"
        )

    def chart_totals(self) -> DataFrame:
        """Aggregate entries, entries with a play count, and total and peak plays per join key."""
        return self.chart.groupBy("match_key").agg(
            F.count("*").alias("chart_rows"),
            F.count("platform_streams").alias("counted_rows"),
            sum_or_zero("platform_streams").alias("chart_streams"),
            F.max("platform_streams").alias("peak_streams"),
        )

    def weighted(self) -> DataFrame:
        """Return one row per track with its ``chart_totals`` and ``weight`` (merged row count)."""
        if self.stored_weights is not None:
            return self.stored_weights
        tracks = join_aggregate(self.tracks, self.chart_totals(), ["match_key"], "left")
        return tracks.withColumn("weight", F.coalesce("chart_rows", F.lit(1)))
