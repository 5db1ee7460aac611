"""Catalogue data quality audits for dropped rows, false-positive matches and double counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tunemill.catalogue.cleaning import (
    COMPLETENESS_PREDICATE,
    LINE_ORDER_COLUMNS,
    clean_chart_entries,
    first_listings,
    standardize_listings,
    cast_listing_columns,
)
from tunemill.catalogue.merge import Catalogue
from tunemill.catalogue.roster import Roster
from tunemill.catalogue.selection import Selection
from tunemill.functions.numbers import sum_or_zero
from tunemill.functions.text import split_artist_credit
from tunemill.session import run_concurrently
from tunemill.sources.scratch import materialize, materialize_with_metrics


def build_catalogue_with_counts(
    listings: DataFrame,
    entries: DataFrame,
    selection: Selection,
    order: Sequence[str] = LINE_ORDER_COLUMNS,
) -> tuple[Catalogue, dict[str, int]]:
    """Build a materialized catalogue and return it with the row count at each stage.

    Counts are observed during execution, so no stage runs twice.
    """
    track_observation = Observation()
    chart_observation = Observation()
    is_complete = F.expr(COMPLETENESS_PREDICATE)
    deduplicated = selection.with_tests(first_listings(listings, order)).observe(
        track_observation,
        F.count("*").alias("firsts"),
        F.count_if(is_complete).alias("tracks_cleaned"),
        F.count_if(is_complete & F.col("by_genre")).alias("tracks_by_genre"),
        F.count_if(is_complete & F.col("by_roster")).alias("tracks_by_roster"),
        F.count_if(is_complete & F.expr("by_genre OR by_roster")).alias(
            "tracks_selected"
        ),
    )
    cleaned_entries = clean_chart_entries(entries).observe(
        chart_observation, F.count("*").alias("chart_cleaned")
    )
    selected = Catalogue.of_cleaned(
        cast_listing_columns(deduplicated.filter(is_complete)),
        cleaned_entries,
        selection,
    )
    tracks, (chart, chart_metrics), tracks_read, chart_read = run_concurrently(
        listings.sparkSession,
        lambda: materialize(selected.tracks),
        lambda: materialize_with_metrics(selected.chart),
        listings.count,
        entries.count,
    )
    weights, merge_metrics = materialize_with_metrics(
        Catalogue(tracks, chart).weighted(),
        merged=sum_or_zero("weight"),
        with_plays=sum_or_zero("counted_rows"),
    )
    track_metrics = track_observation.get
    return Catalogue(tracks, chart, weights), {
        "tracks_read": tracks_read,
        "tracks_duplicate": tracks_read - track_metrics.pop("firsts"),
        **track_metrics,
        "chart_read": chart_read,
        **chart_observation.get,
        "chart_selected": chart_metrics["rows"],
        "merged": merge_metrics["merged"],
        "merged_with_plays": merge_metrics["with_plays"],
    }


def find_join_fanout(catalogue: Catalogue) -> DataFrame:
    """Return the join keys that multiply rows or double-count chart plays in the merged table."""
    track_counts = catalogue.tracks.groupBy("match_key").agg(
        F.count("*").alias("track_rows")
    )
    return (
        track_counts.join(catalogue.chart_totals(), "match_key")
        .filter("track_rows > 1 OR chart_rows > 1")
        .selectExpr(
            "match_key",
            "track_rows",
            "chart_rows",
            "track_rows * chart_rows AS merged_rows",
            "chart_streams",
            "chart_streams * (track_rows - 1) AS overcounted_streams",
        )
    )


def count_roster_matches(cleaned_tracks: DataFrame, roster: Roster) -> DataFrame:
    """Count the tracks each roster name matches as lead, as guest or only as a substring."""
    credit_position = F.array_position(
        split_artist_credit(F.lower("artists")), F.col("needle")
    )
    counts = (
        roster.with_mentions(cleaned_tracks, "artists")
        .select("artists", F.explode("mentions").alias("needle"))
        .withColumn("place", credit_position)
        .groupBy("needle")
        .agg(
            F.count("*").alias("matched_tracks"),
            F.expr("count_if(place = 1) AS as_lead"),
            F.expr("count_if(place > 1) AS as_guest"),
            F.expr("count_if(place = 0) AS substring_only"),
        )
    )
    return roster.names.join(counts, "needle", "left").drop("needle").fillna(0)


def find_dedup_losses(listings: DataFrame, selection: Selection) -> DataFrame:
    """Return the tracks whose first listing fails the filters but a later duplicate would pass."""
    flagged_listings = selection.with_tests(
        standardize_listings(listings).filter("track_id IS NOT NULL")
    )
    return (
        flagged_listings.withColumn("complete", F.expr(COMPLETENESS_PREDICATE))
        .groupBy("track_id")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.expr(
                "min(line_no) FILTER (WHERE complete AND (by_genre OR by_roster))"
            ).alias("qualifying_line_no"),
            F.count("*").alias("listings"),
            F.expr(
                "if(min_by(complete, line_no), 'not_selected', 'incomplete') AS reason"
            ),
        )
        .filter("qualifying_line_no > first_line_no")
    )
