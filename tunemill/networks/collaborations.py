"""Artist collaboration graph built from track credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.text import credited_names
from tunemill.operators.graphs import connected_components
from tunemill.operators.paths import nearest_sources
from tunemill.sources.scratch import materialize


def _get_distinct_lineups(cleaned_tracks: DataFrame) -> DataFrame:
    """Aggregate tracks to one row per distinct set of credited ``names``."""
    return cleaned_tracks.groupBy(credited_names(F.col("artists")).alias("names")).agg(
        F.min("line_no").alias("lineup"),
        F.count("*").alias("tracks"),
        F.sum(F.col("popularity").cast("double")).alias("popularity"),
    )


def find_collaborating_pairs(cleaned_tracks: DataFrame) -> DataFrame:
    """Return pairs of co-credited artists with their track count and mean popularity.

    Pairs are generated within a single credit, never across rows.
    """
    return (
        _get_distinct_lineups(cleaned_tracks)
        .select("*", F.posexplode("names").alias("position", "artist_a"))
        .withColumn(
            "artist_b",
            F.explode(F.slice("names", F.col("position") + 2, F.size("names"))),
        )
        .groupBy("artist_a", "artist_b")
        .agg(
            F.sum("tracks").alias("tracks"),
            (F.sum("popularity") / F.sum("tracks")).alias("avg_popularity"),
        )
    )


def find_collaboration_components(cleaned_tracks: DataFrame) -> DataFrame:
    """Return each credited artist's connected component in the collaboration graph."""
    star_edges = cleaned_tracks.select(
        credited_names(F.col("artists")).alias("names")
    ).selectExpr("get(names, 0)", "explode(names)")
    return connected_components(star_edges).toDF(
        "artist", "component", "component_size"
    )


def compute_roster_distances(cleaned_tracks: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each artist's nearest roster artist and hop count, or nulls if none is reachable."""
    credits = materialize(
        _get_distinct_lineups(cleaned_tracks).selectExpr(
            "explode(names) AS node", "lineup AS group"
        )
    )
    artists = credits.select("node").distinct()
    roster_artists = artists.join(
        roster.select(F.lower("roster_name").alias("node")), "node", "left_semi"
    )
    distances = nearest_sources(credits, roster_artists)
    return artists.join(distances, "node", "left").toDF(
        "artist", "hops", "nearest_roster"
    )
