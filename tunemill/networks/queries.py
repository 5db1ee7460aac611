"""Network analyses over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill.catalogue.cleaning import clean_listings
from tunemill.networks import collaborations, listening
from tunemill.sources.tables import InputTables
from tunemill.warehouse.loadable import loadable_plays


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of artists who are credited together on catalogue tracks."""
    return collaborations.find_collaborating_pairs(
        clean_listings(InputTables(spark, data_dir).listings)
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components of the collaboration graph."""
    return collaborations.find_collaboration_components(
        clean_listings(InputTables(spark, data_dir).listings)
    )


def roster_collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of collaboration hops from each artist to the nearest roster artist."""
    tables = InputTables(spark, data_dir)
    return collaborations.compute_roster_distances(
        clean_listings(tables.listings), tables.roster
    )


def artist_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, return the top ten artists by number of shared listeners."""
    return listening.compute_audience_overlaps(
        loadable_plays(InputTables(spark, data_dir))
    )


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist pairs with audience Jaccard similarity >= 0.3, with no false negatives."""
    return listening.find_similar_audiences(
        loadable_plays(InputTables(spark, data_dir))
    )


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over listeners' artist-to-artist transitions."""
    return listening.compute_transition_page_rank(
        loadable_plays(InputTables(spark, data_dir))
    )


def listening_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listeners and artists into taste communities for use as audience segments."""
    return listening.find_taste_communities(
        loadable_plays(InputTables(spark, data_dir))
    )
