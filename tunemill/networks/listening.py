"""Artist graph analyses based on listening history."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.audience.sessions import PLAY_ORDER_COLUMNS, SESSION_GAP
from tunemill.functions.dates import shift_timestamp
from tunemill.operators.communities import find_communities
from tunemill.operators.graphs import page_rank
from tunemill.operators.joins import join_aggregate
from tunemill.operators.ordered import latest, with_running_aggregates
from tunemill.operators.overlaps import SetOverlaps
from tunemill.sources.scratch import materialize

log = logging.getLogger(__name__)


def compute_audience_overlaps(plays: DataFrame, count: int = 10) -> DataFrame:
    """For each artist, return the top ``count`` artists by exact number of shared listeners."""
    return (
        SetOverlaps(plays.select("artist_id", "user_id"))
        .strongest(count)
        .selectExpr(
            "owner AS artist_id",
            "place",
            "other AS other_artist_id",
            "shared AS shared_listeners",
            "jaccard",
        )
    )


def find_similar_audiences(
    plays: DataFrame, min_jaccard: float = 0.3, min_listeners: int = 10
) -> DataFrame:
    """Return artist pairs whose audiences have a Jaccard similarity of at least ``min_jaccard``."""
    return (
        SetOverlaps(plays.select("artist_id", "user_id"))
        .similar(min_jaccard, min_listeners)
        .selectExpr(
            "least(owner, other) AS artist_a",
            "greatest(owner, other) AS artist_b",
            "shared AS shared_listeners",
            "jaccard",
        )
    )


def compute_transition_page_rank(
    plays: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute PageRank over artist-to-artist transitions within listening sessions."""
    plays = materialize(plays.select("user_id", *PLAY_ORDER_COLUMNS, "artist_id"))
    previous_play = {
        "before_at": latest(F.col("listened_at")),
        "before": latest(F.col("artist_id")),
    }
    is_transition = (F.col("before") != F.col("artist_id")) & (
        F.col("listened_at") <= shift_timestamp("before_at", gap)
    )
    # Keep non-transition plays under a null origin so that every artist has a row.
    transitions = materialize(
        with_running_aggregates(plays, ["user_id"], PLAY_ORDER_COLUMNS, previous_play)
        .groupBy(
            F.when(is_transition, F.col("before")).alias("origin"),
            F.col("artist_id").alias("target"),
        )
        .agg(F.count_if(is_transition).alias("weight"))
    )
    weighted_degrees = (
        transitions.selectExpr(
            "stack(2, target, weight, 0L, origin, 0L, weight) AS (node, came, went)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("came").alias("moves_in"), F.sum("went").alias("moves_out"))
    )
    scores = page_rank(weighted_degrees, transitions.filter("origin IS NOT NULL"))
    return weighted_degrees.join(scores, "node").withColumnRenamed("node", "artist_id")


def find_taste_communities(plays: DataFrame) -> DataFrame:
    """Return one row per listener and per artist, with their taste community.

    A community's anchor is its artist with the most listeners. ``links`` is a member's degree (its
    number of artists or listeners), and ``affinity`` is the fraction of those inside the community,
    so low values identify listeners and artists who bridge communities.
    """
    edges = materialize(
        plays.selectExpr("user_id AS listener", "artist_id AS artist").distinct()
    )
    communities = find_communities(edges)
    log.info("The taste communities have a modularity of %.3f", communities.modularity)
    members = materialize(
        communities.members.selectExpr(
            "side AS member_type",
            "node AS member_id",
            "community AS community_id",
            "degree AS links",
            "inside / degree AS affinity",
        )
    )
    is_artist = F.col("member_type") == "artist"
    anchor_artist = F.min(F.when(is_artist, F.struct(-F.col("links"), "member_id")))[
        "member_id"
    ]
    community_stats = members.groupBy("community_id").agg(
        anchor_artist.alias("anchor_artist_id"),
        F.count_if(~is_artist).alias("community_listeners"),
        F.count_if(is_artist).alias("community_artists"),
    )
    enriched = join_aggregate(members, community_stats, ["community_id"])
    return enriched.select(*members.columns, *community_stats.columns[1:])
