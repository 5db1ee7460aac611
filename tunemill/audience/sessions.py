"""Sessionization of plays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions import measures
from tunemill.operators.timelines import with_session

SESSION_GAP = timedelta(minutes=30)

PLAY_ORDER_COLUMNS = ("listened_at", "stream_id")


def sessions(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session: a listener's consecutive plays starting at most ``gap`` apart."""
    session_attributes = F.struct(
        F.col("listened_at").alias("session_start"),
        F.col("source").alias("entry_source"),
    )
    plays = plays.select(
        "user_id",
        *PLAY_ORDER_COLUMNS,
        "artist_id",
        "duration_ms",
        "completed",
        "source",
    )
    return (
        with_session(
            plays,
            ["user_id"],
            PLAY_ORDER_COLUMNS,
            "listened_at",
            gap,
            session_attributes,
        )
        .groupBy("user_id", "session.session_start", "session.entry_source")
        .agg(
            F.max("listened_at").alias("last_play_at"),
            measures.plays(),
            measures.completed_plays(),
            F.count_distinct("artist_id").alias("artists"),
            measures.total_ms(),
        )
        .selectExpr("* EXCEPT (entry_source)", "entry_source")
    )
