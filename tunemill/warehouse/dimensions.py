"""The track and user dimensions (SCD Type 1): one row per ID, with a stable surrogate key."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.dates import Days, utc_day
from tunemill.operators.groups import union_all
from tunemill.operators.ordered import assign_surrogate_keys
from tunemill.session import run_concurrently
from tunemill.warehouse.artists import current_artist_keys, load_artists
from tunemill.warehouse.calendar import CALENDAR, load_calendar
from tunemill.warehouse.model import DEFAULT_PLAN, TABLES
from tunemill.warehouse.store import RawData, Warehouse


def load_tracks(warehouse: Warehouse, tracks: DataFrame) -> None:
    """Upsert tracks with their artist's current ``artist_key``, or null for unknown artists."""
    table = warehouse.table("dim_track")
    incoming = tracks.join(current_artist_keys(warehouse), "artist_id", "left")
    attributes = F.struct(
        *(n for n in table.schema.names if n not in ("track_key", "track_id"))
    )
    old = table.read().select("track_id", "track_key", attributes.alias("old"))
    new = (
        TABLES["dim_track"]
        .conform(incoming)
        .select("track_id", attributes.alias("new"))
    )
    merged = (
        old.join(new, "track_id", "full")
        .withColumn("row", F.coalesce("new", "old"))
        .select("track_key", "track_id", "row.*")
    )
    table.replace(assign_surrogate_keys(merged, "track_key", ["track_id"]))


def _to_user_rows(
    plays: DataFrame | None, subscriptions: DataFrame | None
) -> Iterable[DataFrame]:
    """Project plays and subscription events onto ``dim_user`` columns, one row per event."""

    def seen_date_columns(timestamp_col: str) -> list[Column]:
        return [
            utc_day(timestamp_col).alias(name)
            for name in ("first_seen_date", "last_seen_date")
        ]

    if plays is not None:
        played_at = F.col("listened_at").alias("played_at")
        yield plays.select(
            "user_id",
            "country_code",
            "device_type",
            "stream_id",
            played_at,
            *seen_date_columns("listened_at"),
        )
    if subscriptions is not None:
        plan_at = F.when(F.col("plan_type").isNotNull(), F.col("event_at")).alias(
            "plan_at"
        )
        yield subscriptions.select(
            "user_id", "plan_type", plan_at, *seen_date_columns("event_at")
        )


def load_users(
    warehouse: Warehouse,
    plays: DataFrame | None = None,
    subscriptions: DataFrame | None = None,
) -> None:
    """Upsert users with their first and last seen dates and latest country, device and plan.

    The dimension stores event timestamps with its values, so late-arriving rows never overwrite
    newer data. The load is idempotent and accepts events in any order.
    """
    table = warehouse.table("dim_user")
    merged = (
        union_all([table.read(), *_to_user_rows(plays, subscriptions)])
        .groupBy("user_id")
        .agg(
            F.max("user_key").alias("user_key"),
            F.min("first_seen_date").alias("first_seen_date"),
            F.max("last_seen_date").alias("last_seen_date"),
            F.max(
                F.struct("played_at", "stream_id", "country_code", "device_type")
            ).alias("play"),
            F.max(F.struct("plan_at", "plan_type")).alias("plan"),
        )
        .select(
            "user_key",
            "user_id",
            "first_seen_date",
            "last_seen_date",
            "play.*",
            "plan.*",
        )
        .fillna(DEFAULT_PLAN, ["plan_type"])
    )
    table.replace(assign_surrogate_keys(merged, "user_key", ["user_id"]))


def load_dimensions(
    warehouse: Warehouse, raw: RawData, as_of: date, calendar: Days = CALENDAR
) -> None:
    """Load all four dimensions, leaving ``dim_date`` unchanged if it already exists."""

    def load_calendar_if_missing() -> None:
        if not warehouse.table("dim_date").exists():
            load_calendar(warehouse, calendar)

    def load_artists_then_tracks() -> None:
        load_artists(warehouse, raw.artists, as_of)
        load_tracks(warehouse, raw.tracks)

    def load_user_dimension() -> None:
        load_users(warehouse, raw.plays, raw.subscriptions)

    run_concurrently(
        warehouse.spark,
        load_calendar_if_missing,
        load_artists_then_tracks,
        load_user_dimension,
    )
