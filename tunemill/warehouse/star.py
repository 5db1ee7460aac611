"""Star schema views for the marts, backed by either a loaded warehouse or the raw tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.dates import date_key, utc_day
from tunemill.sources.tables import InputTables
from tunemill.warehouse.calendar import CALENDAR
from tunemill.warehouse.loadable import Register, loadable_plays
from tunemill.warehouse.store import Warehouse


class StoredStar:
    """The facts and dimensions of a loaded warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._plays = warehouse.read("fact_streams")
        self.subscriptions = warehouse.read("fact_subscriptions")
        self.artists = warehouse.read("dim_artist")
        self.tracks = warehouse.read("dim_track")

    def plays(self, joined_later: Collection[Register] = ()) -> DataFrame:
        """Return the play facts. Their foreign keys were validated at load time."""
        return self._plays


def _with_ids_as_keys(df: DataFrame, *dimensions: str) -> DataFrame:
    return df.withColumns({f"{dim}_key": F.col(f"{dim}_id") for dim in dimensions})


@dataclass(frozen=True)
class RawStar:
    """A view of the input tables equivalent to an initial load, with natural keys as join keys."""

    tables: InputTables

    def plays(self, joined_later: Collection[Register] = ()) -> DataFrame:
        """Return loadable plays, skipping key checks for dimensions that the mart joins itself."""
        plays = loadable_plays(self.tables, joined_later)
        with_date_id = plays.withColumn("date_id", date_key(utc_day("listened_at")))
        return _with_ids_as_keys(with_date_id, "user", "track", "artist")

    @property
    def subscriptions(self) -> DataFrame:
        """Subscription events within the calendar's date range."""
        events = self.tables.subscriptions.filter(CALENDAR.hold("event_at"))
        return _with_ids_as_keys(
            events.withColumn("date_id", date_key(utc_day("event_at"))), "user"
        )

    @property
    def artists(self) -> DataFrame:
        """The artist dimension, with a single current version per artist."""
        return _with_ids_as_keys(self.tables.artists, "artist").withColumn(
            "is_current", F.lit(True)
        )

    @property
    def tracks(self) -> DataFrame:
        """The track dimension, with every input track."""
        return _with_ids_as_keys(self.tables.tracks, "track")


Star = StoredStar | RawStar
