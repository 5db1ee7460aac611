"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tunemill import schemas
from tunemill.session import apply_runtime_defaults
from tunemill.sources.folders import is_folder


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that also ingests late-arriving files with old modification times."""
    return spark.readStream.option("maxFileAge", "36500d")


def _table_property(name: str, schema: str, description: str) -> property:
    def read_table(self: InputTables) -> DataFrame:
        path = f"{self.data_dir}/{name}.parquet"
        if self.streaming and not is_folder(self.spark, path):
            raise FileNotFoundError(
                f"A stream needs {path} to be a folder that files arrive in"
            )
        reader = stream_reader(self.spark) if self.streaming else self.spark.read
        return reader.schema(schema).parquet(path)

    return property(read_table, doc=description)


class InputTables:
    """Reads each table from ``<data_dir>/<name>.parquet`` (file or directory) with a fixed schema."""

    def __init__(self, spark: SparkSession, data_dir: str, streaming: bool = False):
        self.spark = apply_runtime_defaults(spark)
        self.data_dir = data_dir
        self.streaming = streaming

    def arriving(self) -> InputTables:
        """Return the same tables as streaming file sources."""
        return InputTables(self.spark, self.data_dir, streaming=True)

    plays = _table_property("raw_streams", schemas.PLAYS_SCHEMA, "One row per play.")
    tracks = _table_property("raw_tracks", schemas.TRACKS_SCHEMA, "One row per track.")
    artists = _table_property(
        "raw_artists", schemas.ARTISTS, "The latest artist register."
    )
    snapshots = _table_property(
        "artist_snapshots", schemas.SNAPSHOTS_SCHEMA, "Dated copies of the register."
    )
    subscriptions = _table_property(
        "raw_subscriptions", schemas.SUBSCRIPTIONS_SCHEMA, "Subscription events."
    )
    inbox = _table_property(
        "play_inbox", schemas.INBOX_SCHEMA, "Play records as sent, all text."
    )
    track_inbox = _table_property(
        "track_inbox", schemas.TRACK_INBOX_SCHEMA, "Later deliveries of tracks."
    )
    artist_inbox = _table_property(
        "artist_inbox", schemas.ARTIST_INBOX_SCHEMA, "Later deliveries of artists."
    )
    listings = _table_property(
        "track_listings", schemas.LISTINGS_SCHEMA, "Catalogue records, all text."
    )
    chart = _table_property(
        "chart_entries", schemas.CHART_SCHEMA, "Chart records, all text."
    )
    files = _table_property(
        "landing_files", schemas.FILES_SCHEMA, "Delivered CSV and ZIP files, as bytes."
    )
    roster = _table_property(
        "artist_roster", schemas.ROSTER_SCHEMA, "The names of the tracked artists."
    )
