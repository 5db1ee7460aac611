"""Streaming jobs that load the play fact table and deduplicate plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.dates import date_key, utc_day
from tunemill.operators.groups import first_per_key
from tunemill.session import run_concurrently
from tunemill.sources.scratch import materialize
from tunemill.sources.tables import InputTables
from tunemill.streaming.job import LookupJob, StreamJob
from tunemill.streaming.sinks import AppendSink
from tunemill.warehouse.calendar import CALENDAR
from tunemill.warehouse.loadable import split_by_known_ids, with_rejection_reason


def _with_date_id(plays_df: DataFrame) -> DataFrame:
    return plays_df.withColumn("date_id", date_key(utc_day("listened_at")))


class FactLoad(LookupJob):
    """Appends valid plays to a date-partitioned fact table and quarantines all other rows."""

    def __init__(self, spark: SparkSession, folder: str, lookup_tables: InputTables):
        super().__init__(spark, folder, lookup_tables)
        self.facts = AppendSink(
            spark,
            f"{folder}/facts",
            """stream_id bigint, date_id int, user_id string, track_id string, artist_id string,
            artist_name string, listened_at timestamp, duration_ms int, completed boolean,
            source string""",
            partition="date_id",
        )
        self.quarantine = AppendSink(
            spark,
            f"{folder}/quarantine",
            f"{schemas.PLAYS_SCHEMA}, reason string",
            partition="reason",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        tracks_df = self.registers.tracks
        artists_df = self.registers.artists
        lookups = {"track_id": tracks_df, "artist_id": artists_df}
        valid_df, unverified_df = split_by_known_ids(
            batch_df, lookups, sound=CALENDAR.hold("listened_at")
        )
        checked_df = materialize(
            with_rejection_reason(unverified_df, tracks_df, artists_df)
        )
        enriched_df = valid_df.join(
            artists_df.select("artist_id", "artist_name"), "artist_id"
        )
        facts_df = enriched_df.union(
            checked_df.filter("reason IS NULL").select(*enriched_df.columns)
        )
        run_concurrently(
            self.spark,
            lambda: self.facts.append(_with_date_id(facts_df), batch_id),
            lambda: self.quarantine.append(
                checked_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self.facts.read()


class PlayDedup(StreamJob):
    """Deduplicates plays by user and timestamp, keeping the first however late a duplicate arrives.

    The output table also serves as the deduplication state. Duplicates share the original's date,
    so each batch is checked only against the date partitions it has plays for.
    """

    IDENTITY = ["user_id", "listened_at"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.plays = AppendSink(
            spark,
            f"{folder}/plays",
            """stream_id bigint, user_id string, track_id string, artist_id string,
            listened_at timestamp, duration_ms int, completed boolean, date_id int""",
            partition="date_id",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _with_date_id(
            stream_df.drop("source", "country_code", "device_type", "loaded_at")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        date_ids = batch_df.agg(F.collect_set("date_id")).first()[0]
        deduplicated_df = first_per_key(batch_df, self.IDENTITY, ["stream_id"])
        existing_df = self.plays.read(date_ids, before=batch_id)
        self.plays.append(
            deduplicated_df.join(existing_df, self.IDENTITY, "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        return self.plays.read().drop("date_id")
