"""Streaming jobs for active listener counts and listening sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemill.audience.sessions import SESSION_GAP
from tunemill.functions import measures
from tunemill.functions.dates import (
    date_key,
    day_number,
    to_microseconds,
    month_key,
    shift_timestamp,
    build_day_overlap_filter,
    utc_day,
)
from tunemill.operators.groups import union_all
from tunemill.operators.timelines import with_session
from tunemill.session import run_concurrently
from tunemill.sources.scratch import materialize, materialize_with_metrics
from tunemill.sources.tables import InputTables
from tunemill.streaming.job import LookupJob, StreamJob
from tunemill.streaming.sinks import AppendSink, UpsertSink
from tunemill.warehouse.loadable import loadable
from tunemill.warehouse.marts import with_monthly_audience
from tunemill.warehouse.model import TABLES


class ActiveListeners(LookupJob):
    """Maintains exact daily and monthly active listener counts per artist.

    Each visit, a distinct (artist, user, day), is stored once. A batch identifies the visits that
    are new for the day or month and increments the stored counts by only those.
    """

    def __init__(self, spark: SparkSession, folder: str, lookup_tables: InputTables):
        super().__init__(spark, folder, lookup_tables)
        self.visits = AppendSink(
            spark,
            f"{folder}/visits",
            "artist_id string, user_id string, date_id int, month int",
            partition="month",
            bucket_by="user_id",
        )
        self.mart = UpsertSink(
            spark,
            f"{folder}/mart",
            f"{TABLES['artist_dau_mau'].columns}, month int, new_in_month bigint, total_ms bigint",
            keys=["artist_id", "month", "date_id"],
            partition="month",
            bucket_by="artist_id",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "artist_id", "user_id", "track_id", "listened_at", "duration_ms"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        visits_df = self._judged_visits(batch_df, batch_id)
        increments_df = visits_df.groupBy("artist_id", "month", "date_id").agg(
            F.count_if("new_today").alias("dau"),
            F.count_if("new_this_month").alias("new_in_month"),
            *measures.sum_columns("total_ms"),
        )
        existing_df = self.mart.lookup(
            visits_df.select("artist_id", "month"), before=batch_id
        )
        daily_df = (
            increments_df.unionByName(existing_df.select(*increments_df.columns))
            .groupBy("artist_id", "month", "date_id")
            .agg(*measures.sum_columns("dau", "new_in_month", "total_ms"))
        )
        artist_names_df = self.registers.artists.select("artist_id", "artist_name")
        updates_df = with_monthly_audience(daily_df, "artist_id").join(
            artist_names_df, "artist_id"
        )
        run_concurrently(
            self.spark,
            lambda: self.visits.append(visits_df.filter("new_today"), batch_id),
            lambda: self.mart.upsert(updates_df, batch_id),
        )

    def _judged_visits(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        listener_keys = ["artist_id", "user_id", "month"]
        incoming_df = materialize(
            loadable(batch_df, self.registers.tracks, self.registers.artists)
            .groupBy(
                "artist_id",
                "user_id",
                date_key(utc_day("listened_at")).alias("date_id"),
            )
            .agg(measures.total_ms())
            .withColumn("month", month_key(F.col("date_id")))
        )
        existing_df = (
            self.visits.read(self.visits.partitions_of(incoming_df), before=batch_id)
            .join(incoming_df, listener_keys, "left_semi")
            .groupBy(*listener_keys)
            .agg(F.expr("bit_or(shiftleft(1L, date_id % 100)) AS known_days"))
        )
        is_first_visit = F.col("date_id") == F.min("date_id").over(
            Window.partitionBy(*listener_keys)
        )
        flags = {
            "new_today": F.expr("bit_get(coalesce(known_days, 0L), date_id % 100) = 0"),
            "new_this_month": F.col("known_days").isNull() & is_first_visit,
        }
        return materialize(
            incoming_df.join(existing_df, listener_keys, "left").withColumns(flags)
        )

    def read(self) -> DataFrame:
        return self.mart.read().drop("month", "new_in_month", "total_ms")


class LiveSessions(StreamJob):
    """Sessionizes plays, including open sessions. A late play can extend a session or merge two.

    Spark's session windows emit a session only after a watermark closes it, so this job merges
    each batch's plays with the nearby stored sessions instead.
    Sessions are partitioned by end month and by a hash bucket of the user ID.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.sessions = UpsertSink(
            spark,
            f"{folder}/sessions",
            """user_id string, session_start timestamp, last_play_at timestamp, plays bigint,
            total_ms bigint, month int""",
            keys=["user_id", "session_start", "month"],
            partition="month",
            bucket_by="user_id",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("user_id", "listened_at", "duration_ms")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate: a user's plays in the same gap-sized time bucket always share a session.
        time_bucket = F.floor(F.unix_micros("listened_at") / to_microseconds(self.gap))
        bounds = shift_timestamp("session_start", -self.gap), shift_timestamp(
            "last_play_at", self.gap
        )
        partial_sessions_df, metrics = materialize_with_metrics(
            batch_df.groupBy("user_id", time_bucket.alias("stretch"))
            .agg(
                F.min("listened_at").alias("session_start"),
                F.max("listened_at").alias("last_play_at"),
                measures.plays(),
                measures.total_ms(),
                F.lit(True).alias("arrived"),
            )
            .drop("stretch"),
            reached=F.collect_set(F.array(*map(day_number, bounds))),
        )
        affected_days = {
            day for first, last in metrics["reached"] for day in range(first, last + 1)
        }
        existing_df = self._stored_near(partial_sessions_df, affected_days, batch_id)
        combined_df = materialize(
            union_all(
                [partial_sessions_df, existing_df.withColumn("arrived", F.lit(False))]
            )
        )
        sessionized_df = with_session(
            combined_df,
            ["user_id"],
            ["session_start", "arrived"],
            "last_play_at",
            self.gap,
            label=F.col("session_start"),
        )
        merged_df = sessionized_df.groupBy(
            "user_id", F.col("session").alias("session_start")
        ).agg(
            F.max("last_play_at").alias("last_play_at"),
            *measures.sum_columns("plays", "total_ms"),
        )
        # Extending a session can change its start or end month, and therefore its key.
        merged_df = merged_df.withColumn("month", _to_month_key(F.col("last_play_at")))
        self.sessions.upsert(
            merged_df, batch_id, removed=combined_df.filter("NOT arrived")
        )

    def _stored_near(
        self, partial_sessions_df: DataFrame, affected_days: set[int], batch_id: int
    ) -> DataFrame:
        """Return the stored sessions that could merge with the batch's partial sessions.

        Filtering before deduplication is safe because sessions only grow: if one version matches,
        all later versions do too.
        """
        bounds_df = partial_sessions_df.groupBy(F.col("user_id").alias("listener")).agg(
            shift_timestamp(F.min("session_start"), -self.gap).alias("earliest"),
            shift_timestamp(F.max("last_play_at"), self.gap).alias("latest"),
        )
        join_condition = F.expr(
            "user_id = listener AND last_play_at >= earliest AND session_start <= latest"
        )
        day_filter = build_day_overlap_filter(
            affected_days, "session_start", "last_play_at"
        )
        start_partitions = self.sessions.partitions_of(
            partial_sessions_df.withColumn(
                "month", _to_month_key(shift_timestamp("session_start", -self.gap))
            )
        )
        # Prune by month: a session can merge with a play only if it ends at most one gap before it.
        min_month = {
            bucket: month
            for month, bucket in sorted(
                map(_parse_partition, start_partitions), reverse=True
            )
        }
        partitions = [
            f"{month}_{bucket}"
            for month, bucket in map(
                _parse_partition, self.sessions.partitions(batch_id)
            )
            if bucket in min_month and month >= min_month[bucket]
        ]
        return self.sessions.read(
            batch_id,
            lambda df: df.filter(day_filter).join(
                bounds_df, join_condition, "left_semi"
            ),
            partitions,
        )

    def read(self) -> DataFrame:
        return self.sessions.read().drop("month")


def _to_month_key(timestamp: Column) -> Column:
    return month_key(date_key(utc_day(timestamp)))


def _parse_partition(partition: str) -> tuple[int, ...]:
    return tuple(map(int, partition.split("_")))
