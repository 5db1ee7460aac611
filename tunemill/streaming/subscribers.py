"""Streaming jobs that derive subscription state and trial listening from out-of-order events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions import measures
from tunemill.functions.dates import day_number
from tunemill.operators.groups import union_all
from tunemill.operators.joins import join_aggregate
from tunemill.operators.timelines import totals_in_ranges
from tunemill.session import run_concurrently
from tunemill.sources.scratch import materialize, materialize_with_metrics
from tunemill.sources.tables import InputTables
from tunemill.streaming.job import StreamJob
from tunemill.streaming.sinks import AppendSink, UpsertSink
from tunemill.subscriptions.lifecycle import FIRST_WEEK, TRIAL_START
from tunemill.warehouse.marts import stage_rank
from tunemill.warehouse.model import DEFAULT_PLAN


class SubscriptionState(StreamJob):
    """Tracks each user's first and latest event and current plan, with one state row per user.

    Every aggregate is a min or max, so arrival order and duplicates do not affect the result.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.users = UpsertSink(
            spark,
            f"{folder}/users",
            """user_id string, first_event_at timestamp, last_event_at timestamp,
            last_event_type string, plan_type string""",
            keys=["user_id"],
            bucket_by="user_id",
        )

    def source(self, streaming_tables: InputTables) -> DataFrame:
        return streaming_tables.subscriptions

    def transform(self, stream_df: DataFrame) -> DataFrame:
        event = F.struct(
            "event_at", stage_rank(F.col("event_type")).alias("rank"), "event_type"
        )
        plan = F.when(F.col("plan_type").isNotNull(), F.struct("event_at", "plan_type"))
        return stream_df.groupBy("user_id").agg(
            F.min("event_at").alias("first_event_at"),
            F.max("event_at").alias("last_event_at"),
            F.max(event)["event_type"].alias("last_event_type"),
            F.coalesce(F.max(plan)["plan_type"], F.lit(DEFAULT_PLAN)).alias(
                "plan_type"
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.users.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.users.read()


class TrialListening(StreamJob):
    """Aggregates plays in each trial's first week, whether the trial or its plays arrive first.

    Each batch attributes its own plays to all trials and backfills new trials from stored plays.
    """

    TRIAL = ["user_id", "trial_at"]
    COUNTS = {
        "plays": "1",
        "completed_plays": "int(completed)",
        "timed_plays": "int(duration_ms IS NOT NULL)",
        "total_ms": "duration_ms",
    }

    def __init__(
        self, spark: SparkSession, folder: str, window_duration: timedelta = FIRST_WEEK
    ):
        super().__init__(spark, folder)
        self.span = window_duration
        self.plays = AppendSink(
            spark,
            f"{folder}/plays",
            "user_id string, listened_at timestamp, duration_ms int, completed boolean, day int",
            partition="day",
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in self.COUNTS)
        self.trials = UpsertSink(
            spark,
            f"{folder}/trials",
            f"user_id string, trial_at timestamp, {counts_ddl}",
            keys=self.TRIAL,
            bucket_by="user_id",
        )

    def source(self, streaming_tables: InputTables) -> DataFrame:
        """Union the play and trial-start streams so that a single checkpoint covers both."""
        trial_starts_df = streaming_tables.subscriptions.filter(
            F.col("event_type") == TRIAL_START
        )
        return union_all(
            [
                streaming_tables.plays.select(
                    "user_id", "listened_at", "duration_ms", "completed"
                ),
                trial_starts_df.select("user_id", F.col("event_at").alias("trial_at")),
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        trial_starts_df = batch_df.select(*self.TRIAL).filter("trial_at IS NOT NULL")
        plays_df = batch_df.filter("trial_at IS NULL").withColumn(
            "day", day_number("listened_at")
        )

        def update_trials() -> None:
            existing_df = materialize(
                self.trials.lookup(batch_df.select("user_id"), before=batch_id)
            )
            new_df, metrics = materialize_with_metrics(
                trial_starts_df.distinct().join(existing_df, self.TRIAL, "left_anti"),
                days=F.collect_set(day_number("trial_at")),
            )
            stored_plays_df = self._stored_plays(new_df, metrics["days"], batch_id)
            self.trials.upsert(
                self._changed(existing_df, new_df, plays_df, stored_plays_df), batch_id
            )

        run_concurrently(
            self.spark, lambda: self.plays.append(plays_df, batch_id), update_trials
        )

    def _stored_plays(
        self, trials_df: DataFrame, start_days: list[int], batch_id: int
    ) -> DataFrame:
        """Read the trial users' stored plays from only the day partitions the trials can overlap."""
        days = {
            start_day + offset
            for start_day in start_days
            for offset in range(self.span.days + 2)
        }
        users_df = trials_df.select("user_id").distinct()
        return join_aggregate(
            self.plays.read(days, before=batch_id), users_df, ["user_id"], "left_semi"
        )

    def _changed(
        self,
        existing_df: DataFrame,
        new_df: DataFrame,
        plays_df: DataFrame,
        stored_plays_df: DataFrame,
    ) -> DataFrame:
        """Return updated totals for trials that are new or have new plays.

        Incoming and stored plays are attributed in a single ordered scan.
        """

        def union_with_source_flag(
            for_batch_plays: DataFrame, for_stored_plays: DataFrame
        ) -> DataFrame:
            dfs_by_flag = {False: for_batch_plays, True: for_stored_plays}
            return union_all(
                df.withColumn("earlier", F.lit(flag))
                for flag, df in dfs_by_flag.items()
            )

        increments_df = totals_in_ranges(
            ranges=union_with_source_flag(
                existing_df.select(*self.TRIAL).unionByName(new_df), new_df
            ),
            events=union_with_source_flag(plays_df, stored_plays_df),
            keys=["user_id", "earlier"],
            start="trial_at",
            length=self.span,
            at="listened_at",
            amounts={name: F.expr(sql_expr) for name, sql_expr in self.COUNTS.items()},
        )
        return (
            union_all(
                [
                    existing_df,
                    increments_df.withColumn("changed", F.expr("earlier OR plays > 0")),
                ]
            )
            .groupBy(*self.TRIAL)
            .agg(
                *measures.sum_columns(*self.COUNTS),
                F.bool_or("changed").alias("changed"),
            )
            .filter("changed")
        )

    def read(self) -> DataFrame:
        total_ms = F.when(F.col("timed_plays") > 0, F.col("total_ms"))
        return self.trials.read().withColumn("total_ms", total_ms).drop("timed_plays")
