"""Running totals and trends per track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions import measures
from tunemill.functions.dates import SECONDS_PER_DAY
from tunemill.operators.groups import top_per_key
from tunemill.session import run_concurrently
from tunemill.sources.scratch import materialize_with_metrics
from tunemill.streaming.job import StreamJob
from tunemill.streaming.sinks import AppendSink, UpsertSink
from tunemill.warehouse.loadable import arrived_late

# Target number of (slot, track) count rows per task when aggregating window totals.
COUNTS_PER_TASK = 250_000


class TrackTotals(StreamJob):
    """Aggregate plays, completion rate and listening time, with one state row per track."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = UpsertSink(
            spark,
            f"{folder}/totals",
            """track_id string, total_streams bigint, completed_streams bigint,
            completion_rate double, total_ms bigint, first_play timestamp, last_play timestamp""",
            keys=["track_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("track_id").agg(
            F.count("*").alias("total_streams"),
            F.count_if("completed").alias("completed_streams"),
            measures.completion_rate(),
            measures.total_ms(),
            F.min("listened_at").alias("first_play"),
            F.max("listened_at").alias("last_play"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class TrendingTracks(StreamJob):
    """Rank the most played tracks over 24-hour windows that slide by one time slot.

    Plays are pre-aggregated per slot rather than per window. Each batch re-ranks only the windows
    that contain one of its slots. Lateness is determined per play from its own arrival time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, places: int = 10, slots_per_day: int = 4
    ):
        super().__init__(spark, folder)
        self.places, self.slots = places, slots_per_day
        self.slot_seconds = SECONDS_PER_DAY // slots_per_day
        self.counts = AppendSink(
            spark,
            f"{folder}/counts",
            "slot bigint, track_id string, plays bigint, day int",
            "day",
        )
        self.ranking = UpsertSink(
            spark,
            f"{folder}/ranking",
            "window_start timestamp, place int, track_id string, plays bigint",
            keys=["window_start", "place"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        slot = F.floor(F.unix_seconds("listened_at") / self.slot_seconds).alias("slot")
        return stream.filter(~arrived_late()).select(slot, "track_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("slot", "track_id").agg(measures.plays())
        counts, metrics = materialize_with_metrics(
            counts.withColumn("day", F.floor(F.col("slot") / self.slots).cast("int")),
            slots=F.collect_set("slot"),
        )
        days_to_read = {
            slot // self.slots + offset
            for slot in metrics["slots"]
            for offset in (-1, 0, 1)
        }
        affected_periods = {
            slot - offset for slot in metrics["slots"] for offset in range(self.slots)
        }
        period = F.explode(F.sequence(F.col("slot") - (self.slots - 1), "slot")).alias(
            "period"
        )
        all_counts = counts.unionByName(self.counts.read(days_to_read, before=batch_id))
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            all_counts.count() // COUNTS_PER_TASK,
        )
        # Repartition by track before the explode so window totals are summed and ranked locally.
        totals = (
            all_counts.repartition(num_partitions, "track_id")
            .select(period, "track_id", "plays")
            .filter(F.col("period").isin(affected_periods))
            .withColumn(
                "window_start", F.timestamp_seconds(F.col("period") * self.slot_seconds)
            )
            .groupBy("window_start", "track_id")
            .agg(*measures.sum_columns("plays"))
        )
        top_tracks = top_per_key(
            totals, ["window_start"], [F.desc("plays"), "track_id"], self.places
        )
        run_concurrently(
            self.spark,
            lambda: self.counts.append(counts, batch_id),
            lambda: self.ranking.upsert(top_tracks, batch_id),
        )

    def read(self) -> DataFrame:
        return self.ranking.read()
