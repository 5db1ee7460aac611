"""Partition and cluster files so lookups can use partition pruning and data skipping."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sized
from datetime import date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill import schemas
from tunemill.functions.dates import date_key, date_keys_between, utc_day
from tunemill.sources.stored import VersionedTable
from tunemill.warehouse.store import Warehouse

FILE_ROWS = 10_000_000


def get_write_task_count(spark: SparkSession, row_count: int, days: Sized) -> int:
    """Return a task count that limits file size and writes small daily partitions in parallel.

    Tasks are equally sized, so a count above the number of cores is rounded up to a multiple of it.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_files = math.ceil(row_count / FILE_ROWS)
    if num_files > num_cores:
        return math.ceil(num_files / num_cores) * num_cores
    return max(1, num_files, min(len(days), num_cores))


def cluster_facts(facts: DataFrame, rows_per_day: Mapping[date, int]) -> DataFrame:
    """Cluster play facts for a date-partitioned write, given approximate row counts per UTC day.

    Cumulative daily counts are split into equal task ranges, which avoids a sampling pass. Within
    a day, blocks of consecutive ids are hash-distributed, so no listener or artist can cause skew.
    """
    first_day = min(rows_per_day)
    total_rows = sum(rows_per_day.values())
    counts = [
        rows_per_day.get(first_day + timedelta(n), 0)
        for n in range((max(rows_per_day) - first_day).days + 1)
    ]
    num_tasks = get_write_task_count(facts.sparkSession, total_rows, rows_per_day)

    def lookup_by_day(values: Iterable[int]) -> Column:
        daily_values = F.expr(f"array({', '.join(f'{value}L' for value in values)})")
        return daily_values[F.datediff(utc_day("listened_at"), F.lit(first_day))]

    block_hash = F.xxhash64(F.shiftright("stream_key", 10))
    position = lookup_by_day(accumulate(counts, initial=0)) + F.pmod(
        block_hash, lookup_by_day(counts)
    )
    partitioned = facts.repartitionById(
        num_tasks, F.floor(position / total_rows * num_tasks).cast("int")
    )
    return partitioned.sortWithinPartitions(
        "date_id", "artist_key", "user_key", "listened_at"
    )


def _cluster_by_listener(plays: DataFrame) -> DataFrame:
    """Range-partition plays by day and listener, and sort each file by artist and time.

    Parquet statistics can then skip files for a listener and pages for an artist. Ranges are
    balanced by size, so a high-volume day or listener spans more files.
    """
    partitioned = plays.repartitionByRange("date_id", "user_id", "stream_id")
    return partitioned.sortWithinPartitions("date_id", "artist_id", "listened_at")


def cluster_raw_plays(plays: DataFrame) -> DataFrame:
    """Cluster raw plays by day, then artist and time.

    The table is not partitioned by date, because each bad timestamp could create its own partition.
    """
    return sort_raw_plays(plays.repartitionByRange(*_raw_order()))


def sort_raw_plays(plays: DataFrame) -> DataFrame:
    """Sort each partition by day, artist and time. No shuffle, as most deliveries span few days."""
    return plays.sortWithinPartitions(*_raw_order())


def _raw_order() -> list[Column | str]:
    return [utc_day("listened_at"), "artist_id", "listened_at", "stream_id"]


class PlayArchive:
    """Plays stored with their natural keys, clustered for lookups by time, artist and listener."""

    def __init__(self, warehouse: Warehouse):
        schema = StructType.fromDDL(f"{schemas.PLAYS_SCHEMA}, date_id int")
        path = f"{warehouse.root}/lookup/plays"
        self.table = VersionedTable(warehouse.spark, path, schema, partition="date_id")

    def replace(self, plays: DataFrame) -> None:
        """Overwrite the archive with the given plays."""
        dated = plays.withColumn("date_id", date_key(utc_day("listened_at")))
        self.table.replace(_cluster_by_listener(dated))

    def find(
        self,
        period: tuple[datetime, datetime] | None = None,
        artist_id: str | None = None,
        user_id: str | None = None,
    ) -> DataFrame:
        """Return the plays matching all given filters. ``period`` is half-open: [start, end)."""
        if period is None:
            plays = self.table.read()
        else:
            (start, end), listened_at = period, F.col("listened_at")
            plays = self.table.read(partitions=date_keys_between(start, end))
            plays = plays.filter((listened_at >= start) & (listened_at < end))
        for column, value in (("artist_id", artist_id), ("user_id", user_id)):
            if value is not None:
                plays = plays.filter(F.col(column) == value)
        return plays

    def busiest(self, column: str) -> str | None:
        """Return the id with the most plays (lowest id on ties), or None if there are no plays."""
        counts = self.table.read().groupBy(column).count()
        top_row = counts.orderBy(F.desc("count"), column).first()
        return top_row[column] if top_row else None
