"""Monthly rollups of the play facts, so that daily runs avoid scanning the full history.

Facts are append-only, so a month's total file size shows whether it has changed. Each rollup is
keyed by that size and is computed only if none exists for the current size. No other state is
needed, regardless of which loads ran or failed in between.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.dates import month_key
from tunemill.sources.stored import VersionedTable
from tunemill.warehouse import marts
from tunemill.warehouse.store import Warehouse


class MonthlyRollups:
    """Computes the three play marts from monthly rollups, refreshing stale rollups first."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._facts = warehouse.table("fact_streams")
        self._days = {
            int(day): size for day, size in self._facts.partition_bytes().items()
        }
        month_bytes = Counter()
        for date_id, size in self._days.items():
            month_bytes[date_id // 100] += size
        self._editions = {
            month: f"{month}_{size}_bytes"
            for month, size in sorted(month_bytes.items())
        }

    def artist_dau_mau(self) -> DataFrame:
        """Return the same rows as ``marts.artist_dau_mau``."""

        def aggregate(plays: DataFrame) -> DataFrame:
            return marts.with_monthly_audience(
                marts.daily_audience(plays), "artist_key"
            )

        current_artists = self._warehouse.read("dim_artist").filter("is_current")
        return marts.build_audience_mart(
            self._summaries("audience", aggregate), current_artists
        )

    def top_tracks(self) -> DataFrame:
        """Return the same rows as ``marts.top_tracks``."""
        counts = self._summaries(
            "track_counts", lambda plays: marts.track_counts(plays, "month")
        )
        return marts.ranked_tracks(
            counts, *map(self._warehouse.read, ("dim_artist", "dim_track"))
        )

    def user_retention(self) -> DataFrame:
        """Return the same rows as ``marts.user_retention``, which uses only a user's first month."""

        def aggregate(plays: DataFrame) -> DataFrame:
            active_days_bitmask = F.expr(
                "bit_or(shiftleft(1L, date_id % 100)) AS active_days"
            )
            return plays.groupBy("user_key", "month").agg(active_days_bitmask)

        activity = (
            self._summaries("active_days", aggregate)
            .groupBy("user_key")
            .agg(
                F.min("month").alias("month"),
                F.min_by("active_days", "month").alias("days"),
            )
            .withColumn("day", F.expr("explode(sequence(1, 31))"))
            .filter("bit_get(days, day) = 1")
        )
        return marts.daily_retention(
            activity.withColumn("date_id", F.expr("month * 100 + day"))
        )

    def _summaries(
        self, name: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Refresh stale rollups and return all months. ``aggregate`` must group by ``month``."""
        map_args = map(F.lit, chain(*self._editions.items()))
        edition = F.create_map(*map_args).cast("map<int,string>")[F.col("month")]

        def build_rollup(months: set[int]) -> DataFrame:
            plays = self._facts.read(day for day in self._days if day // 100 in months)
            rollup = aggregate(plays.withColumn("month", month_key(F.col("date_id"))))
            return rollup.withColumn("edition", edition)

        path = f"{self._warehouse.root}/rollup/{name}"
        schema = build_rollup(set()).schema
        table = VersionedTable(
            self._warehouse.spark, path, schema, partition="edition"
        ).settle()
        partitions = table.partitions()
        if stale := {
            month
            for month, edition in self._editions.items()
            if edition not in partitions
        }:
            table.append(build_rollup(stale))
        return table.read(self._editions.values())
