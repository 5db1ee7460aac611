"""Monthly artist mart with incremental refresh of the rows affected by new plays."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.functions.dates import Days, add_months, utc_day, year_and_month
from tunemill.functions.numbers import ms_to_hours
from tunemill.sources.scratch import materialize_with_metrics
from tunemill.sources.stored import VersionedTable
from tunemill.warehouse.store import Warehouse

COLUMNS = """
    artist_id string, year smallint, month smallint, plays bigint, mau bigint,
    listening_hours double, refreshed boolean"""

_KEY = ["artist_id", "year", "month"]


def _with_year_month(plays: DataFrame) -> DataFrame:
    return plays.select("*", *year_and_month(utc_day("listened_at")))


def _month_key() -> Column:
    return F.col("year").cast("int") * 100 + F.col("month")


def _with_edition(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn(
        "edition", F.concat(_month_key().cast("string"), F.lit(f"_{version}"))
    )


def _aggregate_monthly_totals(plays: DataFrame, refreshed: bool) -> DataFrame:
    return plays.groupBy(*_KEY).agg(
        F.count("*").alias("plays"),
        F.count_distinct("user_id").alias("mau"),
        ms_to_hours(F.sum("duration_ms")).alias("listening_hours"),
        F.lit(refreshed).alias("refreshed"),
    )


class MonthlyArtistMart:
    """Play counts, exact distinct listeners and listening hours per artist and month.

    Each month is versioned through the ``edition`` partition column, and reads use the latest
    version. A refresh appends a new version of each affected month without rewriting the others.
    """

    def __init__(self, warehouse: Warehouse):
        path = f"{warehouse.root}/mart/artist_months"
        schema = f"{COLUMNS}, edition string"
        self.table = VersionedTable(
            warehouse.spark, path, StructType.fromDDL(schema), partition="edition"
        )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the mart, optionally limited to the given months (YYYYMM)."""
        versions = self._editions().items()
        partitions = (
            f"{month}_{n}" for month, n in versions if months is None or month in months
        )
        return self.table.read(partitions).drop("edition")

    def build(self, plays: DataFrame) -> None:
        """Rebuild the entire mart from ``plays``."""
        self.table.replace(
            _with_edition(
                _aggregate_monthly_totals(_with_year_month(plays), refreshed=False), 0
            )
        )

    def refresh(self, plays: DataFrame, arrived: DataFrame) -> None:
        """Recompute the artist-months in ``arrived`` from ``plays``, which must include those rows.

        Distinct listener counts are not additive, and recomputing also makes the refresh
        idempotent. Only the affected months are scanned, and only the affected artists aggregated.
        """
        affected_keys, metrics = materialize_with_metrics(
            _with_year_month(arrived).select(*_KEY).distinct(),
            months=F.collect_set(_month_key()),
        )
        month_starts = (date(*divmod(month, 100), 1) for month in metrics["months"])
        periods = (
            Days(start, add_months(start, 1) - timedelta(days=1))
            for start in month_starts
        )
        month_filter = reduce(
            or_, (period.hold("listened_at") for period in periods), F.lit(False)
        )
        month_plays = _with_year_month(plays.filter(month_filter))
        recomputed = _aggregate_monthly_totals(
            month_plays.join(affected_keys, _KEY, "left_semi"), refreshed=True
        )
        self.table.settle()
        unchanged = self.read(metrics["months"]).join(affected_keys, _KEY, "left_anti")
        next_version = max(self._editions().values(), default=0) + 1
        self.table.append(
            _with_edition(unchanged.unionByName(recomputed), next_version)
        )

    def _editions(self) -> dict[int, int]:
        return dict(
            sorted(tuple(map(int, name.split("_"))) for name in self.table.partitions())
        )
