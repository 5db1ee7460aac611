"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.dates import Days, date_key
from tunemill.warehouse.model import TABLES
from tunemill.warehouse.store import Warehouse

CALENDAR = Days(date(2022, 1, 1), date(2025, 12, 31))

# Month and day names are padded to the length of the longest, September and Wednesday.
NAME_WIDTH = 9


def day_series(spark: SparkSession, date_range: Days) -> DataFrame:
    """Return one ``full_date`` row per day in the range."""
    offsets = spark.range(len(date_range), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(date_range.first), F.col("id").cast("int")).alias("full_date")
    )


def build_date_dimension(spark: SparkSession, date_range: Days = CALENDAR) -> DataFrame:
    """Build the ``dim_date`` rows, with ISO weeks and weekdays numbered from Sunday = 0."""
    full_date = F.col("full_date")
    weekday = F.dayofweek(full_date) - 1
    date_parts = {
        "date_id": date_key(full_date),
        "year": F.year(full_date),
        "quarter": F.quarter(full_date),
        "month": F.month(full_date),
        "month_name": F.rpad(F.date_format(full_date, "MMMM"), NAME_WIDTH, " "),
        "week": F.weekofyear(full_date),
        "day_of_week": weekday,
        "day_name": F.rpad(F.date_format(full_date, "EEEE"), NAME_WIDTH, " "),
        "is_weekend": weekday.isin(0, 6),
    }
    return TABLES["dim_date"].conform(
        day_series(spark, date_range).withColumns(date_parts)
    )


def load_calendar(warehouse: Warehouse, date_range: Days = CALENDAR) -> None:
    """Overwrite ``dim_date`` with the given date range."""
    warehouse.table("dim_date").replace(
        build_date_dimension(warehouse.spark, date_range)
    )


def get_calendar_range(warehouse: Warehouse) -> Days:
    """Return the range covered by ``dim_date``, which defines the valid dates for facts."""
    min_date, max_date = (
        warehouse.read("dim_date").agg(F.min("full_date"), F.max("full_date")).first()
    )
    if min_date is None:
        raise ValueError(f"The warehouse in {warehouse.root} has no calendar yet")
    return Days(min_date, max_date)
