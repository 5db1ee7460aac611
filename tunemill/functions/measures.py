"""Aggregate expressions over plays, with the column aliases shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.functions.numbers import ms_to_hours, percent


def plays() -> Column:
    """Count plays, including repeats."""
    return F.count("*").alias("plays")


def listeners() -> Column:
    """Return the exact count of distinct users.

    Spark first groups by user as well, so a large group is distributed across all tasks.
    """
    return F.count_distinct("user_id").alias("listeners")


def completed_plays() -> Column:
    """Count plays where ``completed`` is true."""
    return F.count_if("completed").alias("completed_plays")


def completion_rate() -> Column:
    """Return the percentage of all plays where ``completed`` is true."""
    return percent(F.count_if("completed"), F.count("*")).alias("completion_rate")


def total_ms() -> Column:
    """Return total listening time in milliseconds, or null if no play has a duration."""
    return F.sum("duration_ms").alias("total_ms")


def listening_hours() -> Column:
    """Return total listening time in hours, or null if no play has a duration."""
    return ms_to_hours(F.sum("duration_ms")).alias("listening_hours")


def active_days_bitmask(day_of_month: Column) -> Column:
    """Aggregate the active days of one month into a bitmask."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), day_of_month)
    ).alias("days")


def sum_columns(*columns: str) -> list[Column]:
    """Sum pre-aggregated columns, preserving their names."""
    return [F.sum(column).alias(column) for column in columns]
