"""Cohort retention."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions.numbers import percent


def cohort_retention(
    activity: DataFrame,
    member: str,
    period: str,
    distance: Callable[[Column, Column], Column],
    scope: Sequence[str] = (),
    horizon: int | None = None,
) -> DataFrame:
    """Count the active members of each ``cohort`` (first active period) at each ``offset``.

    ``distance(period, cohort)`` gives the offset. Activity is first deduplicated by member and
    period, so a window partition holds at most one row per calendar period.
    """
    active_periods = activity.select(*scope, member, period).distinct()
    active_periods = active_periods.withColumn(
        "cohort", F.min(period).over(Window.partitionBy(*scope, member))
    )
    active_periods = active_periods.withColumn(
        "offset", distance(F.col(period), F.col("cohort")).cast("int")
    )
    if horizon is not None:
        active_periods = active_periods.filter(F.col("offset") <= horizon)
    # Every member is active at offset 0, so the largest count is the cohort's size.
    cohort_size = F.max("retained_users").over(Window.partitionBy(*scope, "cohort"))
    return (
        active_periods.groupBy(*scope, "cohort", "offset")
        .agg(F.count("*").alias("retained_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention_rate", percent(F.col("retained_users"), F.col("cohort_size"))
        )
    )
