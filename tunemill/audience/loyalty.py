"""Listener acquisition, retention and churn per artist.

Every window in this module runs over distinct days, weeks or months, so its partition size is
bounded by the date range regardless of the number of plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions.dates import utc_day
from tunemill.operators.cohorts import cohort_retention
from tunemill.sources.scratch import materialize_with_metrics


def count_rolling_listeners(
    plays: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Count exact distinct listeners per artist for each active day and its trailing windows.

    A listener enters the N-day count when active for the first time or after a gap of at least N
    days, and exits N days after their last activity. The counts are running sums of these deltas,
    which avoids exploding each activity row to every day it contributes to.
    """
    day = F.col("play_date")
    listener_window = Window.partitionBy("artist_id", "user_id").orderBy(day)
    daily_activity = (
        plays.select("artist_id", "user_id", utc_day("listened_at").alias("play_date"))
        .distinct()
        .withColumn("gap_before", F.datediff(day, F.lag(day).over(listener_window)))
        .withColumn("gap_after", F.datediff(F.lead(day).over(listener_window), day))
    )
    # Delay 0 marks the active day itself; delay N marks the exit from the N-day window.
    deltas = (
        daily_activity.withColumn("delay", F.explode(F.lit([0, *window_days])))
        .filter("gap_after IS NULL OR gap_after >= delay")
        .groupBy("artist_id", F.date_add(day, "delay").alias("play_date"))
        .agg(
            F.expr("count_if(delay = 0) AS listeners_1d"),
            *(
                F.expr(
                    f"count_if(delay = 0 AND (gap_before IS NULL OR gap_before >= {num_days}))"
                    f" - count_if(delay = {num_days}) AS listeners_{num_days}d"
                )
                for num_days in window_days
            ),
        )
    )
    running_window = Window.partitionBy("artist_id").orderBy(day)
    rolling_columns = [f"listeners_{num_days}d" for num_days in window_days]
    return deltas.withColumns(
        {c: F.sum(c).over(running_window) for c in rolling_columns}
    ).filter("listeners_1d > 0")


def compute_weekly_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention per artist, with cohorts based on each listener's first week."""
    retention = cohort_retention(
        plays.withColumn("week", F.trunc(utc_day("listened_at"), "week")),
        member="user_id",
        period="week",
        distance=lambda week, cohort: F.datediff(week, cohort) / 7,
        scope=["artist_id"],
    )
    return retention.withColumnsRenamed(
        {"cohort": "cohort_week", "offset": "weeks_since_first"}
    )


def compute_growth_accounting(plays: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed listeners per artist and month."""
    month = F.col("month_start")
    listener_window = Window.partitionBy("artist_id", "user_id").orderBy(month)
    monthly_counts = (
        plays.withColumn("month_start", F.trunc(utc_day("listened_at"), "month"))
        .select("artist_id", "user_id", month)
        .distinct()
        .withColumn("previous", F.lag(month).over(listener_window))
        .withColumn(
            "stays", F.lead(month).over(listener_window) == F.add_months(month, 1)
        )
        .groupBy("artist_id", month)
        .agg(
            F.count("*").alias("mau"),
            F.expr("count_if(previous IS NULL) AS new_listeners"),
            F.expr("count_if(previous = add_months(month_start, -1)) AS retained"),
            F.expr("count_if(previous < add_months(month_start, -1)) AS returned"),
            F.expr("count(*) - count_if(stays) AS lapsed"),
        )
    )
    monthly_counts, metrics = materialize_with_metrics(
        monthly_counts, last_month=F.max(month)
    )
    # Report lapsed listeners in the following month, provided the data extends to that month.
    lapsed_counts = monthly_counts.filter(month < F.lit(metrics["last_month"])).select(
        "artist_id", F.add_months(month, 1).alias("month_start"), "lapsed"
    )
    return (
        monthly_counts.drop("lapsed")
        .join(lapsed_counts, ["artist_id", "month_start"], "full")
        .fillna(0)
    )
