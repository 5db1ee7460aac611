"""Listening metrics by the subscription plan active at play time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions import measures
from tunemill.functions.dates import utc_day, year_and_month
from tunemill.operators.timelines import with_value_as_of
from tunemill.warehouse.model import DEFAULT_PLAN


def with_plan(plays: DataFrame, events: DataFrame) -> DataFrame:
    """Add the user's latest non-null ``plan_type`` as of each play, or the default plan if none."""
    plan_changes = (
        events.filter(F.col("plan_type").isNotNull())
        .groupBy("user_id", F.col("event_at").alias("listened_at"))
        .agg(F.max("plan_type").alias("plan_type"))
    )
    plays_with_plan = with_value_as_of(
        plays, plan_changes, ["user_id"], "listened_at", "plan_type"
    )
    return plays_with_plan.fillna(DEFAULT_PLAN, ["plan_type"])


def monthly_listening(plays: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate plays, listeners, listening hours and completion rate by month and plan."""
    return (
        with_plan(
            plays.select("user_id", "listened_at", "duration_ms", "completed"), events
        )
        .groupBy(*year_and_month(utc_day("listened_at")), "plan_type")
        .agg(
            measures.plays(),
            measures.listeners(),
            measures.listening_hours(),
            measures.completion_rate(),
        )
    )
