"""Derive trials, paid periods and daily membership from the subscription event log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions.dates import Days, to_microseconds, shift_timestamp, utc_day
from tunemill.functions.numbers import percent
from tunemill.operators.joins import join_aggregate
from tunemill.operators.ordered import latest, with_running_aggregates
from tunemill.sources.scratch import materialize
from tunemill.warehouse.calendar import CALENDAR, day_series

TRIAL_START = "trial_start"
PREMIUM_START = "premium_start"
PREMIUM_CANCEL = "premium_cancel"

# Events that start or end a paid period, in tie-break order for equal timestamps.
MEMBERSHIP_EVENTS = (PREMIUM_START, PREMIUM_CANCEL, "downgrade")

FIRST_WEEK = timedelta(days=7)
CONVERSION_WINDOW = timedelta(days=30)


def trials(events: DataFrame, window: timedelta = CONVERSION_WINDOW) -> DataFrame:
    """Return each user's first trial: ``trial_at``, nullable ``converted_at`` and ``cancelled``."""
    event_type = F.col("event_type")
    event_at = F.col("event_at")
    trial_users = (
        events.filter(event_type.isin(TRIAL_START, PREMIUM_CANCEL))
        .groupBy("user_id")
        .agg(
            F.min(F.when(event_type == TRIAL_START, event_at)).alias("trial_at"),
            F.max(F.when(event_type == PREMIUM_CANCEL, event_at)).alias(
                "last_cancel_at"
            ),
        )
        .filter("trial_at IS NOT NULL")
    )
    is_conversion = (event_type == PREMIUM_START) & event_at.between(
        F.col("trial_at"), shift_timestamp("trial_at", window)
    )
    return (
        join_aggregate(
            events.filter(event_type.isin(TRIAL_START, PREMIUM_START)),
            trial_users,
            ["user_id"],
        )
        .groupBy("user_id", "trial_at", "last_cancel_at")
        .agg(F.min(F.when(is_conversion, event_at)).alias("converted_at"))
        .withColumn(
            "cancelled", F.expr("coalesce(last_cancel_at >= converted_at, false)")
        )
        .drop("last_cancel_at")
    )


def trial_funnel(events: DataFrame, window: timedelta = CONVERSION_WINDOW) -> DataFrame:
    """Aggregate trial, conversion and cancellation metrics by month of first trial."""
    days_to_convert = (
        F.unix_micros("converted_at") - F.unix_micros("trial_at")
    ) / to_microseconds(timedelta(days=1))
    return (
        trials(events, window)
        .groupBy(F.trunc(utc_day("trial_at"), "month").alias("trial_month"))
        .agg(
            F.count("*").alias("trial_users"),
            F.count("converted_at").alias("converted_users"),
            F.count_if("cancelled").alias("cancelled_users"),
            percent(F.count("converted_at"), F.count("*")).alias("conversion_rate"),
            F.avg(days_to_convert).alias("avg_days_to_convert"),
        )
    )


def paid_periods(events: DataFrame) -> DataFrame:
    """Return each user's paid membership periods. Open periods have null end columns.

    A user is paying if and only if their latest event is a start. Comparing each event with the
    previous one therefore finds every status change, and no state machine is needed.
    """
    membership_events = materialize(
        events.filter(F.col("event_type").isin(*MEMBERSHIP_EVENTS))
        .groupBy("user_id", "event_at", "event_type")
        .agg(F.max("plan_type").alias("plan_type"))
        .withColumn(
            "turn",
            F.array_position(F.lit(list(MEMBERSHIP_EVENTS)), F.col("event_type")),
        )
    )
    is_start = F.col("event_type") == PREMIUM_START
    was_paying = F.coalesce("was_paying", F.lit(False))
    period_start = F.when(is_start & ~was_paying, F.struct("event_at", "plan_type"))
    events_with_state = with_running_aggregates(
        membership_events,
        ["user_id"],
        ["event_at", "turn"],
        {"was_paying": latest(is_start)},
        {"opened": latest(period_start)},
    )
    return (
        events_with_state.filter(is_start != was_paying)
        .groupBy("user_id", F.coalesce(period_start, "opened").alias("start"))
        .agg(F.max(F.when(~is_start, F.struct("event_at", "event_type"))).alias("end"))
        .selectExpr(
            "user_id",
            "start.event_at AS started_at",
            "end.event_at AS ended_at",
            "end.event_type AS end_reason",
            "start.plan_type",
        )
    )


def daily_membership(periods: DataFrame, calendar: Days = CALENDAR) -> DataFrame:
    """Return paying members, starts, ends and churn for each calendar day."""
    start_date = utc_day("started_at")
    end_date = utc_day("ended_at")
    baseline_date = calendar.first - timedelta(days=1)
    # Roll earlier activity into an opening balance on the day before the calendar starts.
    daily_changes = (
        periods.select(
            (end_date > start_date).alias("lasted"),
            F.posexplode(F.array(start_date, end_date)),
        )
        .filter("col IS NOT NULL")
        .groupBy(F.greatest("col", F.lit(baseline_date)).alias("full_date"))
        .agg(
            F.expr("count_if(pos = 0) AS started"),
            F.expr("count_if(pos = 1) AS ended"),
            F.expr("count_if(pos = 1 AND lasted) AS churned"),
        )
    )
    days = day_series(periods.sparkSession, Days(baseline_date, calendar.last))
    net_change = F.col("started") - F.col("ended")
    # The unpartitioned window is safe: it holds one row per day regardless of subscriber count.
    return (
        days.join(daily_changes, "full_date", "left")
        .fillna(0)
        .withColumn("paying", F.sum(net_change).over(Window.orderBy("full_date")))
        .filter(F.col("full_date") > baseline_date)
        .select("full_date", "started", "ended", "paying", "churned")
        .withColumn(
            "churn_rate", percent(F.col("churned"), F.col("paying") - net_change)
        )
    )
