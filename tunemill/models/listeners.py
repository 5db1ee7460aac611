"""Listener behaviour models: play completion, churn and trial conversion.

Each model is trained only on data available before the period that it predicts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions import measures
from tunemill.functions.dates import (
    Days,
    add_months,
    start_of_day,
    shift_timestamp,
    utc_day,
)
from tunemill.models.learning import with_probability
from tunemill.operators.joins import join_aggregate
from tunemill.sources.scratch import materialize
from tunemill.subscriptions.lifecycle import (
    FIRST_WEEK,
    MEMBERSHIP_EVENTS,
    PREMIUM_START,
    trials,
)

# Smoothing prior: a historical completion rate based on this many plays gets a weight of 0.5.
PRIOR_PLAYS = 15


def predict_completion(
    plays: DataFrame, tracks: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict, as of its start, the completion probability of each play from ``cutoff_date`` on.

    The features are the play's context, the track's audio features, and the completion history
    of the listener and the track. History features are leave-one-out for training plays.
    """
    context_cols = ["source", "device_type"]
    audio_cols = ["length_ms", "danceability", "energy", "valence"]
    is_past = F.col("listened_at") < start_of_day(cutoff_date)
    plays = materialize(
        plays.filter(~is_past | F.col("completed").isNotNull()).select(
            "stream_id",
            "user_id",
            "track_id",
            "completed",
            *context_cols,
            is_past.alias("is_past"),
        )
    )
    history = plays.filter("is_past")
    history_features = {}
    for key in ("user_id", "track_id"):
        completion_stats = history.groupBy(key).agg(
            F.count("*").alias(f"{key}_plays"),
            F.count_if("completed").alias(f"{key}_completed"),
        )
        plays = join_aggregate(plays, completion_stats, [key], "left")
        other_plays = F.zeroifnull(f"{key}_plays") - F.col("is_past").cast("int")
        other_completions = F.zeroifnull(f"{key}_completed") - F.expr(
            "int(is_past AND completed)"
        )
        history_features[f"{key}_rate"] = other_completions / (
            other_plays + PRIOR_PLAYS
        )
        history_features[f"{key}_weight"] = other_plays / (other_plays + PRIOR_PLAYS)
    tracks = tracks.withColumnRenamed("duration_ms", "length_ms").select(
        "track_id", *audio_cols
    )
    features = materialize(
        plays.join(tracks, "track_id", "left")
        .withColumns(history_features)
        .select(
            "stream_id",
            "completed",
            "is_past",
            *context_cols,
            *audio_cols,
            *history_features,
        )
    )
    train_df = features.filter("is_past")
    test_df = features.filter("NOT is_past")
    scored = with_probability(
        train_df, test_df, "completed", [*audio_cols, *history_features], context_cols
    )
    return scored.select("stream_id", "completed", "probability")


def _build_monthly_features(plays: DataFrame) -> DataFrame:
    """Build monthly listener features, with ``churned`` set if the next month has no plays."""
    month = F.col("month")
    days_left = F.datediff(F.last_day("day"), "day")
    user_window = Window.partitionBy("user_id").orderBy(month)
    is_consecutive = F.lag(month).over(user_window) == F.add_months(month, -1)
    return (
        plays.groupBy("user_id", utc_day("listened_at").alias("day"))
        .agg(measures.plays(), measures.completed_plays())
        .groupBy("user_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.sum("plays").alias("plays"),
            F.log1p(F.sum("plays")).alias("volume"),
            F.log(F.count("*")).alias("regularity"),
            F.min(days_left).alias("quiet_days"),
            F.log1p(F.count_if(days_left < 10)).alias("late_regularity"),
            (F.sum("completed_plays") / F.sum("plays")).alias("completion"),
        )
        .withColumn(
            "earlier_volume",
            F.when(is_consecutive, F.lag("volume").over(user_window)).otherwise(0),
        )
        .withColumn(
            "churned",
            ~F.lead(month).over(user_window).eqNullSafe(F.add_months(month, 1)),
        )
    )


def predict_churn(
    plays: DataFrame, subscriptions: DataFrame, month: date, training_months: int = 2
) -> DataFrame:
    """Predict the probability that each listener active in ``month`` has no plays the next month.

    ``month`` is the first day of the month. The model is trained on the immediately preceding
    months, since their labels are known by the end of ``month``.
    """
    activity_cols = [
        "volume",
        "regularity",
        "quiet_days",
        "late_regularity",
        "completion",
        "earlier_volume",
    ]
    is_premium_start = F.col("event_type") == PREMIUM_START
    membership = (
        subscriptions.filter(F.col("event_type").isin(*MEMBERSHIP_EVENTS))
        .groupBy("user_id", F.trunc(utc_day("event_at"), "month").alias("month"))
        .agg(
            F.bool_or(is_premium_start).alias("began_paying"),
            F.bool_or(~is_premium_start).alias("stopped_paying"),
        )
    )
    first_month = add_months(month, -training_months)
    date_range = Days(
        add_months(first_month, -1), add_months(month, 2) - timedelta(days=1)
    )
    features = materialize(
        _build_monthly_features(plays.filter(date_range.hold("listened_at")))
        .filter(F.col("month").between(first_month, month))
        .join(membership, ["user_id", "month"], "left")
        .fillna(False)
    )
    train_df = features.filter(F.col("month") < month)
    test_df = features.filter(F.col("month") == month)
    scored = with_probability(
        train_df, test_df, "churned", [*activity_cols, "began_paying", "stopped_paying"]
    )
    return scored.select("user_id", "plays", "churned", "probability")


def predict_conversion(
    subscriptions: DataFrame, plays: DataFrame, cutoff_date: date, test_range: Days
) -> DataFrame:
    """Predict conversion probability after one week for first trials starting in ``test_range``."""
    is_train = F.col("trial_at") < start_of_day(cutoff_date)
    is_test = test_range.hold("trial_at")
    users = materialize(
        trials(subscriptions)
        .filter(is_train | is_test)
        .select(
            "user_id", "trial_at", F.col("converted_at").isNotNull().alias("converted")
        )
    )
    in_trial = F.col("listened_at") >= F.col("trial_at")
    features = (
        plays.join(users, "user_id")
        .filter(F.col("listened_at") < shift_timestamp("trial_at", FIRST_WEEK))
        .groupBy("user_id")
        .agg(
            F.log1p(F.count_if(in_trial)).alias("volume"),
            F.log1p(F.count_if(in_trial & F.col("completed"))).alias(
                "completed_volume"
            ),
            F.count_distinct(F.when(in_trial, utc_day("listened_at"))).alias(
                "active_days"
            ),
            F.log1p(F.count_if(~in_trial)).alias("earlier_volume"),
        )
    )
    users = materialize(users.join(features, "user_id", "left").fillna(0))
    scored = with_probability(
        users.filter(is_train), users.filter(is_test), "converted", features.columns[1:]
    )
    return scored.select("user_id", "trial_at", "converted", "probability")
