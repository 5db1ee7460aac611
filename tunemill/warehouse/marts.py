"""The four engagement marts. Each aggregates the facts before joining any dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions import measures
from tunemill.functions.dates import day_of_key, month_key, year_and_month
from tunemill.functions.numbers import ms_to_hours, percent
from tunemill.operators.cohorts import cohort_retention
from tunemill.warehouse.star import Star

RETENTION_DAYS = 30

# The subscription events that make up the funnel, in order.
FUNNEL_STAGES = ("trial_start", "premium_start", "premium_cancel")


def daily_audience(plays: DataFrame) -> DataFrame:
    """Compute ``dau``, ``total_ms`` and ``new_in_month`` listeners per ``artist_key`` and day.

    Both counts share one scan and one shuffle by listener. Each listener's active days in a month
    are stored as a bitmask, so a popular artist's listeners spread across all tasks without skew.
    Listening time is summed per day in the same pass.
    """
    month = month_key(F.col("date_id"))
    date_id = F.col("date_id")
    by_listener = ["artist_key", "month", "user_key"]
    by_day = ["artist_key", "month", "date_id"]
    return (
        plays.withColumns({"month": month, "day": date_id % 100})
        .groupingSets([by_listener, by_day], *by_listener, "date_id")
        .agg(measures.active_days_bitmask(F.col("day")), measures.total_ms())
        .withColumn("first_day", F.expr("bit_count((days & -days) - 1)"))
        .withColumn(
            "day", F.expr("explode(sequence(first_day, length(bin(days)) - 1))")
        )
        .filter("bit_get(days, day) = 1")
        .groupBy("artist_key", "month", F.expr("month * 100 + day AS date_id"))
        .agg(
            F.count_if(date_id.isNull()).alias("dau"),
            F.count_if(date_id.isNull() & F.expr("day = first_day")).alias(
                "new_in_month"
            ),
            F.sum(F.when(date_id.isNotNull(), F.col("total_ms"))).alias("total_ms"),
        )
    )


def with_monthly_audience(daily: DataFrame, artist_col: str) -> DataFrame:
    """Add listening hours, ``mau`` (the monthly sum of ``new_in_month``) and the DAU/MAU ratio."""
    mau = F.sum("new_in_month").over(Window.partitionBy(artist_col, "month"))
    daily = daily.withColumns(
        {"listening_hours": ms_to_hours(F.col("total_ms")), "mau": mau}
    )
    return daily.withColumn("dau_mau_ratio", percent(F.col("dau"), F.col("mau")))


def build_audience_mart(audience: DataFrame, artists: DataFrame) -> DataFrame:
    """Inner-join audience rows to the given artist versions and select the mart's columns."""
    return audience.join(artists, "artist_key").select(
        "date_id",
        "artist_id",
        "artist_name",
        "dau",
        "listening_hours",
        "mau",
        "dau_mau_ratio",
    )


def _with_current_artist_keys(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Remap each play to its artist's current surrogate key, which is more compact than the id."""
    current_keys = versions.filter("is_current").selectExpr(
        "artist_id", "artist_key AS current_key"
    )
    key_mapping = versions.join(current_keys, "artist_id").select(
        "artist_key", "current_key"
    )
    return plays.join(key_mapping, "artist_key").withColumn(
        "artist_key", F.col("current_key")
    )


def artist_dau_mau(star: Star, current_only: bool = True) -> DataFrame:
    """Compute each artist's DAU, calendar-month MAU, listening hours and DAU/MAU ratio.

    By default only plays of the artist's current version count, so metrics reset with each new
    version. With ``current_only=False`` all versions count, under the current name.
    """
    plays = star.plays(joined_later=["artists"])
    current_artists = star.artists.filter("is_current")
    if not current_only:
        plays = _with_current_artist_keys(plays, star.artists)
    return build_audience_mart(
        with_monthly_audience(daily_audience(plays), "artist_key"), current_artists
    )


def daily_retention(
    plays: DataFrame, horizon: int = RETENTION_DAYS, calendar_days: bool = False
) -> DataFrame:
    """Compute the share of each day's first-time listeners who play again exactly N days later.

    By default offsets are differences of date keys, so cohorts are not tracked past month end.
    ``calendar_days=True`` uses actual elapsed days and is recommended for new code.
    """

    def day_offset(day: Column, cohort: Column) -> Column:
        return (
            F.datediff(day_of_key(day), day_of_key(cohort))
            if calendar_days
            else day - cohort
        )

    retention = cohort_retention(
        plays, "user_key", "date_id", day_offset, horizon=horizon
    )
    return retention.withColumnsRenamed(
        {"cohort": "cohort_date_id", "offset": "days_since_first"}
    )


def user_retention(star: Star) -> DataFrame:
    """Build the published retention mart using ``daily_retention`` with date key offsets."""
    return daily_retention(star.plays())


def stage_rank(event_type: Column, stages: Sequence[str] = FUNNEL_STAGES) -> Column:
    """Return an event type's 1-based position in ``stages``. Unlisted types share the next rank."""
    position = F.array_position(F.lit(list(stages)), event_type)
    return F.when(position > 0, position).otherwise(len(stages) + 1)


def conversion_funnel(star: Star, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Count distinct users per month and event type, with that month's previous stage count."""
    stage_window = Window.partitionBy("year", "month").orderBy(
        stage_rank(F.col("event_type"), stages), F.asc_nulls_last("event_type")
    )
    return (
        star.subscriptions.groupBy(
            *year_and_month(day_of_key(F.col("date_id"))), "event_type"
        )
        .agg(F.count_distinct("user_key").alias("users"))
        .withColumn("prev_stage_users", F.lag("users").over(stage_window))
    )


def track_counts(plays: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count total and completed plays per track and artist key."""
    return plays.groupBy("track_key", "artist_key", *extra_group_cols).agg(
        F.count("*").alias("total_streams"),
        F.count_if("completed").alias("completed_streams"),
    )


def ranked_tracks(
    play_counts: DataFrame, artists: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Sum ``track_counts`` per track and artist name, add track details, sort most played first."""
    count_cols = ("total_streams", "completed_streams")
    return (
        play_counts.join(artists.select("artist_key", "artist_name"), "artist_key")
        .groupBy("track_key", "artist_name")
        .agg(*measures.sum_columns(*count_cols))
        .join(tracks, "track_key")
        .select(
            "track_id",
            "track_name",
            "artist_name",
            "release_date",
            *count_cols,
            percent(F.col("completed_streams"), F.col("total_streams")).alias(
                "completion_rate"
            ),
            # Audio features are constant per track, so no averaging is needed.
            F.col("danceability").cast("double").alias("avg_danceability"),
            F.col("energy").cast("double").alias("avg_energy"),
        )
        .orderBy(F.desc("total_streams"), "track_id", "artist_name")
    )


def top_tracks(star: Star) -> DataFrame:
    """Compute play counts and completion rate per track and credited artist name."""
    play_counts = track_counts(star.plays(joined_later=["tracks", "artists"]))
    return ranked_tracks(play_counts, star.artists, star.tracks)


MARTS = {
    "artist_dau_mau": artist_dau_mau,
    "user_retention": user_retention,
    "conversion_funnel": conversion_funnel,
    "top_tracks": top_tracks,
}
