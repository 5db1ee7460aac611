"""Listening aggregates by artist, artist version, genre, release and context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions import measures
from tunemill.functions.dates import utc_day, year_and_month
from tunemill.functions.numbers import ms_to_hours, percent
from tunemill.operators.groups import union_all
from tunemill.sources.scratch import materialize, materialize_with_metrics

CONTEXT_COLUMNS = ("source", "device_type", "country_code")

# Target number of plays per task when grouping by artist and listener.
TASK_PLAYS = 500_000


def _most_played(column: str) -> Column:
    sort_key = F.when(F.col(column).isNotNull(), F.struct(-F.col("plays"), column))
    return F.min(sort_key)[column]


def aggregate_by_artist(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute each artist's reach, repeat listeners, hours, completion, top track and top country.

    There are almost as many (artist, listener) pairs as plays, so they are aggregated only after
    the shuffle, with the partition count scaled to the number of plays. Scans ``plays`` twice.
    """
    dimensions = ("track_id", "country_code")
    grouped = plays.groupingSets(
        [["artist_id", dimension] for dimension in dimensions], "artist_id", *dimensions
    )
    top_values, metrics = materialize_with_metrics(
        grouped.agg(measures.plays())
        .groupBy("artist_id")
        .agg(
            _most_played("track_id").alias("top_track_id"),
            _most_played("country_code").alias("top_country"),
            F.sum("plays").alias("counted"),
        ),
        counted=F.zeroifnull(F.sum("counted")),
    )
    cores = plays.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, metrics["counted"] // len(dimensions) // TASK_PLAYS)
    listener_totals = (
        plays.withColumn("day", utc_day("listened_at"))
        .repartition(num_partitions, "artist_id", "user_id")
        .groupBy("artist_id", "user_id")
        .agg(
            (F.min("day") < F.max("day")).alias("came_back"),
            measures.plays(),
            measures.completed_plays(),
            measures.total_ms(),
        )
    )
    artist_totals = listener_totals.groupBy("artist_id").agg(
        *measures.sum_columns("plays"),
        F.count("*").alias("listeners"),
        F.count_if("came_back").alias("repeat_listeners"),
        ms_to_hours(F.sum("total_ms")).alias("listening_hours"),
        percent(F.sum("completed_plays"), F.sum("plays")).alias("completion_rate"),
    )
    return (
        artists.select("artist_id", "artist_name", "followers")
        .join(artist_totals, "artist_id", "left")
        .join(top_values.drop("counted"), "artist_id", "left")
        .fillna(0, ["plays", "listeners", "repeat_listeners"])
    )


def aggregate_by_artist_version(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and hours by the artist version valid on each play's date.

    The as-of lookup runs once per artist and day, in a window bounded by the date range. The plays
    then need only an equi-join on artist and day, which limits skew by spreading a popular artist's
    plays across tasks.
    """
    versions = materialize(
        versions.select(
            "artist_id", "valid_from", "valid_to", "followers", "popularity"
        )
    )
    plays = plays.withColumn("day", utc_day("listened_at"))
    timeline = union_all(
        [
            plays.select("artist_id", "day"),
            versions.selectExpr("artist_id", "valid_from AS day", "valid_from"),
        ]
    )
    running_window = Window.partitionBy("artist_id").orderBy("day")
    version_by_day = (
        timeline.groupBy("artist_id", "day")
        .agg(F.max("valid_from").alias("opened"))
        .withColumn("valid_from", F.max("opened").over(running_window))
        .filter("valid_from IS NOT NULL")
    )
    totals = (
        plays.join(version_by_day, ["artist_id", "day"])
        .groupBy("artist_id", "valid_from")
        .agg(measures.plays(), measures.listeners(), measures.listening_hours())
    )
    versions_with_totals = versions.join(totals, ["artist_id", "valid_from"], "left")
    return versions_with_totals.fillna(0, ["plays", "listeners"])


def aggregate_monthly_by_genre(
    plays: DataFrame, cleaned_tracks: DataFrame
) -> DataFrame:
    """Compute monthly plays, listeners, tracks, hours and play share per genre, including null."""
    genres = cleaned_tracks.select(
        "track_id", F.lower("track_genre").alias("genre")
    ).dropna()
    month_plays = F.sum("plays").over(Window.partitionBy("year", "month"))
    return (
        plays.join(materialize(genres), "track_id", "left")
        .groupBy(*year_and_month(utc_day("listened_at")), "genre")
        .agg(
            measures.plays(),
            measures.listeners(),
            F.count_distinct("track_id").alias("tracks"),
            measures.listening_hours(),
        )
        .withColumn("play_share", percent(F.col("plays"), month_plays))
    )


def compute_release_uptake(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count each track's plays before release and in its first 7 and 28 days."""
    days_since_release = F.col("age")
    return (
        plays.drop("artist_id")
        .join(tracks.select("track_id", "artist_id", "release_date"), "track_id")
        .withColumn("age", F.datediff(utc_day("listened_at"), "release_date"))
        .filter(days_since_release < 28)
        .groupBy("track_id", "artist_id", "release_date")
        .agg(
            F.count_if(days_since_release < 0).alias("early_plays"),
            F.count_if(days_since_release.between(0, 6)).alias("plays_7d"),
            F.count_if(days_since_release >= 0).alias("plays_28d"),
            F.count_distinct(F.when(days_since_release >= 0, F.col("user_id"))).alias(
                "listeners_28d"
            ),
        )
    )


def build_context_cube(plays: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and completion by source, device and country, with all subtotals.

    The cube expands each input row into eight, so plays are pre-aggregated by listener and context.
    """
    return (
        plays.groupBy(*CONTEXT_COLUMNS, "user_id")
        .agg(measures.plays(), measures.completed_plays())
        .cube(*CONTEXT_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            measures.listeners(),
            *measures.sum_columns("plays", "completed_plays"),
        )
        .select("rolled_up", *CONTEXT_COLUMNS, "plays", "listeners", "completed_plays")
        .withColumn(
            "completion_rate", percent(F.col("completed_plays"), F.col("plays"))
        )
    )
