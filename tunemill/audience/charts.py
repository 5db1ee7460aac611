"""Track charts computed from plays, and their comparison with the public chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.catalogue.merge import Catalogue
from tunemill.functions import measures
from tunemill.functions.dates import utc_day
from tunemill.operators.groups import top_per_key
from tunemill.operators.ordered import with_ranks
from tunemill.sources.scratch import materialize

CHART_SIZE = 50


def build_weekly_charts(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Rank the top tracks per country and week, with last week's position and weeks on chart."""
    chart_keys = ["country_code", "week_start"]
    totals = (
        plays.filter(F.col("country_code").isNotNull())
        .withColumn("week_start", F.trunc(utc_day("listened_at"), "week"))
        .groupBy(*chart_keys, "track_id")
        .agg(measures.plays(), measures.listeners())
    )
    order_by = [F.desc("plays"), F.desc("listeners"), "track_id"]
    entries = top_per_key(totals, chart_keys, order_by, size, "chart_position")
    track_window = Window.partitionBy("country_code", "track_id").orderBy("week_start")
    charted_last_week = F.lag("week_start").over(track_window) == F.date_sub(
        "week_start", 7
    )
    return entries.select(
        *chart_keys,
        "chart_position",
        "track_id",
        "plays",
        "listeners",
        F.when(charted_last_week, F.lag("chart_position").over(track_window)).alias(
            "previous_position"
        ),
        F.row_number().over(track_window).alias("weeks_on_chart"),
    )


def compare_chart_and_play_ranks(catalogue: Catalogue, plays: DataFrame) -> DataFrame:
    """Rank each charted track by its public chart stream count and by its warehouse play count.

    Chart stream counts are cumulative, so a track with several chart entries uses the maximum.
    """
    chart_streams = catalogue.weighted().selectExpr(
        "track_id", "primary_artist", "peak_streams AS chart_streams"
    )
    play_counts = plays.groupBy("track_id").agg(measures.plays())
    joined = (
        chart_streams.dropna()
        .join(play_counts, "track_id", "left")
        .fillna(0, ["plays"])
    )
    return with_ranks(
        materialize(joined), {"chart_streams": "chart_rank", "plays": "play_rank"}
    )
