"""Audience reports over a directory of input tables. Most count only the loadable plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill.audience import charts, loyalty, profiles, sketches
from tunemill.audience.sessions import sessions
from tunemill.catalogue.cleaning import clean_listings
from tunemill.catalogue.merge import Catalogue
from tunemill.sources.tables import InputTables
from tunemill.warehouse.artists import replay_versions
from tunemill.warehouse.loadable import loadable_plays
from tunemill.warehouse.store import Warehouse


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return loadable_plays(InputTables(spark, data_dir))


def artist_audience_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each artist's reach, repeat listeners, hours, completion, top track and country."""
    tables = InputTables(spark, data_dir)
    plays = loadable_plays(tables, joined_later=["artists"])
    artist_profiles = profiles.aggregate_by_artist(plays, tables.artists)
    return Warehouse.temporary(spark).replace_mart("artists", artist_profiles)


def genre_listening_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly listening metrics per genre, taking each track's genre from the catalogue."""
    tables = InputTables(spark, data_dir)
    genre_totals = profiles.aggregate_monthly_by_genre(
        loadable_plays(tables), clean_listings(tables.listings)
    )
    return Warehouse.temporary(spark).replace_mart("genre", genre_totals)


def plays_by_artist_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all raw plays by the artist version that was valid on the play date."""
    tables = InputTables(spark, data_dir)
    return profiles.aggregate_by_artist_version(
        tables.plays, replay_versions(tables.snapshots)
    )


def release_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's 7-day and 28-day plays and 28-day listeners after release."""
    tables = InputTables(spark, data_dir)
    return profiles.compute_release_uptake(
        loadable_plays(tables, joined_later=["tracks"]), tables.tracks
    )


def completion_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays, listeners and completion for each combination of source, device and country."""
    return profiles.build_context_cube(_plays(spark, data_dir))


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's distinct listeners over the trailing 1, 7 and 30 days."""
    return loyalty.count_rolling_listeners(_plays(spark, data_dir))


def artist_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each artist's weekly cohorts of new listeners."""
    return loyalty.compute_weekly_retention(_plays(spark, data_dir))


def listener_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed listeners per artist and month."""
    return loyalty.compute_growth_accounting(_plays(spark, data_dir))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize all raw plays, starting a new session after a gap of more than 30 minutes."""
    return sessions(InputTables(spark, data_dir).plays)


def weekly_country_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's weekly top 50, with last week's position and weeks on the chart."""
    return charts.build_weekly_charts(_plays(spark, data_dir))


def chart_vs_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each charted track's public chart rank with its rank by warehouse play count."""
    tables = InputTables(spark, data_dir)
    return charts.compare_chart_and_play_ranks(
        Catalogue.of(tables), loadable_plays(tables)
    )


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a listener sketch per artist and day; estimate monthly and total reach from them."""
    daily_sketches = sketches.build_daily_listener_sketches(_plays(spark, data_dir))
    return sketches.reach(
        Warehouse.temporary(spark).replace_mart("listener_sketches", daily_sketches)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play duration percentiles per artist and source."""
    return sketches.estimate_duration_percentiles(_plays(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tracks that account for at least 0.2% of a month's plays."""
    return sketches.find_heavy_hitter_tracks(_plays(spark, data_dir))
