"""Entry points that run the streaming jobs on a directory of input tables.

Each table is replayed in full over several deliveries, with the job restarted between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.sources.files import land_files
from tunemill.sources.scratch import scratch_folder
from tunemill.sources.tables import InputTables
from tunemill.streaming.listeners import ActiveListeners, LiveSessions
from tunemill.streaming.plays import FactLoad, PlayDedup
from tunemill.streaming.registers import ArtistVersions, CatalogueFiles
from tunemill.streaming.replay import split_into_deliveries, replay
from tunemill.streaming.subscribers import SubscriptionState, TrialListening
from tunemill.streaming.tracks import TrackTotals, TrendingTracks


def _plays(tables: InputTables) -> list[DataFrame]:
    return split_into_deliveries(tables.plays, F.col("stream_id"))


def _subscription_deliveries(tables: InputTables) -> list[DataFrame]:
    return split_into_deliveries(tables.subscriptions, F.unix_seconds("loaded_at"))


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load play facts from the stream with exactly-once semantics."""
    tables = InputTables(spark, data_dir)
    job = FactLoad.over(tables, scratch_folder(spark, "facts"))
    return replay(job, raw_streams=_plays(tables))


def stream_play_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the play stream, keeping the first row per user and timestamp."""
    job = PlayDedup(spark, scratch_folder(spark, "distinct_plays"))
    return replay(job, raw_streams=_plays(InputTables(spark, data_dir)))


def stream_artist_dau_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count each artist's daily and monthly active listeners."""
    tables = InputTables(spark, data_dir)
    job = ActiveListeners.over(tables, scratch_folder(spark, "listeners"))
    return replay(job, raw_streams=_plays(tables))


def stream_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running play and completion totals per track."""
    job = TrackTotals(spark, scratch_folder(spark, "track_totals"))
    return replay(job, raw_streams=_plays(InputTables(spark, data_dir)))


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks per 24-hour window, sliding every six hours."""
    job = TrendingTracks(spark, scratch_folder(spark, "trending"))
    return replay(job, raw_streams=_plays(InputTables(spark, data_dir)))


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build listening sessions, extending and merging them as late plays arrive."""
    job = LiveSessions(spark, scratch_folder(spark, "sessions"))
    return replay(job, raw_streams=_plays(InputTables(spark, data_dir)))


def stream_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each user's latest subscription event and plan from out-of-order events."""
    job = SubscriptionState(spark, scratch_folder(spark, "subscribers"))
    return replay(
        job, raw_subscriptions=_subscription_deliveries(InputTables(spark, data_dir))
    )


def stream_trial_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each trial's first week of listening from the play and subscription streams."""
    tables = InputTables(spark, data_dir)
    job = TrialListening(spark, scratch_folder(spark, "trials"))
    return replay(
        job,
        raw_streams=_plays(tables),
        raw_subscriptions=_subscription_deliveries(tables),
    )


def stream_artist_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 artist history from streamed snapshots, tracking all attributes."""
    snapshots_df = InputTables(spark, data_dir).snapshots
    job = ArtistVersions(spark, scratch_folder(spark, "artist_versions"))
    return replay(
        job,
        artist_snapshots=split_into_deliveries(
            snapshots_df, F.unix_date("snapshot_date")
        ),
    )


def stream_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's first listing from track files that arrive in any order."""
    files_df = InputTables(spark, data_dir).files.filter("folder = 'tracks'")
    landing_dir = scratch_folder(spark, "landing")
    job = CatalogueFiles(spark, scratch_folder(spark, "first_listings"))
    stream_df = job.source(InputTables(spark, landing_dir).arriving())
    for delivery_df in split_into_deliveries(files_df, F.hash("file_name")):
        land_files(delivery_df, landing_dir)
        job.catch_up(stream_df)
    return job.read()
