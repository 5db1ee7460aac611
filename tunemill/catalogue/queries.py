"""Catalogue jobs that read a folder of input tables and write outputs to the scratch folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.catalogue import audits, dashboard, deliveries, marts
from tunemill.catalogue.cleaning import clean_chart_entries, clean_listings
from tunemill.catalogue.merge import Catalogue
from tunemill.catalogue.roster import Roster
from tunemill.catalogue.selection import TRACKED_GENRES, Selection
from tunemill.catalogue.sound import profile_audio_features
from tunemill.plans.catalogue_run import write_rejects_and_manifest, run_catalogue
from tunemill.schemas import LISTING_FIELDS
from tunemill.session import run_concurrently
from tunemill.sources.csv_files import CsvLayout, write_csv
from tunemill.sources.csv_splits import UTF_8, read_raw_records
from tunemill.sources.files import land_files, list_files, unpack_archives
from tunemill.sources.quarantine import set_aside
from tunemill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)
from tunemill.sources.tables import InputTables
from tunemill.warehouse.loadable import loadable_plays

log = logging.getLogger(__name__)

# The export's JDBC URL. The default is an in-memory database, so it only works in local mode.
EXPORT_URL_KEY = "spark.tunemill.exportUrl"
EMBEDDED_JDBC_URL = "jdbc:derby:memory:tunemill;create=true"


def _build_selection(tables: InputTables) -> Selection:
    return Selection(Roster(tables.roster))


def _write_landing_files(files: DataFrame) -> str:
    landing_dir = scratch_folder(files.sparkSession, "landing")
    land_files(files, landing_dir)
    return landing_dir


def _scan(tables: InputTables, folder: str, layout: CsvLayout) -> DataFrame:
    landing_dir = _write_landing_files(tables.files.filter(F.col("folder") == folder))
    scan = deliveries.scan_delivery(
        tables.spark, f"{landing_dir}/{folder}", layout, archives=False
    )
    set_aside(scan.rejected, scratch_folder(tables.spark, "rejects"))
    return scan.records


def track_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered UTF-8 track files as strings, using each file's own header."""
    records = _scan(InputTables(spark, data_dir), "tracks", deliveries.TRACK_LAYOUT)
    return records.select("file_name", "record_no", *LISTING_FIELDS)


def chart_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered Latin-1 chart files, resolving the title, artist and plays columns."""
    records = _scan(
        InputTables(spark, data_dir), "chart", deliveries.build_chart_layout()
    )
    return deliveries.records_to_chart_entries(records)


def archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract CSV members from all delivered archives; list their size, digest and record count."""
    landing_dir = _write_landing_files(
        InputTables(spark, data_dir).files.filter("endswith(file_name, '.zip')")
    )
    archives = list_files(spark, landing_dir, nested=True)
    unpacked = unpack_archives(spark, archives, scratch_folder(spark, "unpacked"))
    unreadable = unpacked.unreadable.withColumnRenamed("error", "reason")
    set_aside(unreadable, scratch_folder(spark, "rejects"))
    members = unpacked.members.filter("uri IS NOT NULL")
    record_counts = (
        read_raw_records(members, UTF_8)
        .groupBy("uri")
        .agg(F.max("record_no").alias("last"))
    )
    return members.join(record_counts, "uri", "left").selectExpr(
        "folder",
        "file_name",
        "member_name",
        "size AS byte_count",
        "sha256",
        "zeroifnull(last) AS record_count",
    )


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listing of each track, if complete, with typed columns."""
    return clean_listings(InputTables(spark, data_dir).listings)


def clean_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart entries that have a title, with counters parsed as numbers."""
    return clean_chart_entries(InputTables(spark, data_dir).chart)


def select_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tracks that match a tracked genre or a roster artist."""
    tables = InputTables(spark, data_dir)
    return _build_selection(tables).tracks(clean_listings(tables.listings))


def select_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned chart entries that credit a roster artist."""
    tables = InputTables(spark, data_dir)
    return _build_selection(tables).chart(clean_chart_entries(tables.chart))


def artist_chart_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's chart plays without the merged table's double counting."""
    return marts.compute_artist_chart_plays(Catalogue.of(InputTables(spark, data_dir)))


def catalogue_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the merged catalogue in one row: size, chart coverage, plays, top track and artist."""
    return marts.build_run_summary(
        Catalogue.of(InputTables(spark, data_dir)).materialized()
    )


def catalogue_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, dropped and retained at each stage of the catalogue job."""
    tables = InputTables(spark, data_dir)
    _, counts = audits.build_catalogue_with_counts(
        tables.listings, tables.chart, _build_selection(tables)
    )
    return spark.createDataFrame(counts.items(), "stage string, row_count bigint")


def audit_match_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the songs with join fan-out and their overcounted chart plays."""
    return audits.find_join_fanout(Catalogue.of(InputTables(spark, data_dir)))


def audit_roster_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks each roster name matches as lead, as guest or only as a substring."""
    tables = InputTables(spark, data_dir)
    return audits.count_roster_matches(
        clean_listings(tables.listings), Roster(tables.roster)
    )


def audit_dedup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tracks dropped only because deduplication keeps their first listing."""
    tables = InputTables(spark, data_dir)
    return audits.find_dedup_losses(tables.listings, _build_selection(tables))


def audio_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each audio feature's distribution and correlation with popularity per genre."""
    return profile_audio_features(clean_listings(InputTables(spark, data_dir).listings))
