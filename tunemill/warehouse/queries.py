"""Warehouse jobs that run against a directory of input tables.

Jobs that write start from an empty warehouse in the scratch directory and return the stored
result. Jobs that exercise an incremental load split the logs by arrival time.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.catalogue.cleaning import clean_listings
from tunemill.functions import measures
from tunemill.functions.dates import (
    Days,
    date_key,
    start_of_day,
    shift_timestamp,
    utc_day,
)
from tunemill.functions.numbers import sum_or_zero
from tunemill.operators.groups import union_all
from tunemill.plans.warehouse_run import (
    arrival_run,
    bootstrap,
    full_load,
    incremental_run,
)
from tunemill.session import run_concurrently
from tunemill.sources.scratch import materialize
from tunemill.sources.tables import InputTables
from tunemill.warehouse import audits, marts
from tunemill.warehouse.artists import compare_registers, load_artists, rebuild_artists
from tunemill.warehouse.calendar import CALENDAR, load_calendar
from tunemill.warehouse.dimensions import load_dimensions, load_tracks, load_users
from tunemill.warehouse.facts import (
    backfill_plays,
    load_any_day,
    load_day,
    load_plays,
    load_subscriptions,
)
from tunemill.warehouse.ingest import ingest_plays
from tunemill.warehouse.layout import PlayArchive, cluster_raw_plays
from tunemill.warehouse.loadable import loadable_plays
from tunemill.warehouse.model import tables_in_layers
from tunemill.warehouse.monthly import MonthlyArtistMart
from tunemill.warehouse.recovery import recover_plays
from tunemill.warehouse.registers import (
    delivery_dates,
    ingest_register,
    ingest_register_delivery,
)
from tunemill.warehouse.star import RawStar, StoredStar
from tunemill.warehouse.store import RawData, Warehouse

# Dates of the latest artist register and of the preceding snapshot.
AS_OF = date(2024, 5, 1)
LAST_SNAPSHOT = date(2024, 4, 16)

# A day's plays are loaded this long after the day ends.
LOAD_DELAY = timedelta(hours=2)

TRACK_FEATURES = ("danceability", "energy", "valence", "tempo")

# The column of each mart whose sum is reported for reconciliation.
CONTROL_COLUMNS = {
    "artist_dau_mau": "dau",
    "user_retention": "retained_users",
    "conversion_funnel": "users",
    "top_tracks": "total_streams",
}


def _read_raw_data(spark: SparkSession, data_dir: str) -> RawData:
    return RawData.of(InputTables(spark, data_dir))


def _get_last_snapshot(tables: InputTables) -> DataFrame:
    return tables.snapshots.filter(F.col("snapshot_date") == LAST_SNAPSHOT)


def _arrived_before(day: date) -> Column:
    """Match rows loaded before ``day``. Null ``loaded_at`` yields false, deferring the row."""
    return F.col("loaded_at").isNotNull() & (F.col("loaded_at") < start_of_day(day))


def _prepare_warehouse_for_plays(tables: InputTables) -> Warehouse:
    warehouse = Warehouse.temporary(tables.spark)
    load_dimensions(warehouse, RawData.of(tables, with_subscriptions=False), AS_OF)
    return warehouse


def _with_natural_keys(
    warehouse: Warehouse, facts: DataFrame, *dimensions: str
) -> DataFrame:
    """Replace the surrogate keys of the given dimensions with their natural keys."""
    key_mapping = {f"{dim}_key": f"{dim}_id" for dim in dimensions}
    columns = [key_mapping.get(name, name) for name in facts.columns]
    for dim, (key, natural_key) in zip(dimensions, key_mapping.items()):
        facts = facts.join(warehouse.read(f"dim_{dim}").select(key, natural_key), key)
    return facts.select(*columns)


def _publish_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    mart_df = marts.MARTS[name](RawStar(InputTables(spark, data_dir)))
    return Warehouse.temporary(spark).replace_mart(name, mart_df)


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the warehouse twice and return each catalog table's column and row counts."""
    raw = _read_raw_data(spark, data_dir)
    warehouse = Warehouse.temporary(spark, listed=True)
    for _ in range(2):
        bootstrap(warehouse, raw)
    return warehouse.inventory()


def _control_totals(warehouse: Warehouse) -> DataFrame:
    totals = {name: sum_or_zero(column) for name, column in CONTROL_COLUMNS.items()}
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            totals.get(name, F.lit(None).cast("bigint")).alias("control_total"),
        )
        for name in tables_in_layers("dw", "mart")
    )


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into an empty warehouse; return table row counts and mart control totals."""
    warehouse = Warehouse.temporary(spark)
    full_load(warehouse, _read_raw_data(spark, data_dir), AS_OF)
    return _control_totals(warehouse)


def warehouse_arrival_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily loads of newly arrived data; return row counts and control totals per run."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_dates = [LAST_SNAPSHOT, LAST_SNAPSHOT + timedelta(days=1), date(2024, 6, 1)]
    is_loaded, totals = F.lit(False), []
    for as_of in run_dates:
        has_arrived = F.lit(True) if as_of == run_dates[-1] else _arrived_before(as_of)
        artists = (
            tables.artists if as_of == run_dates[-1] else _get_last_snapshot(tables)
        )
        incremental_sources = tables.plays, tables.tracks, tables.subscriptions
        plays, tracks, events = (
            df.filter(has_arrived & ~is_loaded) for df in incremental_sources
        )
        arrival_run(warehouse, as_of, RawData(plays, artists, tracks, events))
        run_totals = _control_totals(warehouse).select(F.lit(as_of).alias("as_of"), "*")
        is_loaded, totals = has_arrived, [*totals, materialize(run_totals)]
    return union_all(totals)


def _build_two_run_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse with incremental runs on ``LAST_SNAPSHOT`` and then ``AS_OF``."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    one_day = timedelta(1)
    raw = RawData.of(tables, with_subscriptions=False)
    initial_raw = replace(raw, artists=_get_last_snapshot(tables))
    incremental_run(
        warehouse,
        initial_raw,
        LAST_SNAPSHOT,
        Days(CALENDAR.first, LAST_SNAPSHOT - one_day),
    )
    incremental_run(warehouse, raw, AS_OF, Days(LAST_SNAPSHOT, AS_OF - one_day))
    return warehouse


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load on a populated warehouse and return the refreshed DAU/MAU mart."""
    return _build_two_run_warehouse(spark, data_dir).read("artist_dau_mau")


def artist_dau_mau_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU/MAU across all SCD2 versions of each artist, preserving history after changes."""
    return marts.artist_dau_mau(
        StoredStar(_build_two_run_warehouse(spark, data_dir)), current_only=False
    )


def raw_streams_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, cast and assign ids to inbox plays, and append the valid ones to the raw table."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.table("streams").replace(tables.plays)
    return ingest_plays(
        warehouse, tables.inbox, "inbox", run_time=start_of_day(date(2024, 7, 1))
    )


def _prepare_warehouse_with_registers(
    tables: InputTables,
) -> tuple[Warehouse, dict[str, DataFrame]]:
    """Return a warehouse seeded with the raw artist and track registers, and their inboxes."""
    warehouse = Warehouse.temporary(tables.spark)
    run_concurrently(
        tables.spark,
        lambda: warehouse.table("artists").replace(tables.artists),
        lambda: warehouse.table("tracks").replace(tables.tracks),
    )
    return warehouse, {"artists": tables.artist_inbox, "tracks": tables.track_inbox}


def raw_registers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert incremental artist and track deliveries, and return both registers."""
    warehouse, inboxes = _prepare_warehouse_with_registers(InputTables(spark, data_dir))
    run_concurrently(
        spark,
        *(partial(ingest_register, warehouse, *inbox) for inbox in inboxes.items()),
    )
    records = union_all(
        warehouse.read(f"{entity}s").selectExpr(
            f"'{entity}s' AS register",
            f"{entity}_id AS record_id",
            f"{entity}_name AS record_name",
            "*",
        )
        for entity in ("artist", "track")
    )
    records = records.withColumns(
        {name: F.col(name).cast("double") for name in TRACK_FEATURES}
    )
    output_columns = records.drop(
        "artist_name", "track_id", "track_name", "loaded_at"
    ).columns
    return records.select(*output_columns, "loaded_at")


def orphan_plays_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the quarantined plays after each register delivery; count the outcomes per day."""
    tables = InputTables(spark, data_dir)
    warehouse, inboxes = _prepare_warehouse_with_registers(tables)
    load_dimensions(warehouse, RawData.of(tables, with_subscriptions=False), AS_OF)
    load_any_day(warehouse, tables.plays, CALENDAR, "first")
    outcomes = []
    for day in delivery_dates(*inboxes.values()):
        ingest_delivery = partial(ingest_register_delivery, warehouse, day=day)
        run_concurrently(
            spark, *(partial(ingest_delivery, *inbox) for inbox in inboxes.items())
        )
        load_artists(warehouse, warehouse.read("artists"), day)
        load_tracks(warehouse, warehouse.read("tracks"))
        outcomes.append(
            recover_plays(warehouse, str(day)).withColumn("delivery_date", F.lit(day))
        )
    still_quarantined = warehouse.quarantined("plays", "first").selectExpr(
        "user_id", "listened_at", "reason AS outcome", "date(NULL) AS delivery_date"
    )
    return (
        union_all([still_quarantined, *outcomes])
        .groupBy(
            date_key(utc_day("listened_at")).alias("date_id"),
            "outcome",
            "delivery_date",
        )
        .agg(measures.plays(), measures.listeners())
    )


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension and return it with the raw play count for each day."""
    warehouse = Warehouse.temporary(spark)
    load_calendar(warehouse)
    plays = InputTables(spark, data_dir).plays.filter(CALENDAR.hold("listened_at"))
    daily_counts = plays.groupBy(utc_day("listened_at").alias("full_date")).count()
    calendar = warehouse.read("dim_date")
    return calendar.join(daily_counts, "full_date", "left").select(
        *calendar.columns, F.zeroifnull("count").alias("plays")
    )


def dim_artist_scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 artist dimension after loading the last snapshot, then the latest register."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_artists(warehouse, _get_last_snapshot(tables), LAST_SNAPSHOT)
    load_artists(warehouse, tables.artists, AS_OF)
    return warehouse.read("dim_artist")


def dim_artist_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD2 artist dimension from all dated snapshots."""
    warehouse = Warehouse.temporary(spark)
    rebuild_artists(warehouse, InputTables(spark, data_dir).snapshots)
    return warehouse.read("dim_artist")


def artist_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next artist load: additions, removals, and tracked or untracked changes."""
    tables = InputTables(spark, data_dir)
    return compare_registers(_get_last_snapshot(tables), tables.artists)


def dim_track_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tracks in two loads and return each with the artist version it references."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_artists(warehouse, _get_last_snapshot(tables), LAST_SNAPSHOT)
    load_tracks(warehouse, tables.tracks.filter(_arrived_before(LAST_SNAPSHOT)))
    load_artists(warehouse, tables.artists, AS_OF)
    load_tracks(warehouse, tables.tracks)
    tracks = warehouse.read("dim_track").join(
        warehouse.read("dim_artist"), "artist_key", "left"
    )
    return tracks.select(
        "track_key",
        "track_id",
        "artist_id",
        F.col("valid_from").alias("artist_valid_from"),
        "track_name",
        "album_name",
        "release_date",
        "duration_ms",
        "explicit",
        *(F.col(name).cast("double") for name in TRACK_FEATURES),
    )


def dim_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the play and subscription logs as of 1 March, then from the other rows."""
    raw = _read_raw_data(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    before_cutoff = _arrived_before(date(2024, 3, 1))
    for batch_filter in (before_cutoff, ~before_cutoff):
        load_users(
            warehouse,
            raw.plays.filter(batch_filter),
            raw.subscriptions.filter(batch_filter),
        )
    return warehouse.read("dim_user")


def fact_streams_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play facts after loading 29 February and 1 March, then rerunning 29 February."""
    tables = InputTables(spark, data_dir)
    warehouse = _prepare_warehouse_for_plays(tables)
    for day in (date(2024, 2, 29), date(2024, 3, 1), date(2024, 2, 29)):
        load_day(warehouse, tables.plays, AS_OF, day)
    return _with_natural_keys(
        warehouse, warehouse.read("fact_streams"), "user", "track", "artist"
    )


def fact_streams_local_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two London days around the spring DST change; aggregate by local day and UTC date key."""
    tables = InputTables(spark, data_dir)
    timezone = "Europe/London"
    first_day = date(2024, 3, 31)
    second_day = date(2024, 4, 1)
    warehouse = _prepare_warehouse_for_plays(tables)
    for day in (first_day, second_day, second_day):
        load_day(warehouse, tables.plays, AS_OF, day, timezone)
    local_day = utc_day(F.from_utc_timestamp("listened_at", timezone)).alias(
        "load_date"
    )
    return (
        warehouse.read("fact_streams")
        .groupBy(local_day, "date_id")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("user_key").alias("listeners"),
            F.min("listened_at").alias("first_play"),
            F.max("listened_at").alias("last_play"),
        )
    )


def fact_streams_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill through January 2024, resume for the whole calendar, and return daily totals."""
    tables = InputTables(spark, data_dir)
    warehouse = _prepare_warehouse_for_plays(tables)
    for end_date in (date(2024, 1, 31), CALENDAR.last):
        backfill_plays(warehouse, tables.plays, CALENDAR.first, end_date)
    return (
        warehouse.read("fact_streams")
        .groupBy("date_id")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("user_key").alias("listeners"),
            F.count_if("completed").alias("completed_facts"),
            F.sum("duration_ms").alias("total_ms"),
        )
    )


def fact_streams_late_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time plays, reload with late arrivals included, and count the facts added per day."""
    tables = InputTables(spark, data_dir)
    warehouse = _prepare_warehouse_for_plays(tables)
    on_time = utc_day(shift_timestamp("loaded_at", -LOAD_DELAY)) <= utc_day(
        "listened_at"
    )

    def count_per_day(plays: DataFrame, alias: str) -> DataFrame:
        return plays.groupBy("date_id").agg(F.count("*").alias(alias))

    load_plays(warehouse, tables.plays.filter(on_time), CALENDAR)
    on_time_counts = materialize(
        count_per_day(warehouse.read("fact_streams"), "on_time")
    )
    load_plays(warehouse, tables.plays, CALENDAR)
    source_plays = loadable_plays(tables).withColumn(
        "date_id", date_key(utc_day("listened_at"))
    )
    return (
        count_per_day(source_plays, "offered")
        .join(count_per_day(warehouse.read("fact_streams"), "facts"), "date_id", "left")
        .join(on_time_counts, "date_id", "left")
        .fillna(0)
        .selectExpr(
            "date_id",
            "on_time",
            "facts - on_time AS added",
            "offered - facts AS refused",
            "facts",
        )
    )


def fact_subscriptions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription facts after loading the log as of 1 March, then the full log."""
    events = InputTables(spark, data_dir).subscriptions
    warehouse = Warehouse.temporary(spark)
    load_calendar(warehouse)
    load_users(warehouse, subscriptions=events)
    load_subscriptions(
        warehouse, events.filter(_arrived_before(date(2024, 3, 1))), "first"
    )
    load_subscriptions(warehouse, events, "second")
    return _with_natural_keys(warehouse, warehouse.read("fact_subscriptions"), "user")


def mart_artist_dau_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each artist's DAU, MAU, DAU/MAU ratio and listening hours."""
    return _publish_mart(spark, data_dir, "artist_dau_mau")


def mart_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily cohort retention, with offsets computed by subtracting date keys."""
    return _publish_mart(spark, data_dir, "user_retention")


def mart_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly user counts for each subscription stage and its preceding stage."""
    return _publish_mart(spark, data_dir, "conversion_funnel")


def mart_top_tracks_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the play count, completion rate and audio features of every played track."""
    return _publish_mart(spark, data_dir, "top_tracks")


def user_retention_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cohort retention over 30 calendar days, across month boundaries."""
    return marts.daily_retention(
        RawStar(InputTables(spark, data_dir)).plays(), calendar_days=True
    )


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly artist mart as of 1 April, then refresh it with later arrivals."""
    plays = loadable_plays(InputTables(spark, data_dir))
    before_cutoff = _arrived_before(date(2024, 4, 1))
    mart = MonthlyArtistMart(Warehouse.temporary(spark))
    mart.build(plays.filter(before_cutoff))
    mart.refresh(plays, arrived=plays.filter(~before_cutoff))
    return mart.read()


def play_layout_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store plays for selective reads, then query by day, time range, artist and user."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    archive = PlayArchive(warehouse)
    run_concurrently(
        spark,
        lambda: archive.replace(loadable_plays(tables)),
        lambda: warehouse.table("streams").replace(cluster_raw_plays(tables.plays)),
    )
    top_artist_id, top_user_id = run_concurrently(
        spark, lambda: archive.busiest("artist_id"), lambda: archive.busiest("user_id")
    )
    february, march, april = (start_of_day(date(2024, month, 1)) for month in (2, 3, 4))
    lookups = {
        "day": archive.find((march - timedelta(days=1), march)),
        "time": archive.find(
            (february - timedelta(hours=2), february + timedelta(hours=2))
        ),
        "artist": archive.find((march, april), artist_id=top_artist_id),
        "user": archive.find(user_id=top_user_id),
    }
    columns = ("stream_id", "user_id", "track_id", "artist_id", "listened_at")
    return union_all(
        plays.select(F.lit(name).alias("lookup"), *columns)
        for name, plays in lookups.items()
    )


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate track ids, plays and subscription events."""
    tables = InputTables(spark, data_dir)
    return audits.repeated_identities(
        tables.listings, tables.plays, tables.subscriptions
    )


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown ids and out-of-calendar dates in the raw data, with the rows affected."""
    return audits.find_broken_references(_read_raw_data(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbox and listing values that violate their warehouse column's constraints."""
    tables = InputTables(spark, data_dir)
    return audits.column_violations(tables.inbox, tables.listings)


def audit_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in the four raw tables that are missing or exceed their column's length."""
    return audits.raw_violations(_read_raw_data(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and loadable plays per day, with counts of late and re-sent plays."""
    return audits.reconcile_plays(_read_raw_data(spark, data_dir))


def audit_machine_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots, whose implausibly high hourly play counts inflate the marts."""
    return audits.find_bot_listeners(InputTables(spark, data_dir).plays)


def audit_track_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that differ between the catalogue and the warehouse's track register."""
    tables = InputTables(spark, data_dir)
    return audits.track_drift(clean_listings(tables.listings), tables.tracks)
