"""Warehouse jobs. Every step is idempotent, so an interrupted job can be rerun."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tunemill.functions.dates import Days, key_of_day
from tunemill.operators.groups import union_all
from tunemill.session import run_concurrently
from tunemill.warehouse.audits import check_integrity, count_length_violations
from tunemill.warehouse.calendar import (
    CALENDAR,
    build_date_dimension,
    get_calendar_range,
)
from tunemill.warehouse.dimensions import load_dimensions
from tunemill.warehouse.facts import (
    LoadReport,
    load_any_day,
    load_plays,
    load_subscriptions,
)
from tunemill.warehouse.landing import RawLog, land
from tunemill.warehouse.layout import cluster_raw_plays
from tunemill.warehouse.marts import MARTS, conversion_funnel
from tunemill.warehouse.model import TABLES
from tunemill.warehouse.rollups import MonthlyRollups
from tunemill.warehouse.star import StoredStar
from tunemill.warehouse.store import RawData, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Fact table load metrics for one run, plus counts of ``overlong`` values loaded as is."""

    plays: LoadReport
    subscriptions: LoadReport = LoadReport()
    overlong: dict[str, int] = field(default_factory=dict)


def bootstrap(
    warehouse: Warehouse, raw: RawData | None, calendar: Days = CALENDAR
) -> None:
    """Create the layers and tables, then load the raw data and date dimension if missing."""
    initial_data = {"dim_date": build_date_dimension(warehouse.spark, calendar)}
    if raw is not None:
        initial_data |= {
            "streams": cluster_raw_plays(raw.plays),
            "artists": raw.artists,
            "tracks": raw.tracks,
            "user_subscriptions": raw.subscriptions,
        }
    for name in TABLES:
        warehouse.table(name).register()

    def seed_table(name: str, df: DataFrame | None) -> None:
        table = warehouse.table(name)
        if df is not None and not table.exists():
            table.replace(TABLES[name].conform(df))

    run_concurrently(
        warehouse.spark,
        *(partial(seed_table, name, df) for name, df in initial_data.items()),
    )


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild all four marts from the current fact tables."""
    star = StoredStar(warehouse)

    def publish_mart(name: str) -> None:
        warehouse.replace_mart(name, MARTS[name](star))

    run_concurrently(warehouse.spark, *(partial(publish_mart, name) for name in MARTS))


def update_marts(warehouse: Warehouse) -> None:
    """Produce the same marts as ``rebuild_marts``, reading only the months whose plays changed."""
    rollups = MonthlyRollups(warehouse)
    builders = {
        "artist_dau_mau": rollups.artist_dau_mau,
        "user_retention": rollups.user_retention,
        "top_tracks": rollups.top_tracks,
        "conversion_funnel": lambda: conversion_funnel(StoredStar(warehouse)),
    }

    def publish_mart(name: str) -> None:
        warehouse.replace_mart(name, builders[name]())

    run_concurrently(
        warehouse.spark, *(partial(publish_mart, name) for name in builders)
    )


def _report_length_violations(raw: RawData) -> dict[str, int]:
    if violations := count_length_violations(raw):
        log.warning(
            "Values longer than their column allows were loaded as they are: %s",
            violations,
        )
    return violations


def _load_events(
    warehouse: Warehouse, events: DataFrame | None, load_id: str
) -> LoadReport:
    return (
        LoadReport()
        if events is None
        else load_subscriptions(warehouse, events, load_id)
    )


def full_load(
    warehouse: Warehouse, raw: RawData, as_of: date, calendar: Days = CALENDAR
) -> RunReport:
    """Load all dimensions and then all facts, and rebuild the marts after the integrity checks."""
    load_dimensions(warehouse, raw, as_of, calendar)
    days = get_calendar_range(warehouse)
    results = run_concurrently(
        warehouse.spark,
        lambda: load_any_day(warehouse, raw.plays, days, str(days)),
        lambda: _load_events(warehouse, raw.subscriptions, str(days)),
        lambda: _report_length_violations(raw),
    )
    check_integrity(warehouse)
    rebuild_marts(warehouse)
    return RunReport(*results)


def incremental_run(
    warehouse: Warehouse, raw: RawData, as_of: date, days: Days
) -> RunReport:
    """Update the dimensions, append the facts for ``days`` and refresh the marts.

    Subscription events that arrived on those days are included regardless of event time. Existing
    facts keep their files and keys.
    """
    raw = replace(raw, plays=raw.plays.filter(days.hold("listened_at")))
    if raw.subscriptions is not None:
        in_range = days.hold("event_at") | days.hold("loaded_at")
        raw = replace(raw, subscriptions=raw.subscriptions.filter(in_range))
    load_dimensions(warehouse, raw, as_of)
    results = run_concurrently(
        warehouse.spark,
        lambda: load_plays(warehouse, raw.plays, days),
        lambda: _load_events(warehouse, raw.subscriptions, str(days)),
        lambda: _report_length_violations(raw),
    )
    check_integrity(warehouse, days.date_keys())
    update_marts(warehouse)
    return RunReport(*results)


def arrival_run(
    warehouse: Warehouse, as_of: date, arrived: RawData | None = None
) -> RunReport:
    """Run the daily load: land the ``arrived`` data, then load all pending deliveries.

    Late-arriving plays and events are loaded by event date, so no manual backfill is needed. With
    no new data, this loads anything landed or ingested earlier, which resumes an interrupted run.
    """
    if arrived is not None:
        land(warehouse, arrived)
    raw_logs = RawLog(warehouse, "streams"), RawLog(warehouse, "user_subscriptions")
    pending_plays, pending_events = (raw_log.pending() for raw_log in raw_logs)
    raw = warehouse.raw()
    raw = replace(
        raw,
        plays=union_all([raw.plays.limit(0), *pending_plays.values()]),
        subscriptions=union_all([raw.subscriptions.limit(0), *pending_events.values()]),
    )
    load_dimensions(warehouse, raw, as_of)
    calendar = get_calendar_range(warehouse)
    affected_days = set()
    play_loads = (
        load_any_day(warehouse, df, calendar, name, affected_days)
        for name, df in pending_plays.items()
    )
    event_loads = (
        load_subscriptions(warehouse, df, name) for name, df in pending_events.items()
    )
    results = run_concurrently(
        warehouse.spark,
        lambda: sum(play_loads, LoadReport()),
        lambda: sum(event_loads, LoadReport()),
        lambda: _report_length_violations(raw),
    )
    check_integrity(warehouse, map(key_of_day, affected_days))
    for raw_log, deliveries in zip(raw_logs, (pending_plays, pending_events)):
        for name in deliveries:
            raw_log.mark_loaded(name)
    update_marts(warehouse)
    return RunReport(*results)
