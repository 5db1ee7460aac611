"""Append plays and subscription events to their fact tables.

Loads are idempotent: rows stored by earlier loads are skipped, so a load can be rerun to pick up
late-arriving rows or recover from an interruption. Rows are not deduplicated within a single load.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.functions.dates import Days, date_key, key_of_day, utc_day
from tunemill.operators.groups import union_all
from tunemill.operators.joins import EncodedIds, GroupedCounts, join_aggregate
from tunemill.operators.ordered import assign_surrogate_keys
from tunemill.operators.sieve import BloomFilter
from tunemill.session import run_concurrently
from tunemill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tunemill.sources.stored import VersionedTable
from tunemill.warehouse.artists import current_artist_keys
from tunemill.warehouse.calendar import day_series, get_calendar_range
from tunemill.warehouse.layout import cluster_facts, get_write_task_count
from tunemill.warehouse.loadable import split_by_known_ids, find_unknown_ids
from tunemill.warehouse.model import TABLES
from tunemill.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# A backfill checkpoints its progress after about this many plays.
BACKFILL_STEP_ROWS = 10_000_000_000

PLAY_DEDUP_KEY = ["user_key", "listened_at"]

# Maximum uncompressed size of a play fact row. Rows are smaller on disk.
FACT_BYTES = 80


@dataclass(frozen=True)
class LoadReport:
    """Counts of the rows a load inserted, skipped as already stored, or quarantined."""

    inserted: int = 0
    already_stored: int = 0
    set_aside: int = 0

    def __add__(self, other: LoadReport) -> LoadReport:
        return LoadReport(
            self.inserted + other.inserted,
            self.already_stored + other.already_stored,
            self.set_aside + other.set_aside,
        )


def _exclude_existing_rows(
    rows: DataFrame,
    table: VersionedTable,
    dedup_key: Sequence[str],
    date_ids: Sequence[int],
) -> DataFrame:
    """Drop rows already stored. Duplicates share a date, so only ``date_ids`` are scanned."""
    existing_keys = table.read(partitions=date_ids).select(*dedup_key).distinct()
    return join_aggregate(rows, existing_keys, dedup_key, "left_anti")


def get_candidate_duplicate_keys(
    table: VersionedTable, plays: DataFrame, sizes: dict[date, int]
) -> DataFrame:
    """Return a superset of the stored deduplication keys that share a timestamp with a play.

    A few late plays can touch every partition, so a Bloom filter prunes facts before the shuffle.
    Facts are counted only if file sizes cannot show that they sufficiently outnumber the plays.
    """
    date_ids = [key_of_day(day) for day in sizes]
    existing_keys = table.read(partitions=date_ids).select(*PLAY_DEDUP_KEY)
    play_count = sum(sizes.values())
    timestamp_hash = F.xxhash64(F.col("listened_at").cast("timestamp"))
    min_rows = sum(table.partition_bytes(date_ids).values()) // FACT_BYTES
    if not min_rows or (
        min_rows <= 2 * play_count and existing_keys.count() <= 2 * play_count
    ):
        return existing_keys
    return BloomFilter(plays.select(timestamp_hash), play_count).keep(
        existing_keys, timestamp_hash
    )


def _key_lookups(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return each dimension's id-to-surrogate-key lookup, in rejection reason priority order."""
    return {
        "track": warehouse.read("dim_track").select("track_id", "track_key"),
        "artist": current_artist_keys(warehouse),
        "user": warehouse.read("dim_user").select("user_id", "user_key"),
    }


def with_surrogate_keys(
    warehouse: Warehouse, plays: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``date_id``, the three surrogate keys, and a ``reason`` for the first failed lookup."""
    reasons = []
    for entity, lookup in _key_lookups(warehouse).items():
        plays = plays.join(lookup, f"{entity}_id", how)
        reasons.append(F.when(F.col(f"{entity}_key").isNull(), f"unknown_{entity}"))
    date_id = date_key(utc_day("listened_at"))
    return plays.withColumns({"date_id": date_id, "reason": F.coalesce(*reasons)})


def _tally(plays: DataFrame) -> GroupedCounts:
    """Count plays by day, by user and by track-artist pair in a single scan."""
    dated = plays.withColumn("day", utc_day("listened_at"))
    return GroupedCounts(dated, ["day"], ["user_id"], ["track_id", "artist_id"])


def _get_referenced_ids(play_counts: GroupedCounts) -> list[EncodedIds]:
    """Return the encoded user ids and track-artist pairs referenced by the plays."""
    return [
        EncodedIds(play_counts, "user_id"),
        EncodedIds(play_counts, "track_id", "artist_id"),
    ]


def _quarantine_orphans(
    warehouse: Warehouse, plays: DataFrame, referenced_ids: list[EncodedIds], load: str
) -> int:
    """Quarantine plays with an unknown id and return their count. Few valid plays are shuffled."""
    lookups = {
        f"{entity}_id": lookup for entity, lookup in _key_lookups(warehouse).items()
    }
    unknown_ids = find_unknown_ids(
        union_all(ids.values for ids in referenced_ids), lookups
    )
    with scratch_scope(warehouse.spark):
        _, unverified = split_by_known_ids(plays, lookups, unknown_ids)
        validated = with_surrogate_keys(warehouse, unverified).select(
            *plays.columns, "reason"
        )
        return warehouse.set_aside(
            validated.filter("reason IS NOT NULL"), "plays", load
        )


def plays_per_day(plays: DataFrame | GroupedCounts) -> dict[date, int]:
    """Return the play count per UTC day, from precomputed counts or a single-column scan."""
    if isinstance(plays, GroupedCounts):
        return dict(plays.counts("day").collect())
    return dict(plays.groupBy(utc_day("listened_at")).count().collect())


def _build_new_facts(
    warehouse: Warehouse,
    plays: DataFrame,
    sizes: dict[date, int],
    referenced_ids: list[EncodedIds],
) -> DataFrame:
    """Build fact rows for the plays that have known ids and are not stored yet.

    Surrogate keys are resolved for the distinct ids, then joined to the plays on two encoded join
    keys, so the plays do not need to carry the original ids.
    """
    table = warehouse.table("fact_streams")
    (users, track_artists), lookups = referenced_ids, _key_lookups(warehouse)
    user_keys = users.values.join(lookups["user"], "user_id")
    user_keys = user_keys.select(users.code.alias("listener"), "user_key")
    track_artist_keys = track_artists.values.join(lookups["track"], "track_id").join(
        lookups["artist"], "artist_id"
    )
    track_artist_keys = track_artist_keys.select(
        track_artists.code.alias("song"), "track_key", "artist_key"
    )
    # stream_id is already unique, so the largest table needs no surrogate key generation pass.
    encoded_plays = plays.select(
        F.col("stream_id").alias("stream_key"),
        users.code.alias("listener"),
        track_artists.code.alias("song"),
        *("listened_at", "duration_ms", "completed", "source"),
    )
    # Drop existing plays first, so a reload joins surrogate keys only to new rows.
    existing_keys = (
        get_candidate_duplicate_keys(table, plays, sizes)
        .join(user_keys, "user_key")
        .distinct()
    )
    new_plays = encoded_plays.join(
        existing_keys, ["listener", "listened_at"], "left_anti"
    )
    facts = new_plays.join(track_artist_keys, "song").join(user_keys, "listener")
    return facts.withColumn("date_id", date_key(utc_day("listened_at")))


def append_plays(
    warehouse: Warehouse,
    plays: DataFrame,
    sizes: dict[date, int] | None = None,
    referenced_ids: list[EncodedIds] | None = None,
    vetted: bool = False,
) -> int:
    """Append new plays with known ids in one pass and return the number written.

    Set ``vetted`` if the plays come from ``with_surrogate_keys`` and are already deduplicated
    against the current fact table. Both steps are then skipped.
    """
    sizes = plays_per_day(plays) if sizes is None else sizes
    table = warehouse.table("fact_streams").settle()
    if not sizes:
        return 0
    if vetted:
        facts = plays.withColumnRenamed("stream_id", "stream_key")
    else:
        facts = _build_new_facts(
            warehouse,
            plays,
            sizes,
            referenced_ids or _get_referenced_ids(_tally(plays)),
        )
    return table.append(cluster_facts(facts, sizes))


def load_plays(
    warehouse: Warehouse,
    plays: DataFrame,
    days: Days,
    load: str | None = None,
    seen_days: set[date] | None = None,
) -> LoadReport:
    """Append the plays within ``days`` with their user, track and current artist surrogate keys.

    A play is a duplicate if a stored fact has the same user and timestamp, regardless of track.
    Plays with an unknown id are quarantined under the name ``load``, which defaults to the date
    range. Nothing is written if any play's UTC day is outside the calendar. The plays' UTC days
    are added to ``seen_days``, so callers that need them can avoid another scan.
    """
    for dimension in TABLES["fact_streams"].references.values():
        if not warehouse.table(dimension).exists():
            raise ValueError(f"{dimension} must be loaded before any plays")
    plays, load = plays.filter(days.hold("listened_at")), load or str(days)
    play_counts, calendar = run_concurrently(
        warehouse.spark, lambda: _tally(plays), lambda: get_calendar_range(warehouse)
    )
    sizes = plays_per_day(play_counts)
    referenced_ids = _get_referenced_ids(play_counts)
    if out_of_range := [
        day for day in sizes if not calendar.first <= day <= calendar.last
    ]:
        raise ValueError(
            f"Plays of {key_of_day(min(out_of_range))} lie outside the warehouse's calendar"
        )
    if seen_days is not None:
        seen_days.update(sizes)
    inserted, quarantined = run_concurrently(
        warehouse.spark,
        lambda: append_plays(warehouse, plays, sizes, referenced_ids),
        lambda: _quarantine_orphans(warehouse, plays, referenced_ids, load),
    )
    for ids in referenced_ids:
        ids.release()
    report = LoadReport(
        inserted, sum(sizes.values()) - inserted - quarantined, quarantined
    )
    log.info("Plays of %s: %s", load, report)
    return report


def load_any_day(
    warehouse: Warehouse,
    plays: DataFrame,
    calendar: Days,
    load: str,
    seen_days: set[date] | None = None,
) -> LoadReport:
    """Load plays from any date, quarantining those outside the calendar."""
    out_of_range = plays.filter(~calendar.hold("listened_at"))
    out_of_range = out_of_range.withColumn("reason", F.lit("outside_calendar"))
    report, quarantined = run_concurrently(
        warehouse.spark,
        lambda: load_plays(warehouse, plays, calendar, load, seen_days),
        lambda: warehouse.set_aside(out_of_range, "stray_plays", load),
    )
    return report + LoadReport(set_aside=quarantined)


def load_day(
    warehouse: Warehouse,
    plays: DataFrame,
    as_of: date,
    day: date | None = None,
    zone: str = "UTC",
) -> LoadReport:
    """Load one business day in ``zone``, by default the day before ``as_of``."""
    day = day or as_of - timedelta(days=1)
    return load_plays(warehouse, plays, Days(day, day, zone))


def _plan_backfill_steps(
    sizes: dict[date, int], completed_days: set[date], step_rows: int
) -> Iterator[Days]:
    """Yield ranges of pending days that have plays. No range spans a completed day."""
    step_days, row_count = [], 0
    for day in sorted(sizes.keys() | completed_days):
        if step_days and (day in completed_days or row_count >= step_rows):
            yield Days(step_days[0], step_days[-1])
            step_days, row_count = [], 0
        if day not in completed_days:
            step_days.append(day)
            row_count += sizes[day]
    if step_days:
        yield Days(step_days[0], step_days[-1])


def backfill_plays(
    warehouse: Warehouse,
    plays: DataFrame,
    first: date,
    last: date,
    step_rows: int = BACKFILL_STEP_ROWS,
) -> LoadReport:
    """Load a range of UTC days in a few large steps, checkpointing the completed days after each.

    A rerun neither shuffles nor modifies completed days; use ``load_plays`` to add late-arriving
    plays to them.
    """
    spark = warehouse.spark
    schema = StructType.fromDDL("full_date date")
    progress = VersionedTable(
        spark, f"{warehouse.root}/progress/backfilled_days", schema
    )
    completed_days = {row.full_date for row in progress.read().collect()}
    sizes = plays_per_day(plays.filter(Days(first, last).hold("listened_at")))
    report = LoadReport()
    for step in _plan_backfill_steps(sizes, completed_days, step_rows):
        with scratch_scope(spark):
            report += load_plays(warehouse, plays, step)
        progress.append(day_series(spark, step))
    return report


def load_subscriptions(
    warehouse: Warehouse, events: DataFrame, load: str
) -> LoadReport:
    """Append the events whose combination of user, timestamp and type is not stored yet.

    Events outside the calendar or with an unknown user are quarantined under the name ``load``.
    """
    is_out_of_range = ~get_calendar_range(warehouse).hold("event_at")
    reason = F.when(is_out_of_range, "outside_calendar").when(
        F.col("user_key").isNull(), "unknown_user"
    )
    users = warehouse.read("dim_user").select("user_id", "user_key")
    keyed_events, metrics = materialize_with_metrics(
        events.join(users, "user_id", "left")
        .withColumns({"date_id": date_key(utc_day("event_at")), "reason": reason})
        .withColumn("copy", F.monotonically_increasing_id()),
        date_ids=F.collect_set(F.when(~is_out_of_range, F.col("date_id"))),
    )
    table = warehouse.table("fact_subscriptions").settle()
    dedup_key = ["event_at", "user_key", "event_type"]
    rejected = keyed_events.filter("reason IS NOT NULL").drop("copy")
    max_key, quarantined = run_concurrently(
        warehouse.spark,
        lambda: table.read().agg(F.max("sub_key")).first()[0] or 0,
        lambda: warehouse.set_aside(rejected, "subscriptions", load),
    )
    facts = _exclude_existing_rows(
        keyed_events.filter("reason IS NULL"), table, dedup_key, metrics["date_ids"]
    )
    # Events have no id. The "copy" tiebreaker lets duplicates spread across tasks to avoid skew.
    sort_cols = [*dedup_key, "plan_type", "copy"]
    facts = assign_surrogate_keys(
        facts.select("date_id", *sort_cols), "sub_key", sort_cols, above=max_key
    )
    num_tasks = get_write_task_count(
        warehouse.spark, metrics["rows"], metrics["date_ids"]
    )
    inserted = table.append(facts.repartitionByRange(num_tasks, "sub_key"))
    report = LoadReport(inserted, metrics["rows"] - inserted - quarantined, quarantined)
    log.info("Subscription events of %s: %s", load, report)
    return report
