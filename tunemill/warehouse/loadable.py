"""Filter plays to those the warehouse accepts, for analyses that read the raw tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.dates import Days, shift_timestamp
from tunemill.operators.groups import union_all
from tunemill.operators.sieve import BloomFilter
from tunemill.sources.scratch import materialize
from tunemill.sources.tables import InputTables
from tunemill.warehouse.calendar import CALENDAR

Register = Literal["tracks", "artists"]

LATE_AFTER = timedelta(hours=24)

# Smaller reference tables are joined directly, since prefiltering would cost more than it saves.
SIFT_FROM_ROWS = 50_000


def arrived_late(threshold: timedelta = LATE_AFTER) -> Column:
    """Return whether a play arrived more than ``threshold`` after it began; false if unknown."""
    return F.coalesce(
        F.col("loaded_at") > shift_timestamp("listened_at", threshold), F.lit(False)
    )


def loadable(
    plays: DataFrame,
    tracks: DataFrame | None,
    artists: DataFrame | None,
    calendar: Days = CALENDAR,
) -> DataFrame:
    """Return plays within the calendar that have a known track and artist, including duplicates.

    Both reference tables grow with the data, so neither has a broadcast hint: Spark broadcasts one
    only if its measured size is small, and otherwise shuffles and splits skewed partitions.
    """
    valid_plays = plays.filter(calendar.hold("listened_at"))
    for key, lookup in (("track_id", tracks), ("artist_id", artists)):
        if lookup is not None:
            valid_plays = valid_plays.join(lookup, key, "left_semi")
    return valid_plays.selectExpr(*plays.columns)


def _entity_type(key: str) -> str:
    return key.removesuffix("_id")


def find_unknown_ids(rows: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Materialize the ``kind`` and ``id`` of each id missing from its column's lookup table."""
    stack_args = ", ".join(f"'{_entity_type(key)}', {key}" for key in lookups)
    referenced_ids = (
        rows.selectExpr(f"stack({len(lookups)}, {stack_args}) AS (kind, id)")
        .dropna()
        .distinct()
    )
    known_ids = union_all(
        lookup.selectExpr(f"'{_entity_type(key)}' AS kind", f"{key} AS id")
        for key, lookup in lookups.items()
    )
    return materialize(referenced_ids.join(known_ids, ["kind", "id"], "left_anti"))


def split_by_known_ids(
    plays: DataFrame,
    lookups: Mapping[str, DataFrame],
    unknown_ids: DataFrame | None = None,
    sound: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split plays into (verified, unverified), where verified plays have all ids in ``lookups``.

    Only distinct ids are shuffled; pass ``unknown_ids`` to reuse a ``find_unknown_ids`` result.
    Unverified plays include all those with a null or unknown id plus a few Bloom filter false
    positives, so they still need exact joins. Plays failing the ``sound`` predicate are also
    unverified.
    """
    unknown_ids = (
        find_unknown_ids(plays, lookups) if unknown_ids is None else unknown_ids
    )
    bloom_filter, flagged = (
        BloomFilter(unknown_ids.select(F.xxhash64("kind", "id")), unknown_ids.count()),
        plays,
    )
    is_unverified = F.lit(False) if sound is None else ~sound.eqNullSafe(True)
    for key in lookups:
        flagged = bloom_filter.mark(
            flagged, F.xxhash64(F.lit(_entity_type(key)), key), f"_doubtful_{key}"
        )
        is_unverified |= F.col(f"_doubtful_{key}") | F.col(key).isNull()
    return tuple(
        flagged.filter(condition).select(*plays.columns)
        for condition in (~is_unverified, is_unverified)
    )


def loadable_plays(
    tables: InputTables, joined_later: Collection[Register] = ()
) -> DataFrame:
    """Apply ``loadable`` to a folder of input tables.

    List a reference table in ``joined_later`` if a downstream join to it drops unknown ids anyway.
    This avoids joining the plays before they are aggregated.
    """
    tracks = None if "tracks" in joined_later else tables.tracks
    artists = None if "artists" in joined_later else tables.artists
    lookups = {
        key: df
        for key, df in (("track_id", tracks), ("artist_id", artists))
        if df is not None
    }
    if all(lookup.count() < SIFT_FROM_ROWS for lookup in lookups.values()):
        return loadable(tables.plays, tracks, artists)
    verified, unverified = split_by_known_ids(
        tables.plays.filter(CALENDAR.hold("listened_at")), lookups
    )
    return verified.union(loadable(unverified, tracks, artists))


def with_rejection_reason(
    plays: DataFrame, tracks: DataFrame, artists: DataFrame, calendar: Days = CALENDAR
) -> DataFrame:
    """Add ``reason``: the first load check a play fails, or null if it passes them all.

    The lookup columns ``artist_name`` and ``track_artist_id`` are also included.
    """
    tracks = tracks.selectExpr(
        "track_id", "artist_id AS track_artist_id", "true AS known_track"
    )
    artists = artists.selectExpr("artist_id", "artist_name", "true AS known_artist")
    reason = (
        F.when(~calendar.hold("listened_at"), "outside_calendar")
        .when(F.col("known_track").isNull(), "unknown_track")
        .when(F.col("known_artist").isNull(), "unknown_artist")
    )
    return (
        plays.join(tracks, "track_id", "left")
        .join(artists, "artist_id", "left")
        .select(
            *plays.columns, "artist_name", "track_artist_id", reason.alias("reason")
        )
    )
