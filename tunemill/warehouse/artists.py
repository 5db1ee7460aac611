"""The artist dimension, maintained as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.operators.constraints import find_orphan_keys, find_duplicate_keys
from tunemill.operators.groups import union_all
from tunemill.operators.ordered import assign_surrogate_keys
from tunemill.warehouse.model import TABLES
from tunemill.warehouse.store import Warehouse

ATTRIBUTES = ("artist_name", "followers", "popularity", "monthly_listeners", "verified")


@dataclass(frozen=True)
class ChangeDetectionRule:
    """Defines which changes create a new version. Changes to or from null require ``null_safe``."""

    tracked: Sequence[str]
    null_safe: bool = False

    def differs(self, old: Column, new: Column) -> Column:
        """Return whether two structs differ in any tracked attribute. The result is never null."""
        conditions = (
            (
                ~old[name].eqNullSafe(new[name])
                if self.null_safe
                else old[name] != new[name]
            )
            for name in self.tracked
        )
        return F.coalesce(reduce(or_, conditions), F.lit(False))


REACH_CHANGES = ChangeDetectionRule(("followers", "popularity"))
ANY_CHANGE = ChangeDetectionRule(ATTRIBUTES, null_safe=True)


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join on ``artist_id``, nesting other columns in ``old`` and ``new`` structs."""
    old, new = (
        df.select("artist_id", F.struct(*df.drop("artist_id").columns).alias(side))
        for side, df in (("old", old), ("new", new))
    )
    return old.join(new, "artist_id", "full")


def apply_scd2_snapshot(
    versions: DataFrame,
    snapshot: DataFrame,
    as_of: date,
    rule: ChangeDetectionRule = REACH_CHANGES,
) -> DataFrame:
    """Merge a snapshot and return all versions. New versions have no surrogate key yet.

    A single join determines which versions to expire and which to insert. Artists missing from
    the snapshot stay current.
    """
    incoming = snapshot.select("artist_id", *ATTRIBUTES).withColumns(
        {"valid_from": F.lit(as_of), "is_current": F.lit(True)}
    )
    incoming = union_all([versions.limit(0), incoming])
    old, new = F.col("old"), F.col("new")
    expired = old.withField("valid_to", F.lit(as_of - timedelta(days=1)))
    expired = expired.withField("is_current", F.lit(False))
    has_changed = old.isNotNull() & new.isNotNull() & rule.differs(old, new)
    output_rows = F.when(has_changed, F.array(expired, new)).otherwise(
        F.array(F.coalesce(old, new))
    )
    joined = _join_old_and_new(versions.filter("is_current"), incoming)
    return versions.filter("NOT is_current").unionByName(
        joined.select("artist_id", F.inline(output_rows))
    )


def load_artists(
    warehouse: Warehouse,
    snapshot: DataFrame,
    as_of: date,
    rule: ChangeDetectionRule = REACH_CHANGES,
) -> None:
    """Merge a snapshot into ``dim_artist``, expiring and inserting versions atomically."""
    if duplicates := find_duplicate_keys(snapshot, ["artist_id"]).take(5):
        ids = ", ".join(sorted(str(row.artist_id) for row in duplicates))
        raise ValueError(f"The register lists artists more than once, among them {ids}")
    table = warehouse.table("dim_artist")
    versions = apply_scd2_snapshot(table.read(), snapshot, as_of, rule)
    table.replace(assign_surrogate_keys(versions, "artist_key", ["artist_id"]))


def with_validity_range(versions: DataFrame) -> DataFrame:
    """Add ``valid_to`` (the day before the artist's next ``valid_from``) and ``is_current``."""
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("artist_id").orderBy("valid_from")
    )
    return versions.withColumns(
        {
            "valid_to": F.date_sub(next_valid_from, 1),
            "is_current": next_valid_from.isNull(),
        }
    )


def replay_versions(
    snapshots: DataFrame, rule: ChangeDetectionRule = REACH_CHANGES
) -> DataFrame:
    """Build the SCD2 history, without surrogate keys, by replaying snapshots in date order.

    Each snapshot is compared with the current version, not the previous snapshot, which requires
    a fold. One shuffle covers all dates; an artist has at most one row per calendar day.
    """

    def append_if_changed(acc: Column, snapshot: Column) -> Column:
        has_changed = rule.differs(F.element_at(acc, -1), snapshot)
        return F.when(has_changed, F.array_append(acc, snapshot)).otherwise(acc)

    snapshot_struct = F.struct(F.col("snapshot_date").alias("valid_from"), *ATTRIBUTES)
    versions = (
        snapshots.groupBy("artist_id")
        .agg(F.sort_array(F.collect_list(snapshot_struct)).alias("history"))
        .select(
            "artist_id",
            F.inline(
                F.aggregate("history", F.slice("history", 1, 1), append_if_changed)
            ),
        )
    )
    return with_validity_range(versions.select("artist_id", *ATTRIBUTES, "valid_from"))


def rebuild_artists(
    warehouse: Warehouse,
    snapshots: DataFrame,
    rule: ChangeDetectionRule = REACH_CHANGES,
) -> None:
    """Rebuild ``dim_artist`` from the full snapshot history.

    Existing versions that also appear in the rebuilt history keep their surrogate keys. If the
    rebuild would orphan a play or track, raise ``ValueError`` and leave the table unchanged.
    """
    table = warehouse.table("dim_artist")
    version_cols = ["valid_from", "artist_id"]
    existing = table.read()
    existing_keys = existing.groupBy(*version_cols).agg(
        F.max("artist_key").alias("artist_key")
    )
    max_key = existing.agg(F.max("artist_key")).first()[0] or 0
    versions = replay_versions(snapshots, rule).join(
        existing_keys, version_cols, "left"
    )
    versions = assign_surrogate_keys(
        versions, "artist_key", version_cols, above=max_key
    )
    for name, spec in TABLES.items():
        if "dim_artist" in spec.references.values():
            child_rows = warehouse.table(name).settle().read()
            if not find_orphan_keys(child_rows, versions, "artist_key").isEmpty():
                raise ValueError(
                    f"{name} refers to artist versions that the snapshots do not give"
                )
    table.replace(versions)


def compare_registers(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    rule: ChangeDetectionRule = REACH_CHANGES,
) -> DataFrame:
    """Return each artist's change status between two snapshots, including untracked changes."""
    old, new = F.col("old"), F.col("new")
    status = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "vanished")
        .when(rule.differs(old, new), "changed")
        .when(ANY_CHANGE.differs(old, new), "untracked_change")
        .otherwise("unchanged")
    )
    joined = _join_old_and_new(
        *(df.select("artist_id", *ATTRIBUTES) for df in (old_snapshot, new_snapshot))
    )
    return joined.select(
        "artist_id",
        status.alias("status"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in rule.tracked
            for side in ("old", "new")
        ),
    )


def current_artist_keys(warehouse: Warehouse) -> DataFrame:
    """Return each ``artist_id`` with the ``artist_key`` of its current version."""
    return (
        warehouse.read("dim_artist")
        .filter("is_current")
        .select("artist_id", "artist_key")
    )
