"""Land new rows in the raw layer with exactly-once semantics.

Each delivery (a batch of log rows) is staged in a *receipt* table, then appended to its raw table.
The receipt stays pending until a fact load has processed it. An interrupted job can therefore
resume from stored state, and late-arriving rows are loaded without specifying their dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.operators.constraints import find_duplicate_keys
from tunemill.session import run_concurrently
from tunemill.sources.folders import list_child_names, make_folder
from tunemill.sources.stored import VersionedTable, draft_table
from tunemill.warehouse.layout import sort_raw_plays
from tunemill.warehouse.model import TABLES
from tunemill.warehouse.store import RawData, Warehouse


@dataclass(frozen=True)
class RawLog:
    """A raw event table (``streams`` or ``user_subscriptions``) and its delivery receipts."""

    warehouse: Warehouse
    name: str

    def receipt(self, delivery: str) -> VersionedTable:
        """Return a delivery's staging table. ``line_no`` is null unless the input was numbered."""
        if not delivery or "/" in delivery:
            raise ValueError(
                f"A delivery needs a name without a slash, not {delivery!r}"
            )
        path = f"{self._folder('receipts')}/{delivery}"
        return VersionedTable(self.warehouse.spark, path, self._receipt_schema())

    def complete(self) -> VersionedTable:
        """Append any receipts missing from the raw table, and return that table."""
        raw_table = self.warehouse.table(self.name).settle()
        for delivery in self._receipts_except(raw_table.appended()):
            df = self.receipt(delivery).read()
            raw_table.append_once(
                sort_raw_plays(df) if self.name == "streams" else df, delivery
            )
        return raw_table

    def land(self, df: DataFrame) -> None:
        """Append typed rows as a delivery, named by row count and checksum to detect replays.

        The input is scanned once: metrics are collected while writing a draft table, which is
        promoted to the receipt unless the delivery is empty, a duplicate or rejected.
        """
        spark = self.warehouse.spark
        spec = TABLES[self.name]
        metrics = Observation()
        checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias(
            "checksum"
        )
        df = df.observe(
            metrics, checksum, *(F.min(key).alias(key) for key in spec.unique)
        )
        raw_table = self.complete()
        with draft_table(
            spark, self._folder("drafts"), self._receipt_schema()
        ) as draft:
            row_count = draft.replace(
                spec.conform(df).withColumn("line_no", F.lit(None))
            )
            if not row_count:
                return
            receipt = self.receipt(
                f"rows_{row_count}_{int(metrics.get['checksum']) % 2**64:016x}"
            )
            if receipt.exists():
                return
            for key in spec.unique:
                _reject_existing_ids(
                    draft.read(), raw_table.read(), key, metrics.get[key]
                )
            receipt.adopt(draft)
        self.complete()

    def pending(self) -> dict[str, DataFrame]:
        """Return the deliveries not yet marked as loaded, keyed by name."""
        self.complete()
        loaded = set(list_child_names(self.warehouse.spark, self._folder("loaded")))
        names = self._receipts_except(loaded)
        return {name: self.receipt(name).read().drop("line_no") for name in names}

    def mark_loaded(self, delivery: str) -> None:
        """Record that all of a delivery's rows were stored as facts, skipped or quarantined."""
        make_folder(self.warehouse.spark, f"{self._folder('loaded')}/{delivery}")

    def _folder(self, kind: str) -> str:
        return f"{self.warehouse.root}/{kind}/{self.name}"

    def _receipt_schema(self) -> StructType:
        return StructType.fromDDL(f"line_no bigint, {TABLES[self.name].columns}")

    def _receipts_except(self, excluded: set[str]) -> list[str]:
        names = list_child_names(self.warehouse.spark, self._folder("receipts"))
        return [
            name
            for name in names
            if name not in excluded and self.receipt(name).exists()
        ]


def _reject_existing_ids(
    incoming: DataFrame, existing: DataFrame, key: str, min_id: int | None
) -> None:
    """Raise ``ValueError`` if any incoming id already exists.

    Ids increase in arrival order, so file statistics let the scan skip most of the existing table.
    """
    recent = existing.filter(F.col(key) >= F.lit(min_id))
    if conflicts := incoming.join(recent, key, "left_semi").select(key).take(5):
        ids = ", ".join(str(row[key]) for row in sorted(conflicts))
        raise ValueError(
            f"Some rows are not new; the raw layer already has {key} {ids}"
        )


def upsert_register(warehouse: Warehouse, name: str, df: DataFrame) -> tuple[int, int]:
    """Upsert whole rows into raw ``artists`` or ``tracks``. Return (inserted, updated) counts."""
    table, [key] = warehouse.table(name), TABLES[name].unique
    existing, incoming = (
        side.select(key, F.struct(*table.schema.names).alias(label))
        for label, side in (("old", table.read()), ("new", TABLES[name].conform(df)))
    )
    metrics = Observation()
    joined = existing.join(incoming, key, "full").observe(
        metrics,
        F.expr("count_if(old IS NULL) AS added"),
        F.expr("count(new) AS offered"),
    )
    table.replace(joined.select(F.coalesce("new", "old").alias("row")).select("row.*"))
    return metrics.get["added"], metrics.get["offered"] - metrics.get["added"]


def land(warehouse: Warehouse, incoming: RawData) -> None:
    """Write incoming artists, tracks, plays and subscription events to the raw layer.

    Reference tables are written first, so a play never reaches a load before its track or artist.
    """

    def upsert_reference_table(name: str, df: DataFrame) -> None:
        if not find_duplicate_keys(df, TABLES[name].unique).isEmpty():
            raise ValueError(
                f"The register of {name} lists some of them more than once"
            )
        upsert_register(warehouse, name, df)

    def append_events(name: str, df: DataFrame | None) -> None:
        if df is not None:
            RawLog(warehouse, name).land(df)

    run_concurrently(
        warehouse.spark,
        lambda: upsert_reference_table("artists", incoming.artists),
        lambda: upsert_reference_table("tracks", incoming.tracks),
    )
    run_concurrently(
        warehouse.spark,
        lambda: append_events("streams", incoming.plays),
        lambda: append_events("user_subscriptions", incoming.subscriptions),
    )
