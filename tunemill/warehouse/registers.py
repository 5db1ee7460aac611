"""Validate and upsert incremental deliveries of the artist and track registers."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.dates import start_of_day
from tunemill.operators.constraints import broken_rules
from tunemill.operators.groups import first_per_key, union_all
from tunemill.session import run_concurrently
from tunemill.warehouse.landing import upsert_register
from tunemill.warehouse.model import TABLES
from tunemill.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegisterReport:
    """Row counts for one delivery. ``superseded`` counts valid rows overridden by a later line."""

    added: int
    replaced: int
    superseded: int
    rejected: int


def delivery_dates(*inboxes: DataFrame) -> list[date]:
    """Return the sorted, distinct delivery dates across all inboxes."""
    days = (
        union_all(inbox.select("delivery_date") for inbox in inboxes)
        .distinct()
        .collect()
    )
    if any(day is None for day, in days):
        raise ValueError("Every register record needs a delivery_date")
    return sorted(day for day, in days)


def ingest_register_delivery(
    warehouse: Warehouse, name: str, inbox: DataFrame, day: date
) -> RegisterReport:
    """Upsert one day's delivery into the raw ``artists`` or ``tracks`` table.

    Rows with a missing id or name, or with over-long text, are quarantined. The last valid line
    for each id replaces the entire existing row or is inserted. This operation is idempotent.
    """
    spec = TABLES[name]
    delivery = inbox.filter(F.col("delivery_date") == day)
    delivery = delivery.withColumn("reason", broken_rules(spec.rules()))
    latest = first_per_key(
        delivery.filter("reason = ''"), spec.unique, [F.desc("line_no")]
    )
    latest = latest.withColumn("loaded_at", F.lit(start_of_day(day)))
    (added, replaced), rejected, total = run_concurrently(
        warehouse.spark,
        lambda: upsert_register(warehouse, name, latest),
        lambda: warehouse.set_aside(delivery.filter("reason != ''"), name, str(day)),
        delivery.count,
    )
    report = RegisterReport(
        added, replaced, total - added - replaced - rejected, rejected
    )
    log.info("Register of %s delivered on %s: %s", name, day, report)
    return report


def ingest_register(
    warehouse: Warehouse, name: str, inbox: DataFrame
) -> dict[str, RegisterReport]:
    """Ingest all deliveries in an inbox, oldest first, and return their reports keyed by date."""
    days = delivery_dates(inbox)
    return {
        str(day): ingest_register_delivery(warehouse, name, inbox, day) for day in days
    }
