"""Ingest text play records: validate, parse, assign ids and append to the raw layer."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import parse_boolean, parse_integer
from tunemill.operators.constraints import Rule, broken_rules, required
from tunemill.operators.ordered import assign_surrogate_keys
from tunemill.sources.scratch import materialize
from tunemill.warehouse.landing import RawLog
from tunemill.warehouse.model import TABLES
from tunemill.warehouse.store import Warehouse

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_INSTANT = rf"\A{_DATE}[T ]{_TIME}{_ZONE}?\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Invalid values become null."""
    with_offset = F.when(text.rlike(rf"{_ZONE}\z"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(text.rlike(_INSTANT), with_offset.try_cast("timestamp"))


def text_rules() -> list[Rule]:
    """Return the raw play rules that apply to unparsed text: required fields and length limits."""
    return [
        *map(required, TABLES["streams"].required),
        *TABLES["streams"].length_rules(),
    ]


def validate_records(records: DataFrame) -> DataFrame:
    """Add a ``typed`` struct of parsed fields and a ``reason`` listing violations, null if none."""
    parsed_cols = {
        "listened_at": parse_instant(F.col("listened_at")),
        "duration_ms": parse_integer(F.col("duration_ms"), "int"),
        "completed": parse_boolean(F.col("completed")),
    }
    parse_rules = [
        Rule(
            name,
            "unreadable",
            F.col(name).isNotNull() & F.col(f"typed.{name}").isNull(),
        )
        for name in parsed_cols
    ]
    records = records.withColumn(
        "typed", F.struct(*(col.alias(name) for name, col in parsed_cols.items()))
    )
    return records.withColumn(
        "reason", F.nullif(broken_rules(text_rules() + parse_rules), F.lit(""))
    )


def ingest_plays(
    warehouse: Warehouse,
    records: DataFrame,
    delivery: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append a delivery's valid records to the raw plays and quarantine the rest.

    Returns the receipt: the appended plays with their ``line_no``. Ids are assigned in line order,
    continuing from the highest stored id. Interrupted deliveries are completed first, so ids are
    never reused. Ingesting the same ``delivery`` again adds nothing.
    """
    raw_log = RawLog(warehouse, "streams")
    raw_table = raw_log.complete()
    receipt = raw_log.receipt(delivery)
    if not receipt.exists():
        validated = materialize(validate_records(records))
        warehouse.set_aside(
            validated.filter("reason IS NOT NULL").drop("typed"), "inbox", delivery
        )
        parsed_cols = {
            name: F.col(f"typed.{name}") for name in validated.select("typed.*").columns
        }
        accepted = (
            validated.filter("reason IS NULL")
            .withColumns(
                {**parsed_cols, "loaded_at": F.lit(run_time or datetime.now(UTC))}
            )
            .drop("typed", "reason")
        )
        max_id = raw_table.read().agg(F.max("stream_id")).first()[0] or 0
        receipt.replace(
            assign_surrogate_keys(accepted, "stream_id", ["line_no"], above=max_id)
        )
        raw_log.complete()
    return receipt.read()
