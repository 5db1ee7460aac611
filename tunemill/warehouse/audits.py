"""Data quality checks for incoming data and integrity checks for warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tunemill.catalogue.cleaning import standardize_listings
from tunemill.functions.dates import Days, utc_day
from tunemill.functions.numbers import MS_PER_MINUTE, parse_number
from tunemill.functions.text import comparable
from tunemill.operators.constraints import (
    Rule,
    count_violations,
    max_length,
    find_orphan_keys,
    find_duplicate_keys,
    required,
)
from tunemill.operators.groups import union_all
from tunemill.warehouse.calendar import CALENDAR
from tunemill.warehouse.ingest import text_rules
from tunemill.warehouse.loadable import arrived_late, with_rejection_reason
from tunemill.warehouse.model import MAX_LENGTH, TABLES, tables_in_layers
from tunemill.warehouse.store import RawData, Warehouse

# Track fields shared by both sources, mapped to the register's numeric precision (None for text).
DRIFT_PRECISION = {
    "track_name": None,
    "album_name": None,
    "duration_ms": 1,
    "danceability": 0.001,
    "energy": 0.001,
    "valence": 0.001,
    "tempo": 0.01,
}


class IntegrityError(RuntimeError):
    """Raised when stored tables violate a unique, foreign key or not-null constraint."""


def _union_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(rule).alias("rule"), "*") for rule, df in findings.items()
    )


def repeated_identities(
    listings: DataFrame, plays: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Find duplicates of the natural keys that the loads assume to be unique."""
    user_id = F.col("user_id").alias("key_id")
    event_key = [
        user_id,
        F.col("event_at").alias("key_time"),
        F.col("event_type").alias("key_type"),
    ]
    listings_with_id = standardize_listings(listings).filter("track_id IS NOT NULL")
    findings = {
        "subscription_event": find_duplicate_keys(subscriptions, event_key),
        "play_user_time": find_duplicate_keys(
            plays, [user_id, F.col("listened_at").alias("key_time")]
        ),
        "listing_track": find_duplicate_keys(
            listings_with_id, [F.col("track_id").alias("key_id")]
        ),
    }
    return _union_findings(findings)


def find_broken_references(raw: RawData, calendar: Days = CALENDAR) -> DataFrame:
    """Find IDs and dates in the raw data that would have no matching dimension row."""

    def count_out_of_range_dates(df: DataFrame, timestamp_col: str) -> DataFrame:
        return (
            df.filter(~calendar.hold(timestamp_col))
            .groupBy(utc_day(timestamp_col).cast("string"))
            .count()
        )

    findings = {
        "play_track": find_orphan_keys(raw.plays, raw.tracks, "track_id"),
        "play_artist": find_orphan_keys(raw.plays, raw.artists, "artist_id"),
        "track_artist": find_orphan_keys(raw.tracks, raw.artists, "artist_id"),
        "play_date": count_out_of_range_dates(raw.plays, "listened_at"),
        "subscription_date": count_out_of_range_dates(raw.subscriptions, "event_at"),
    }
    return _union_findings(
        {rule: df.toDF("missing_value", "row_count") for rule, df in findings.items()}
    )


def _overflows(number: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        # The threshold is the smallest magnitude that exceeds the precision after rounding.
        integer_digits = data_type.precision - data_type.scale
        scale = data_type.scale
        return F.abs(number) >= float(f"{'9' * integer_digits}.{'9' * scale}5")
    return ~number.between(-(2**31), 2**31 - 1)


def _range_rules(table: str, *columns: str) -> list[Rule]:
    schema = TABLES[table].schema
    return [
        Rule(
            name, "range", _overflows(parse_number(F.col(name)), schema[name].dataType)
        )
        for name in columns
    ]


def column_violations(inbox: DataFrame, listings: DataFrame) -> DataFrame:
    """Count incoming values that are missing, too long or out of range for their target column."""
    inbox_rules = text_rules() + _range_rules("streams", "duration_ms")
    listing_rules = [
        *map(required, ("track_id", "track_name")),
        *(
            max_length(name, MAX_LENGTH[name])
            for name in ("track_id", "track_name", "album_name")
        ),
        *_range_rules(
            "tracks", "duration_ms", "danceability", "energy", "valence", "tempo"
        ),
    ]
    counts = {
        "play_inbox": count_violations(inbox, inbox_rules),
        "track_listings": count_violations(
            standardize_listings(listings), listing_rules
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in counts.items()
    )


def raw_violations(raw: RawData) -> DataFrame:
    """Count missing values and length violations in each raw table, using that table's rules."""
    tables = {
        "streams": raw.plays,
        "artists": raw.artists,
        "tracks": raw.tracks,
        "user_subscriptions": raw.subscriptions,
    }
    return union_all(
        count_violations(df, TABLES[name].rules()).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def reconcile_plays(raw: RawData, calendar: Days = CALENDAR) -> DataFrame:
    """Count rejected and loadable plays per UTC day, and quality issues among the loadable ones."""
    is_loadable = F.col("reason").isNull()
    rejection_reasons = ("outside_calendar", "unknown_track", "unknown_artist")
    dedup_key = [
        F.when(is_loadable, F.col(name)) for name in ("user_id", "listened_at")
    ]
    return (
        with_rejection_reason(raw.plays, raw.tracks, raw.artists, calendar)
        .groupBy(utc_day("listened_at").alias("play_date"))
        .agg(
            F.count("*").alias("raw_rows"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in rejection_reasons
            ),
            F.count_if(is_loadable).alias("loadable"),
            (F.count_if(is_loadable) - F.count_distinct(*dedup_key)).alias("repeated"),
            F.count_if(is_loadable & arrived_late()).alias("late"),
            F.count_if(is_loadable & F.expr("artist_id != track_artist_id")).alias(
                "artist_mismatch"
            ),
        )
    )


def find_bot_listeners(plays: DataFrame, max_hourly_plays: int = 40) -> DataFrame:
    """Return play and burst counts for users who exceed ``max_hourly_plays`` in any clock hour."""
    is_burst = F.col("count") > max_hourly_plays
    return (
        plays.groupBy("user_id", F.floor(F.unix_seconds("listened_at") / 3600))
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("plays"),
            F.count_if(is_burst).alias("burst_hours"),
            F.sum(F.when(is_burst, F.col("count"))).alias("burst_plays"),
            F.max("count").alias("busiest_hour_plays"),
        )
        .filter("burst_hours > 0")
    )


def track_drift(cleaned_listings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one row per track and field that differs between the catalogue and the register.

    Ignore nulls, case, surrounding whitespace and differences within the register's precision.
    """
    listings = cleaned_listings.withColumn(
        "duration_ms", F.col("duration_min") * MS_PER_MINUTE
    )
    joined = listings.alias("listed").join(tracks.alias("registered"), "track_id")
    comparisons = []
    for name, tolerance in DRIFT_PRECISION.items():
        listing_col = F.col(f"listed.{name}")
        register_col = F.col(f"registered.{name}")
        delta = (
            F.lit(None).cast("double")
            if tolerance is None
            else listing_col - register_col
        )
        differs = (
            comparable(listing_col) != comparable(register_col)
            if tolerance is None
            else F.abs(delta) > tolerance
        )
        comparisons.append(
            F.when(
                differs, F.struct(F.lit(name).alias("field"), delta.alias("difference"))
            )
        )
    return joined.select("track_id", F.inline(F.array(*comparisons))).filter(
        "field IS NOT NULL"
    )


def _key_bitmaps(table_name: str, df: DataFrame) -> DataFrame:
    """Encode a table's integer keys in one scan as bitmaps (``bits``) of 64 consecutive values.

    Keys are dense, so partial aggregation greatly reduces the rows to shuffle. Rows with a null
    in a required column are counted under the key ``required``.
    """
    spec, dtypes = TABLES[table_name], dict(df.dtypes)
    null_predicate = " OR ".join(
        f"{column} IS NULL" for column in spec.unique + spec.required
    )
    key_exprs = {
        key: key for key in (*spec.unique, *spec.references) if dtypes[key] != "string"
    }
    key_exprs["required"] = f"if({null_predicate}, 0, NULL)"
    stack_args = (
        f"'{key}', {key in spec.unique}, bigint({expr})"
        for key, expr in key_exprs.items()
    )
    return (
        df.selectExpr(
            f"stack({len(key_exprs)}, {', '.join(stack_args)}) AS (key, own, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("key", "own", F.expr("shiftright(value, 6) AS word"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(value & 63))) AS bits"),
            F.expr("count(*) AS copies"),
        )
        .withColumn("table", F.lit(table_name))
    )


def _count_duplicate_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one violation per duplicated natural key in each dimension's current rows."""
    current_tables = {**tables, "dim_artist": tables["dim_artist"].filter("is_current")}
    ids = union_all(
        current_tables[f"dim_{entity}"]
        .select(F.lit(f"dim_{entity}"), F.lit(f"{entity}_id"), f"{entity}_id")
        .toDF("table", "key", "id")
        for entity in ("artist", "track", "user")
    )
    return find_duplicate_keys(ids, ids.columns).selectExpr(
        "table", "key", "1L AS faults"
    )


def _format_violation(table: str, key: str) -> str:
    if parent := TABLES[table].references.get(key):
        return f"{table}: {key} is not in {parent}"
    return (
        f"{table}: a required column is null"
        if key == "required"
        else f"{table}: {key} repeats"
    )


def check_integrity(
    warehouse: Warehouse, play_date_keys: Iterable[int] | None = None
) -> None:
    """Raise ``IntegrityError`` on unique, foreign key or not-null violations in the star schema.

    Each fact table is scanned once. Stored plays are immutable, so an incremental run can pass
    ``play_date_keys`` to check only the play partitions it appended to.
    """
    tables = {
        name: warehouse.read(name)
        for name in tables_in_layers("dw")
        if name != "fact_streams"
    }
    tables["fact_streams"] = warehouse.table("fact_streams").read(play_date_keys)
    parent_bitmap = F.expr("bit_or(if(own, bits, 0)) OVER (PARTITION BY key, word)")
    violation_count = (
        F.when(F.col("key") == "required", F.col("copies"))
        .when(F.col("own"), F.col("copies") - F.bit_count("bits"))
        .otherwise(F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(parent_bitmap))))
    )
    bitmaps = union_all(_key_bitmaps(name, df) for name, df in tables.items())
    violations = bitmaps.select("table", "key", violation_count.alias("faults")).filter(
        "faults > 0"
    )
    violations = violations.union(_count_duplicate_ids(tables))
    if totals := violations.groupBy("table", "key").sum("faults").collect():
        raise IntegrityError(
            "; ".join(
                sorted(
                    f"{_format_violation(*constraint)} ({count})"
                    for *constraint, count in totals
                )
            )
        )


def count_length_violations(raw: RawData) -> dict[str, int]:
    """Return nonzero length violation counts for artist names, event types and plan types."""
    tables = {"artists": raw.artists, "user_subscriptions": raw.subscriptions}
    counts = union_all(
        count_violations(df, TABLES[name].length_rules())
        for name, df in tables.items()
        if df is not None
    )
    return dict(
        counts.filter("violations > 0").select("column_name", "violations").collect()
    )
