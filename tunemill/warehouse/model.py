"""Warehouse table definitions: schemas, unique keys, foreign keys and defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill import schemas
from tunemill.operators.constraints import Rule, max_length, required
from tunemill.sources.stored import cast_to_schema

DEFAULT_PLAN = "free"

# Maximum length in code points of each string column, across all tables.
MAX_LENGTH = {
    "user_id": 64,
    "track_id": 64,
    "artist_id": 64,
    "artist_name": 256,
    "track_name": 512,
    "album_name": 512,
    "source": 32,
    "country_code": 2,
    "device_type": 16,
    "event_type": 32,
    "plan_type": 16,
}


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``defaults`` are SQL expressions; ``private`` columns are loader-only."""

    layer: str
    columns: str
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    private: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The Spark schema parsed from the column DDL."""
        return StructType.fromDDL(self.columns)

    def length_rules(self) -> list[Rule]:
        """Return the maximum length rules for the table's string columns."""
        return [
            max_length(n, MAX_LENGTH[n]) for n in self.schema.names if n in MAX_LENGTH
        ]

    def rules(self) -> list[Rule]:
        """Return required-value rules for key and required columns, plus the ``length_rules``."""
        return [*map(required, self.unique + self.required), *self.length_rules()]

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema, adding defaults for missing columns and preserving nulls."""
        schema = self.schema
        missing_cols = set(schema.names) - set(df.columns)
        default_cols = {
            name: F.expr(self.defaults.get(name, "NULL")) for name in missing_cols
        }
        return cast_to_schema(df.withColumns(default_cols), schema)


_LOADED_AT_DEFAULT = {"loaded_at": "current_timestamp()"}

TABLES = {
    "streams": TableSpec(
        "raw",
        schemas.PLAYS_SCHEMA,
        unique=("stream_id",),
        required=("user_id", "track_id", "artist_id", "listened_at"),
        defaults=_LOADED_AT_DEFAULT,
    ),
    "artists": TableSpec(
        "raw",
        schemas.ARTISTS,
        unique=("artist_id",),
        required=("artist_name",),
        defaults={"verified": "false", **_LOADED_AT_DEFAULT},
    ),
    "tracks": TableSpec(
        "raw",
        schemas.TRACKS_SCHEMA,
        unique=("track_id",),
        required=("artist_id", "track_name"),
        defaults=_LOADED_AT_DEFAULT,
    ),
    "user_subscriptions": TableSpec(
        "raw",
        schemas.SUBSCRIPTIONS_SCHEMA,
        required=("user_id", "event_type", "event_at"),
        defaults=_LOADED_AT_DEFAULT,
    ),
    "dim_date": TableSpec(
        "dw",
        """date_id int, full_date date, year smallint, quarter smallint, month smallint,
        month_name string, week smallint, day_of_week smallint, day_name string,
        is_weekend boolean""",
        unique=("date_id",),
        required=("full_date",),
    ),
    "dim_artist": TableSpec(
        "dw",
        """artist_key bigint, artist_id string, artist_name string, followers bigint,
        popularity smallint, monthly_listeners bigint, verified boolean, valid_from date,
        valid_to date, is_current boolean""",
        unique=("artist_key",),
        required=("artist_id", "artist_name", "valid_from"),
        defaults={"valid_from": "current_date()", "is_current": "true"},
    ),
    "dim_track": TableSpec(
        "dw",
        """track_key bigint, track_id string, artist_key bigint, track_name string,
        album_name string, release_date date, duration_ms int, explicit boolean,
        danceability decimal(4,3), energy decimal(4,3), valence decimal(4,3), tempo decimal(6,2)""",
        unique=("track_key", "track_id"),
        references={"artist_key": "dim_artist"},
    ),
    "dim_user": TableSpec(
        "dw",
        """user_key bigint, user_id string, country_code string, device_type string,
        plan_type string, first_seen_date date, last_seen_date date,
        played_at timestamp, stream_id bigint, plan_at timestamp""",
        unique=("user_key", "user_id"),
        defaults={"plan_type": f"'{DEFAULT_PLAN}'"},
        private=("played_at", "stream_id", "plan_at"),
    ),
    "fact_streams": TableSpec(
        "dw",
        """stream_key bigint, date_id int, user_key bigint, track_key bigint, artist_key bigint,
        listened_at timestamp, duration_ms int, completed boolean, source string""",
        unique=("stream_key",),
        required=("listened_at",),
        references={
            "date_id": "dim_date",
            "user_key": "dim_user",
            "track_key": "dim_track",
            "artist_key": "dim_artist",
        },
        partition="date_id",
    ),
    "fact_subscriptions": TableSpec(
        "dw",
        """sub_key bigint, date_id int, user_key bigint, event_type string, plan_type string,
        event_at timestamp""",
        unique=("sub_key",),
        required=("event_at",),
        references={"date_id": "dim_date", "user_key": "dim_user"},
        partition="date_id",
    ),
    "artist_dau_mau": TableSpec(
        "mart",
        """date_id int, artist_id string, artist_name string, dau bigint, listening_hours double,
        mau bigint, dau_mau_ratio double""",
    ),
    "user_retention": TableSpec(
        "mart",
        """cohort_date_id int, days_since_first int, retained_users bigint, cohort_size bigint,
        retention_rate double""",
    ),
    "conversion_funnel": TableSpec(
        "mart",
        "year smallint, month smallint, event_type string, users bigint, prev_stage_users bigint",
    ),
    "top_tracks": TableSpec(
        "mart",
        """track_id string, track_name string, artist_name string, release_date date,
        total_streams bigint, completed_streams bigint, completion_rate double,
        avg_danceability double, avg_energy double""",
    ),
}


def tables_in_layers(*layers: str) -> list[str]:
    """Return the names of the tables in the given layers."""
    return [name for name, spec in TABLES.items() if spec.layer in layers]
