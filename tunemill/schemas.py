"""Input table schemas as Spark DDL strings."""

from __future__ import annotations

from collections.abc import Iterable

# Audio feature columns included in each catalogue listing.
AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

LISTING_FIELDS = (
    "track_id",
    "artists",
    "album_name",
    "track_name",
    "popularity",
    "duration_ms",
    "explicit",
    *AUDIO_FEATURES,
    "track_genre",
)

CHART_FIELDS = (
    "track",
    "artist",
    "release_date",
    "released_year",
    "platform_streams",
    "video_views",
    "video_likes",
)

INBOX_FIELDS = (
    "user_id",
    "track_id",
    "artist_id",
    "listened_at",
    "duration_ms",
    "completed",
    "source",
    "country_code",
    "device_type",
)


def _raw_string_schema(fields: Iterable[str]) -> str:
    return ", ".join(["line_no bigint", *(f"{field} string" for field in fields)])


LISTINGS_SCHEMA = _raw_string_schema(LISTING_FIELDS)
CHART_SCHEMA = _raw_string_schema(CHART_FIELDS)
INBOX_SCHEMA = _raw_string_schema(INBOX_FIELDS)

PLAYS_SCHEMA = """
    stream_id bigint, user_id string, track_id string, artist_id string, listened_at timestamp,
    duration_ms int, completed boolean, source string, country_code string, device_type string,
    loaded_at timestamp"""

TRACKS_SCHEMA = """
    track_id string, artist_id string, track_name string, album_name string, release_date date,
    duration_ms int, explicit boolean, danceability decimal(4,3), energy decimal(4,3),
    valence decimal(4,3), tempo decimal(6,2), loaded_at timestamp"""

ARTISTS = """
    artist_id string, artist_name string, followers bigint, popularity smallint,
    monthly_listeners bigint, verified boolean, loaded_at timestamp"""


def _register_inbox_schema(base_schema: str) -> str:
    return f"line_no bigint, delivery_date date, {base_schema.removesuffix(', loaded_at timestamp')}"


TRACK_INBOX_SCHEMA = _register_inbox_schema(TRACKS_SCHEMA)
ARTIST_INBOX_SCHEMA = _register_inbox_schema(ARTISTS)

SNAPSHOTS_SCHEMA = """
    artist_id string, snapshot_date date, artist_name string, followers bigint,
    popularity smallint, monthly_listeners bigint, verified boolean, loaded_at timestamp"""

SUBSCRIPTIONS_SCHEMA = """
    user_id string, event_type string, event_at timestamp, plan_type string,
    loaded_at timestamp"""

FILES_SCHEMA = "file_name string, folder string, content binary"

ROSTER_SCHEMA = "roster_name string"
