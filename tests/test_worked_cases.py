"""Report, audit and streaming tests on a small synthetic dataset with hand-computed results.

The rows cover boundary conditions: intervals of exactly 30 minutes and 24, 168 and 720 hours,
month ends, ties and null plans.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import at, collect_rows
from tests.odd_data import write_tables
from tunemill.directory import get_all_queries
from tunemill.warehouse.audits import find_bot_listeners

HOUR_MS = 3_600_000
EVE = at("2024-01-31T23:30")
FEBRUARY = at("2024-02-01")
APRIL = at("2024-04-01")
AFTER_GAP = at("2024-02-01T00:30:00.000001")
NOON = at("2024-02-01T12:00")
WEEK_END = at("2024-02-07T23:59:59")
NEXT_WEEK = at("2024-02-08")
TRIAL = at("2024-01-02")
TOO_LATE = at("2024-03-02T00:00:00.000001")
MARCH_END = at("2024-03-31T23:59:59")
EPOCH = at("1970-01-01")
FUTURE = at("2037-01-01")


def day(month_day: str) -> date:
    return date.fromisoformat(f"2024-{month_day}")


def make_listing(
    line_no, track_id, artists, title, genre, popularity="0", danceability=None
) -> tuple:
    audio_features = danceability, *[None] * 8
    return (
        line_no,
        track_id,
        artists,
        None,
        title,
        popularity,
        "180000",
        "False",
        *audio_features,
        genre,
    )


EXAMPLE_TABLES = {
    "raw_artists": [
        ("a1", "Vexley", 10, 50),
        ("a2", "Orrin", None, 5),
        ("a3", "Q" * 257, 1, 1),
    ],
    "artist_snapshots": [
        ("a1", day("01-01"), "Vexley", 9, 50),
        ("a1", day("02-01"), "Vexley", 8, 50),
        ("a1", day("04-16"), "Vexley", 8, 50),
        ("a2", day("02-01"), "Orrin", None, 5),
        ("a2", day("04-16"), "Orrin", 3, 5),
        ("a4", day("04-16"), "Gone", 1, 1),
    ],
    "raw_tracks": [
        ("t1", "a1", "ALPHA", None, day("02-01"), 180_000, False, Decimal("0.500")),
        ("t2", "a2", "Beta"),
    ],
    "raw_streams": [
        (
            1,
            "u1",
            "t1",
            "a1",
            EVE,
            HOUR_MS,
            True,
            "radio",
            "GB",
            "mobile",
            at("2024-02-01T01:59:59"),
        ),
        (
            2,
            "u1",
            "t1",
            "a1",
            FEBRUARY,
            None,
            False,
            None,
            "GB",
            "mobile",
            at("2024-02-02"),
        ),
        (3, "u1", "t2", "a2", AFTER_GAP, HOUR_MS // 2, None, "search", None, "mobile"),
        (
            4,
            "u2",
            "t1",
            "a1",
            WEEK_END,
            HOUR_MS,
            True,
            "radio",
            "GB",
            "mobile",
            NEXT_WEEK,
        ),
        (
            5,
            "u2",
            "t2",
            "a1",
            WEEK_END,
            None,
            True,
            "radio",
            "GB",
            "mobile",
            at("2024-03-05"),
        ),
        (
            6,
            "u2",
            "t1",
            "a1",
            NEXT_WEEK,
            None,
            False,
            "radio",
            "DE",
            "tablet",
            at("2024-02-09T02"),
        ),
        (7, "u1", "t1", "a1", APRIL, None, True, "radio", "GB", "mobile"),
        (8, "u3", "t9", "a1", NOON),
        (9, "u3", "t1", "a9", EPOCH),
    ],
    "raw_subscriptions": [
        ("u1", "trial_start", TRIAL, None, APRIL),
        ("u1", "trial_start", TRIAL, None, TRIAL),
        ("u1", "premium_start", FEBRUARY, "premium", FEBRUARY),
        ("u1", "premium_start", FEBRUARY, "family"),
        ("u1", "downgrade", MARCH_END, None, MARCH_END),
        ("u2", "trial_start", FEBRUARY, "student"),
        ("u2", "premium_cancel", TOO_LATE, None, TOO_LATE),
        ("u2", "premium_start", TOO_LATE),
        ("u4", "premium_cancel", FUTURE),
    ],
    "play_inbox": [
        (1, None, "x" * 64, "x" * 65, "soon", "2147483648", None, None, "GBR"),
        (2, "u1", "t1", "a1", "soon", "2147483647", None, None, "GB"),
    ],
    "track_listings": [
        make_listing(1, "t1", "Vexley;Guest;GUEST", "Alpha", "Grime", "80", "0.625"),
        make_listing(2, "t2", "NA", "Beta", "grime"),
        make_listing(3, "t2", "Orrin", "Beta", "grime"),
        make_listing(4, "t3", "['Guest', 'Vexley']", "Gamma", "pop", "40"),
        make_listing(5, "t4", "VEXLEY", " alpha", "pop", "10"),
        make_listing(6, "t5", "The Vexleys", "Delta", "pop", "5"),
        make_listing(7, "t6", "Nobody", "Epsilon", "pop"),
        make_listing(8, "t6", "Nobody", "Epsilon", "trap"),
    ],
    "chart_entries": [
        (1, "Alpha", "Vexley", None, None, "1,000"),
        (2, "ALPHA", "vexley", None, None, "400"),
        (3, "Delta", "The Vexleys", None, None, "7"),
    ],
    "artist_roster": [("Vexley",), ("Orrin",)],
}

EXPECTED_SESSIONS = [
    ("u1", EVE, FEBRUARY, 2, 1, 1, HOUR_MS, "radio"),
    ("u1", AFTER_GAP, AFTER_GAP, 1, 0, 1, HOUR_MS // 2, "search"),
    ("u1", APRIL, APRIL, 1, 1, 1, None, "radio"),
    ("u2", WEEK_END, NEXT_WEEK, 3, 2, 1, HOUR_MS, "radio"),
    ("u3", EPOCH, EPOCH, 1, 0, 1, None, None),
    ("u3", NOON, NOON, 1, 0, 1, None, None),
]

# For large results, only the rows matching these filters were computed by hand.
RESULT_FILTERS = {
    "completion_breakdown": "rolled_up IN (3, 7)",
    "daily_paying_subscribers": "started + ended > 0",
    "audit_columns": "violations > 0",
    "audit_raw_columns": "violations > 0",
    "stream_fact_load": "stream_id % 2 = 1",
    "stream_trending_tracks": "unix_seconds(window_start) % 86400 = 0",
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield futures of their rows, keyed by name."""
    data_dir = write_tables(tmp_path_factory.mktemp("world"), EXAMPLE_TABLES)

    def run_query(name: str) -> list[tuple]:
        return collect_rows(
            get_all_queries()[name](spark, data_dir).filter(
                RESULT_FILTERS.get(name, "true")
            )
        )

    test_items = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    query_names = [
        item.callspec.params["name"]
        for item in test_items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def test_flags_listeners_with_over_forty_plays_in_one_clock_hour_as_bots(spark):
    bursts = {
        "bot": [(FEBRUARY, 40), (AFTER_GAP, 1), (EVE, 3)],
        "fan": [(EVE, 40), (FEBRUARY, 40)],
    }
    plays = [
        (user, time)
        for user, user_bursts in bursts.items()
        for time, n in user_bursts
        for _ in range(n)
    ]
    bots = find_bot_listeners(
        spark.createDataFrame(plays, "user_id string, listened_at timestamp")
    )
    assert collect_rows(bots) == [("bot", 44, 1, 41, 41)]
