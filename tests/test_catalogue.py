"""Tests for the catalogue job against manually computed expected results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tests.comparing import assert_same_rows, collect_rows
from tunemill.catalogue import marts, queries
from tunemill.catalogue.cleaning import clean_chart_entries, clean_listings
from tunemill.catalogue.merge import Catalogue
from tunemill.catalogue.roster import Roster
from tunemill.catalogue.selection import Selection
from tunemill.catalogue.sound import profile_audio_features
from tunemill.sources.scratch import unique_name

# All artists and tracks in this module are fictional.
LISTING_HEADER = [
    "Track Id",
    "artists",
    "track_name",
    "popularity",
    "explicit",
    "track_genre",
]
LISTINGS = [
    ("t1", "Vexley;Guest", "Alpha", "80", "True", "grime"),
    ("t2", "Nobody", "Beta", "60", "False", "pop"),
    ("t2", "Nobody", "Beta", "60", "False", "hip-hop"),
    ("t3", None, "Gamma", "50", "False", "grime"),
    ("t3", "Orrin", "Gamma", "50", "False", "grime"),
    ("t4", "The Squilters", "Delta", "oops", None, None),
    ("t5", "Smith, The Band", "Epsilon", "41.9", "False", "Hip-Hop"),
    ("t6", "Vexley", "ALPHA", "70", "False", "grime"),
]
CHART_HEADER = ["Track", "Artist", "Platform Streams", "Release Date"]
CHART = [
    (" alpha ", "VEXLEY", "1,000", "4/26/2024"),
    ("Alpha", "Vexley, Zoé", "500", "5/1/2024"),
    ("Epsilon", "Smith", "9,999", "1/1/2024"),
    (None, "Orrin", "7", "1/1/2024"),
    ("Delta", "The Squilters", "oops", "2/2/2024"),
]


def make_numbered_df(spark, header: list[str], rows: list[tuple]):
    columns_ddl = ", ".join(f"`{name}` string" for name in header)
    return spark.createDataFrame(
        [(line_no, *row) for line_no, row in enumerate(rows)],
        f"line_no long, {columns_ddl}",
    )


def make_roster(spark, *names: str) -> Roster:
    return Roster(
        spark.createDataFrame([(name,) for name in names], "roster_name string")
    )


@pytest.fixture(scope="module")
def selection(spark):
    return Selection(make_roster(spark, "Vexley", "Orrin", "Quilt"))


@pytest.fixture(scope="module")
def catalogue(spark, selection):
    listings_df = make_numbered_df(spark, LISTING_HEADER, LISTINGS)
    chart_df = make_numbered_df(spark, CHART_HEADER, CHART)
    return Catalogue.select(listings_df, chart_df, selection).materialized()


def test_duplicate_join_keys_fan_out_merged_rows(catalogue):
    assert_same_rows(
        collect_rows(catalogue.merged(), "track_id", "platform_streams"),
        [
            ("t1", 1000.0),
            ("t1", 500.0),
            ("t6", 1000.0),
            ("t6", 500.0),
            ("t4", None),
            ("t5", None),
        ],
    )


def test_marts_aggregate_merged_rows_and_are_sorted(catalogue):
    metric_columns = ("track_count", "avg_popularity")
    assert collect_rows(
        marts.top_tracks(catalogue, 3), "popularity", "platform_streams"
    ) == [
        (80, 1000.0),
        (80, 500.0),
        (70, 1000.0),
    ]
    assert collect_rows(
        marts.artist_profile(catalogue),
        "primary_artist",
        *metric_columns,
        "total_streams",
    ) == [
        ("Vexley", 4, 75.0, 3000.0),
        ("Smith", 1, 41.0, 0.0),
        ("The Squilters", 1, 0.0, 0.0),
    ]
    genres = collect_rows(
        marts.genre_profile(catalogue), "track_genre", *metric_columns
    )
    assert genres == [("Hip-Hop", 1, 41.0), ("grime", 4, 75.0)]
    assert collect_rows(marts.explicit_analysis(catalogue)) == [
        ("Smith", False, 1, 41.0),
        ("The Squilters", True, 1, 0.0),
        ("Vexley", False, 2, 70.0),
        ("Vexley", True, 2, 80.0),
    ]


def test_missing_optional_columns_use_defaults(spark, selection):
    listings_df = make_numbered_df(spark, LISTING_HEADER[:3], [("t1", "Orrin", "One")])
    tracks_df = selection.tracks(clean_listings(listings_df))
    defaults = collect_rows(
        tracks_df, "popularity", "duration_min", "explicit", "tempo"
    )
    assert defaults == [(0, 0.0, False, None)]
    chart_df = selection.chart(
        clean_chart_entries(make_numbered_df(spark, ["Track"], [("One",)]))
    )
    assert collect_rows(chart_df) == [(0, "One", "Unknown", None, None, None)]


def test_missing_required_columns_raise(spark):
    with pytest.raises(ValueError, match="lack the column.* artists, track_name"):
        clean_listings(make_numbered_df(spark, ["track_id"], []))
    with pytest.raises(ValueError, match="lack the column.* track"):
        clean_chart_entries(make_numbered_df(spark, ["Title"], []))


def test_feature_profile_does_not_overflow_on_large_values(spark):
    rows = [(f"t{n}", "A", "One", str(n), f"{n}e300", "pop") for n in (1, 2, 3)]
    cleaned_df = clean_listings(
        make_numbered_df(spark, [*LISTING_HEADER[:4], "tempo", "track_genre"], rows)
    )
    expected = ("pop", "tempo", 3, 2e300, 2e300, 1e300, 1.0)
    assert_same_rows(collect_rows(profile_audio_features(cleaned_df)), [expected])
