"""Tests for resolving artist credits to artist IDs."""

from __future__ import annotations

from datetime import date

from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows
from tests.odd_data import write_tables
from tunemill.matching.queries import artist_identity_resolution

# The artists and their corrupted name variants are synthetic.
TABLES = {
    "raw_artists": [
        ("big", "Orrin Vale", 900),
        ("small", "Orrin Vale", 5),
        ("renamed", "Vexley II", 1),
        ("band", "Smith, The Band", 1),
        ("solo", "Smith", 1),
        ("polish", "Łucja Żółć", 1),
        ("masked", "Quill", 1),
        ("junior", "Ada Thorn Jr", 1),
    ],
    "artist_snapshots": [("renamed", date(2024, 1, 1), "Vexley")],
    "raw_tracks": [
        ("t1", "small", "Quiet One"),
        ("t2", "masked", "Disguise"),
        ("t3", "big", "Hit"),
    ],
    "track_listings": [
        (1, "t1", "ORRIN  VALE;Vexley", None, "Retitled"),
        (2, None, "['Smith, The Band', 'Smith']", None, "Duet"),
        (3, "t2", "Secret Alias;Stranger", None, "disguise"),
        (4, None, "NA", None, "No credit"),
    ],
    "chart_entries": [
        (1, " quiet one", "Orrin Vale"),
        (2, "Unlisted", "Orrin Vale, ?ucja ?ó??"),
        (3, "Unlisted", "DJ Vexley II, Vexlay II, Smyth, Ada Thorn"),
    ],
}


def test_resolves_credits_for_each_match_type(spark, tmp_path):
    assert_same_rows(
        collect_rows(artist_identity_resolution(spark, write_tables(tmp_path, TABLES))),
        [
            ("catalogue", 1, 1, "ORRIN  VALE", "small", "name", 2, "track"),
            ("catalogue", 1, 2, "Vexley", "renamed", "former_name", 1, None),
            ("catalogue", 2, 1, "Smith, The Band", "band", "name", 1, None),
            ("catalogue", 2, 2, "Smith", "solo", "name", 1, None),
            ("catalogue", 3, 1, "Secret Alias", "masked", "own_tracks", 1, None),
            ("catalogue", 3, 2, "Stranger", None, None, 0, None),
            ("chart", 1, 1, "Orrin Vale", "small", "name", 2, "title"),
            ("chart", 2, 1, "Orrin Vale", "big", "name", 2, "standing"),
            ("chart", 2, 2, "?ucja ?ó??", "polish", "lost_characters", 1, None),
            ("chart", 3, 1, "DJ Vexley II", "renamed", "extra_word", 1, None),
            ("chart", 3, 2, "Vexlay II", "renamed", "misspelling", 1, None),
            ("chart", 3, 3, "Smyth", None, None, 0, None),
            ("chart", 3, 4, "Ada Thorn", "junior", "missing_word", 1, None),
        ],
    )


def test_resolved_listing_credits_include_artist_from_raw_tracks(spark, small_dir):
    actual = collect_rows(artist_identity_resolution(spark, small_dir))
    assert len({row[:3] for row in actual}) == len(actual)
    assert sum(row[4] is not None for row in actual) >= 0.98 * len(actual)
    # A track's artist may be credited in any position. Exclude listings resolved using
    # raw_tracks, since validating them against the same table would be circular.
    catalogue = [row for row in actual if row[0] == "catalogue"]
    excluded = {
        row[1]
        for row in catalogue
        if row[5] == "own_tracks" or row[7] in ("track", "title")
    }
    eligible = {row[1] for row in catalogue} - excluded
    resolved_pairs = {(row[1], row[4]) for row in catalogue}
    expected_pairs = fetch_sql_rows(
        small_dir,
        "SELECT line_no, artist_id FROM track_listings JOIN raw_tracks USING (track_id)",
    )
    match_flags = [
        pair in resolved_pairs for pair in expected_pairs if pair[0] in eligible
    ]
    assert len(match_flags) > 1000 and sum(match_flags) >= 0.99 * len(match_flags)
