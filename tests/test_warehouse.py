"""Warehouse load tests on hand-computed cases: idempotency, failure recovery and validation."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, at, collect_rows, fetch_sql_rows
from tests.odd_data import write_tables
from tunemill.definitions import load_sql_definition
from tunemill.functions.dates import Days
from tunemill.plans import warehouse_run
from tunemill.sources import stored as stored_tables
from tunemill.sources.scratch import scratch_folder, scratch_scope
from tunemill.sources.tables import InputTables
from tunemill.warehouse import artists, facts, marts
from tunemill.warehouse.audits import IntegrityError
from tunemill.warehouse.calendar import CALENDAR, build_date_dimension
from tunemill.warehouse.dimensions import load_dimensions, load_tracks
from tunemill.warehouse.facts import LoadReport
from tunemill.warehouse.ingest import ingest_plays
from tunemill.warehouse.loadable import loadable_plays
from tunemill.warehouse.model import TABLES, tables_in_layers
from tunemill.warehouse.monthly import MonthlyArtistMart
from tunemill.warehouse.star import StoredStar
from tunemill.warehouse.store import RawData, Warehouse

TODAY = date(2024, 2, 2)

EXAMPLE_TABLES = {
    "raw_artists": [("a1", "Vexley", 10, 50)],
    "raw_tracks": [("t1", "a1", "Alpha")],
    "raw_streams": [
        (1, "u1", "t1", "a1", at("2024-01-30T10:00"), 1_800_000, True),
        (2, "u3", "t1", "a1", at("2024-01-30T12:00"), None, True),
        (3, "u1", "t1", "a1", at("2024-01-31T10:00"), 1_800_000, False),
        (4, "u2", "t1", "a1", at("2024-01-31T11:00"), 3_600_000, None),
        (5, "u1", "t9", "a1", at("2024-01-31T13:00"), 1000, True),
        (6, "u1", "t1", "a1", at("2024-02-01T09:00"), None, True),
        (7, "u1", "t1", "a1", at("2024-02-01T09:00"), None, True),
        (8, "u1", "t1", "a1", at("2037-01-01T09:00"), None, True),
    ],
    "raw_subscriptions": [
        ("u1", "trial_start", at("2024-01-02")),
        ("u2", "trial_start", at("2024-01-03")),
        ("u2", "trial_start", at("2024-01-03")),
        ("u1", "premium_cancel", at("2024-01-09")),
        ("u3", "downgrade", at("2024-01-09")),
        ("u2", "premium_start", at("2024-02-01")),
        ("u2", "premium_start", at("1970-01-01")),
    ],
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return RawData.of(
        InputTables(
            spark, write_tables(tmp_path_factory.mktemp("case"), EXAMPLE_TABLES)
        )
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), catalog_prefix=None)


def snapshot_tables(warehouse: Warehouse) -> dict[str, list]:
    return {
        name: sorted(collect_rows(warehouse.read(name)), key=repr)
        for name in tables_in_layers("dw", "mart")
    }


def list_fact_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.table("fact_streams").location()).rglob("*.parquet"))


def assert_marts_are_complete(warehouse: Warehouse, data_dir: str) -> None:
    for mart in marts.MARTS:
        query_name = (
            "mart_top_tracks_by_plays" if mart == "top_tracks" else f"mart_{mart}"
        )
        assert_same_rows(
            collect_rows(warehouse.read(mart)),
            fetch_sql_rows(data_dir, load_sql_definition(query_name)),
        )


def test_date_dimension_covers_requested_range(spark):
    days = collect_rows(
        build_date_dimension(spark, Days(date(2022, 1, 1), date(2022, 1, 3)))
    )
    assert days[0] == (
        20220101,
        date(2022, 1, 1),
        2022,
        1,
        1,
        "January  ",
        52,
        6,
        "Saturday ",
        True,
    )
    assert [day[6:8] for day in days] == [(52, 6), (52, 0), (1, 1)]


def test_conform_defaults_missing_columns_and_preserves_explicit_nulls(spark):
    def conform_row(table: str, input_expr: str, *output_exprs: str) -> tuple:
        [row] = collect_rows(
            TABLES[table]
            .conform(spark.sql(f"SELECT {input_expr}"))
            .selectExpr(*output_exprs)
        )
        return row

    assert conform_row(
        "artists", "'a' AS artist_id", "verified", "loaded_at = now()"
    ) == (False, True)
    assert all(
        conform_row(
            "dim_artist", "'a' AS artist_id", "is_current", "valid_from = curdate()"
        )
    )
    assert conform_row("dim_user", "'u' AS user_id", "plan_type") == ("free",)
    assert conform_row("dim_user", "NULL AS plan_type", "plan_type") == (None,)


def test_full_load_builds_expected_marts_and_is_idempotent(warehouse, raw):
    report = warehouse_run.full_load(warehouse, raw, TODAY)
    assert (report.plays, report.subscriptions) == (
        LoadReport(6, 0, 2),
        LoadReport(6, 0, 1),
    )
    orphans = warehouse.quarantined("plays", str(CALENDAR))
    assert collect_rows(orphans, "stream_id", "reason") == [(5, "unknown_track")]
    snapshot = snapshot_tables(warehouse)
    assert [(row[0], *row[3:]) for row in snapshot["artist_dau_mau"]] == [
        (20240130, 2, 0.5, 3, 66.67),
        (20240131, 2, 1.5, 3, 66.67),
        (20240201, 1, None, 1, 100.0),
    ]
    assert snapshot["user_retention"] == [
        (20240130, 0, 2, 2, 100.0),
        (20240130, 1, 1, 2, 50.0),
        (20240131, 0, 1, 1, 100.0),
    ]
    assert snapshot["conversion_funnel"] == [
        (2024, 1, "downgrade", 1, 1),
        (2024, 1, "premium_cancel", 1, 2),
        (2024, 1, "trial_start", 2, None),
        (2024, 2, "premium_start", 1, None),
    ]
    assert [row[4:7] for row in snapshot["top_tracks"]] == [(6, 4, 66.67)]
    calendar_day_retention = marts.daily_retention(
        StoredStar(warehouse).plays(), calendar_days=True
    )
    assert_same_rows(
        collect_rows(calendar_day_retention),
        [*snapshot["user_retention"], (20240130, 2, 1, 2, 50.0)],
    )

    rerun_report = warehouse_run.full_load(warehouse, raw, TODAY)
    assert (rerun_report.plays, rerun_report.subscriptions) == (
        LoadReport(0, 6, 2),
        LoadReport(0, 6, 1),
    )
    assert snapshot_tables(warehouse) == snapshot


def test_load_interrupted_during_fact_write_completes_on_rerun(
    spark, warehouse, odd_dir, monkeypatch
):
    raw = RawData.of(InputTables(spark, odd_dir))
    load_dimensions(warehouse, raw, TODAY)
    facts.load_day(warehouse, raw.plays, TODAY)
    original_move = stored_tables.move
    remaining_moves = iter(range(5))

    def fail_after_five_moves(*args):
        if next(remaining_moves, None) is None:
            raise ConnectionError
        original_move(*args)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(stored_tables, "move", fail_after_five_moves)
        facts.load_plays(warehouse, raw.plays, CALENDAR)
    warehouse_run.full_load(warehouse, raw, TODAY)
    assert_marts_are_complete(warehouse, odd_dir)


def test_incremental_run_recomputes_only_changed_months_and_matches_rebuild(
    spark, warehouse, odd_dir
):
    raw = RawData.of(InputTables(spark, odd_dir))
    # Late-arriving plays on the first calendar day also move their listeners to an earlier cohort.
    first_day = Days(CALENDAR.first, CALENDAR.first)
    on_time_raw = replace(raw, plays=raw.plays.filter(~first_day.hold("listened_at")))
    warehouse_run.incremental_run(warehouse, on_time_raw, TODAY, CALENDAR)
    files_before = set(Path(warehouse.root, "rollup").rglob("*.parquet"))
    warehouse_run.incremental_run(warehouse, raw, TODAY, first_day)
    new_files = set(Path(warehouse.root, "rollup").rglob("*.parquet")) - files_before
    assert new_files and all(
        file.parent.name.startswith("edition=202201_") for file in new_files
    )
    assert_marts_are_complete(warehouse, odd_dir)


def test_new_artist_version_resets_metrics_unless_all_versions_are_included(
    warehouse, raw
):
    warehouse_run.incremental_run(
        warehouse, raw, date(2024, 2, 1), Days(date(2024, 1, 1), date(2024, 1, 31))
    )
    files_before = list_fact_files(warehouse)
    updated_raw = replace(
        raw,
        artists=raw.artists.withColumns(
            {"followers": F.lit(11), "artist_name": F.lit("Vex")}
        ),
    )
    yesterday = Days(date(2024, 2, 1), date(2024, 2, 1))
    warehouse_run.incremental_run(warehouse, updated_raw, TODAY, yesterday)
    snapshot = snapshot_tables(warehouse)
    assert files_before < list_fact_files(warehouse)
    assert [row[:4] for row in snapshot["artist_dau_mau"]] == [
        (20240201, "a1", "Vex", 1)
    ]
    assert [(row[2], row[4]) for row in snapshot["top_tracks"]] == [
        ("Vex", 2),
        ("Vexley", 4),
    ]
    all_versions_mart = marts.artist_dau_mau(StoredStar(warehouse), current_only=False)
    assert sorted(collect_rows(all_versions_mart, "artist_name", "dau")) == [
        ("Vex", 1),
        ("Vex", 2),
        ("Vex", 2),
    ]
    warehouse_run.incremental_run(warehouse, updated_raw, TODAY, yesterday)
    assert snapshot_tables(warehouse) == snapshot


def test_daily_load_defaults_to_yesterday_and_rejects_dates_outside_calendar(
    warehouse, raw
):
    load_dimensions(warehouse, raw, TODAY)
    with pytest.raises(ValueError, match="20370101 lie outside"):
        facts.load_plays(warehouse, raw.plays, Days(date(2024, 1, 1), date(2037, 1, 1)))
    assert not list_fact_files(warehouse)
    assert facts.load_day(warehouse, raw.plays, TODAY) == LoadReport(inserted=2)
    assert facts.load_day(warehouse, raw.plays, TODAY) == LoadReport(already_stored=2)


def test_backfill_resumes_without_reloading_completed_days(warehouse, raw, monkeypatch):
    load_dimensions(warehouse, raw, TODAY)
    original_load_plays = facts.load_plays
    attempted_days = []

    def fail_on_second_call(warehouse, plays, days):
        attempted_days.append(days.first.day)
        if len(attempted_days) == 2:
            raise ConnectionError
        return original_load_plays(warehouse, plays, days)

    monkeypatch.setattr(facts, "load_plays", fail_on_second_call)
    backfill_args = (warehouse, raw.plays, CALENDAR.first, CALENDAR.last)
    with pytest.raises(ConnectionError):
        facts.backfill_plays(*backfill_args, step_rows=1)
    assert facts.backfill_plays(*backfill_args, step_rows=1) == LoadReport(4, 0, 1)
    assert attempted_days == [30, 31, 31, 1]
    assert warehouse.read("fact_streams").count() == 6


def test_marts_are_not_published_when_integrity_checks_fail(warehouse, raw):
    load_dimensions(warehouse, raw, TODAY)
    facts.load_day(warehouse, raw.plays, TODAY)
    invalid_facts = warehouse.read("fact_streams").withColumns(
        {"track_key": F.lit(99), "listened_at": F.lit(None)}
    )
    warehouse.table("fact_streams").append(invalid_facts)
    with pytest.raises(
        IntegrityError,
        match="is null.*stream_key repeats.*track_key is not in dim_track",
    ):
        warehouse_run.full_load(warehouse, raw, TODAY)
    assert not warehouse.table("top_tracks").exists()


def test_load_artists_rejects_duplicate_ids(warehouse, raw):
    with pytest.raises(ValueError, match="more than once.*a1"):
        artists.load_artists(warehouse, raw.artists.union(raw.artists), TODAY)
    assert not warehouse.table("dim_artist").exists()


@pytest.mark.parametrize(
    "rule", [artists.REACH_CHANGES, artists.ANY_CHANGE], ids=["reach", "any"]
)
def test_rebuild_from_snapshots_matches_sequential_loads(
    spark, warehouse, odd_dir, rule
):
    snapshots = InputTables(spark, odd_dir).snapshots
    for (day,) in sorted(set(collect_rows(snapshots, "snapshot_date"))):
        artists.load_artists(
            warehouse, snapshots.filter(F.col("snapshot_date") == day), day, rule
        )
    expected = collect_rows(warehouse.read("dim_artist"))
    artists.rebuild_artists(warehouse, snapshots, rule)
    assert_same_rows(collect_rows(warehouse.read("dim_artist")), expected)


def test_rebuild_artists_preserves_artist_of_existing_facts(spark, warehouse, raw):
    load_dimensions(warehouse, raw, TODAY)
    facts.load_day(warehouse, raw.plays, TODAY)
    current_snapshot = raw.artists.withColumn("snapshot_date", F.lit(TODAY))
    older_snapshot = current_snapshot.withColumns(
        {"artist_id": F.lit("a0"), "snapshot_date": F.lit(date(2024, 1, 1))}
    )
    with pytest.raises(ValueError, match="refers to artist versions"):
        artists.rebuild_artists(warehouse, older_snapshot)
    artists.rebuild_artists(warehouse, older_snapshot.union(current_snapshot))
    versions = warehouse.read("dim_artist")
    plays_with_artist = warehouse.read("fact_streams").join(versions, "artist_key")
    assert (
        versions.count() == 2
        and collect_rows(plays_with_artist, "artist_id") == [("a1",)] * 2
    )


def test_load_does_not_stage_inserted_plays(spark, warehouse, raw):
    load_dimensions(warehouse, raw, TODAY)
    with scratch_scope(spark):
        assert facts.load_plays(warehouse, raw.plays, CALENDAR).inserted == 6
        scratch_root = scratch_folder(spark, "probe").rpartition("/")[0]
        assert collect_rows(spark.read.parquet(f"{scratch_root}/*")) == [
            ("track", "t9")
        ]


def test_track_upsert_preserves_surrogate_keys_and_omitted_tracks(spark, warehouse):
    def upsert_tracks(*tracks: tuple) -> None:
        load_tracks(
            warehouse,
            spark.createDataFrame(
                tracks, "track_id string, artist_id string, track_name string"
            ),
        )

    upsert_tracks(("m", "a", "Old"), ("z", "a", "Kept"))
    upsert_tracks(("m", "a", "New"), ("b", "a", "Added"))
    actual = sorted(
        collect_rows(
            warehouse.read("dim_track"), "track_key", "track_name", "artist_key"
        )
    )
    assert actual == [(1, "New", None), (2, "Kept", None), (3, "Added", None)]


def test_ingest_is_idempotent_and_accepts_or_quarantines_every_row(
    spark, warehouse, odd_dir
):
    tables = InputTables(spark, odd_dir)
    warehouse.table("streams").replace(tables.plays)
    accepted, _ = (
        collect_rows(ingest_plays(warehouse, tables.inbox, "monday")) for _ in range(2)
    )
    assert_same_rows(
        collect_rows(warehouse.read("streams")),
        collect_rows(tables.plays) + [r[1:] for r in accepted],
    )
    rejected = dict(
        collect_rows(warehouse.quarantined("inbox", "monday"), "line_no", "reason")
    )
    assert sorted([*rejected, *(r[0] for r in accepted)]) == sorted(
        r[0] for r in collect_rows(tables.inbox)
    )
    assert {"user_id required", "source length", "listened_at unreadable"} <= set(
        rejected.values()
    )


def test_monthly_refresh_is_idempotent(spark, warehouse, odd_dir):
    plays = loadable_plays(InputTables(spark, odd_dir))
    mart = MonthlyArtistMart(warehouse)
    is_late = (F.col("artist_id") == "a1") & (F.col("listened_at") >= at("2024-03-31"))
    mart.build(plays)
    full_build_rows = collect_rows(mart.read())
    mart.build(plays.filter(~is_late))
    files_before = set(mart.read().inputFiles())
    for _ in range(2):
        mart.refresh(plays, plays.filter(is_late))
    earlier_month_files = {
        file for file in files_before if file.partition("edition=")[2] < "202403"
    }
    assert earlier_month_files and earlier_month_files <= set(mart.read().inputFiles())
    expected = [
        (*row[:-1], row[0] == "a1" and row[1:3] >= (2024, 3)) for row in full_build_rows
    ]
    assert_same_rows(collect_rows(mart.read()), expected)
