"""Tests for the daily load on synthetic data: landing, late rows, upserts and recovery."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, at, collect_rows
from tests.odd_data import write_tables
from tunemill.functions.dates import Days
from tunemill.plans import warehouse_run
from tunemill.plans.warehouse_run import RunReport, arrival_run, incremental_run
from tunemill.sources.folders import list_child_names, move
from tunemill.sources.stored import VersionedTable
from tunemill.sources.tables import InputTables
from tunemill.warehouse.artists import load_artists
from tunemill.warehouse.calendar import CALENDAR
from tunemill.warehouse.dimensions import load_dimensions, load_tracks
from tunemill.warehouse.facts import LoadReport, load_plays
from tunemill.warehouse.ingest import ingest_plays
from tunemill.warehouse.landing import RawLog, land
from tunemill.warehouse.recovery import recover_plays
from tunemill.warehouse.registers import (
    RegisterReport,
    ingest_register,
    ingest_register_delivery,
)
from tunemill.warehouse.store import RawData, Warehouse

FIRST, SECOND, THIRD = (date(2024, 3, n) for n in (1, 2, 3))
NOON = at("2024-02-10T12:00")
EVENING = at("2024-02-10T20:00")
DIMENSION_TABLES = {
    "raw_artists": [("a1", "Vexley", 10, 50)],
    "raw_tracks": [("t1", "a1", "Alpha")],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), catalog_prefix=None)


@pytest.fixture
def tables(spark, tmp_path):
    dir_counter = count()

    def make_input_tables(**rows_by_table: list[tuple]) -> InputTables:
        (data_dir := tmp_path / str(next(dir_counter))).mkdir()
        return InputTables(spark, write_tables(data_dir, rows_by_table))

    return make_input_tables


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a job runner that simulates a cluster failure on the first call to a given step."""

    def raise_connection_error(*args, **kwargs):
        raise ConnectionError

    def run_until_failure(target, step_name: str, job, *args) -> None:
        with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
            patcher.setattr(target, step_name, raise_connection_error)
            job(*args)

    return run_until_failure


def test_retried_batch_keeps_its_ids_after_an_intervening_batch(
    warehouse, tables, stopped_at
):
    batch_a_df, batch_b_df = (
        tables(
            play_inbox=[(n, user, "t1", "a1", "2024-03-01 10:00:00") for n in range(3)]
        ).inbox
        for user in "AB"
    )
    stopped_at(VersionedTable, "append_once", ingest_plays, warehouse, batch_a_df, "A")
    ingest_plays(warehouse, batch_b_df, "B")
    assert sorted(
        collect_rows(ingest_plays(warehouse, batch_a_df, "A"), "stream_id")
    ) == [(1,), (2,), (3,)]
    stored_rows = collect_rows(warehouse.read("streams"), "stream_id", "user_id")
    assert sorted(stored_rows) == list(enumerate("AAABBB", 1))


def test_only_new_batches_are_recorded_and_named_by_checksum(warehouse, tables):
    edge_case_rows = [(7, "u1", "t1", "a1", NOON)] * 2 + [(None, None, "", None, None)]
    plays_df = tables(raw_streams=edge_case_rows).plays
    raw_log = RawLog(warehouse, "streams")
    for batch_df in (
        plays_df.limit(0),
        plays_df.filter("stream_id < 0"),
        plays_df,
        plays_df.repartition(3),
    ):
        raw_log.land(batch_df)
    with pytest.raises(ValueError, match="already has stream_id 7"):
        raw_log.land(plays_df.filter("stream_id = 7"))
    checksum = sum(
        row_hash
        for row_hash, in plays_df.select(F.xxhash64(*plays_df.columns)).collect()
    )
    assert list(raw_log.pending()) == [f"rows_3_{checksum % 2**64:016x}"]
    assert_same_rows(collect_rows(warehouse.read("streams")), collect_rows(plays_df))
    assert list_child_names(warehouse.spark, f"{warehouse.root}/drafts/streams") == []


def test_partially_written_batch_is_not_treated_as_committed(
    warehouse, tables, monkeypatch
):
    plays_df = tables(
        raw_streams=[(n, "u1", "t1", "a1", NOON) for n in range(6)]
    ).plays.repartition(3)
    raw_log = RawLog(warehouse, "streams")

    def move_with_partial_failure(spark, source: str, target: str) -> None:
        if "/part-00001-" in source:
            raise ConnectionError
        move(spark, source, target)

    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr("tunemill.sources.stored.move", move_with_partial_failure)
        raw_log.land(plays_df)
    raw_log.land(plays_df)
    assert [batch_df.count() for batch_df in raw_log.pending().values()] == [6]
    assert_same_rows(collect_rows(warehouse.read("streams")), collect_rows(plays_df))


def test_incremental_run_includes_events_that_arrived_in_date_range(warehouse, tables):
    arrival_time = at("2024-03-02T09:00")
    event_times = at("2024-03-01"), at("1970-01-01")
    events = [
        ("u1", "trial_start", event_time, None, arrival_time)
        for event_time in event_times
    ]
    raw = RawData.of(tables(**DIMENSION_TABLES, raw_subscriptions=events))
    reports = (
        incremental_run(warehouse, raw, THIRD, Days(day, day))
        for day in (SECOND, FIRST)
    )
    assert [report.subscriptions for report in reports] == [
        LoadReport(1, 0, 1),
        LoadReport(0, 1, 0),
    ]


def test_late_rows_land_exactly_once_across_failures_and_reruns(
    warehouse, tables, stopped_at
):
    play = (1, "u1", "t1", "a1", NOON)
    trial = ("u1", "trial_start", NOON)
    first_batch = tables(
        **DIMENSION_TABLES, raw_streams=[play], raw_subscriptions=[trial]
    )
    arrival_run(warehouse, FIRST, RawData.of(first_batch))
    second_batch = RawData.of(
        tables(
            raw_artists=[("a1", "V" * 257, 11, 50)],
            raw_streams=[
                (2, "u1", "t1", "a1", NOON),
                (3, "u2", "t1", "a1", NOON),
                (4, "u2", "t1", "a1", NOON),
                (5, "u2", "t9", "a1", EVENING),
                (6, "u3", "t1", "a1", at("2037-01-01")),
            ],
            raw_subscriptions=[trial, *[("u2", "trial_start", NOON, "p" * 17)] * 2],
        )
    )
    stopped_at(
        warehouse_run, "load_dimensions", arrival_run, warehouse, SECOND, second_batch
    )
    assert arrival_run(warehouse, SECOND) == RunReport(
        LoadReport(2, 1, 2), LoadReport(2, 1, 0), {"artist_name": 1, "plan_type": 2}
    )
    assert arrival_run(warehouse, SECOND, second_batch).plays == LoadReport()
    assert [
        warehouse.read(name).count() for name in ("streams", "user_subscriptions")
    ] == [6, 4]
    facts = collect_rows(
        warehouse.read("fact_streams"), "stream_key", "date_id", "artist_key"
    )
    assert sorted(facts) == [(1, 20240210, 1), (3, 20240210, 2), (4, 20240210, 2)]
    assert collect_rows(warehouse.read("conversion_funnel")) == [
        (2024, 2, "trial_start", 2, None)
    ]
    with pytest.raises(ValueError, match="already has stream_id 6"):
        land(warehouse, RawData.of(tables(raw_streams=[(6, "u9", "t1", "a1", NOON)])))


def test_register_batches_upsert_whole_rows_in_date_order(warehouse, tables):
    inputs = tables(
        raw_artists=[("a1", "Old", 10), ("a2", "Untouched", 20)],
        artist_inbox=[
            (1, SECOND, "a1", "Newest", None),
            (2, FIRST, "a1", "Newer", 11),
            (3, FIRST, "A1", "Lost", 1),
            (4, FIRST, "A1", "é" * 256, 2),
            (5, FIRST, "A1", "é" * 257, 3),
            (6, FIRST, None, "Nameless", 4),
        ],
    )
    warehouse.table("artists").replace(inputs.artists)
    assert ingest_register(warehouse, "artists", inputs.artist_inbox) == {
        "2024-03-01": RegisterReport(added=1, replaced=1, superseded=1, rejected=2),
        "2024-03-02": RegisterReport(added=0, replaced=1, superseded=0, rejected=0),
    }
    ingest_register_delivery(warehouse, "artists", inputs.artist_inbox, SECOND)
    assert_same_rows(
        collect_rows(warehouse.read("artists"), "artist_id", "followers", "loaded_at"),
        [("a1", None, at("2024-03-02")), ("a2", 20, None), ("A1", 2, at("2024-03-01"))],
    )
    rejected = collect_rows(
        warehouse.quarantined("artists", str(FIRST)), "line_no", "reason"
    )
    assert sorted(rejected) == [(5, "artist_name length"), (6, "artist_id required")]


def test_orphan_recovery_is_idempotent_after_failure(warehouse, tables, stopped_at):
    plays = [
        (1, "u1", "t1", "a1", NOON),
        (2, "u1", "t2", "a1", NOON),
        (3, "u1", "t2", "a1", EVENING),
        (4, "u1", "t2", "a1", EVENING),
        (5, "u2", "t2", "a9", NOON),
        (6, "u2", "t9", "a1", NOON),
    ]
    arrival_run(
        warehouse, FIRST, RawData.of(tables(**DIMENSION_TABLES, raw_streams=plays))
    )
    arrival_run(
        warehouse, SECOND, RawData.of(tables(raw_tracks=[("t2", "a1", "Beta")]))
    )
    stopped_at(Warehouse, "set_aside", recover_plays, warehouse, "monday")
    outcomes = collect_rows(recover_plays(warehouse, "monday"), "stream_id", "outcome")
    assert sorted(outcomes) == [(2, "refused"), (3, "recovered"), (4, "recovered")]
    assert collect_rows(recover_plays(warehouse, "tuesday")) == []
    assert sorted(collect_rows(warehouse.read("fact_streams"), "stream_key")) == [
        (1,),
        (3,),
        (4,),
    ]
    [quarantined_df] = warehouse.all_quarantined("plays").values()
    reasons = dict(collect_rows(quarantined_df, "stream_id", "reason"))
    assert reasons == {5: "unknown_artist", 6: "unknown_track"}


@pytest.mark.parametrize("stopped", [False, True])
def test_edge_case_orphans_are_recovered_with_current_surrogate_keys(
    warehouse, tables, stopped_at, stopped
):
    plays = [
        *[(1, "u1", "t2", "a1", NOON)] * 2,
        (2, "", "t2", "a1", EVENING, 1000),
        (3, None, "t2", "a1", NOON),
        (4, "u1", None, "a1", EVENING),
    ]
    raw = RawData.of(tables(**DIMENSION_TABLES, raw_streams=plays))
    load_dimensions(warehouse, raw, FIRST)
    assert load_plays(warehouse, raw.plays, CALENDAR, "first") == LoadReport(
        set_aside=5
    )
    dimension_updates = tables(
        raw_tracks=[("t2", "a1", "Beta")], raw_artists=[("a1", "Vexley", 11, 50)]
    )
    load_tracks(warehouse, dimension_updates.tracks)
    if stopped:
        stopped_at(VersionedTable, "append", recover_plays, warehouse, "monday")
        load_artists(warehouse, dimension_updates.artists, SECOND)
    assert recover_plays(warehouse, "monday").columns == [
        *raw.plays.columns,
        "date_id",
        "outcome",
    ]
    artist_key = 2 if stopped else 1
    assert sorted(collect_rows(warehouse.read("fact_streams"))) == [
        (1, 20240210, 3, 2, artist_key, NOON, None, None, None),
        (2, 20240210, 2, 2, artist_key, EVENING, 1000, None, None),
    ]
    reasons = dict(
        collect_rows(warehouse.quarantined("plays", "first"), "stream_id", "reason")
    )
    assert reasons == {3: "unknown_user", 4: "unknown_track"}
