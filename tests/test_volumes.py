"""Shuffle and scan volume tests for play jobs when no lookup table is small enough to broadcast."""

from __future__ import annotations

from datetime import date, timedelta
from hashlib import md5
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    collect_rows,
)
from tests.odd_data import write_tables
from tunemill.audience import profiles
from tunemill.audience.queries import artist_audience_mart
from tunemill.functions.dates import Days
from tunemill.operators import sieve
from tunemill.operators.joins import EncodedIds, GroupedCounts
from tunemill.sources.tables import InputTables
from tunemill.streaming.queries import stream_fact_load
from tunemill.streaming.tracks import TrendingTracks
from tunemill.warehouse import loadable, marts
from tunemill.warehouse.calendar import CALENDAR
from tunemill.warehouse.dimensions import load_dimensions, load_tracks
from tunemill.warehouse.facts import LoadReport, append_plays, load_plays
from tunemill.warehouse.landing import RawLog
from tunemill.warehouse.layout import FILE_ROWS, get_write_task_count
from tunemill.warehouse.recovery import recover_plays
from tunemill.warehouse.rollups import MonthlyRollups
from tunemill.warehouse.store import RawData, Warehouse

NUM_PLAYS = 20_000
LOADABLE_PLAY_INDICES = [n for n in range(NUM_PLAYS) if n % 50 and n % 100 != 1]


def make_hashed_id(prefix: str, number: int) -> str:
    return md5(f"{prefix}{number}".encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write three days of synthetic plays. Track 0 and artist 99 have no lookup table rows."""
    start = at("2024-02-10T00:00")
    plays = [
        (
            n,
            make_hashed_id("u", n % 37),
            make_hashed_id("t", n % 50),
            make_hashed_id("a", 99 if n % 100 == 1 else n % 10),
            start + timedelta(seconds=10 * n),
        )
        for n in range(NUM_PLAYS)
    ]
    tracks = [
        (make_hashed_id("t", n), make_hashed_id("a", n % 10), f"Track {n}")
        for n in range(1, 50)
    ]
    artists = [(make_hashed_id("a", n), f"Artist {n}") for n in range(10)]
    tables = {"raw_streams": plays, "raw_tracks": tracks, "raw_artists": artists}
    return write_tables(tmp_path_factory.mktemp("volumes"), tables)


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    bloom_filter = sieve.BloomFilter(spark.range(500).select(F.xxhash64("id")), 500)
    filtered_df = bloom_filter.keep(spark.range(5000), F.xxhash64("id"))
    assert filtered_df.filter("id < 500").count() == 500


def test_only_candidate_orphans_are_shuffled_for_lookup_joins(
    spark, data_dir, shuffled, monkeypatch
):
    monkeypatch.setattr(loadable, "SIFT_FROM_ROWS", 0, raising=False)
    tables = InputTables(spark, data_dir)
    metrics = shuffled(
        lambda: collect_rows(loadable.loadable_plays(tables), "stream_id")
    )
    assert_same_rows(metrics.result, [(n,) for n in LOADABLE_PLAY_INDICES])
    assert metrics.rows < NUM_PLAYS / 4


@pytest.fixture
def raw(spark, data_dir) -> RawData:
    return RawData.of(InputTables(spark, data_dir), with_subscriptions=False)


@pytest.fixture
def warehouse(spark, raw) -> Warehouse:
    temp_warehouse = Warehouse.temporary(spark)
    load_dimensions(temp_warehouse, raw, date(2024, 3, 1))
    return temp_warehouse


def test_landing_a_batch_does_not_shuffle_plays(spark, raw, shuffled):
    empty_warehouse = Warehouse.temporary(spark)
    assert (
        shuffled(lambda: RawLog(empty_warehouse, "streams").land(raw.plays)).rows < 100
    )
    assert empty_warehouse.read("streams").count() == NUM_PLAYS


def test_landing_a_batch_scans_source_and_receipt_once_each(spark, raw, shuffled):
    raw_log = RawLog(Warehouse.temporary(spark), "streams")
    assert shuffled(lambda: raw_log.land(raw.plays)).scanned == 2 * NUM_PLAYS


def test_three_surrogate_key_lookups_take_two_shuffles(warehouse, raw, shuffled):
    metrics = shuffled(lambda: append_plays(warehouse, raw.plays))
    assert metrics.result == len(LOADABLE_PLAY_INDICES)
    assert metrics.rows < 3.2 * NUM_PLAYS
    rerun_report = load_plays(warehouse, raw.plays, CALENDAR)
    assert rerun_report == LoadReport(
        0, len(LOADABLE_PLAY_INDICES), NUM_PLAYS - len(LOADABLE_PLAY_INDICES)
    )


def test_ids_with_colliding_hashes_get_distinct_codes(spark):
    df = spark.createDataFrame(
        [("x", None), (None, "x"), ("x", None)], "a string, b string"
    )
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 1
    assert df.select(EncodedIds(df, "a", "b").code).distinct().count() == 2


def test_grouped_counts_handle_nulls_duplicates_and_hash_collisions_per_group(spark):
    values = [(None, "x", None), (None, None, "x"), ("x", None, None), ("", None, None)]
    df = spark.createDataFrame(values, "a string, b string, c string")
    grouped, empty = (
        GroupedCounts(input_df, ["a"], ["b", "c"]) for input_df in (df, df.limit(0))
    )
    assert dict(collect_rows(grouped.counts("a"))) == {None: 2, "x": 1, "": 1}
    assert_same_rows(
        collect_rows(grouped.counts("b", "c")),
        collect_rows(df.groupBy("b", "c").count()),
    )
    assert grouped.hashes_clash("b", "c") and not grouped.hashes_clash("a")
    assert collect_rows(empty.counts("a")) == [] and not empty.hashes_clash("a")


def test_load_scans_plays_once_each_to_count_write_and_quarantine(
    warehouse, raw, shuffled
):
    days = set()
    metrics = shuffled(
        lambda: load_plays(warehouse, raw.plays, CALENDAR, seen_days=days)
    )
    assert metrics.scanned < 3.2 * NUM_PLAYS
    assert metrics.result == LoadReport(
        len(LOADABLE_PLAY_INDICES), 0, NUM_PLAYS - len(LOADABLE_PLAY_INDICES)
    )
    assert days == {date(2024, 2, day) for day in (10, 11, 12)}


def test_unchanged_months_are_detected_without_scanning_facts(warehouse, raw, shuffled):
    append_plays(warehouse, raw.plays)
    first_result = collect_rows(MonthlyRollups(warehouse).user_retention())
    metrics = shuffled(lambda: collect_rows(MonthlyRollups(warehouse).user_retention()))
    assert_same_rows(metrics.result, first_result)
    assert metrics.scanned < 100


def test_recovery_does_not_shuffle_existing_facts(warehouse, raw, shuffled):
    load_plays(warehouse, raw.plays, CALENDAR)
    load_tracks(
        warehouse,
        raw.tracks.limit(1).withColumn("track_id", F.lit(make_hashed_id("t", 0))),
    )
    metrics = shuffled(
        lambda: collect_rows(recover_plays(warehouse, "first"), "stream_id", "outcome")
    )
    assert_same_rows(
        metrics.result, [(n, "recovered") for n in range(0, NUM_PLAYS, 50)]
    )
    assert metrics.rows < NUM_PLAYS / 2


def test_recovery_scans_existing_facts_once(warehouse, raw, shuffled):
    few_orphans_filter = (
        "stream_id < 500 OR (stream_id % 50 != 0 AND stream_id % 100 != 1)"
    )
    first_day = Days(date(2024, 2, 10), date(2024, 2, 10))
    inserted_count = load_plays(
        warehouse, raw.plays.filter(few_orphans_filter), first_day
    ).inserted
    load_tracks(
        warehouse,
        raw.tracks.limit(1).withColumn("track_id", F.lit(make_hashed_id("t", 0))),
    )
    assert (
        shuffled(lambda: recover_plays(warehouse, "first")).scanned
        < 1.2 * inserted_count
    )
    assert warehouse.read("fact_streams").count() == inserted_count + 10


def test_trending_counts_are_not_shuffled_once_per_window(spark, tmp_path, shuffled):
    job = TrendingTracks(spark, str(tmp_path))
    batch = spark.range(NUM_PLAYS).selectExpr(
        "id % 2 AS slot", "string(10000 + id) AS track_id"
    )
    assert shuffled(lambda: job.store(batch, 0)).rows < 3.2 * NUM_PLAYS
    top_tracks = collect_rows(
        job.read().filter("place = 1").orderBy("window_start"), "track_id"
    )
    assert top_tracks == [("10000",)] * 4 + [("10001",)]


def test_reload_skips_key_lookups_for_existing_plays(warehouse, raw, shuffled):
    load_plays(warehouse, raw.plays.filter("stream_id % 100 != 7"), CALENDAR)
    metrics = shuffled(lambda: append_plays(warehouse, raw.plays))
    assert metrics.result == NUM_PLAYS // 100
    assert metrics.rows < 3.3 * NUM_PLAYS


def test_orphan_detection_does_not_shuffle_valid_plays(warehouse, raw, shuffled):
    metrics = shuffled(lambda: load_plays(warehouse, raw.plays, CALENDAR, "all"))
    reason_counts = collect_rows(
        warehouse.quarantined("plays", "all").groupBy("reason").count()
    )
    assert dict(reason_counts) == {
        "unknown_track": NUM_PLAYS // 50,
        "unknown_artist": NUM_PLAYS // 100,
    }
    assert metrics.rows < 3.5 * NUM_PLAYS


def test_large_write_task_count_rounds_up_to_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        get_write_task_count(spark, cores * FILE_ROWS + 1, [date(2024, 3, 1)])
        == 2 * cores
    )


def test_audience_aggregation_bounds_rows_per_task(
    spark, data_dir, shuffled, monkeypatch
):
    monkeypatch.setattr(loadable, "SIFT_FROM_ROWS", 0, raising=False)
    monkeypatch.setattr(profiles, "TASK_PLAYS", 1000, raising=False)
    metrics = shuffled(lambda: artist_audience_mart(spark, data_dir))
    assert_matches_reference_sql(metrics.result, "artist_audience_mart", data_dir)
    assert metrics.most_read < 2500


def test_all_versions_dau_mau_does_not_shuffle_artist_ids_with_plays(spark, shuffled):
    plays = spark.range(NUM_PLAYS).selectExpr(
        "id % 40 AS artist_key",
        "id AS user_key",
        "20240210 AS date_id",
        "1 AS duration_ms",
    )

    def measure_shuffle(num_digests: int) -> SimpleNamespace:
        artist_id_expr = f"array_join(transform(sequence(1, {num_digests}), n -> md5(n || '/' || id % 20)), '')"
        versions = spark.range(40).selectExpr(
            "id AS artist_key",
            f"{artist_id_expr} AS artist_id",
            "'' AS artist_name",
            "id < 20 AS is_current",
        )
        star = SimpleNamespace(plays=lambda joined_later: plays, artists=versions)
        return shuffled(
            lambda: collect_rows(marts.artist_dau_mau(star, current_only=False), "mau")
        )

    short_id_metrics = measure_shuffle(1)
    long_id_metrics = measure_shuffle(30)
    assert (
        short_id_metrics.result == long_id_metrics.result == [(NUM_PLAYS // 20,)] * 20
    )
    assert long_id_metrics.size - short_id_metrics.size < 4 * 40 * 30 * 32


def test_streaming_fact_load_shuffles_only_by_play_identity_and_day(
    spark, data_dir, shuffled
):
    metrics = shuffled(lambda: stream_fact_load(spark, data_dir))
    assert_matches_reference_sql(metrics.result, "stream_fact_load", data_dir)
    assert metrics.rows < 2.3 * NUM_PLAYS
