"""End-to-end CLI tests, from argument parsing to output tables."""

from __future__ import annotations

import json
import shutil
from datetime import date

import pytest

from tests.comparing import assert_matches_reference_sql, at, collect_rows
from tests.odd_data import write_tables
from tunemill.cli import main
from tunemill.directory import get_all_queries
from tunemill.sources.folders import exists
from tunemill.sources.scratch import scratch_folder, unique_name
from tunemill.streaming.tracks import TrackTotals


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_shows_every_query_with_description(run):
    listed_queries = {
        line.split()[0] for line in run("list").splitlines() if len(line.split()) > 3
    }
    assert listed_queries == set(get_all_queries())


def test_query_writes_output_and_removes_scratch_files(spark, run, tiny_dir, tmp_path):
    scratch_dir = scratch_folder(spark, "probe").rpartition("/")[0]
    run(
        "query", "mart_conversion_funnel", "--data", tiny_dir, "--out", tmp_path / "out"
    )
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/out"), "mart_conversion_funnel", tiny_dir
    )
    assert not exists(spark, scratch_dir) and exists(
        spark, scratch_dir.rpartition("/")[0]
    )


def test_catalogue_prints_report_or_exits_with_clear_error(run, tmp_path):
    for folder in ("tracks", "chart"):
        (tmp_path / folder).mkdir()
    (tmp_path / "roster").write_text("Orrin\n\n")
    (tmp_path / "tracks" / "a.csv").write_text(
        "track_id,artists,track_name\nt1,Orrin,One\nt2,Else,Two\n"
    )
    args = [
        arg
        for name in ("tracks", "chart", "roster", "out")
        for arg in (f"--{name}", tmp_path / name)
    ]
    with pytest.raises(SystemExit, match="No CSV file in .*chart"):
        run("catalogue", *args)
    (tmp_path / "chart" / "a.csv").write_text(
        'Track,Artist,Jukebox Streams\nOne,Orrin,"1,200"\n'
    )
    args += ["--database", unique_name("cli")]
    assert json.loads(run("catalogue", *args))["charts_without_plays"] == 1
    report = json.loads(run("catalogue", *args, "--plays-header", "jukebox"))
    assert list(report["summary"].values())[:4] == [1, 1, 1, 1200.0]
    assert report["charts_without_plays"] == 0


def test_warehouse_commands_create_tables_queryable_in_sql(
    spark, run, odd_dir, tmp_path
):
    prefix = f"{unique_name('cli')}_"
    warehouse_args = ("--root", tmp_path, "--catalog-prefix", prefix)
    as_of = ("--as-of", "2024-03-02")
    run("bootstrap", *warehouse_args, "--data", odd_dir)
    run("load-artists", *warehouse_args, *as_of)
    with pytest.raises(SystemExit, match="dim_track must be loaded"):
        run("load-plays", *warehouse_args, *as_of)
    first_day_count = json.loads(run("load-days", *warehouse_args, *as_of))["plays"][
        "inserted"
    ]
    daily_counts_df = spark.sql(
        f"SELECT date_id, count(*) FROM {prefix}dw.fact_streams GROUP BY 1"
    )
    assert collect_rows(daily_counts_df) == [(20240301, first_day_count)]
    assert (
        json.loads(run("load-plays", *warehouse_args, *as_of))["already_stored"]
        == first_day_count
    )
    run(
        "backfill",
        *warehouse_args,
        "--first-day",
        "2022-01-01",
        "--last-day",
        "2025-12-31",
    )
    run("load-dimensions", *warehouse_args, *as_of)
    assert (
        json.loads(run("full-load", *warehouse_args, *as_of))["plays"]["inserted"] == 0
    )
    run("refresh-marts", *warehouse_args)
    assert_matches_reference_sql(
        spark.table(f"{prefix}mart.artist_dau_mau"), "mart_artist_dau_mau", odd_dir
    )
    count_before = spark.table(f"{prefix}raw.streams").count()
    run(
        "ingest",
        *warehouse_args,
        "--records",
        f"{odd_dir}/play_inbox.parquet",
        "--delivery",
        "monday",
    )
    assert spark.table(f"{prefix}raw.streams").count() > count_before


def test_daily_load_handles_dimension_changes_late_events_and_orphans(
    spark, run, tmp_path
):
    prefix = f"{unique_name('cli')}_"
    warehouse_args = "--root", tmp_path / "warehouse", "--catalog-prefix", prefix

    def write_batch(name: str, **tables: list[tuple]) -> str:
        (tmp_path / name).mkdir()
        return write_tables(tmp_path / name, tables)

    def read_sorted_rows(table: str, *columns: str) -> list[tuple]:
        return sorted(collect_rows(spark.table(prefix + table), *columns))

    plays = [(1, "u1", "t1", "a1", at("2024-02-10"))]
    first_dir = write_batch(
        "first", raw_artists=[("a1", "Vexley", 10, 50)], raw_streams=plays
    )
    run("bootstrap", *warehouse_args, "--data", first_dir)
    run("full-load", *warehouse_args, "--as-of", "2024-03-01")

    late_events = [
        ("u1", "trial_start", at("2024-01-15"), None, at("2024-03-01T08:00"))
    ]
    second_dir = write_batch(
        "second",
        raw_artists=[("a1", "Vexley", 11, 50)],
        raw_subscriptions=late_events,
        track_inbox=[(1, date(2024, 3, 1), "t1", "a1", "Alpha")],
    )
    run("land", *warehouse_args, "--data", second_dir)
    report = run(
        "ingest-registers",
        *warehouse_args,
        "--tracks",
        f"{second_dir}/track_inbox.parquet",
    )
    assert json.loads(report)["tracks"]["2024-03-01"]["added"] == 1
    run("advance", *warehouse_args, "--as-of", "2024-03-02")
    assert read_sorted_rows("dw.dim_artist", "followers", "is_current") == [
        (10, False),
        (11, True),
    ]
    assert read_sorted_rows("mart.conversion_funnel") == [
        (2024, 1, "trial_start", 1, None)
    ]
    assert read_sorted_rows("dw.fact_subscriptions", "date_id") == [(20240115,)]
    assert json.loads(run("recover", *warehouse_args, "--attempt", "first")) == {
        "recovered": 1
    }
    assert read_sorted_rows("mart.top_tracks", "track_id", "total_streams") == [
        ("t1", 1)
    ]


def test_invalid_paths_are_rejected_before_writing(run, tiny_dir, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse in"):
        run("refresh-marts", "--root", tmp_path / "typo")
    with pytest.raises(SystemExit, match="to be a folder"):
        run("stream", "sessions", "--data", tiny_dir, "--out", tmp_path / "out")
    assert not any(tmp_path.iterdir())


def test_stream_processes_input_exactly_once_across_restarts(
    spark, run, tiny_dir, tmp_path
):
    (tmp_path / "raw_streams.parquet").mkdir()
    shutil.copyfile(
        f"{tiny_dir}/raw_streams.parquet",
        tmp_path / "raw_streams.parquet" / "1.parquet",
    )
    for _ in range(2):
        run("stream", "track-totals", "--data", tmp_path, "--out", tmp_path / "out")
    totals_df = TrackTotals(spark, f"{tmp_path}/out").read()
    assert_matches_reference_sql(totals_df, "stream_track_totals", tiny_dir)
