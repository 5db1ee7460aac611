"""Test streaming jobs with retried micro-batches and out-of-order input."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tests.comparing import assert_matches_reference_sql, collect_rows
from tunemill.session import run_concurrently
from tunemill.sources.quarantine import read_quarantine
from tunemill.sources.tables import InputTables
from tunemill.streaming.listeners import ActiveListeners, LiveSessions
from tunemill.streaming.plays import FactLoad, PlayDedup
from tunemill.streaming.registers import ArtistVersions, CatalogueFiles
from tunemill.streaming.replay import split_into_deliveries, replay
from tunemill.streaming.sinks import AppendSink, UpsertSink
from tunemill.streaming.subscribers import SubscriptionState, TrialListening
from tunemill.streaming.tracks import TrackTotals, TrendingTracks
from tunemill.warehouse.loadable import loadable_plays


def inject_crash(job):
    """Make a job fail once and restart after writing its second batch, before Spark commits it."""
    store, catch_up, job.tries = job.store, job.catch_up, []

    def store_then_crash(batch_df, batch_id):
        store(batch_df, batch_id)
        job.tries.append(batch_id)
        if job.tries == [0, 1]:
            raise ConnectionError("the cluster is gone")

    def restart_after_crash(stream):
        try:
            catch_up(stream)
        except StreamingQueryException as error:
            assert "the cluster is gone" in str(error)
            catch_up(stream)

    job.store, job.catch_up = store_then_crash, restart_after_crash
    return job


def test_jobs_handle_batch_retries_and_out_of_order_input(spark, odd_dir, tmp_path):
    tables = InputTables(spark, odd_dir)
    plays = {"raw_streams": split_into_deliveries(tables.plays, F.hash("stream_id"))}
    events = {
        "raw_subscriptions": split_into_deliveries(
            tables.subscriptions, F.hash("loaded_at", "event_at")
        )
    }
    snapshots = split_into_deliveries(tables.snapshots, F.unix_date("snapshot_date"), 5)
    cases = {
        "stream_fact_load": (FactLoad, plays),
        "stream_play_dedup": (
            PlayDedup,
            {"raw_streams": split_into_deliveries(tables.plays, F.col("stream_id"), 4)},
        ),
        "stream_artist_dau_mau": (ActiveListeners, plays),
        "stream_track_totals": (TrackTotals, plays),
        "stream_trending_tracks": (TrendingTracks, plays),
        "stream_listening_sessions": (LiveSessions, plays),
        "stream_subscription_state": (SubscriptionState, events),
        "stream_trial_listening": (TrialListening, plays | events),
        "stream_artist_versions": (ArtistVersions, {"artist_snapshots": snapshots}),
    }

    def assert_job_recovers(name: str, job_class: type, deliveries: dict) -> None:
        job = inject_crash(job_class.over(tables, str(tmp_path / name)))
        assert_matches_reference_sql(replay(job, **deliveries), name, odd_dir)
        assert job.tries[:4] == [0, 1, 1, 2], name

    run_concurrently(
        spark,
        *(partial(assert_job_recovers, name, *case) for name, case in cases.items()),
    )
    fact_load = FactLoad.over(tables, str(tmp_path / "stream_fact_load"))
    output_ids = collect_rows(fact_load.read(), "stream_id") + collect_rows(
        fact_load.quarantine.read(), "stream_id"
    )
    assert sorted(output_ids) == sorted(collect_rows(tables.plays, "stream_id"))


def test_late_file_that_sorts_first_takes_precedence_and_is_counted_once(
    spark, tmp_path
):
    job = inject_crash(CatalogueFiles(spark, str(tmp_path / "job")))
    stream = job.source(InputTables(spark, str(tmp_path)).arriving())
    for name in ("m", "a"):
        (tmp_path / "tracks" / f"{name}.csv").write_text(
            f"track_id,artists,track_name\nt1,,{name}\n"
        )
        job.catch_up(stream)
    assert job.tries == [0, 1, 1]
    assert collect_rows(job.read()) == [("t1", "a.csv", 1, None, "a", None, 2)]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    sink = UpsertSink(
        spark, str(tmp_path), "id bigint, value int", ["id"], compact_every=3
    )
    expected = {}
    for batch_id in range(5):
        upserts_df = spark.range(batch_id + 1, batch_id + 3).withColumn(
            "value", F.lit(batch_id)
        )
        deletes_df = spark.range(batch_id // 2, batch_id // 2 + 1)
        previous_state = dict(expected)
        expected |= {batch_id + 1: batch_id, batch_id + 2: batch_id}
        expected.pop(batch_id // 2, None)
        for _ in range(2):
            sink.upsert(upserts_df, batch_id, removed=deletes_df)
        assert sorted(collect_rows(sink.read())) == sorted(expected.items())
        assert dict(collect_rows(sink.read(before=batch_id))) == previous_state
    assert [int(Path(folder).parent.name[:12]) for folder in sink.superseded()] == [
        0,
        1,
        2,
    ]


def test_partition_emptied_by_compaction_stays_empty(spark, tmp_path):
    sink = UpsertSink(
        spark, str(tmp_path), "id bigint", ["id"], partition="id", compact_every=1
    )
    sink.upsert(spark.range(2), 0)
    sink.upsert(spark.range(2, 3), 1, removed=spark.range(1))
    assert sorted(collect_rows(sink.read())) == [(1,), (2,)]


def test_append_sink_compacts_only_modified_partitions(spark, tmp_path):
    sink = AppendSink(
        spark, str(tmp_path), "id bigint, day int", "day", compact_every=2
    )
    sink.append(spark.sql("SELECT -1 AS id, 1 AS day"), 0)
    original_files = sink.read([1]).inputFiles()
    for batch_id in range(1, 7):
        sink.append(spark.sql(f"SELECT {batch_id} AS id, 2 AS day"), batch_id)
    assert sorted(collect_rows(sink.read([2]), "id")) == [(n,) for n in range(1, 7)]
    assert sorted(collect_rows(sink.read(before=3), "id")) == [(-1,), (1,), (2,)]
    assert (
        len(sink.read([2]).inputFiles()) == 2
        and sink.read([1]).inputFiles() == original_files
    )


@pytest.mark.parametrize(
    ("kind", "tables_read"), [(ActiveListeners, 2), (LiveSessions, 1)]
)
def test_single_play_batch_reads_one_partition_per_table(
    spark, tiny_dir, tmp_path, monkeypatch, kind, tables_read
):
    tables = InputTables(spark, tiny_dir)
    job = kind.over(tables, str(tmp_path))
    plays = loadable_plays(tables)
    partitions_read = []
    job.store(job.transform(plays), 0)
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        partitions_read.extend(path for path in paths if "/part=" in path)
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    latest_play = plays.orderBy(F.desc("listened_at"), "stream_id").limit(1)
    job.store(job.transform(latest_play.withColumn("user_id", F.lit("newcomer"))), 1)
    assert (
        len(partitions_read)
        == len(list(tmp_path.glob("*/data/*1_*/part=*")))
        == tables_read
    )
    assert len(list(tmp_path.glob("*/data/*0_*/part=*"))) > 50


def test_file_source_handles_special_file_names_and_empty_files(spark, tmp_path):
    job = CatalogueFiles(spark, str(tmp_path / "job"))
    stream = job.source(InputTables(spark, str(tmp_path)).arriving())
    names = ["_late.csv", "a b.csv", "a%20b.csv", "a+b:c.csv"]
    for name in names:
        (tmp_path / "tracks" / name).write_text(
            f"track_id,artists,track_name\n{name},A,One\n"
        )
    (tmp_path / "tracks" / "empty.csv").touch()
    for _ in range(2):
        job.catch_up(stream)
    actual = sorted(collect_rows(job.read(), "track_id", "file_name", "listings"))
    assert actual == [(name, name, 1) for name in names]
    rejected_df = read_quarantine(spark, f"{tmp_path}/job/rejects/batch_id=0")
    assert collect_rows(rejected_df, "file_name", "reason") == [
        ("empty.csv", "empty file")
    ]
