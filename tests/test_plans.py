"""Test that physical plans use the optimizations needed at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import at
from tunemill.catalogue.cleaning import clean_listings
from tunemill.catalogue.marts import MARTS as CATALOGUE_MARTS
from tunemill.catalogue.merge import Catalogue
from tunemill.functions.dates import Days
from tunemill.operators.joins import join_aggregate
from tunemill.sources.tables import InputTables
from tunemill.warehouse.layout import PlayArchive
from tunemill.warehouse.loadable import loadable
from tunemill.warehouse.marts import MARTS
from tunemill.warehouse.star import RawStar
from tunemill.warehouse.store import Warehouse


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def as_if_huge(settings):
    """Disable automatic broadcast joins and lower AQE thresholds so hot keys count as skewed."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 40,
        }
    )


def test_mart_plans_avoid_python_udfs_and_unscalable_operators(
    spark, tiny_dir, plan, as_if_huge
):
    tables = InputTables(spark, tiny_dir)
    marts = [mart(RawStar(tables)) for mart in MARTS.values()]
    marts += [mart(Catalogue.of(tables)) for mart in CATALOGUE_MARTS.values()]
    for mart in marts:
        assert not re.search(
            "Python|Arrow|Cartesian|Broadcast|SinglePartition", plan(mart)
        )


@pytest.mark.parametrize("name", ["artist_dau_mau", "user_retention", "top_tracks"])
def test_mart_scans_plays_once_with_pushdown_and_column_pruning(
    spark, tiny_dir, plan, name
):
    mart = MARTS[name](RawStar(InputTables(spark, tiny_dir)))
    [scan] = [line for line in plan(mart).splitlines() if "raw_streams" in line]
    assert "GreaterThanOrEqual(listened_at" in scan and "LessThan(listened_at" in scan
    assert not re.search("stream_id|country_code|loaded_at", scan)


def test_local_date_filter_is_pushed_down(spark, tiny_dir, plan):
    day = Days(date(2024, 4, 1), date(2024, 4, 1), "Europe/London")
    assert "LessThan(listened_at" in plan(
        InputTables(spark, tiny_dir).plays.filter(day.hold("listened_at"))
    )


def test_listings_are_partially_deduplicated_before_shuffle(spark, tiny_dir, plan):
    physical_plan = plan(clean_listings(InputTables(spark, tiny_dir).listings))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", physical_plan
    )


def hot_plays(spark):
    return spark.range(60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS track_id",
        "string(if(id % 3 = 1, 0, id)) AS artist_id",
        "timestamp_seconds(1700000000 + hash(id) % 1000000) AS listened_at",
    )


def test_hot_track_and_artist_keys_use_skew_joins(spark, plan, as_if_huge):
    tracks, artists = (
        spark.range(60_000).selectExpr(f"string(id) AS {k}")
        for k in ("track_id", "artist_id")
    )
    plays = loadable(hot_plays(spark), tracks, artists)
    aggregated_df = plays.groupBy("artist_id").agg(F.max("listened_at"))
    aggregated_df.collect()
    assert plan(aggregated_df).count("SortMergeJoin(skew=true)") == 2


def test_join_to_own_aggregate_uses_skew_join(spark, plan, as_if_huge):
    plays = hot_plays(spark)
    joined_df = join_aggregate(plays, plays.groupBy("track_id").count(), ["track_id"])
    joined_df.collect()
    assert "SortMergeJoin(skew=true)" in plan(joined_df)


def test_time_range_lookup_prunes_date_partitions(spark, odd_dir):
    archive = PlayArchive(Warehouse.temporary(spark))
    archive.replace(InputTables(spark, odd_dir).plays)
    files = archive.find((at("2024-01-31T22:00"), at("2024-02-02"))).inputFiles()
    assert {re.search(r"date_id=(\d+)", file)[1] for file in files} == {
        "20240131",
        "20240201",
    }
