"""Test that ordered operators return the same results with and without hot key splitting."""

from __future__ import annotations

import statistics
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    collect_rows,
)
from tunemill.directory import get_all_queries
from tunemill.operators import ordered
from tunemill.operators.timelines import totals_in_ranges


@pytest.fixture(params=[1_000_000, 20], ids=["whole", "sliced"])
def either_way(request, settings):
    settings(
        {
            ordered.HOT_KEY_ROWS_SETTING: request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def generate_skewed_rows() -> list[tuple]:
    rng = Random(1)
    keys = ["hot"] * 6 + [None] * 3 + [f"k{n}" for n in range(30)]
    values = [None] * 9 + [-3, 0, 4, 9]
    return [
        (rng.choice(keys), step, rng.choice(values))
        for step in rng.sample(range(999), 400)
    ]


def test_running_aggregates_include_all_preceding_rows(spark, either_way):
    rows = generate_skewed_rows()
    value_col = F.col("value")
    actual_df = ordered.with_running_aggregates(
        spark.createDataFrame(rows, "key string, step int, value int"),
        ["key"],
        ["step"],
        {
            "last": ordered.latest(value_col),
            "top": ordered.running_max(value_col),
            "sum": ordered.total(value_col),
        },
        {"last_sum": ordered.latest(F.col("sum"))},
    )
    expected, values_by_key, last_sums = [], {}, {}
    for key, step, value in sorted(rows, key=lambda row: row[1]):
        preceding = values_by_key.setdefault(key, [])
        last_value = preceding[-1] if preceding else None
        expected.append(
            (
                key,
                step,
                value,
                last_value,
                max(preceding, default=None),
                sum(preceding),
                last_sums.get(key),
            )
        )
        last_sums[key] = sum(preceding)
        preceding += [] if value is None else [value]
    assert_same_rows(collect_rows(actual_df), expected)


def test_medians_are_exact(spark, either_way):
    rng = Random(2)
    groups = {
        f"size{n}": [rng.randrange(60) / 4 for _ in range(n)]
        for n in (1, 2, 3, 4, 200, 201)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    actual_df = ordered.exact_medians(
        spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m"
    )
    assert dict(collect_rows(actual_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_ties_share_a_rank_and_leave_a_gap(spark, either_way):
    rows = [(n * n % 97, -(n % 3) / 2) for n in range(150)]
    actual_df = ordered.with_ranks(
        spark.createDataFrame(rows, "a int, b double"), {"a": "ra", "b": "rb"}
    )
    expected = [
        (*row, *(1 + sum(r[i] > row[i] for r in rows) for i in (0, 1))) for row in rows
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_overlapping_range_totals_are_end_exclusive(spark, either_way):
    hour = timedelta(hours=1)
    base_time = at("2024-04-06")
    ranges = [("u", base_time + n * hour) for n in range(0, 40, 3)] + [
        ("idle", base_time)
    ]
    events = [("u", base_time + n * n % 31 * hour, n) for n in range(90)]
    actual_df = totals_in_ranges(
        spark.createDataFrame(ranges, "key string, start timestamp"),
        spark.createDataFrame(events, "key string, at timestamp, amount int"),
        ["key"],
        "start",
        5 * hour,
        "at",
        {"total": F.col("amount")},
    )
    expected = [
        (
            key,
            start,
            sum(n for k, t, n in events if k == key and start <= t < start + 5 * hour),
        )
        for key, start in ranges
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_new_surrogate_keys_are_consecutive_after_existing_max(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(500).withColumn(
        "key", F.when(F.col("id") % 7 == 0, 1000 - F.col("id"))
    )
    keys = dict(
        collect_rows(
            ordered.assign_surrogate_keys(df.repartition(5), "key", ["id"], above=10)
        )
    )
    assert [keys[n] for n in range(0, 500, 7)] == [1000 - n for n in range(0, 500, 7)]
    assert [keys[n] for n in range(500) if n % 7] == list(range(1001, 1429))


@pytest.mark.parametrize(
    "name",
    [
        "listening_sessions",
        "listening_by_plan",
        "paid_subscription_periods",
        "stream_listening_sessions",
    ],
)
def test_hot_key_splitting_preserves_query_results(spark, odd_dir, settings, name):
    settings(
        {
            ordered.HOT_KEY_ROWS_SETTING: 15,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_matches_reference_sql(get_all_queries()[name](spark, odd_dir), name, odd_dir)
