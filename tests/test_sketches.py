"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import collect_rows, fetch_sql_rows
from tunemill.audience import queries
from tunemill.audience.sketches import DURATION_PERCENTILES, find_heavy_hitter_tracks
from tunemill.definitions import load_sql_definition


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_loadable_plays(data_dir: str, statement: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir, f"WITH plays AS ({load_sql_definition('loadable_plays')}) {statement}"
    )


def test_approx_reach_is_within_error_bound(spark, data_dir):
    exact_rows = query_loadable_plays(
        data_dir,
        """SELECT artist_id, coalesce(strftime(day, '%Y-%m'), 'all'),
        count(*), count(DISTINCT user_id)
        FROM plays GROUP BY artist_id, ROLLUP (strftime(day, '%Y-%m'))""",
    )
    estimates = collect_rows(queries.approx_artist_reach(spark, data_dir))
    for estimate, exact in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3] >= 1 and abs(estimate[3] - exact[3]) <= max(
            1, 0.03 * exact[3]
        )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_rows = query_loadable_plays(
        data_dir,
        """SELECT artist_id, source, list(duration_ms ORDER BY duration_ms)
        FROM plays WHERE duration_ms IS NOT NULL GROUP BY ALL""",
    )
    groups = {row[:2]: row[2] for row in exact_rows}
    for artist, source, plays, *estimates in collect_rows(
        queries.approx_duration_quantiles(spark, data_dir)
    ):
        durations = groups.pop((artist, source))
        assert plays == len(durations) and estimates == sorted(estimates)
        for percentile, estimate in zip(DURATION_PERCENTILES, estimates):
            low_rank = bisect_left(durations, estimate)
            high_rank = bisect_right(durations, estimate)
            tolerance = 0.001 * plays + 1
            assert (
                low_rank < high_rank
                and low_rank - tolerance
                <= percentile / 100 * plays
                <= high_rank + tolerance
            )
    assert not groups


def test_heavy_hitters_are_complete_and_within_error_bounds(spark, data_dir):
    exact_rows = query_loadable_plays(
        data_dir,
        """SELECT DISTINCT year(day) AS y, month(day) AS m, track_id,
        count(*) OVER (PARTITION BY y, m, track_id), count(*) OVER (PARTITION BY y, m)
        FROM plays""",
    )
    heavy_hitters = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_heavy_tracks(spark, data_dir))
    }
    for *key, plays, month_plays in exact_rows:
        if reported := heavy_hitters.pop(tuple(key), None):
            assert plays >= 0.00175 * month_plays and reported[1] == month_plays
            assert plays <= reported[0] <= plays + 0.00025 * month_plays
        else:
            assert plays * 500 < month_plays
    assert not heavy_hitters


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    plays = spark.range(600_000).selectExpr(
        "timestamp'2024-03-15 00:00:00Z' AS listened_at",
        "if(id % 500 = 0, 'hit', if(id % 600 = 1, 'near', string(id))) AS track_id",
    )
    [(track, estimate)] = collect_rows(
        find_heavy_hitter_tracks(plays), "track_id", "plays"
    )
    assert track == "hit" and 1200 <= estimate <= 1350
