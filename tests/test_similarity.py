"""Test set overlaps, fuzzy matching and nearest neighbours against brute-force results."""

from __future__ import annotations

from itertools import permutations
from random import Random

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tunemill.models import queries
from tunemill.models.tracks import extract_mood_features
from tunemill.operators.neighbours import nearest_neighbours
from tunemill.operators.overlaps import SetOverlaps
from tunemill.operators.spelling import find_fuzzy_matches
from tunemill.sources.folders import list_child_names
from tunemill.sources.scratch import scratch_folder, scratch_scope
from tunemill.sources.tables import InputTables


def generate_skewed_sets() -> dict[str, set[str]]:
    """Generate sets of widely varying sizes, with a few members shared by most sets."""
    rng = Random(5)
    sets = {
        f"s{n:02d}": {
            f"m{rng.randrange(150)}" for _ in range(rng.choice([0, 0, 1, 3, 8, 40]))
        }
        | {
            f"bot{b}"
            for b, probability in enumerate([1, 0.7, 0.5, 0.5])
            if rng.random() < probability
        }
        for n in range(70)
    }
    return sets | {
        "alone": {"hermit"},
        "twin": sets["s05"],
        "no_bots": {"m1", "m2", "m3"},
    }


@pytest.mark.parametrize(
    "limits",
    [{}, {"basket_sets": 12, "part_entries": 50}, {"basket_sets": 3}],
    ids=["plain", "wide members and parts", "most members wide"],
)
def test_overlaps_are_exact_regardless_of_partitioning(spark, limits):
    sets = generate_skewed_sets()
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    overlaps = SetOverlaps(
        spark.createDataFrame(rows + rows[:50], "o string, m string"), **limits
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in permutations(sets, 2)
        if sets[a] & sets[b]
    ]
    pairs.sort(key=lambda pair: (-pair[2], len(sets[pair[1]]), pair[1]))
    expected_top_k = [
        (*pair, rank)
        for set_id in sets
        for rank, pair in enumerate([p for p in pairs if p[0] == set_id][:4], 1)
    ]
    assert_same_rows(collect_rows(overlaps.strongest(4)), expected_top_k)
    expected_similar = [
        p
        for p in pairs
        if p[0] < p[1] and p[3] >= 0.3 and min(len(sets[s]) for s in p[:2]) >= 3
    ]
    assert_same_rows(
        [(*sorted(p[:2]), *p[2:]) for p in collect_rows(overlaps.similar(0.3, 3))],
        expected_similar,
    )


def test_high_frequency_members_do_not_cause_pair_explosion(spark):
    num_artists = 4200
    memberships = spark.range(10 * num_artists).selectExpr(
        "id DIV 10", "if(id % 10 < 3, id % 10, id)"
    )
    with scratch_scope(spark):
        overlaps = SetOverlaps(memberships)
        assert collect_rows(overlaps.similar(0.3, 10)) == []
        top_overlaps = collect_rows(overlaps.strongest(2), "owner", "other", "shared")
        scope_dir = scratch_folder(spark, "probe").rpartition("/")[0]
        staged_counts = [
            spark.read.parquet(f"{scope_dir}/{n}").count()
            for n in list_child_names(spark, scope_dir)
        ]
    assert max(staged_counts) <= 10 * num_artists
    expected = [
        (a, b, 3)
        for a in range(num_artists)
        for b in [n for n in range(3) if n != a][:2]
    ]
    assert_same_rows(top_overlaps, expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_matching_finds_all_pairs_within_two_edits(spark):
    rng, alphabet = Random(6), "abé語\U0001f3b5"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    vocabulary = {
        "".join(rng.choices(alphabet, k=size)) for size in range(16) for _ in range(9)
    }
    texts = {add_typos(text) for text in sorted(vocabulary) for _ in range(8)}
    actual_df = find_fuzzy_matches(
        spark.createDataFrame(
            [(1, text) for text in texts] + [(2, "ab")], "scope int, text string"
        ),
        spark.createDataFrame(
            [(1, text) for text in vocabulary], "scope int, known string"
        ),
        "text",
        "known",
        ["scope"],
    )
    candidates = (
        (a, b) for a in texts for b in vocabulary if abs(len(a) - len(b)) <= 2
    )
    assert_same_rows(
        collect_rows(actual_df),
        [(1, a, b, d) for a, b in candidates if (d := edit_distance(a, b)) <= 2],
    )


def compute_neighbour_recall(
    points: list[tuple], neighbours: list[tuple], k: int
) -> float:
    """Return recall@k, asserting that distinct neighbour counts and distances are correct."""
    index_by_id = {point[0]: n for n, point in enumerate(points)}
    coordinates = np.array([point[1:] for point in points])
    k = min(k, len(points) - 1)
    assert len({row[:2] for row in neighbours}) == len(neighbours) == k * len(points)
    neighbours, hits = sorted(neighbours), 0
    for start in range(0, len(neighbours), k):
        query_ids, neighbour_ids, distances = zip(*neighbours[start : start + k])
        assert len(set(query_ids)) == 1 and query_ids[0] not in neighbour_ids
        exact_distances = np.linalg.norm(
            coordinates - coordinates[index_by_id[query_ids[0]]], axis=1
        )
        assert np.allclose(
            distances,
            exact_distances[[index_by_id[point_id] for point_id in neighbour_ids]],
            rtol=0,
            atol=1e-12,
        )
        hits += np.sum(
            np.array(distances) <= np.partition(exact_distances, k)[k] + 1e-9
        )
    return hits / len(neighbours)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_similar_tracks_meets_recall_threshold(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = collect_rows(extract_mood_features(InputTables(spark, data_dir).tracks))
    neighbours = collect_rows(queries.approx_similar_tracks(spark, data_dir))
    assert compute_neighbour_recall(points, neighbours, 5) >= 0.95


@pytest.mark.parametrize("size", [3, 9000])
def test_nearest_neighbours_handles_small_inputs_and_duplicate_points(spark, size):
    rng = Random(7)
    points = [
        (n, *((0.5, 0.5) if n % 3 == 0 else (rng.random(), rng.random())))
        for n in range(size)
    ]
    points_df = spark.createDataFrame(points, "id int, x double, y double")
    neighbours = collect_rows(nearest_neighbours(points_df, "id", ["x", "y"], 5))
    assert compute_neighbour_recall(points, neighbours, 5) >= 0.95
