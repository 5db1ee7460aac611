"""Tests for graph operators against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows
from tunemill.definitions import load_sql_definition
from tunemill.networks import queries
from tunemill.operators import communities, graphs
from tunemill.operators.communities import find_communities
from tunemill.operators.graphs import connected_components, page_rank
from tunemill.operators.paths import nearest_sources
from tunemill.sources.folders import list_child_names
from tunemill.sources.scratch import materialize, scratch_folder, scratch_scope


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = Random(3)
    chain = rng.sample(range(3000), 3000)
    edges = (
        list(zip(chain, chain[1:]))
        + [(5000, n) for n in range(4000, 4500)]
        + [(9000, 9000)]
    )
    edges += [
        (rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(220)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    actual_df = connected_components(
        spark.createDataFrame(edges + edges[:9], "a int, b int")
    )
    assert_same_rows(
        collect_rows(actual_df), [(n, min(c), len(c)) for n, c in components.items()]
    )


def test_nearest_sources_breaks_ties_by_smallest_source_id(spark):
    chain = [(node, group) for group in range(40) for node in (group, group + 1)]
    other_rows = [(100, 50), (101, 50), (102, 50), (102, 51), (103, 51), (200, 60)]
    memberships_df = materialize(
        spark.createDataFrame(chain + other_rows, "node int, group int")
    )
    sources_df = spark.createDataFrame([(0,), (101,), (100,)], "node int")
    expected = [(n, n, 0) for n in range(41)] + [
        (100, 0, 100),
        (101, 0, 101),
        (102, 1, 100),
        (103, 2, 100),
    ]
    assert_same_rows(
        collect_rows(nearest_sources(memberships_df, sources_df)), expected
    )


def test_nearest_sources_fully_traverses_long_chains(spark):
    length = 3000
    # One chain with a source at each end, plus a shorter dead-end branch off source 0.
    paths = [range(length + 1), range(0, -25, -1)]
    edges = [edge for path in paths for edge in pairwise(path)]
    rows = [(node, group) for group, edge in enumerate(edges) for node in edge]
    memberships_df = materialize(spark.createDataFrame(rows, "node int, group int"))
    sources_df = spark.createDataFrame([(length,), (0,)], "node int")
    expected = [
        (n, *min((abs(n), 0), (length - n, length))) for n in range(-24, length + 1)
    ]
    assert_same_rows(
        collect_rows(nearest_sources(memberships_df, sources_df)), expected
    )


def test_nearest_sources_matches_bfs_on_hubs_chains_and_cycles(spark):
    rng = Random(9)
    groups = [
        rng.sample(range(300), rng.choice([1, 2, 2, 2, 3, 6])) for _ in range(170)
    ]
    groups += [[base + n, base + (n + 1) % 7] for base in (400, 500) for n in range(7)]
    groups += map(list, pairwise([groups[0][0], *range(600, 620), groups[1][0]]))
    source_nodes = {400, *(group[0] for group in groups[2:6])}
    visited = frontier = {node: (0, node) for node in source_nodes}
    while frontier:
        candidates = (
            (frontier[a], b)
            for group in groups
            for a in group
            if a in frontier
            for b in group
        )
        frontier = {
            b: (hops + 1, s)
            for (hops, s), b in sorted(candidates, reverse=True)
            if b not in visited
        }
        visited = visited | frontier
    rows = [(node, group_id) for group_id, group in enumerate(groups) for node in group]
    memberships_df = materialize(spark.createDataFrame(rows, "node int, group int"))
    sources_df = spark.createDataFrame([(node,) for node in source_nodes], "node int")
    expected = [(node, *nearest) for node, nearest in visited.items()]
    assert_same_rows(
        collect_rows(nearest_sources(memberships_df, sources_df)), expected
    )


def test_iterative_operators_clean_up_intermediate_scratch_files(spark):
    chain_df = spark.range(30).selectExpr(
        "id AS origin", "id + 1 AS target", "1 AS weight"
    )
    with scratch_scope(spark):
        connected_components(chain_df.drop("weight"))
        page_rank(spark.range(31).toDF("node"), chain_df)
        assert (
            len(
                list_child_names(
                    spark, scratch_folder(spark, "probe").rpartition("/")[0]
                )
            )
            == 3
        )


def solve_exact_pagerank(nodes: list, edges: list[tuple]) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    transitions = np.zeros((num_nodes, num_nodes))
    for origin, target, weight in edges:
        transitions[node_index[target], node_index[origin]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes)))
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(n, n + 1, 1) for n in range(12)] + [(12, 11, 1), (20, 21, 3), (20, 0, 1)],
        [(0, n, 1) for n in range(1, 25)] + [(n, 0, 1) for n in range(1, 20)],
    ],
    ids=["chain into a cycle", "swinging star"],
)
def test_page_rank_converges_with_cycles_and_dangling_nodes(spark, edges):
    ranks_df = page_rank(
        spark.range(25).toDF("node"),
        spark.createDataFrame(edges, "origin long, target long, weight long"),
    )
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        solve_exact_pagerank(list(range(25)), edges), rel=1e-3
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_artist_flow_rank_matches_exact_page_rank_of_transitions(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    plays_sql = load_sql_definition("loadable_plays")
    ordered_plays = fetch_sql_rows(
        data_dir,
        f"SELECT user_id, listened_at, artist_id FROM ({plays_sql}) ORDER BY 1, 2, stream_id",
    )
    transitions = [
        (prev[2], curr[2], 1)
        for prev, curr in zip(ordered_plays, ordered_plays[1:])
        if prev[0] == curr[0]
        and prev[2] != curr[2]
        and (curr[1] - prev[1]).total_seconds() <= 1800
    ]
    artists = sorted({play[2] for play in ordered_plays})
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in transitions) for endpoint in (0, 1)
    )
    actual = collect_rows(queries.artist_flow_rank(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual], [(a, in_degree[a], out_degree[a]) for a in artists]
    )
    assert {row[0]: row[3] for row in actual} == pytest.approx(
        solve_exact_pagerank(artists, transitions), rel=1e-3
    )


def test_recovers_planted_communities_and_separates_disconnected_components(spark):
    rng = Random(4)
    edges = {
        (
            f"{label}/fan{fan}",
            f"{label if rng.random() < 0.85 else rng.choice('abcd')}/{rng.randrange(20)}",
        )
        for label in "abcd"
        for fan in range(80)
        for _ in range(12)
    } | {("x/fan", "x/1"), ("y/fan", "y/1"), ("y/fan", "y/2")}
    result = find_communities(
        spark.createDataFrame(sorted(edges), "fan string, artist string")
    )
    members = collect_rows(result.members, "node", "community")
    assert sorted(node for node, _ in members) == sorted(
        {node for edge in edges for node in edge}
    )
    overlaps = Counter((node[0], community) for node, community in members)
    assert len({community for _, community in members}) == 6
    assert (
        sum(
            max(n for (k, _), n in overlaps.items() if k == label) for label in "abcdxy"
        )
        >= 400
    )
    assert result.modularity > 0.55


def test_detects_small_communities_alongside_large_ones(spark):
    rng = Random(5)
    sizes = [(150, 1500)] * 2 + [(10, 40)] * 10
    edges = set()
    for label, (_, num_fans) in enumerate(sizes):
        for fan in list(range(num_fans)) * 8:
            dst_label = label if rng.random() < 0.93 else rng.randrange(2)
            edges.add(
                (
                    label * 10_000 + fan,
                    dst_label * 10_000 + rng.randrange(sizes[dst_label][0]),
                )
            )
    result = find_communities(
        spark.createDataFrame(sorted(edges), "fan int, artist int")
    )
    artists = collect_rows(
        result.members.filter("side = 'artist'"), "node", "community"
    )
    label_pairs = {(node // 10_000, community) for node, community in artists}
    assert len(label_pairs) == len({community for _, community in label_pairs}) == 12


@pytest.mark.parametrize(
    ("tables", "least_modularity"), [("small_dir", 0.3), ("odd_dir", 0.0)]
)
def test_community_stats_cover_every_listener_and_artist(
    spark, request, tables, least_modularity
):
    data_dir = request.getfixturevalue(tables)
    edges = fetch_sql_rows(
        data_dir,
        f"SELECT DISTINCT user_id, artist_id FROM ({load_sql_definition('loadable_plays')})",
    )
    edges = [(("listener", user), ("artist", artist)) for user, artist in edges]
    actual = collect_rows(queries.listening_communities(spark, data_dir))
    labels = {row[:2]: row[2] for row in actual}
    degree = Counter(node for edge in edges for node in edge)
    internal_degree = Counter(
        node for e in edges if labels[e[0]] == labels[e[1]] for node in e
    )
    sizes, volumes = Counter(), Counter()
    for member, community in labels.items():
        sizes[member[0], community] += 1
        volumes[member[0], community] += degree[member] / len(edges)
    ranked_artists = sorted(
        (m for m in labels if m[0] == "artist"), key=lambda m: (-degree[m], m)
    )
    top_artist_by_community = {
        labels[artist]: artist[1] for artist in reversed(ranked_artists)
    }
    expected = [
        (
            *node,
            labels[node],
            node_degree,
            internal_degree[node] / node_degree,
            top_artist_by_community.get(labels[node]),
            sizes["listener", labels[node]],
            sizes["artist", labels[node]],
        )
        for node, node_degree in degree.items()
    ]
    assert_same_rows(actual, expected)
    null_model_fraction = sum(
        volumes["listener", c] * volumes["artist", c] for c in set(labels.values())
    )
    assert (
        internal_degree.total() / degree.total() - null_model_fraction
        >= least_modularity - 1e-9
    )


def test_page_rank_does_not_shuffle_edges_every_iteration(spark, shuffled, monkeypatch):
    monkeypatch.setattr(graphs, "TILE_LINKS", 3000, raising=False)
    edges = [(a, b, 1 + a * b % 3) for a in range(200) for b in range(a)]
    edges_df = spark.createDataFrame(edges, "origin long, target long, weight long")
    metrics = shuffled(
        lambda: dict(collect_rows(page_rank(spark.range(202).toDF("node"), edges_df)))
    )
    assert metrics.result == pytest.approx(
        solve_exact_pagerank(list(range(202)), edges), rel=1e-3
    )
    assert metrics.rows < 3 * len(edges)
    assert metrics.size < 100 * len(edges)


@pytest.mark.parametrize("hub_links", [100, 100_000])
def test_find_communities_shuffles_each_edge_once_per_iteration_with_or_without_hubs(
    spark, shuffled, monkeypatch, hub_links
):
    monkeypatch.setattr(communities, "CROWDED_ROWS", hub_links, raising=False)
    edges_df = spark.range(400 * 60).selectExpr(
        "id % 400 AS fan", "id div 400 * 2 + id % 2 AS artist"
    )
    metrics = shuffled(
        lambda: collect_rows(
            find_communities(edges_df).members, "side", "node", "community"
        )
    )
    assert len(metrics.result) == 400 + 120
    assert {(node % 2, community) for _, node, community in metrics.result} == {
        (0, 119),
        (1, 120),
    }
    assert metrics.rows < 12 * 400 * 60
