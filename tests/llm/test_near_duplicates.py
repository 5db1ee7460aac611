"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

from hashlib import md5
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, words_of
from tunemill.llm import near_duplicates, prefix_join
from tunemill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tunemill.operators import parcels


def shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_pairs(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple[int, int, float]]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    pairs = []
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_pct * (
            union := len(set_a) + len(set_b) - overlap
        ):
            pairs.append((a, b, overlap / union))
    return pairs


def brute_force_groups(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    groups = [{n} for n in range(len(rows))]
    for a, b, _ in brute_force_pairs(rows, width, threshold_pct):
        if groups[a] is not groups[b]:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    group_ids = [
        min((rows[n][0] for n in g if rows[n][0] is not None), default=None)
        for g in groups
    ]
    return [
        (doc_id, len(shingles(text, width)), group_ids[n], len(groups[n]))
        for n, (doc_id, text) in enumerate(rows)
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate clusters of randomly edited texts that cover a wide range of similarities."""
    rng, texts = Random(seed), []
    for size in (3, 8, 20, 45, 60, 90, 400):
        cluster = [[f"w{rng.randrange(300)}" for _ in range(size)]]
        for _ in range(35):
            words = list(rng.choice(cluster))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = [
                f"w{rng.randrange(300)}"
            ] * rng.randrange(3)
            cluster.append(words)
        texts += map(" ".join, cluster)
    # Add one pair exactly at the similarity threshold and one just below it.
    texts += [" ".join(f"e{n}" for n in range(size)) for size in (84, 104)]
    texts += [" ".join(f"f{n}" for n in range(size)) for size in (83, 104)]
    return list(zip(rng.sample(range(100, 9999), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_groups_match_brute_force(spark, width, percent):
    rows = [*EDGE_CASE_ROWS, *generate_near_duplicates(width)]
    groups_df = find_near_duplicate_groups(documents(spark, rows), width, percent / 100)
    assert_same_rows(collect_rows(groups_df), brute_force_groups(rows, width, percent))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 90)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, width, percent):
    rows = generate_near_duplicates(9)
    text_ids = [md5(text.encode()).hexdigest() for _, text in rows]
    expected = {
        (*sorted([text_ids[a], text_ids[b]]), jaccard)
        for a, b, jaccard in brute_force_pairs(rows, width, percent)
        if text_ids[a] != text_ids[b]
    }
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), width, percent / 100
    )
    assert_same_rows(collect_rows(pairs_df), expected)
    assert_same_rows(
        collect_rows(members_df),
        [(row[0], text_id) for row, text_id in zip(rows, text_ids)],
    )


def test_large_cluster_needs_few_candidate_pairs_each_verified_once(spark, monkeypatch):
    rng = Random(3)
    base_words = [f"w{n}" for n in range(200)]
    checked_pairs = []
    rows = []
    for doc_id in range(3000):
        words = base_words[: rng.randint(190, 200)]
        words[rng.randrange(190)] = f"own{doc_id}"
        rows.append((doc_id, " ".join(words)))
    original_verified = near_duplicates.verified

    def spy_verified(pairs_df, *args):
        checked_pairs.extend(collect_rows(pairs_df))
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "verified", spy_verified)
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert set(collect_rows(groups_df, "group_id", "group_size")) == {(0, 3000)}
    assert len(set(checked_pairs)) == len(checked_pairs) < 20 * len(rows)


def test_short_id_collisions_do_not_lose_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "_owner", lambda: F.lit(0).cast("long").alias("owner")
    )
    rows = [
        (1, generate_text(1, 200)),
        (2, f"{generate_text(1, 200)} More."),
        (3, generate_text(3, 2000)),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert_same_rows(
        collect_rows(groups_df, "doc_id", "group_id"), [(1, 1), (2, 1), (3, 3)]
    )


def test_orients_pairs_toward_high_degree_node_regardless_of_id(spark):
    star_edges = [(min(n, 50), max(n, 50)) for n in range(100) if n != 50]
    pairs_df = spark.createDataFrame([*star_edges, (200, 201)], "a long, b long")
    expected = [(n, 50) for n in range(100) if n != 50]
    assert_same_rows(
        collect_rows(prefix_join.orient_pairs_by_degree(pairs_df)),
        [*expected, (200, 201)],
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    rows = [(n, generate_text(n % 9, 60)) for n in range(12)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(collect_rows(deduplicated_df, "doc_id", "text"), rows[:9])


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(30, 200)
    other_text = generate_text(31, 200)
    expected = [
        (2, text),
        (2, generate_text(32, 99)),
        (None, other_text),
        (8, None),
        (9, None),
    ]
    duplicates = [(2, text), (5, f"{text} More."), (None, text), (None, other_text)]
    docs = documents(spark, expected + duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(collect_rows(deduplicated_df, "doc_id", "text"), expected)


def test_shingles_are_shuffled_in_batches(spark, shuffled, monkeypatch):
    monkeypatch.setattr(parcels, "ADDRESS_RECORDS", 10_000)
    rows = [(n, " ".join(f"w{n % 30}x{k}" for k in range(3000 + n))) for n in range(40)]
    metrics = shuffled(
        lambda: collect_rows(drop_near_duplicates(documents(spark, rows)), "doc_id")
    )
    assert_same_rows(metrics.result, [(n,) for n in range(30)])
    assert metrics.rows < 40 * 3000


def test_weakly_similar_texts_are_not_joined_to_every_cluster_member(
    spark, monkeypatch
):
    rng, rows, match_counts = Random(4), [], []
    for doc_id in range(300):
        words = [f"w{n}" for n in range(204)]
        for pos in rng.sample(range(5, 200, 5), 1 if doc_id < 150 else 6):
            words[pos] = f"own{doc_id}"
        rows.append((doc_id, " ".join(words)))
    original_candidates = near_duplicates.candidates

    def spy_candidates(matches_df, *args):
        match_counts.append(matches_df.count())
        return original_candidates(matches_df, *args)

    monkeypatch.setattr(near_duplicates, "candidates", spy_candidates)
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert_same_rows(collect_rows(groups_df), brute_force_groups(rows, 5, 80))
    assert sum(match_counts) < 30 * len(rows)
