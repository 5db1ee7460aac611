"""Test Bradley-Terry model fitting, cutoff selection and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tunemill.llm import queries
from tunemill.llm.quality_ranking import (
    FEATURES,
    fit_bradley_terry,
    build_preference_pairs,
    find_quantile_cutoff,
    rank_quality,
)


def test_held_out_documents_are_classified_correctly(spark, small_dir):
    labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    scored_rows = collect_rows(queries.quality_scores(spark, small_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored_rows
    )
    held_out = [
        (labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in held_out
                    if true_label == label
                ]
            )
            >= 0.9
        )


def test_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    true_weights = rng.normal(size=len(FEATURES))
    features_a, features_b = rng.random((2, 6000, len(FEATURES)))
    a_wins = rng.random(6000) < 1 / (
        1 + np.exp((features_b - features_a) @ true_weights)
    )
    rows = [
        (a, b) if a_won else (b, a)
        for a, b, a_won in zip(features_a.tolist(), features_b.tolist(), a_wins)
    ]
    pairs_df = spark.createDataFrame(rows, "better array<double>, worse array<double>")
    assert fit_bradley_terry(pairs_df).weights == pytest.approx(true_weights, abs=0.3)


def test_pair_count_scales_linearly_with_examples(spark):
    examples_df = spark.range(3000).selectExpr(
        "array(float(least(id, 2000))) AS features", "least(id, 2000) % 4 > 0 AS good"
    )
    pairs = collect_rows(build_preference_pairs(examples_df, deals=2))
    assert 2000 < len(pairs) < 4000
    assert all(better[0] % 4 and not worse[0] % 4 for better, worse in pairs)


def test_cutoff_is_quantile_of_full_corpus(spark):
    corpus_df = spark.range(100).selectExpr("double(id) AS strength")
    examples_df = spark.createDataFrame(
        [(10.0, False), (31.0, True)], "strength double, good boolean"
    )
    assert find_quantile_cutoff(corpus_df, examples_df, 0.75).strength == pytest.approx(
        74.5, abs=0.01
    )
    assert find_quantile_cutoff(corpus_df, examples_df).quantile == 0.21


@pytest.mark.parametrize(
    "labels",
    [
        [(20, 1), (20, 1), (21, 1), (10, 0), (7, 0), (4, None), (None, 1), (99, 0)],
        [(20, 1)],
        [],
    ],
    ids=["both kinds", "one kind", "none"],
)
def test_scores_all_edge_case_rows(spark, labels):
    rows = [*EDGE_CASE_ROWS, (20, generate_text(20, 100)), (21, generate_text(21, 300))]
    labels_df = spark.createDataFrame(labels, "doc_id long, label int")
    scored_rows = collect_rows(
        rank_quality(documents(spark, rows), labels_df), "doc_id", "score"
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert scores[1] == scores[2]
    assert len(labels) < 2 or scores[10] < 0.5 < scores[21]
