"""Tests for the label model on simulated votes and the toxicity classifier on unseen documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tunemill.llm import queries
from tunemill.llm.label_model import fit_label_model
from tunemill.llm.toxicity import (
    MANUAL_LABELING_FUNCTIONS,
    score_toxicity,
    train_toxicity,
    compute_vote_bitmask,
)


def test_label_model_learns_accuracies_and_correlations_without_labels(spark):
    rng = np.random.default_rng(2)
    y_true = rng.random(40_000) < 0.2
    false_positive_rates = np.array([0.02, 0.05, 0.01, 0.2, 0.3])
    recalls = np.array([0.8, 0.7, 0.5, 0.7, 0.3])
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], recalls, false_positive_rates
    )
    # The last two labeling functions duplicate the noisy fourth one.
    votes = votes[:, [0, 1, 2, 3, 4, 3, 3]].astype(int)
    masks = (votes @ (1 << np.arange(7))).tolist()
    votes_df = spark.createDataFrame(
        [(mask, None) for mask in masks], "votes long, label int"
    )
    model = fit_label_model(votes_df, 7)
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    expected = np.column_stack([1 - false_positive_rates, recalls])
    assert model.accuracies[:5] == pytest.approx(expected, abs=0.05)
    assert model.correlations[3, 5] > 0.95 and abs(model.correlations[0, 3]) < 0.05
    assert model.posteriors(np.array([[0, 0, 0, 1, 0, 1, 1]])) < 0.1
    spark_posteriors = collect_rows(
        votes_df.limit(50).select(model.posterior(F.col("votes")))
    )
    assert np.ravel(spark_posteriors) == pytest.approx(model.posteriors(votes[:50]))


def test_manual_labeling_functions_match_whole_words_only(spark):
    # Synthetic toxic examples.
    expected_by_text = {
        "What an “IDIOT”.": ["name_calling"],
        "You are so stupid": ["contempt", "personal_attack"],
        "I will hurt you": ["threat"],
        "An idiom about trashing the skill youth have.": [],
    }
    votes_df = documents(spark, enumerate(expected_by_text)).select(
        "text", compute_vote_bitmask(MANUAL_LABELING_FUNCTIONS)
    )
    assert expected_by_text == {
        text: [
            lf.name
            for bit, lf in enumerate(MANUAL_LABELING_FUNCTIONS)
            if votes >> bit & 1
        ]
        for text, votes in collect_rows(votes_df)
    }


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    rng = Random(4)

    def generate_toxic_text() -> str:
        # Synthetic text; "grelk" does not appear in any lexicon.
        lexicon_words = [
            word for word in ("moron", "pathetic", "bastard") if rng.random() < 0.75
        ]
        return " ".join([*lexicon_words, "grelk grelk"])

    rows = [
        (n, f"{generate_text(n, 80)} {generate_toxic_text() if n % 5 == 0 else ''}")
        for n in range(100, 700)
    ]
    empty_labels_df = spark.createDataFrame([], "doc_id long, label int")
    model = train_toxicity(documents(spark, [*rows, *EDGE_CASE_ROWS]), empty_labels_df)
    eval_rows = [
        (20, generate_text(20, 80)),
        (21, f"{generate_text(21, 80)} grelk grelk grelk"),
        *EDGE_CASE_ROWS,
    ]
    scores = collect_rows(score_toxicity(documents(spark, eval_rows), model))
    assert len(scores) == len(eval_rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [21]


def test_classifier_meets_recall_and_precision_thresholds_on_holdout(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    predictions = collect_rows(queries.toxicity_scores(spark, medium_dir))
    assert all(predicted == (score >= 0.7) for *_, score, predicted in predictions)
    holdout_pairs = [
        (labels[row[0]], row[3]) for row in predictions if row[1] and row[0] in labels
    ]
    y_true, y_pred = np.array(holdout_pairs, bool).T
    assert y_pred[y_true].mean() >= 0.9 and y_true[y_pred].mean() >= 0.95
