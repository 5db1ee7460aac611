"""Test language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tunemill.llm import queries
from tunemill.llm.languages import (
    drop_unidentified_languages,
    identify_languages,
    train_language_identifier,
)

# Synthetic languages; the first is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("one", "ta re mi lo sun ver an del"),
    ("one", "та ре ми ло сун вер ан дел"),
    ("two", "kö ghu psy ück wyx bäz oph"),
]
UNKNOWN_LANGUAGE_TEXT = generate_text(1, 100, "αβ γδ εζ ηθ ικ λμ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 20 + n, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES
        for n in range(120)
    ]
    mislabeled_rows = [
        (n, generate_text(-n, 90, LANGUAGE_SYLLABLES[2][1]), "one")
        for n in range(200, 240)
    ]
    edge_cases = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (1, None, "one"),
        (2, "123", "digits"),
    ]
    return train_language_identifier(
        documents(spark, [*rows, *mislabeled_rows, *edge_cases], ", lang string")
    )


def test_identifies_each_script_despite_label_noise(spark, model):
    rows = [
        (k, generate_text(900 + n, 5 + 9 * n, s[1]))
        for k, s in enumerate(LANGUAGE_SYLLABLES)
        for n in range(20)
    ]
    result_df = identify_languages(documents(spark, rows), model)
    assert set(collect_rows(result_df, "doc_id", "language", "rejected")) == {
        (doc_id, lang, False) for doc_id, (lang, _) in enumerate(LANGUAGE_SYLLABLES)
    }
    assert list(model.languages).count("one") >= 2 and "digits" not in model.languages


def test_rejects_unknown_languages_and_marks_only_letterless_text_undetermined(
    spark, model
):
    predictions = collect_rows(
        identify_languages(
            documents(spark, [*EDGE_CASE_ROWS, (50, UNKNOWN_LANGUAGE_TEXT)]), model
        )
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert {row[0] for row in predictions if row[1:] == ("und", 0, True)} == {
        1,
        2,
        3,
        7,
        None,
    }
    assert sum(row[1] == "und" for row in predictions) == 5
    docs = documents(
        spark, [(1, None), (2, UNKNOWN_LANGUAGE_TEXT), (3, generate_text(77, 60))]
    )
    filtered_df = drop_unidentified_languages(docs, model)
    assert filtered_df.dtypes == docs.dtypes and collect_rows(
        filtered_df, "doc_id"
    ) == [(3,)]


def test_untrained_model_rejects_only_letterless_text(spark):
    docs = documents(spark, [(1, "Some text.", None), (2, "42", "en")], ", lang string")
    result_df = identify_languages(docs, train_language_identifier(docs))
    assert sorted(collect_rows(result_df)) == [
        (1, "und", 0, False),
        (2, "und", 0, True),
    ]


def test_identifies_language_of_held_out_documents(spark, small_dir):
    languages = dict(read_table_rows(small_dir, "documents", "doc_id", "lang"))
    held_out_rows = [
        row
        for row in collect_rows(queries.document_languages(spark, small_dir))
        if row[1]
    ]
    assert np.mean([row[2] == languages[row[0]] for row in held_out_rows]) >= 0.99
    assert np.mean([row[4] for row in held_out_rows]) <= 0.02
