"""Tests for vectorized tokenization (against regexes) and the shared sampling and filtering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.comparing import collect_rows
from tests.llm.samples import words_of
from tunemill.llm import bloom, fitting
from tunemill.llm.batches import iter_slices
from tunemill.llm.words import ALPHANUMERIC, Words

text_batches = strategies.lists(
    strategies.text("aB é\n.\x00 \U0001f3a7", max_size=40), min_size=1
)


@settings(database=None, deadline=None)
@given(text_batches)
def test_words_and_shingle_sets_match_python_reference(texts):
    sliced_array = pa.array(["cut off", *texts])[1:]
    words = Words(sliced_array)
    codes, vocabulary = words.coded()
    assert vocabulary.take(codes).to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    hashes, offsets = words.shingle_sets(3)
    expected_shingles = [
        {tuple(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))}
        for tokens in map(words_of, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected_shingles))
    assert len(set(hashes)) == len(set().union(*expected_shingles))
    expected_counts = [
        len(words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")) for text in texts
    ]
    assert Words(sliced_array, ALPHANUMERIC).counts.tolist() == expected_counts


def test_long_word_hashes_depend_on_every_character():
    variants = {
        "a" * n + char + "a" * m
        for n in range(30)
        for m in range(30)
        for char in "ab\0"
    }
    assert len(set(Words(pa.array([" ".join(variants)])).hashes)) == len(variants)


def test_slices_cover_all_rows_within_size_and_row_limits():
    batches = iter_slices(np.array([4, 4, 30, 0, 0, 0, 0, 9]), max_size=10, max_rows=3)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


def test_sample_is_bounded_per_stratum_and_ignores_duplicates_and_partitioning(spark):
    input_df = spark.range(3000).selectExpr(
        "if(id < 2000, 0, id) AS id", "id < 2002 AS kind"
    )
    sample, repartitioned_sample = (
        sorted(collect_rows(fitting.bounded_sample(df, 20, ["id"], stratum="kind")))
        for df in (input_df, input_df.union(input_df).repartition(5))
    )
    assert sample == repartitioned_sample and len(sample) == 23
    assert sample[:3] == [(0, True), (2000, True), (2001, True)]
    with pytest.raises(ValueError, match="more than"):
        fitting.bounded_sample(input_df, 20, ["id"], stratum="id")


def test_overloaded_bloom_filter_respects_size_cap_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BITS", 1 << 16)
    keys_df = spark.range(20_000).selectExpr("xxhash64(id)")
    bloom_filter = bloom.broadcast_bloom_filter(keys_df, 20_000).value
    assert len(bloom_filter.bits) == 1 << 13
    assert len(bloom_filter.matches(np.array(collect_rows(keys_df)).ravel())) == 20_000
    assert (
        len(
            bloom_filter.matches(
                np.random.default_rng(1).integers(-(2**63), 2**63, 1000)
            )
        )
        < 300
    )
