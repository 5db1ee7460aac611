"""Test PPM and unigram scores against reference implementations."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    words_of,
)
from tunemill.llm import queries
from tunemill.llm.additive import score_texts
from tunemill.llm.ppm import train_ppm


def coded(text: str | None, order: int) -> list[tuple[bytes, int]]:
    stream = (
        b"\xff" * order
        + "".join(f"{word} " for word in words_of(text)).encode()
        + b"\xff"
    )
    return [(stream[n - order : n], stream[n]) for n in range(order, len(stream))]


def build_reference_ppm(training_texts: list[str | None], order: int):
    """Build a textbook PPM scorer that tracks excluded symbols in an explicit set."""
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in training_texts for pair in coded(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1

    @cache
    def compute_probability(context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                s: n for s, n in trie[context[start:]].items() if s not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * (2 * counts[symbol] - 1) / (2 * sum(counts.values()))
                )
            if counts:
                escape_prob *= len(counts) / (2 * sum(counts.values()))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: math.fsum(
        math.log10(compute_probability(*pair)) for pair in coded(text, order)
    )


@pytest.mark.parametrize(("order", "broadcast_units"), [(1, 1000), (4, 60), (6, 0)])
def test_ppm_scores_match_reference_regardless_of_broadcast_size(
    spark, order, broadcast_units
):
    training_texts = [
        generate_text(7, 400),
        generate_text(7, 400),
        "abracadabra École",
        None,
    ]
    model = train_ppm(documents(spark, enumerate(training_texts)), order)
    result_df = score_texts(
        documents(spark, EDGE_CASE_ROWS), model, broadcast_units=broadcast_units
    )
    reference_scorer = build_reference_ppm(training_texts, order)
    expected = [
        (doc_id, reference_scorer(text), float(len(coded(text, order))))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_rows(result_df, "doc_id", "ppm_log10", "n_bytes"), expected
    )


@pytest.mark.parametrize(
    "training", [["abracadabra abba"], []], ids=["trained", "untrained"]
)
def test_probabilities_sum_to_one_for_each_context(spark, training):
    model = train_ppm(documents(spark, enumerate(training)), order=2)
    contexts = [
        int.from_bytes(context) for context in (b"ab", b"zb", b"zz", b"\xff\xff")
    ]
    ngrams = [
        (context * 256 + symbol,) for context in contexts for symbol in range(256)
    ]
    log_probs_df = model.values(spark.createDataFrame(ngrams, "unit long"))
    probs_df = log_probs_df.selectExpr(
        "unit DIV 256 AS context", "pow(10, ppm_log10) AS chance"
    )
    totals_by_context = dict(collect_rows(probs_df.groupBy("context").sum("chance")))
    assert totals_by_context == pytest.approx(dict.fromkeys(contexts, 1.0))


def test_unigram_scores_and_ppm_compression_on_sample_documents(spark, small_dir):
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    tokens_by_doc = {doc_id: [*words_of(text), None] for doc_id, text in texts.items()}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not held_out[doc_id]
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]
    actual = collect_rows(queries.text_likelihoods(spark, small_dir))
    assert_same_rows([row[:6] for row in actual], expected)
    assert np.median([row[-1] for row in actual if row[1]]) < 2.5
