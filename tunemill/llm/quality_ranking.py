"""A Bradley-Terry quality model: fit on pairwise preferences, then threshold at a corpus quantile.

A document's *strength* is a weighted sum of its features, and the probability that one document is
preferred to another is the sigmoid of the difference of their strengths.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.batches import matrix_to_list_array, apply_text_udf, sum_segments
from tunemill.llm.fitting import (
    LinearModel,
    to_matrix,
    bounded_sample,
    fit_logistic,
    sigmoid,
)
from tunemill.llm.words import Words
from tunemill.sources.scratch import materialize, materialize_with_metrics

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = {
    "letters": rb"[a-z\x80-\xFF]",
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "full_stops": rb"\.",
    "commas": rb"[,;:]",
    "exclamations": rb"[!?]",
    "symbols": rb"[#*$%&@^~=+_\\]",
    "separators": rb"[|/]",
    "brackets": rb"[<>{}\[\]]",
    "line_breaks": rb"\n",
}
WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)
FEATURES = (
    *BYTE_CLASSES,
    *WORD_RATIO_FEATURES,
    "repeated_lines",
    "word_length",
    "length",
    "brevity",
)

# Bin width of the strength histogram used to find a quantile. All features are bounded, so the
# number of bins does not grow with the corpus.
STRENGTH_BIN_WIDTH = 0.01

_BYTE_CLASS_MATRIX = np.array(
    [
        [bool(re.match(pattern, bytes([b]))) for pattern in BYTE_CLASSES.values()]
        for b in range(256)
    ],
    float,
)


def _compute_features(texts: pa.Array) -> pa.Array:
    text_bytes = texts.cast(pa.binary()).to_pylist()
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in text_bytes
    ]
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
    lines_per_text = (text.split(b"\n") for text in text_bytes)

    words = Words(texts)
    word_counts = np.maximum(words.counts, 1)
    lengths = np.diff(words.starts) - 1
    is_adjacent_repeat = (words.hashes == np.roll(words.hashes, -1)) & (
        words.remaining > 1
    )
    flag_counts = [
        sum_segments(flag, words.offsets)
        for flag in (lengths <= 3, lengths > 20, is_adjacent_repeat)
    ]
    repeat_counts = [
        np.maximum(words.counts - width + 1 - np.diff(words.shingle_sets(width)[1]), 0)
        for width in (1, 3)
    ]
    ratios = np.column_stack(
        [
            np.array(byte_counts) @ _BYTE_CLASS_MATRIX / sizes[:, None],
            np.column_stack([*flag_counts, *repeat_counts]) / word_counts[:, None],
            [1 - len(set(lines)) / len(lines) for lines in lines_per_text],
        ]
    )
    length_features = [
        np.log1p(sizes / word_counts),
        np.log(word_counts),
        1 / np.sqrt(word_counts),
    ]
    return matrix_to_list_array(
        np.column_stack([np.sqrt(ratios), *length_features]).astype(np.float32)
    )


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``features`` of each full ``text``, in the order of ``FEATURES``."""
    return docs.select(
        "doc_id", apply_text_udf(_compute_features, "array<float>").alias("features")
    )


def build_preference_pairs(examples: DataFrame, deals: int = 4) -> DataFrame:
    """Pair ``better`` and ``worse`` features from ``examples`` (``features``, boolean ``good``).

    Each of ``deals`` rounds hashes the examples into as many buckets as the minority class has rows,
    and joins within buckets. This gives about ``deals`` pairs per example and avoids a cross join.
    """
    distinct, metrics = materialize_with_metrics(
        examples.distinct(), good=F.count_if("good")
    )
    num_buckets = max(1, min(metrics["good"], metrics["rows"] - metrics["good"]))
    bucketed = distinct.withColumn(
        "deal", F.explode(F.lit(list(range(deals))))
    ).withColumn("table", F.pmod(F.xxhash64("features", "deal"), F.lit(num_buckets)))
    better = bucketed.filter("good").select(
        "deal", "table", F.col("features").alias("better")
    )
    worse = bucketed.filter("NOT good").select(
        "deal", "table", F.col("features").alias("worse")
    )
    return better.join(worse, ["deal", "table"]).select("better", "worse")


def fit_bradley_terry(
    pairs: DataFrame, max_pairs: int = 50_000, ridge: float = 1.0
) -> LinearModel:
    """Fit feature weights that rank ``better`` above ``worse``, on at most ``max_pairs`` pairs."""
    feature_diffs = pairs.select(
        F.zip_with("better", "worse", lambda a, b: a - b).alias("gap")
    )
    sample = bounded_sample(materialize(feature_diffs), max_pairs, ["gap"]).toArrow()
    diff_matrix = to_matrix(sample["gap"], len(FEATURES))
    return fit_logistic(diff_matrix, np.ones(len(diff_matrix)), ridge, with_bias=False)


@dataclass(frozen=True)
class QualityCutoff:
    """A strength threshold and the fraction of the corpus below it."""

    strength: float
    quantile: float


def find_quantile_cutoff(
    corpus: DataFrame, examples: DataFrame, quantile: float | None = None
) -> QualityCutoff:
    """Return the cutoff nearest to a quantile of the corpus's ``strength``. Ties are never split.

    Defaults to the quantile that misclassifies the fewest ``examples`` (``strength``, ``good``).
    """
    strength_bin = F.floor(F.col("strength") / STRENGTH_BIN_WIDTH).alias("step")
    combined = corpus.select(strength_bin, F.lit(None).alias("good")).union(
        examples.select(strength_bin, "good")
    )
    conditions = F.col("good").isNull(), F.col("good"), ~F.col("good")
    histogram = sorted(
        combined.groupBy("step").agg(*map(F.count_if, conditions)).collect()
    )
    if not histogram:
        return QualityCutoff(0.0, 0.0)
    bins = np.array(histogram)[:, 0]
    cutoffs = np.concatenate([bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1])
    docs_below, good_below, bad_below = np.cumsum(
        [(0, 0, 0), *(row[1:] for row in histogram)], axis=0
    ).T
    quantiles = docs_below / max(docs_below[-1], 1)
    errors = (
        good_below + bad_below[-1] - bad_below
        if quantile is None
        else np.abs(quantiles - quantile)
    )
    minima = np.flatnonzero(errors == errors.min())
    best_idx = minima[
        np.argmin(
            np.abs(cutoffs[minima] - (cutoffs[minima[0]] + cutoffs[minima[-1]]) / 2)
        )
    ]
    return QualityCutoff(
        float(cutoffs[best_idx] * STRENGTH_BIN_WIDTH), float(quantiles[best_idx])
    )


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_pairs: int = 50_000,
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) with a model trained on ``labels``.

    ``labels`` has ``doc_id`` and ``label``; a document labelled 1 is preferred to one labelled 0,
    and other values are ignored. Training uses at most ``max_pairs`` preference pairs. The result
    has ``doc_id``, ``strength``, ``score`` and ``cut_quantile``. The score is the probability of
    being preferred to a document exactly at the cutoff, so scores of 0.5 or more pass the cutoff.

    Null texts are treated as empty. Rows with null or duplicate ids are each scored, and identical
    texts get the same score. Unless both classes are labelled, all strengths are 0.
    """
    features = materialize(extract_quality_features(docs))
    binary_labels = (
        labels.filter("label IN (0, 1)")
        .selectExpr("doc_id", "label = 1 AS good")
        .distinct()
    )
    examples = materialize(
        features.join(materialize(binary_labels), "doc_id").select("features", "good")
    )
    model = fit_bradley_terry(build_preference_pairs(examples), max_pairs)
    strength = model.apply(F.col("features")).alias("strength")
    corpus = features.select("doc_id", strength)
    cutoff = find_quantile_cutoff(corpus, examples.select(strength, "good"), quantile)
    score = sigmoid(F.col("strength") - cutoff.strength)
    return corpus.withColumns({"score": score, "cut_quantile": F.lit(cutoff.quantile)})
