"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed byte n-grams. Texts are clustered
per language, so different scripts and styles get their own centroids. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is
far below the expected value for comparable texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.batches import (
    broadcast_object,
    matrix_to_list_array,
    apply_text_udf,
    to_struct_array,
    iter_text_slices,
)
from tunemill.llm.columns import sanitize_text
from tunemill.llm.fitting import to_matrix, bounded_sample
from tunemill.llm.words import ALPHABETIC, SPACE, Words

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"

BYTE_NGRAM_SIZES = (1, 2, 3, 4)
DIMENSION_BITS = 14
DIMENSIONS = 1 << DIMENSION_BITS

# Scores are compared among texts of similar length: bucket n covers [2^n, 2^(n+1)) bytes.
NUM_LENGTH_BUCKETS = 32

# With fewer texts, a centroid would overfit them rather than represent their language.
TEXTS_PER_CENTROID = 20

# Centroids with at least this cosine similarity are treated as near-duplicates.
DUPLICATE_CENTROID_COSINE = 0.9

_MAX_MATRIX_ROWS = 128


def _count_hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram counts of each text's lowercased words, and its length bucket."""
    words = Words(pc.utf8_lower(texts), ALPHABETIC)
    byte_offsets = words.starts[words.offsets]
    sizes = np.diff(byte_offsets)
    ngrams = np.zeros(len(words.data), np.uint32)
    feature_ids = np.empty((len(ngrams), len(BYTE_NGRAM_SIZES)), np.uint16)
    shifted_bytes = words.data
    for column, length in enumerate(BYTE_NGRAM_SIZES):
        ngrams |= shifted_bytes.astype(np.uint32) << 8 * (length - 1)
        feature_ids[:, column] = (ngrams * 0x9E3779B1) >> (32 - DIMENSION_BITS)
        shifted_bytes = np.roll(shifted_bytes, 1)
        shifted_bytes[byte_offsets[:-1][sizes > 0]] = SPACE
    counts = np.empty((len(texts), DIMENSIONS), np.float32)
    for row, (start, stop) in enumerate(zip(byte_offsets, byte_offsets[1:])):
        counts[row] = np.bincount(feature_ids[start:stop].ravel(), minlength=DIMENSIONS)
    return counts, np.log2(np.maximum(sizes, 1)).astype(np.int64)


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-12)[:, None]


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors and length buckets.

    Square-root scaling of the counts prevents a repeated word from dominating.
    """
    counts, buckets = _count_hashed_ngrams(texts)
    return _l2_normalize_rows(np.sqrt(counts, out=counts) * idf), buckets


def _fit_spherical_kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm on the unit sphere until the objective stops improving."""
    centroids, objective = vectors[:n_clusters], -1.0
    while True:
        assignments = np.eye(len(centroids), dtype=np.float32)[
            (vectors @ centroids.T).argmax(1)
        ]
        sums = assignments.T[assignments.any(0)] @ vectors
        centroids = _l2_normalize_rows(sums)
        prev_objective = objective
        objective = np.linalg.norm(sums, axis=1).sum()
        if objective <= prev_objective + 1e-4:
            return centroids


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized ``centroids`` and their ``languages``.

    ``usual[centroid, bucket]`` is the expected cosine similarity for that language and text length.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    usual: np.ndarray

    def verdict(self, spark: SparkSession, tolerance: float = 0.5) -> Column:
        """Return a prediction struct for the ``text`` column; see ``identify_languages``."""
        broadcast_model = broadcast_object(spark, self)

        def classify(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            vectors, buckets = _compute_tfidf_vectors(texts, model.idf)
            similarities = vectors @ model.centroids.T
            nearest = similarities.argmax(1)
            has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            score = np.clip(similarities.max(1), 0, 1).astype(np.float64) * has_letter
            language = np.where(
                has_letter, model.languages[nearest], UNDETERMINED_LANGUAGE
            )
            return to_struct_array(
                language=pa.array(language, pa.string()),
                score=score,
                rejected=~has_letter
                | (score < (1 - tolerance) * model.usual[nearest, buckets]),
                centroid=nearest,
                band=buckets,
            )

        schema = (
            "language string, score double, rejected boolean, centroid long, band long"
        )
        return apply_text_udf(classify, schema, max_rows=_MAX_MATRIX_ROWS)


def _compute_idf(examples: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature over all examples."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freq = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _MAX_MATRIX_ROWS):
                counts, _ = _count_hashed_ngrams(batch["text"][rows])
                doc_freq += np.append((counts > 0).sum(0, dtype=np.int32), len(counts))
        feature_ids = np.flatnonzero(doc_freq)
        yield pa.record_batch({"cell": feature_ids, "texts": doc_freq[feature_ids]})

    partial_counts = examples.select("text").mapInArrow(
        compute_partial_counts, "cell long, texts long"
    )
    doc_freq = np.zeros(DIMENSIONS + 1)
    for feature_id, doc_count in partial_counts.groupBy("cell").sum("texts").collect():
        doc_freq[feature_id] = doc_count
    return (np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1])) + 1).astype(np.float32)


def _fit_language_centroids(
    sample: DataFrame, idf: np.ndarray, max_clusters: int
) -> pa.Table:
    """Cluster a bounded sample, one task per language, and return ``lang`` and ``centroid``."""

    def fit_centroids(group: pa.Table) -> pa.Table:
        texts = group.sort_by("ticket")["text"].combine_chunks()
        vectors = np.vstack(
            [
                _compute_tfidf_vectors(texts[r], idf)[0]
                for r in iter_text_slices(texts, _MAX_MATRIX_ROWS)
            ]
        )
        n_clusters = min(max_clusters, max(1, len(texts) // TEXTS_PER_CENTROID))
        centroids = matrix_to_list_array(_fit_spherical_kmeans(vectors, n_clusters))
        return pa.table(
            {"lang": group["lang"][: len(centroids)], "centroid": centroids}
        )

    by_language = sample.withColumn("ticket", F.xxhash64("text")).groupBy("lang")
    centroids_df = by_language.applyInArrow(
        fit_centroids, "lang string, centroid array<float>"
    )
    return centroids_df.toArrow().sort_by("lang")


def _calibrate_model(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    """Estimate expected similarities from all examples and drop centroids of mislabelled texts.

    A centroid is dropped if most texts assigned to it and its near-duplicates belong to other
    languages. Every language keeps its highest-purity centroid.
    """
    predictions = examples.select(
        "lang", model.verdict(examples.sparkSession).alias("verdict")
    )
    is_correct = F.col("lang") == F.col("verdict.language")
    stats_df = predictions.groupBy("verdict.centroid", "verdict.band").agg(
        F.count("*"),
        F.count_if(is_correct),
        F.sum(F.when(is_correct, F.col("verdict.score")).otherwise(0)),
    )
    stats = np.zeros((3, *model.usual.shape))
    for centroid, bucket, *metrics in stats_df.collect():
        stats[:, centroid, bucket] = metrics
    assigned_counts, correct_counts, score_sums = stats
    is_duplicate = model.centroids @ model.centroids.T >= DUPLICATE_CENTROID_COSINE
    is_same_lang_duplicate = is_duplicate & (
        model.languages[:, None] == model.languages
    )
    purity = (
        is_same_lang_duplicate
        @ correct_counts.sum(1)
        / np.maximum(is_duplicate @ assigned_counts.sum(1), 1)
    )
    expected_scores = np.zeros_like(model.usual)
    keep_mask = purity >= 0.5
    for language in set(model.languages):
        centroid_ids = np.flatnonzero(model.languages == language)
        keep_mask[centroid_ids[purity[centroid_ids].argmax()]] = True
        bucket_counts = correct_counts[centroid_ids].sum(0)
        if len(buckets := np.flatnonzero(bucket_counts)):
            mean_scores = (
                score_sums[centroid_ids].sum(0)[buckets] / bucket_counts[buckets]
            )
            # Below the shortest examples, similarity scales with the square root of the length.
            scale = 2.0 ** (
                np.minimum(np.arange(NUM_LENGTH_BUCKETS) - buckets[0], 0) / 2
            )
            expected_scores[centroid_ids] = (
                np.interp(np.arange(NUM_LENGTH_BUCKETS), buckets, mean_scores) * scale
            )
    return LanguageModel(
        model.idf,
        model.centroids[keep_mask],
        model.languages[keep_mask],
        expected_scores[keep_mask],
    )


def train_language_identifier(
    docs: DataFrame, max_clusters: int = 4, texts_per_language: int = 500
) -> LanguageModel:
    """Train on the rows of ``docs`` that have a non-null ``lang`` and a letter in ``text``.

    Up to ``max_clusters`` centroids are fitted on at most ``texts_per_language`` distinct texts per
    language. Document frequencies and rejection thresholds use all examples. The model is
    broadcast, so more than ``fitting.MAX_STRATA`` languages raise ``ValueError``. With no examples,
    the model labels every text as undetermined and rejects only those without a letter.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    examples = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    sample = bounded_sample(examples, texts_per_language, ["text"], stratum="lang")
    idf = _compute_idf(examples)
    centroid_table = _fit_language_centroids(sample, idf, max_clusters)
    untrained = LanguageModel(
        idf,
        np.zeros((1, DIMENSIONS), np.float32),
        np.array([UNDETERMINED_LANGUAGE], object),
        np.zeros((max(len(centroid_table), 1), NUM_LENGTH_BUCKETS)),
    )
    if not len(centroid_table):
        return untrained
    centroids = to_matrix(centroid_table["centroid"], DIMENSIONS).astype(np.float32)
    languages = np.array(centroid_table["lang"].to_pylist(), object)
    return _calibrate_model(
        replace(untrained, centroids=centroids, languages=languages), examples
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``score`` and ``rejected`` for each row of ``docs``.

    The score is the cosine similarity between the full ``text`` and the nearest centroid, with ties
    broken alphabetically by language. A text is rejected if its score is below ``1 - tolerance``
    times the expected score for its language and length. A text that is null or has no letters is
    labelled ``und``, scores 0 and is rejected. Ids pass through unchanged.
    """
    predictions = docs.select(
        "doc_id", model.verdict(docs.sparkSession, tolerance).alias("verdict")
    )
    return predictions.select(
        "doc_id", "verdict.language", "verdict.score", "verdict.rejected"
    )


def drop_unidentified_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Drop rows of ``docs`` that ``identify_languages`` rejects; other rows are unchanged."""
    return docs.filter(~model.verdict(docs.sparkSession, tolerance)["rejected"])
