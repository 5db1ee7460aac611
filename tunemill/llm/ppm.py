"""Prediction by partial matching (PPM), with the byte-context trie stored in DataFrames.

A byte is encoded in the longest context in which it was observed. Each longer context first adds an
escape cost, estimated by method D (Howard 1993), and the bytes observed there are excluded from
the shorter contexts. The model is static after training, so a byte's cost depends only on its
n-gram, and the trie lookups for all distinct n-grams run together as joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.llm.additive import EncodedUnits, count_units
from tunemill.llm.words import Words, eight_byte_windows
from tunemill.sources.scratch import materialize

# Sentinel that marks the start and end of every text. UTF-8 never uses this byte.
BOUNDARY_BYTE = 0xFF
ALPHABET_SIZE = 256

# An n-gram must fit in one signed 64-bit integer.
MAX_ORDER = 6


def _extract_byte_ngrams(words: Words, order: int) -> EncodedUnits:
    """Return an n-gram for each text's bytes and end marker, with ``order`` bytes of context."""
    byte_offsets = words.starts[words.offsets]
    text_idx = np.arange(len(byte_offsets))
    stream = np.insert(words.data, np.repeat(byte_offsets, order), BOUNDARY_BYTE)
    ngrams = eight_byte_windows(stream, ">")[: len(stream) - 1] >> 8 * (7 - order)
    # The first boundary byte after a text is its end marker. The rest pad the next text's context.
    padding = (byte_offsets + order * (text_idx - 1))[1:, None] + np.arange(1, order)
    unpadded = np.delete(ngrams, padding.ravel())[: byte_offsets[-1] + text_idx[-1]]
    encoded = pa.array(unpadded.view(np.int64)).dictionary_encode()
    return EncodedUnits(
        encoded.indices.to_numpy(), encoded.dictionary, byte_offsets + text_idx
    )


def _last_bytes(ngram_col: str, num_bytes: Column) -> Column:
    modulus = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * num_bytes)
    return F.col(ngram_col).bitwiseAND(modulus - 1)


def _explode_context_depths(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode to one row per context length (``depth``); ``path`` is that context plus the byte."""
    exploded = ngrams.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
    return exploded.withColumn("path", _last_bytes("unit", F.col("depth") + 1))


@dataclass(frozen=True)
class PpmModel:
    """The trie of all contexts up to ``order`` bytes.

    ``edges`` has the ``count`` of each byte after each context. ``nodes`` has each context's
    ``total`` count, its number of distinct next bytes (``kinds``), and the total count of those
    bytes in the next shorter context (``excluded``).
    """

    order: int
    counts: DataFrame
    edges: DataFrame
    nodes: DataFrame

    def splitter(self) -> Callable[[Words], EncodedUnits]:
        """Return the n-gram extractor.

        A text is encoded as its lower-cased words, each followed by one space, then an end marker.
        """
        return partial(_extract_byte_ngrams, order=self.order)

    def values(self, units: DataFrame) -> DataFrame:
        """Return each n-gram with ``n_bytes`` = 1 and its last byte's log probability, ``ppm_log10``."""
        depth_desc_window = Window.partitionBy("unit").orderBy(F.desc("depth"))

        def get_from_longer_context(column: str) -> Column:
            return F.zeroifnull(F.lag(column).over(depth_desc_window))

        # A byte observed in a context is also observed in its suffix, so excluding the bytes of
        # the next longer context excludes those of all longer ones.
        visited = (
            _explode_context_depths(units, self.order)
            .join(self.edges, ["depth", "path"], "left")
            .withColumn("context", F.shiftright("path", 8))
            .join(self.nodes, ["depth", "context"], "left")
            .withColumns(
                {
                    "reached": get_from_longer_context("count") == 0,
                    "open_total": F.zeroifnull("total")
                    - get_from_longer_context("excluded"),
                    "open_kinds": F.zeroifnull("kinds")
                    - get_from_longer_context("kinds"),
                }
            )
            .filter("reached")
        )
        escape_prob = F.coalesce(
            F.try_divide(F.col("open_kinds") / 2, "open_total"), F.lit(1.0)
        )
        prob = (
            F.when(F.col("count") > 0, (F.col("count") - 0.5) / F.col("open_total"))
            .when(F.col("depth") > 0, escape_prob)
            .otherwise(escape_prob / (ALPHABET_SIZE - F.zeroifnull("kinds")))
        )
        log_probs = visited.groupBy("unit").agg(F.sum(F.log10(prob)).alias("ppm_log10"))
        return log_probs.withColumn("n_bytes", F.lit(1.0))


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Build the trie from every byte of every ``text``, without pruning.

    Null texts are treated as empty, and duplicates are counted each time. An empty corpus gives a
    uniform distribution over bytes. Score texts with ``additive.score_texts``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    counts = materialize(
        count_units(docs, partial(_extract_byte_ngrams, order=order), "long")
    )
    edges = materialize(
        _explode_context_depths(counts, order)
        .groupBy("depth", "path")
        .agg(F.sum("count").alias("count"))
    )
    suffix_counts = edges.selectExpr(
        "depth + 1 AS depth", "path AS suffix", "count AS shorter_count"
    )
    nodes = (
        edges.withColumn("suffix", _last_bytes("path", F.col("depth")))
        .join(suffix_counts, ["depth", "suffix"], "left")
        .groupBy("depth", F.shiftright("path", 8).alias("context"))
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
            F.sum("shorter_count").alias("excluded"),
        )
    )
    return PpmModel(order, counts, edges, materialize(nodes))


def bits_per_byte() -> Column:
    """Return a scored text's code length in bits per byte, which is comparable across lengths."""
    return -F.col("ppm_log10") * math.log2(10) / F.col("n_bytes")
