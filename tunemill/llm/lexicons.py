"""Count lexicon matches in texts and mine new lexicons from labelled texts.

A *term* is a lower-case word, or a stem such as ``idio*`` that matches any word with that prefix.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tunemill.llm.batches import map_text_batches, sum_segments
from tunemill.llm.words import ALPHANUMERIC, Words
from tunemill.sources.scratch import materialize_with_metrics

STEM_LENGTHS = (4, 5, 7)

# Non-ASCII punctuation to strip from both ends of a word.
STRIP_CHARS = "“”‘’„«»‹›¡¿…–— "

# Cap each text's contribution to a term's count, so that no single text can get a term selected.
MAX_OCCURRENCES_PER_TEXT = 3


def _extract_terms(words: Words) -> tuple[np.ndarray, list[pa.Array]]:
    """Return each word's vocabulary index, and the vocabulary's normalized words and stems."""
    codes, vocabulary = words.coded()
    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, STRIP_CHARS))
    stems = (pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS)
    lengths = pc.utf8_length(normalized)
    wildcard_stems = [
        pc.if_else(
            pc.less(lengths, length), "", pc.binary_join_element_wise(stem, "", "*")
        )
        for length, stem in zip(STEM_LENGTHS, stems)
    ]
    return codes, [normalized, *wildcard_stems]


def count_lexicon_matches(
    words: Words, lexicons: Sequence[Collection[str]]
) -> np.ndarray:
    """For each text and lexicon, count the words that match one of the lexicon's terms."""
    all_terms = sorted({term for lexicon in lexicons for term in lexicon})
    membership = np.array(
        [[term in lexicon for lexicon in lexicons] for term in [*all_terms, None]], bool
    )
    codes, forms = _extract_terms(words)
    term_indices = [
        pc.index_in(form, pa.array(all_terms, pa.string())).fill_null(-1)
        for form in forms
    ]
    is_match = np.logical_or.reduce(
        [membership[indices.to_numpy()] for indices in term_indices]
    )
    hits = np.flatnonzero(is_match.any(1)[codes])
    return sum_segments(is_match[codes[hits]], np.searchsorted(hits, words.offsets))


def _aggregate_term_stats(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"], ALPHANUMERIC)
    codes, forms = _extract_terms(words)
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_codes = (
        terms.indices.to_numpy().astype(np.int64).reshape(len(forms), -1)[:, codes]
    )
    pairs, counts = np.unique(
        term_codes * len(batch) + words.owners, return_counts=True
    )
    term_idx, text_idx = np.divmod(pairs, len(batch))
    counts = np.minimum(counts, MAX_OCCURRENCES_PER_TEXT)
    target = batch["target"].to_numpy()[text_idx]
    weights = {
        "texts": target,
        "inside": counts * target,
        "outside": counts * (1 - target),
    }
    sums = {
        name: np.bincount(term_idx, weight).astype(np.float64)
        for name, weight in weights.items()
    }
    return {"term": terms.dictionary, **sums}


def mine_terms(
    examples: DataFrame,
    max_terms: int = 2000,
    min_texts: float = 2.5,
    min_lift: float = 12.0,
    min_llr: float = 9.0,
) -> list[Row]:
    """Return the terms associated with a high ``target``, as rows of ``term`` and ``lift``.

    ``examples`` has ``text`` and a ``target`` from 0 to 1. A term must occur in ``min_texts``
    positive texts, be ``min_lift`` times as frequent there as elsewhere, and have a log-likelihood
    ratio (Dunning 1993) of at least ``min_llr``. Results are sorted by that ratio, descending.
    """
    schema = "term string, texts double, inside double, outside double"
    typed = examples.select("text", F.col("target").cast("double"))
    sums = (F.sum(name).alias(name) for name in ("texts", "inside", "outside"))
    term_stats, totals = materialize_with_metrics(
        map_text_batches(typed, _aggregate_term_stats, schema)
        .filter("term != ''")
        .groupBy("term")
        .agg(*sums),
        inside=F.sum("inside"),
        outside=F.sum("outside"),
    )
    if not totals["inside"] or not totals["outside"]:
        return []
    pos_count = F.col("inside")
    neg_count = F.col("outside") + 0.5
    expected_rate = (pos_count + neg_count) / (totals["inside"] + totals["outside"])
    llr = pos_count * F.log(
        pos_count / (expected_rate * totals["inside"])
    ) + neg_count * F.log(neg_count / (expected_rate * totals["outside"]))
    lift = (pos_count / totals["inside"]) / (neg_count / totals["outside"])
    meets_thresholds = (
        (F.col("texts") >= min_texts) & (lift >= min_lift) & (llr >= min_llr)
    )
    ranked = (
        term_stats.filter(meets_thresholds)
        .orderBy(F.round(llr, 6).desc(), "term")
        .limit(max_terms)
    )
    return ranked.select("term", lift.alias("lift")).collect()
