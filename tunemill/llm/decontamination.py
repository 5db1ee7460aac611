"""Benchmark contamination detection using a prefix-filtered set containment join.

Each *window* of a benchmark item is a set of shingles, ordered by corpus frequency. A document can
contain the window only if it contains every shingle, so the rarest one is enough as the prefix and
is the only join key. Length and position filters then prune candidates where the window cannot
fit, and the remaining candidates are verified by exact match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.batches import (
    lists,
    map_text_batches,
    apply_text_udf,
    to_struct_array,
)
from tunemill.llm.bloom import BloomFilter, broadcast_bloom_filter
from tunemill.llm.columns import let, document_key
from tunemill.llm.words import ALPHANUMERIC, Words
from tunemill.operators.groups import first_per_key
from tunemill.operators.joins import join_aggregate
from tunemill.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 5

_PROBES_SCHEMA = "n_words long, probes array<struct<shingle: long, at: long, lead: long, around: string>>"


def _build_item_windows(
    items: DataFrame, window_size: int, shingle_width: int
) -> DataFrame:
    """Return a row per window: ``item_id``, ``phrase``, ``size`` in words, ordered ``shingles``."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        sizes = np.minimum(words.counts, window_size)[words.owners]
        starts = np.flatnonzero(words.remaining >= sizes)
        shingle_counts = np.maximum(sizes[starts] - shingle_width + 1, 1)
        shingles = words.shingles(shingle_width)
        window_shingles = [
            shingles[start : start + count]
            for start, count in zip(starts, shingle_counts)
        ]
        windows = to_struct_array(
            phrase=words.phrases(starts, starts + sizes[starts]),
            size=sizes[starts],
            shingles=pa.array(window_shingles, pa.list_(pa.int64())),
        )
        return lists(windows, np.searchsorted(starts, words.offsets))

    windows = apply_text_udf(
        extract_windows,
        "array<struct<phrase: string, size: long, shingles: array<long>>>",
    )
    return items.select("item_id", windows.alias("cut")).select(
        "item_id", F.inline("cut")
    )


def _iter_candidate_shingles(
    words: Words, widths: list[int], bloom_filter: BloomFilter
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the positions and hashes of shingles that pass the Bloom filter."""
    for width in widths:
        shingles = words.shingles(width)
        positions = bloom_filter.matches(shingles)
        positions = positions[words.remaining[positions] >= width]
        yield width, positions, shingles[positions]


def _count_corpus_shingles(
    docs: DataFrame, widths: list[int], bloom_filter: Broadcast
) -> DataFrame:
    """Count corpus occurrences (``uses``) of each ``shingle`` that passes the Bloom filter."""

    def compute_partial_counts(batch: pa.RecordBatch) -> dict:
        candidates = _iter_candidate_shingles(
            Words(batch["text"], ALPHANUMERIC), widths, bloom_filter.value
        )
        shingles, counts = np.unique(
            np.concatenate([c[2] for c in candidates]), return_counts=True
        )
        return {"shingle": shingles, "uses": counts}

    partial_counts = map_text_batches(
        docs.select("text"), compute_partial_counts, "shingle long, uses long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _extract_probes(
    widths: list[int], window_size: int, bloom_filter: Broadcast
) -> Column:
    """Return each text's word count and its candidate prefix shingles with surrounding context."""

    def build_probes(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        candidates = list(_iter_candidate_shingles(words, widths, bloom_filter.value))
        width = np.concatenate(
            [np.full(len(positions), width) for width, positions, _ in candidates]
        )
        positions, shingles = (
            np.concatenate([part[n] for part in candidates]) for n in (1, 2)
        )
        order = np.argsort(positions, kind="stable")
        width, positions, shingles = width[order], positions[order], shingles[order]
        # A shingle shorter than SHINGLE_WORDS covers an entire short item, so it needs no context.
        context_size = np.where(width < SHINGLE_WORDS, 0, window_size - width)
        doc_positions = positions - words.offsets[words.owners[positions]]
        words_before = np.minimum(context_size, doc_positions)
        stop = positions + np.minimum(width + context_size, words.remaining[positions])
        context = words.phrases(positions - words_before, stop)
        probes = to_struct_array(
            shingle=shingles, at=doc_positions, lead=words_before, around=context
        )
        offsets = np.searchsorted(positions, words.offsets)
        return to_struct_array(n_words=words.counts, probes=lists(probes, offsets))

    return apply_text_udf(build_probes, _PROBES_SCHEMA)


def _verify_matches(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``row``, ``start``, ``size`` and ``phrase`` for every exact window match."""
    start = F.col("at") - F.col("offset")
    size = F.col("size")
    in_bounds = (size <= F.col("n_words")) & start.between(0, F.col("n_words") - size)
    context_offset = F.greatest(F.col("lead") - F.col("offset"), F.lit(0))
    doc_phrase = F.array_join(
        F.slice(F.split("around", " "), context_offset + 1, size), " "
    )
    return (
        doc_probes.select("row", "n_words", F.inline("probes"))
        .join(prefixes, "shingle")
        .filter(in_bounds & (doc_phrase == F.col("phrase")))
        .select("row", start.alias("start"), "size", "phrase")
    )


def _positions_to_spans(places: Column) -> Column:
    """Merge sorted word positions into half-open ``[start, stop)`` spans."""
    next_positions = F.transform(places, lambda position: position + 1)
    return F.zip_with(
        F.array_except(places, next_positions),
        F.array_except(next_positions, places),
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, window_size: int = 10
) -> DataFrame:
    """Find the overlap between each row of ``docs`` (``doc_id``, ``text``) and ``items``.

    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is ``window_size`` consecutive words of an item, or
    the whole item if it is shorter. The result has ``doc_id``, ``n_words``, ``n_hit`` (the number
    of words covered by any matching window), their ``spans``, and the sorted distinct ``item_ids``.

    Null and empty texts have no words in either input. Rows with null or duplicate document ids are
    preserved. An item with a null id still matches but is omitted from ``item_ids``. Neither input
    has to fit in memory, and no document text is shuffled.
    """
    shingle_width = min(SHINGLE_WORDS, window_size)
    windows, metrics = materialize_with_metrics(
        _build_item_windows(items, window_size, shingle_width),
        widths=F.collect_set(F.least("size", F.lit(shingle_width))),
    )
    widths = sorted(metrics["widths"]) or [shingle_width]
    item_shingles = windows.select(
        "phrase", "size", F.posexplode("shingles").alias("offset", "shingle")
    )
    item_bloom = broadcast_bloom_filter(
        item_shingles.select("shingle"), 2 * metrics["rows"]
    )
    shingle_counts = join_aggregate(
        item_shingles,
        _count_corpus_shingles(docs, widths, item_bloom),
        ["shingle"],
        "left",
    )
    rarest_shingles = first_per_key(
        shingle_counts, ["phrase"], [F.zeroifnull("uses"), "shingle", "offset"]
    )
    prefixes, metrics = materialize_with_metrics(
        rarest_shingles.filter("uses > 0").drop("uses")
    )

    prefix_bloom = broadcast_bloom_filter(prefixes.select("shingle"), metrics["rows"])
    probed_docs = docs.select(
        "doc_id", _extract_probes(widths, window_size, prefix_bloom).alias("found")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    doc_probes = materialize(probed_docs.select(row_id, "doc_id", "found.*"))
    matches = materialize(_verify_matches(doc_probes, prefixes))

    covered_positions = F.flatten(
        F.collect_list(F.expr("sequence(start, start + size - 1)"))
    )
    positions_by_row = matches.groupBy("row").agg(
        F.sort_array(F.array_distinct(covered_positions)).alias("places")
    )
    item_ids_by_row = (
        matches.select("row", "phrase")
        .distinct()
        .join(windows.select("phrase", "item_id").distinct(), "phrase")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    matched_positions = F.coalesce("places", F.array())
    return doc_probes.join(
        positions_by_row.join(item_ids_by_row, "row"), "row", "left"
    ).select(
        "doc_id",
        "n_words",
        F.size(matched_positions).cast("long").alias("n_hit"),
        let(matched_positions, _positions_to_spans).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows of ``docs`` whose text contains a window of any item; other rows are unchanged."""
    contamination = find_contamination(
        docs.select(document_key().alias("doc_id"), "text"), items, window_size
    )
    contaminated_keys = materialize(
        contamination.filter("n_hit > 0").selectExpr("doc_id AS identity").distinct()
    )
    keyed_docs = docs.select(
        document_key().alias("identity"), F.struct("*").alias("row")
    )
    return keyed_docs.join(contaminated_keys, "identity", "left_anti").select("row.*")
