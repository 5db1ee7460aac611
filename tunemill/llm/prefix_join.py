"""Filters for an exact Jaccard similarity self-join, based on Xiao, Wang, Lin and Yu (2008).

A *record* is a set whose elements are sorted in one global order, rarest first. Two similar records
must share an element among the first few of each, their *prefixes*. Only prefix elements are
joined, and a match becomes a candidate only if it passes the length, positional and suffix filters,
which bound the possible overlap. The filters have no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.batches import (
    lists,
    sizes_to_offsets,
    iter_slices,
    expand_segment_indices,
    to_struct_array,
)
from tunemill.operators.joins import join_aggregate, left_join_many_to_many
from tunemill.operators.parcels import (
    PACKED_SCHEMA,
    bucket_count,
    apply_per_bucket,
    pack_records,
    unpack_records,
)
from tunemill.sources.scratch import materialize, materialize_with_metrics, release

# A suffix's signature holds the parity of its element count in each of 256 hash buckets. The
# Hamming distance of two signatures is a lower bound on how many elements the suffixes differ in.
PARITY_FIELDS = tuple(f"parity_{word}" for word in range(4))

_POSTING_FIELDS = ("position", "node", "size", "previous", *PARITY_FIELDS)
_ELEMENTS_PER_SLICE = 250_000

_BLOCK_COUNT_DTYPE = np.dtype([("element", "i8"), ("count", "u4"), ("block", "u4")])
_FREQUENCY_DTYPE = np.dtype([("element", "i8"), ("count", "i8")])


def _aggregate_frequencies(parcels: pa.Table) -> pa.Table:
    """Sum the per-block counts, and route each shared element's total back to its blocks."""
    counts = unpack_records(parcels["parcel"], _BLOCK_COUNT_DTYPE)
    _, element_idx = np.unique(counts["element"], return_inverse=True)
    totals = np.bincount(element_idx, counts["count"])[element_idx]
    is_shared = totals > 1
    return pack_records(
        counts["block"][is_shared],
        _FREQUENCY_DTYPE,
        counts["element"][is_shared],
        totals[is_shared],
    )


def _records(sets: pa.Table, parcels: pa.Table) -> pa.Table:
    """Build the records for one block of sets, given the frequencies of its shared elements."""
    frequencies = unpack_records(parcels["parcel"], _FREQUENCY_DTYPE)
    sorted_elements = frequencies["element"][
        np.lexsort((frequencies["element"], frequencies["count"]))
    ]
    sizes = pc.binary_length(sets["elements"]).to_numpy() // 8
    ranks = pc.index_in(
        unpack_records(sets["elements"], np.int64), pa.array(sorted_elements)
    )
    ranks = ranks.fill_null(-1).to_numpy()
    record_idx = np.repeat(np.arange(len(sizes)), sizes)[ranks >= 0]
    ranks = np.sort(record_idx << 32 | ranks[ranks >= 0]).astype(np.uint32)
    counts = np.bincount(record_idx, minlength=len(sizes))
    shared = lists(sorted_elements[ranks], sizes_to_offsets(counts))
    return pa.table({"node": sets["node"], "size": sizes, "shared": shared}).filter(
        counts > 0
    )


def sort_elements_by_frequency(sets: DataFrame) -> DataFrame:
    """Materialize records from ``sets`` (``node``, and its distinct 64-bit ``elements`` as binary).

    A record has ``node``, ``size`` and ``shared``, the elements that also occur in other sets.
    Exclusive elements sort first and never match, so only their count matters. Sets are
    hash-partitioned into blocks, and each element's frequency is looked up only once per block.
    """
    sets, metrics = materialize_with_metrics(
        sets, size=F.zeroifnull(F.sum(F.length("elements")))
    )
    num_buckets = bucket_count(metrics["size"] // 8)
    blocks = sets.withColumn("address", F.pmod(F.xxhash64("node"), F.lit(num_buckets)))

    def count_elements(block: pa.Table) -> pa.Table:
        elements, counts = np.unique(
            unpack_records(block["elements"], np.int64), return_counts=True
        )
        block_ids = np.full(len(elements), block["address"][0].as_py())
        return pack_records(
            elements % num_buckets, _BLOCK_COUNT_DTYPE, elements, counts, block_ids
        )

    frequencies = apply_per_bucket(
        apply_per_bucket(blocks, count_elements, PACKED_SCHEMA),
        _aggregate_frequencies,
        PACKED_SCHEMA,
    )
    cogrouped = blocks.groupBy("address").cogroup(frequencies.groupBy("address"))
    records = materialize(
        cogrouped.applyInArrow(_records, "node long, size int, shared array<long>")
    )
    release(sets)
    return records


def build_prefix_postings(records: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a ``posting`` of filter inputs for each shared ``element`` in each record's prefix."""

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        elements = batch["shared"].flatten().to_numpy()
        shared_counts = batch["shared"].value_lengths().to_numpy()
        record_idx, element_idx = expand_segment_indices(shared_counts)
        size = batch["size"].to_numpy().astype(np.int64)[record_idx]
        remaining = shared_counts[record_idx] - element_idx
        prefix = np.flatnonzero(
            remaining * threshold.denominator >= size * threshold.numerator
        )
        parities = np.zeros((len(elements), len(PARITY_FIELDS)), np.int64)
        word = (elements >> 6) % len(PARITY_FIELDS)
        bit = elements % 64
        parities[np.arange(len(elements)), word] = 1 << bit
        np.bitwise_xor.accumulate(parities, out=parities)
        suffix_parities = (
            parities[sizes_to_offsets(shared_counts)[record_idx[prefix] + 1] - 1]
            ^ parities[prefix]
        )
        posting = to_struct_array(
            position=(size - remaining)[prefix],
            node=batch["node"].take(record_idx[prefix]),
            size=size[prefix],
            previous=pa.array(elements[prefix - 1], mask=element_idx[prefix] == 0),
            **dict(zip(PARITY_FIELDS, suffix_parities.T)),
        )
        return pa.record_batch({"element": elements[prefix], "posting": posting})

    def iter_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(
                batch["shared"].value_lengths().to_numpy(), _ELEMENTS_PER_SLICE
            ):
                yield build_postings(batch[rows])

    fields = ", ".join(f"{name}: long" for name in _POSTING_FIELDS)
    return records.mapInArrow(iter_postings, f"element long, posting struct<{fields}>")


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with this overlap and combined size reach the Jaccard threshold."""
    weight = threshold.numerator + threshold.denominator
    return (
        overlap.cast("long") * weight >= total_size.cast("long") * threshold.numerator
    )


def apply_positional_filter(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the postings that can overlap enough with the smallest set containing their element.

    No other posting can be the first common element of a similar pair. This prunes a heavily edited
    member of a large cluster once, rather than once per other member. The input is read twice.
    """
    size = F.col("posting.size")
    position = F.col("posting.position")
    min_sizes = postings.groupBy("element").agg(F.min(size).alias("smallest"))
    return (
        join_aggregate(postings, min_sizes, ["element"])
        .filter(_meets_threshold(size - position, size + F.col("smallest"), threshold))
        .drop("smallest")
    )


def candidates(matches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct node pairs ``a`` < ``b`` from postings ``x`` and ``y`` that share an element.

    The overlap bounds assume that this is the pair's first common element. Otherwise they may drop
    the match, which is safe because the pair is also matched on its first common element.
    """
    x, y = F.col("x"), F.col("y")
    total_size = x["size"] + y["size"]
    length_bound = F.least(x["size"], y["size"])
    position_bound = F.least(x["size"] - x["position"], y["size"] - y["position"])
    unmatched = x["position"] + y["position"]
    for field in PARITY_FIELDS:
        unmatched += F.bit_count(x[field].bitwiseXOR(y[field]))
    suffix_bound = F.shiftright(total_size - unmatched, 1)
    already_matched = F.coalesce(x["previous"] == y["previous"], F.lit(False))
    passes_filters = _meets_threshold(
        F.least(length_bound, position_bound, suffix_bound), total_size, threshold
    )
    nodes = x["node"], y["node"]
    return (
        matches.filter((nodes[0] != nodes[1]) & ~already_matched & passes_filters)
        .select(F.least(*nodes).alias("a"), F.greatest(*nodes).alias("b"))
        .distinct()
    )


def join_prefixes(
    indexed: DataFrame, probing: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join two (``key``, ``posting``) DataFrames into matches ``x``, ``y``; ``x`` is the smaller set.

    A shorter prefix is enough against sets at least as large. Skewed keys are joined in tiles.
    """
    x, y = F.col("x"), F.col("y")
    short_prefixes = indexed.selectExpr("key", "posting AS x").filter(
        _meets_threshold(x["size"] - x["position"], 2 * x["size"], threshold)
    )
    x_is_smaller = (x["size"] < y["size"]) | (
        (x["size"] == y["size"]) & (x["node"] < y["node"])
    )
    return left_join_many_to_many(
        short_prefixes, probing.selectExpr("key", "posting AS y"), "key"
    ).filter(y.isNotNull() & x_is_smaller)


def orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Orient each pair (``a``, ``b``) so that the degree of ``b`` is at least that of ``a``."""
    pairs = materialize(pairs)
    degrees = pairs.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    for endpoint in "ab":
        pairs = join_aggregate(
            pairs, degrees.toDF(endpoint, f"{endpoint}_pairs"), [endpoint]
        )
    return pairs.selectExpr(
        "if(a_pairs > b_pairs, b, a) AS a", "if(a_pairs > b_pairs, a, b) AS b"
    )


def verified(pairs: DataFrame, records: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs ``a`` < ``b`` with their exact ``jaccard``; ``linked`` if it meets the threshold.

    Id-only pairs are too small for adaptive execution to detect the skew from a hub, so one task
    would copy the hub's record for every pair. Hubs are therefore joined last, when the rows are
    large enough for skewed partitions to be split, and a hub's record is never shuffled per pair.
    """
    joined = (
        orient_pairs_by_degree(pairs)
        .join(records.toDF("a", "a_size", "a_shared"), "a")
        .join(records.toDF("b", "b_size", "b_shared"), "b")
    )
    total_size = F.col("a_size") + F.col("b_size")
    overlap = F.col("overlap")
    return joined.withColumn(
        "overlap", F.size(F.array_intersect("a_shared", "b_shared"))
    ).select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        (overlap / (total_size - overlap)).alias("jaccard"),
        _meets_threshold(overlap, total_size, threshold).alias("linked"),
    )
