"""Pack pieces into sequences using hierarchical residual best-fit bin packing.

Groups of bounded size are each packed by best-fit decreasing. Nearly full bins are final. Underfull
bins become the items of the next level, which merges several groups into one, until a single group
is left. Only lengths are packed, and each level is materialized before the next begins.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.tokens import tokenize_documents
from tunemill.sources.scratch import materialize_with_metrics

TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
MAX_SEQUENCE_LENGTH = 4096

_PLACEMENT_SCHEMA = "group long, item long, bin long, offset long, fill long"


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset in that bin. A bin's id is its first item's index."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(open_bins, (length, -1))
        remaining, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, item)
        )
        bins[item], offsets[item] = bin_id, capacity - remaining
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bins, offsets


def _pack_level(items: DataFrame, capacity: int, num_groups: int) -> DataFrame:
    """Assign ``items`` (``group``, ``item``, ``length``) to bins; ``fill`` is a bin's total length."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fills = np.bincount(bins, lengths).astype(np.int64)[bins]
        columns = [
            group["group"],
            group["item"],
            group["item"].take(bins),
            offsets,
            fills,
        ]
        return pa.table(columns, names=["group", "item", "bin", "offset", "fill"])

    merged = items.withColumn("group", F.pmod("group", F.lit(num_groups)))
    return merged.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_items: int = 20_000,
    fill_threshold: float = 0.98,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    No sequence exceeds the capacity, and its pieces are contiguous from offset 0. A task packs
    about ``group_items`` lengths at a time. Duplicate rows are placed separately, and existing
    ``sequence_id`` and ``offset`` columns are replaced. A null or out-of-range length is an error.
    """
    row = F.struct(
        *(pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns)
    )
    indexed, metrics = materialize_with_metrics(
        pieces.select(
            F.monotonically_increasing_id().alias("item"),
            F.col("length").cast("long"),
            row.alias("row"),
        ),
        fitting=F.count_if(F.col("length").between(1, capacity)),
    )
    if metrics["fitting"] < metrics["rows"]:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    is_underfull = (F.col("item") == F.col("bin")) & (
        F.col("fill") < fill_threshold * capacity
    )
    items = indexed.select(F.xxhash64("item").alias("group"), "item", "length")
    num_groups = max(1, math.ceil(metrics["rows"] / group_items))
    levels = []
    while True:
        packed = _pack_level(items, capacity, num_groups)
        packed, metrics = materialize_with_metrics(
            packed, underfull=F.count_if(is_underfull)
        )
        levels.append(packed.select("item", "bin", "offset"))
        # No two bins from the same group fit together, so another level helps only if groups merge.
        next_num_groups = math.ceil(metrics["underfull"] / group_items)
        if not 0 < next_num_groups < num_groups:
            break
        items = packed.filter(is_underfull).selectExpr(
            "group", "item", "fill AS length"
        )
        num_groups = next_num_groups

    placements = levels.pop()
    for level in reversed(levels):
        placements = level.join(
            placements.toDF("bin", "outer", "base"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(`outer`, bin) AS bin",
            "offset + zeroifnull(base) AS offset",
        )
    return indexed.join(placements, "item").selectExpr(
        "row.*", "bin AS sequence_id", "offset"
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return each piece's sequence, offset and token id checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(docs, tokenizer_path, EOD_TOKEN_ID, MAX_SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MAX_SEQUENCE_LENGTH
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
