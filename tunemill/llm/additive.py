"""Text scoring with count-based models that are too large for one machine.

A model assigns values to each *unit* of a text (a word or byte n-gram), which are summed per text.
Values for a bounded number of frequent units are broadcast, so most units, including all hot keys,
are resolved map-side. The remaining units are joined against the full model.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.batches import (
    lists,
    map_text_batches,
    apply_text_udf,
    sum_segments,
    to_struct_array,
)
from tunemill.llm.words import Words
from tunemill.operators.groups import union_all
from tunemill.operators.joins import join_aggregate
from tunemill.sources.scratch import materialize

MAX_BROADCAST_UNITS = 400_000
MAX_BROADCAST_UNIT_BYTES = 32


class EncodedUnits(NamedTuple):
    """Dictionary-encoded units: ``codes`` index into ``distinct``; ``offsets`` delimit texts."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray


class AdditiveModel(Protocol):
    """Model interface required by ``score_texts``."""

    counts: DataFrame
    """``unit`` and its ``count`` in the training texts."""

    def splitter(self) -> Callable[[Words], EncodedUnits]:
        """Return the function that tasks use to split texts into units."""

    def values(self, units_df: DataFrame) -> DataFrame:
        """Return ``unit`` and its value columns for distinct units, even if unseen in training."""


def count_units(
    docs_df: DataFrame, split_fn: Callable[[Words], EncodedUnits], unit_type: str
) -> DataFrame:
    """Return each ``unit`` in ``text`` with its ``count``, pre-aggregating before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        units = split_fn(Words(batch["text"]))
        return {"unit": units.distinct, "count": np.bincount(units.codes)}

    partial_counts_df = map_text_batches(
        docs_df.select("text"), count_batch, f"unit {unit_type}, count long"
    )
    return partial_counts_df.groupBy("unit").agg(F.sum("count").alias("count"))


def _collect_frequent_values(model: AdditiveModel, limit: int) -> pd.DataFrame:
    """Collect values for at most ``limit`` of the most frequent short units, indexed by unit."""
    unit_bytes = F.octet_length(F.col("unit").cast("string"))
    short_units_df = model.counts.where(unit_bytes <= MAX_BROADCAST_UNIT_BYTES)
    frequency_bucket = F.floor(4 * F.log2("count"))
    histogram = sorted(
        short_units_df.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    running_totals = np.cumsum([num_units for _, num_units in histogram])
    selected_buckets = [
        row[0] for row, total in zip(histogram, running_totals) if total <= limit
    ]
    frequent_df = short_units_df.where(frequency_bucket.isin(selected_buckets)).select(
        "unit"
    )
    return model.values(frequent_df).toArrow().to_pandas().set_index("unit")


def _compute_partial_sums(units: EncodedUnits, lookup_pdf: pd.DataFrame) -> pa.Array:
    """Sum the values of each text's frequent units and list unmatched units in ``others``."""
    indices = lookup_pdf.index.get_indexer(
        units.distinct.to_numpy(zero_copy_only=False)
    )
    # Unmatched units have index -1, which selects the appended zero.
    sums = {
        name: sum_segments(
            np.append(values.to_numpy(), 0)[indices][units.codes], units.offsets
        )
        for name, values in lookup_pdf.items()
    }
    unmatched_indices = np.flatnonzero((indices < 0)[units.codes])
    unmatched_units = lists(
        units.distinct.take(units.codes[unmatched_indices]),
        np.searchsorted(unmatched_indices, units.offsets),
    )
    return to_struct_array(others=unmatched_units, **sums)


def score_texts(
    docs_df: DataFrame,
    *models: AdditiveModel,
    broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Return ``doc_id`` and each model's value columns summed over the whole ``text``.

    Texts are read once and never shuffled. ``broadcast_units`` only affects performance. Null text
    is treated as empty, and rows with null or duplicate IDs are scored independently.
    """
    models_by_key = {f"model_{i}": model for i, model in enumerate(models)}
    lookup_tables = {
        key: _collect_frequent_values(model, broadcast_units)
        for key, model in models_by_key.items()
    }
    broadcast_lookups = docs_df.sparkSession.sparkContext.broadcast(lookup_tables)
    splitters = {key: model.splitter() for key, model in models_by_key.items()}

    def score_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        lookups = broadcast_lookups.value
        partial_sums = {
            key: _compute_partial_sums(split_fn(words), lookups[key])
            for key, split_fn in splitters.items()
        }
        return to_struct_array(**partial_sums)

    def build_field_ddl(key: str) -> str:
        sum_fields = "".join(f", {name}: double" for name in lookup_tables[key])
        return f"{key} struct<others: array<{dict(models_by_key[key].counts.dtypes)['unit']}>{sum_fields}>"

    partial_sums = apply_text_udf(
        score_batch, ", ".join(map(build_field_ddl, models_by_key))
    ).alias("parts")
    row_id = F.monotonically_increasing_id().alias("row")
    partial_sums_df = materialize(
        docs_df.select("doc_id", partial_sums).select(row_id, "doc_id", "parts.*")
    )

    def join_unmatched_units(key: str) -> DataFrame:
        unmatched_df = partial_sums_df.select(
            "row", F.explode(f"{key}.others").alias("unit")
        )
        values_df = models_by_key[key].values(unmatched_df.select("unit").distinct())
        return join_aggregate(unmatched_df, values_df, ["unit"]).drop("unit")

    model_key_by_column = {
        name: key for key, table in lookup_tables.items() for name in table
    }
    unmatched_sums_df = (
        union_all(map(join_unmatched_units, models_by_key))
        .groupBy("row")
        .agg(*(F.sum(n).alias(n) for n in model_key_by_column))
    )
    totals = (
        (F.col(key)[name] + F.zeroifnull(name)).alias(name)
        for name, key in model_key_by_column.items()
    )
    return partial_sums_df.join(unmatched_sums_df, "row", "left").select(
        "doc_id", *totals
    )
