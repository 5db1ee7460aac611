"""Vectorized text processing on executors, in size-bounded batches of whole texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.columns import sanitize_text

MAX_SLICE_BYTES = 2 << 20
MAX_SLICE_ROWS = 10_000


class _PickleByValue:
    """Wrapper that unpickles as its value, using cloudpickle to include the class definition."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a library object of bounded size. Executors do not need the library installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def iter_slices(
    sizes: np.ndarray, max_size: int, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized row gets its own slice.

    Unused Arrow memory is released after the last slice, as even an idle worker would retain it.
    """
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = max(start + 1, min(max_stop, start + max_rows))
        yield slice(start, stop)
        start = stop
    pa.default_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of whole texts that are small enough to expand into per-byte arrays."""
    return iter_slices(pc.binary_length(texts).to_numpy(), MAX_SLICE_BYTES, max_rows)


def apply_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    max_rows: int = MAX_SLICE_ROWS,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF with one result per text, treating null as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, max_rows):
                yield batch_fn(texts[row_slice])

    # Mark as nondeterministic so Spark does not duplicate the call in every filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray]],
    schema: str,
    max_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Map each slice of rows with a ``text`` column to any number of rows, e.g. partial counts."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], max_rows):
                yield pa.record_batch(batch_fn(batch[row_slice]))

    return df.withColumn("text", sanitize_text()).mapInArrow(process_batches, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis, returning 0 for empty segments."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()
