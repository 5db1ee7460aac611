"""Pack small records into binary rows to reduce shuffle overhead.

Spark's per-row overhead far exceeds the dozen bytes of a hash and a count. Each task therefore
packs its records for a bucket (``address``) into one binary value (``parcel``), and Spark groups
those values by bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED_SCHEMA = "address long, parcel binary"

# Target number of records per bucket, all of which one task holds in memory.
ADDRESS_RECORDS = 500_000


def bucket_count(records: int) -> int:
    """Return the number of buckets needed for the given record count."""
    return max(1, math.ceil(records / ADDRESS_RECORDS))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def runs_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each run of values, delimited by ``offsets``, as one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_records(
    bucket_ids: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> pa.Table:
    """Pack ``fields`` as ``dtype`` records into one binary row per non-negative bucket ID."""
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    records = np.empty(len(order), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values[order]
    starts = run_starts(downcast_ids[order])
    payloads = runs_to_binary(records, np.append(starts, len(order)))
    return pa.table(
        {"address": bucket_ids[order[starts]].astype(np.int64), "parcel": payloads}
    )


def unpack_records(payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize binary payloads into a single array of records, preserving order."""
    return np.frombuffer(b"".join(payloads.to_pylist()), dtype)


def apply_per_bucket(
    packed_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each bucket."""
    return packed_df.groupBy("address").applyInArrow(func, schema)
