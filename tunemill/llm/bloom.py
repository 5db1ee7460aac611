"""A size-bounded Bloom filter for prefiltering rows before an exact join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.batches import broadcast_object

BITS_PER_KEY = 256
MAX_BITS = 1 << 28

# Number of bits in one Spark bitmap.
_BUCKET_BITS = 1 << 15


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter that sets two bits per key, one from each half of a 64-bit hash."""

    bits: np.ndarray

    def matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that may be in the set, with no false negatives."""

        def is_bit_set(values: np.ndarray) -> np.ndarray:
            bit_index = values & (8 * len(self.bits) - 1)
            return (
                self.bits[bit_index >> 3] >> (bit_index & 7).astype(np.uint8)
            ) & 1 == 1

        candidate_indices = np.flatnonzero(is_bit_set(hashes))
        return candidate_indices[is_bit_set(hashes[candidate_indices] >> 32)]


def broadcast_bloom_filter(
    hashes_df: DataFrame, expected_keys: int
) -> Broadcast[BloomFilter]:
    """Build and broadcast a Bloom filter from a single column of about ``expected_keys`` hashes.

    Its size is capped at ``MAX_BITS`` (32 MB); additional keys only raise the false positive rate.
    """
    num_bits = min(
        MAX_BITS, max(_BUCKET_BITS, 1 << (expected_keys * BITS_PER_KEY).bit_length())
    )
    hash_halves_df = hashes_df.toDF("hash").selectExpr(
        "explode(array(hash, shiftright(hash, 32))) AS half"
    )
    bit_index = F.col("half").bitwiseAND(num_bits - 1)
    bitmaps_df = hash_halves_df.groupBy(F.floor(bit_index / _BUCKET_BITS)).agg(
        F.bitmap_construct_agg(bit_index % _BUCKET_BITS)
    )
    bits = np.zeros((num_bits // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for bucket, bitmap in bitmaps_df.collect():
        bits[bucket] = np.frombuffer(bitmap, np.uint8)
    return broadcast_object(hashes_df.sparkSession, BloomFilter(bits.ravel()))
