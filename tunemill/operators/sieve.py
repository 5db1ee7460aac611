"""Bloom filter for dropping non-matching rows before the shuffle of a selective join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.sources.scratch import materialize

MAX_WORDS = 1 << 20


class BloomFilter:
    """A Bloom filter over a single-column DataFrame of about ``expected_items`` 64-bit hashes.

    It is stored as a table of at most ``MAX_WORDS`` words, so it can always be broadcast and rows
    never leave the JVM. There are no false negatives; more items only raise the false positive rate.
    """

    def __init__(self, hashes: DataFrame, expected_items: int):
        self._size = min(MAX_WORDS, expected_items // 2 + 1)
        word_index, mask = self._place(F.col("hash"))
        words = (
            hashes.toDF("hash")
            .groupBy(word_index.alias("_word"))
            .agg(F.bit_or(mask).alias("_bits"))
        )
        self._words = materialize(words)

    def mark(self, rows: DataFrame, hash_col: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true if the filter might contain the row's hash."""
        word_index, mask = self._place(hash_col)
        joined_df = rows.join(
            F.broadcast(self._words), word_index == F.col("_word"), "left"
        )
        might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined_df.withColumn(name, might_contain).drop("_word", "_bits")

    def keep(self, rows: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose hash might be in the filter."""
        return self.mark(rows, hash_col, "_held").filter("_held").drop("_held")

    def _place(self, hash_col: Column) -> tuple[Column, Column]:
        """Return a hash's word index and the mask of its four bit positions in that word."""
        positions = (
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12, 18)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in positions
        )
        return F.pmod(F.shiftright(hash_col, 24), F.lit(self._size)), reduce(
            Column.bitwiseOR, bits
        )
