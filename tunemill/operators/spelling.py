"""Fuzzy matching within edit distance two, using blocking keys to avoid a cross join.

Each reference string is split into a fixed number of segments. Two edits affect at most two of
them, so the rest must appear unchanged in any match, shifted by up to two positions. Each choice of
two omitted segments produces a join key. The number of keys is independent of string length, and
every key covers most of the string, so few false positives reach the edit distance check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.joins import left_join_many_to_many

MAX_EDITS = 2
SEGMENTS = 5

_OMITTED_SEGMENT_PAIRS = list(combinations(range(SEGMENTS), 2))


def _with_blocking_keys(
    df: DataFrame,
    scope: Sequence[str],
    text_col: str,
    variants: Iterable[tuple[int, int, int, int]],
) -> DataFrame:
    """Generate one blocking key per string and variant by hashing the retained segments.

    A variant holds the indices of the two omitted segments, the length change in the first of
    them, and the total length change, relative to the reference string.
    """
    variants_sql = ", ".join(f"struct{variant}" for variant in variants)

    def offset_sql(segment: str) -> str:
        return f"CAST(({segment}) * _length DIV {SEGMENTS} AS int)"

    prefix = f"left({text_col}, {offset_sql('_i')})"
    middle = f"substring({text_col}, {offset_sql('_i + 1')} + _shift + 1, {offset_sql('_j')} - {offset_sql('_i + 1')})"
    suffix = f"right({text_col}, _length - {offset_sql('_j + 1')})"
    blocking_key = F.xxhash64(
        *scope, "_length", "_i", "_j", *map(F.expr, (prefix, middle, suffix))
    )
    return (
        df.select(*scope, text_col)
        .distinct()
        .selectExpr("*", f"inline(array({variants_sql})) AS (_i, _j, _shift, _growth)")
        .withColumn("_length", F.length(text_col) - F.col("_growth"))
        .filter("_length >= 0")
        .select(*scope, text_col, blocking_key.alias("_remainder"))
    )


def find_fuzzy_matches(
    df: DataFrame,
    reference_df: DataFrame,
    text_col: str,
    reference_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return distinct text and reference pairs in the same ``scope`` at most two ``edits`` apart.

    An edit inserts, deletes or replaces one code point.
    """
    exact_variants = [(i, j, 0, 0) for i, j in _OMITTED_SEGMENT_PAIRS]
    edit_variants = {
        (i, j, first_shift if j > i + 1 else 0, first_shift + second_shift)
        for i, j in _OMITTED_SEGMENT_PAIRS
        for first_shift in (-1, 0, 1)
        for second_shift in (-1, 0, 1)
    }
    probe_keys = _with_blocking_keys(df, scope, text_col, sorted(edit_variants))
    reference_keys = _with_blocking_keys(
        reference_df, scope, reference_col, exact_variants
    )
    if scope:
        candidates = probe_keys.join(reference_keys, [*scope, "_remainder"])
    else:
        # Without a scope, names with a common pattern skew the same join keys on both sides.
        candidates = left_join_many_to_many(
            reference_keys, probe_keys, "_remainder"
        ).select(text_col, reference_col)
    return (
        candidates.drop("_remainder")
        .withColumn("edits", F.levenshtein(text_col, reference_col, MAX_EDITS))
        .filter("edits >= 0")
        .distinct()
    )
