"""Skew joins that adaptive query execution (AQE) cannot handle alone, and compact join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.sources.scratch import materialize, materialize_with_metrics, release

ROWS_PER_TILE = 1000
PAIRS_PER_TASK = 5_000_000


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a DataFrame that has just been aggregated on the same keys.

    AQE splits a hot key only if both sides are read directly from a shuffle. Without the rebalance
    hint, the join would reuse the aggregate's partitioning and send the hot key to one task.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def left_join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = ROWS_PER_TILE
) -> DataFrame:
    """Left join on a key that may be heavily skewed on both sides.

    AQE considers input size, not output size, and never splits the right side of a left join. Hot
    keys are therefore salted into blocks on each side, and every pair of blocks is joined as a
    separate tile. All other keys use a regular join.
    """
    tagged_keys = left.select(key, F.lit(True).alias("_left")).union(
        right.select(key, F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    block_counts = tagged_keys.groupBy(key).agg(
        F.ceil(left_count / tile_rows).alias("_left_blocks"),
        F.ceil(right_count / tile_rows).alias("_right_blocks"),
        (left_count.cast("double") * right_count).alias("_pairs"),
    )
    hot_keys, metrics = materialize_with_metrics(
        block_counts.filter("_left_blocks * _right_blocks > 1"), pairs=F.sum("_pairs")
    )
    if not metrics["rows"]:
        return left.join(right, key, "left")

    # Size partitions by the output. Based on input size, Spark might put all tiles in one task.
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(metrics["pairs"] / PAIRS_PER_TASK))
    join_keys = [key, "_left", "_right"]

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        # Materialize the nondeterministic salt so that task retries keep each row in the same block.
        salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), f"{salt_col}_blocks")
        salted = materialize(rows.join(hot_keys, key).withColumn(salt_col, salt))
        replicated = salted.withColumn(
            other_salt_col,
            F.expr(f"explode(sequence(0L, {other_salt_col}_blocks - 1))"),
        )
        return replicated.drop("_left_blocks", "_right_blocks", "_pairs").repartition(
            num_partitions, *join_keys
        )

    hot_joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), join_keys
    )
    regular_left, regular_right = (
        rows.join(hot_keys, key, "left_anti") for rows in (left, right)
    )
    return regular_left.join(regular_right, key, "left").unionByName(
        hot_joined.drop("_left", "_right")
    )


class GroupedCounts:
    """Materialized row counts for several disjoint grouping sets, computed in one scan."""

    def __init__(self, rows: DataFrame, *groups: Sequence[str]):
        self._groups = [list(group) for group in groups]
        columns = [name for group in groups for name in group]
        group_index = F.coalesce(
            *(F.when(F.grouping(g[0]) == 0, i) for i, g in enumerate(groups))
        )
        counts = rows.groupingSets(self._groups, *columns).agg(
            group_index.alias("_group"), F.count("*").alias("count")
        )
        # Columns from the other grouping sets are null, and nulls do not affect the hash.
        values_per_hash = F.count("*").over(
            Window.partitionBy("_group", F.xxhash64(*columns))
        )
        self._stored, metrics = materialize_with_metrics(
            counts.withColumn("_sharing", values_per_hash),
            clashing=F.expr("collect_set(if(_sharing > 1, _group, NULL))"),
        )
        self._clashing = [self._groups[i] for i in metrics["clashing"]]

    def counts(self, *group: str) -> DataFrame:
        """Return a grouping set's distinct values, each with its ``count``."""
        in_group = F.col("_group") == self._groups.index(list(group))
        return self._stored.filter(in_group).select(*group, "count")

    def hashes_clash(self, *group: str) -> bool:
        """Return whether a grouping set's values have a 64-bit hash collision."""
        return list(group) in self._clashing

    def release(self) -> None:
        """Delete the materialized counts."""
        release(self._stored)


class EncodedIds:
    """The distinct ``values`` of some id columns, and a ``code`` that uniquely identifies each.

    The code can replace the ids as a shuffle or join key. It is their 64-bit hash, falling back to
    a struct of the ids if there is a hash collision. Passing a ``GroupedCounts`` that has the ids
    as one of its grouping sets avoids rescanning the rows.
    """

    def __init__(self, rows: DataFrame | GroupedCounts, *ids: str):
        self._tally = (
            rows if isinstance(rows, GroupedCounts) else GroupedCounts(rows, ids)
        )
        self.values: DataFrame = self._tally.counts(*ids).drop("count")
        self.code: Column = (
            F.struct(*ids) if self._tally.hashes_clash(*ids) else F.xxhash64(*ids)
        )

    def release(self) -> None:
        """Delete the materialized counts that back ``values``."""
        self._tally.release()
