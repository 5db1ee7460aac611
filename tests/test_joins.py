"""Tests that salting skewed join keys spreads the work without changing the join result."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tunemill.operators.joins import left_join_many_to_many


def test_salted_left_join_matches_standard_left_join(spark):
    counts = {
        "both": (23, 17),
        "left": (30, 1),
        "right": (1, 30),
        "lonely": (30, 0),
        "few": (2, 2),
    }
    counts |= {"unwanted": (0, 30), None: (9, 9)}
    left_df, right_df = (
        spark.createDataFrame(
            [
                (key, n % 5)
                for key, side_counts in counts.items()
                for n in range(side_counts[side])
            ],
            f"key string, value_{side} int",
        )
        for side in (0, 1)
    )
    joined_df = left_join_many_to_many(left_df, right_df, "key", tile_rows=4)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key", "left"))
    )


def test_skewed_key_is_distributed_across_partitions(spark):
    left_df, right_df = (
        spark.range(400, numPartitions=1).selectExpr("0 AS key") for _ in range(2)
    )
    joined_df = left_join_many_to_many(left_df, right_df, "key", tile_rows=40)
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 400 * 400
    assert max(partition_sizes) <= 2 * sum(partition_sizes) / min(
        8, spark.sparkContext.defaultParallelism
    )
