"""Skew-resistant running aggregates, row numbers, ranks and medians.

A window function sends all rows of a key to a single task. Here a hot key, or a whole table, is
instead range-partitioned into ordered slices. Each slice is scanned independently, and one summary
row per slice carries the running aggregate into the following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunemill.operators.joins import join_aggregate
from tunemill.sources.scratch import materialize, materialize_with_metrics

# Keys with more rows than this threshold are range-partitioned; the rest use a regular window.
HOT_KEY_ROWS_SETTING = "spark.tunemill.crowdedKeyRows"
CROWDED_ROWS = 100_000

ROWS_PER_SLICE = 2_000_000

# monotonically_increasing_id stores the row index in these low bits, the partition ID above them.
_INDEX_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows whose partial results can be combined across slices."""

    value: Column
    scan: Callable[[Column], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def latest(column: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        column,
        lambda v: F.last(v, ignorenulls=True),
        lambda v: F.max_by(v, F.when(v.isNotNull(), F.col("_position"))),
        F.coalesce,
    )


def running_max(column: Column) -> RunningAggregate:
    """Build an aggregate for the maximum over the preceding rows."""
    return RunningAggregate(column, F.max, F.max, F.greatest)


def total(column: Column) -> RunningAggregate:
    """Build an aggregate for the sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        column, F.sum, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


AggregateStep = Mapping[str, RunningAggregate]


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *steps: AggregateStep
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, excluding the current row.

    A step may reference columns from earlier steps, in which case ``order`` must be unique within
    a key. The input is read once to detect hot keys and again to aggregate, so materialize it
    first if it is expensive to compute.
    """
    df = df.withColumn("_key", F.xxhash64(*keys))
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(CROWDED_ROWS)))
    key_counts = df.groupBy("_key").count()
    hot_keys, metrics = materialize_with_metrics(
        key_counts.filter(F.col("count") > threshold), held=F.sum("count")
    )
    if not metrics["rows"]:
        return _scan_unsliced(df, keys, order, steps)
    regular_df = _scan_unsliced(
        df.join(hot_keys, "_key", "left_anti"), keys, order, steps
    )
    # Size by row count: one key's rows compress so well that sizing by bytes gives too few tasks.
    num_slices = max(
        df.sparkSession.sparkContext.defaultParallelism,
        metrics["held"] // ROWS_PER_SLICE,
    )
    hot_df = _scan_sliced(
        df.join(hot_keys, "_key", "left_semi"), keys, order, steps, num_slices
    )
    return regular_df.unionByName(hot_df)


def _preceding_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _scan_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[AggregateStep],
) -> DataFrame:
    window = _preceding_window(keys, order)
    for step in steps:
        df = df.withColumns(
            {
                name: agg.combine(agg.scan(agg.value).over(window), F.lit(None))
                for name, agg in step.items()
            }
        )
    return df.drop("_key")


def _materialize_slices(
    partitioned_df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort range-partitioned rows and add ``_slice`` and ``_position``.

    The result is materialized because range boundaries vary between evaluations.
    """
    return materialize(
        partitioned_df.sortWithinPartitions(*order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def _scan_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[AggregateStep],
    num_slices: int,
) -> DataFrame:
    df = _materialize_slices(
        df.repartitionByRange(num_slices, *keys, *order), [*keys, *order]
    )
    # Joining on a struct treats null keys as equal, matching window semantics.
    df = df.withColumn("_key", F.struct("_key", *keys))
    within_slice = _preceding_window(["_key", "_slice"], ["_position"])
    across_slices = _preceding_window(["_key"], ["_slice"])
    partitioned_df = df.repartitionById(num_slices, "_slice")
    for step in steps:
        carry_df = (
            df.groupBy("_key", "_slice")
            .agg(*(agg.summarise(agg.value).alias(name) for name, agg in step.items()))
            .withColumns(
                {
                    name: agg.scan(F.col(name)).over(across_slices)
                    for name, agg in step.items()
                }
            )
            .select("_key", "_slice", F.struct(*step).alias("_carried"))
        )
        columns = {
            name: agg.combine(
                agg.scan(agg.value).over(within_slice), F.col("_carried")[name]
            )
            for name, agg in step.items()
        }
        joined_df = partitioned_df.join(materialize(carry_df), ["_key", "_slice"])
        df = partitioned_df = joined_df.withColumns(columns).drop("_carried")
    return df.drop("_key", "_slice", "_position")


def assign_surrogate_keys(
    df: DataFrame, key_col: str, order: Sequence[str], above: int = 0
) -> DataFrame:
    """Assign consecutive keys, sorted by ``order``, where ``key_col`` is null or missing.

    New keys start after the greater of ``above`` and the largest existing key. Only one summary
    row per slice is collected to the driver.
    """
    if key_col not in df.columns:
        df = df.withColumn(key_col, F.lit(None).cast("bigint"))
    df = _materialize_slices(
        df.repartitionByRange(*order), [F.col(key_col).isNotNull(), *order]
    )
    slice_stats = (
        df.groupBy("_slice")
        .agg(
            F.count_if(F.col(key_col).isNull()).alias("new"),
            F.max(key_col).alias("top"),
        )
        .collect()
    )
    first_key = max([above, *(s.top for s in slice_stats if s.top is not None)]) + 1
    new_counts = {s["_slice"]: s.new for s in slice_stats}
    offsets = accumulate(
        (new_counts.get(n, 0) for n in range(max(new_counts, default=0))),
        initial=first_key,
    )
    slice_offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[_slice]")
    new_key = slice_offset + F.col("_position").bitwiseAND((1 << _INDEX_BITS) - 1)
    return df.withColumn(key_col, F.coalesce(key_col, new_key)).drop(
        "_slice", "_position"
    )


def with_ranks(df: DataFrame, rank_cols: Mapping[str, str]) -> DataFrame:
    """Add global descending ranks; ``rank_cols`` maps non-null numeric columns to output names.

    Ties share a rank and leave a gap, as in SQL ``RANK``. Only distinct values are sorted. The
    input is read twice.
    """
    measures_df = df.select(*(F.col(measure).cast("double") for measure in rank_cols))
    counts = (
        measures_df.unpivot([], None, "_measure", "_level")
        .groupBy("_measure", "_level")
        .count()
    )
    counts = materialize(counts.withColumn("_descending", -F.col("_level")))
    counts = with_running_aggregates(
        counts, ["_measure"], ["_descending"], {"_ahead": total(F.col("count"))}
    )
    for measure, rank_col in rank_cols.items():
        rank_lookup = counts.filter(F.col("_measure") == measure).select(
            "_level", "_ahead"
        )
        ranked_df = df.join(
            rank_lookup, F.col(measure).cast("double") == F.col("_level")
        )
        df = ranked_df.select(*df.columns, (F.col("_ahead") + 1).alias(rank_col))
    return df


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per key. Keys and values must be non-null.

    Spark's built-in ``median`` holds all of a key's distinct values in one task's memory. This
    counts each value and locates the median from cumulative counts instead.
    """
    counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_copies"))
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    counts = with_running_aggregates(
        counts, keys, [value_col], {"_below": total(F.col("_copies"))}
    )
    middle_values = join_aggregate(counts, group_sizes, keys).filter(
        "2 * _below <= _size AND 2 * (_below + _copies) >= _size"
    )
    return middle_values.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )
