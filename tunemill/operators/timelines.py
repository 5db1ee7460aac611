"""Sessionization, as-of joins and time range aggregations.

Each is a single ordered scan of a key's timeline. None joins a key's rows pairwise, so the cost
stays linear even if one key accounts for a third of both inputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.dates import shift_timestamp
from tunemill.operators.groups import union_all
from tunemill.operators.ordered import (
    running_max,
    latest,
    with_running_aggregates,
    total,
)
from tunemill.sources.scratch import materialize


def with_session(
    intervals: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    end_col: str,
    gap: timedelta,
    label: Column,
) -> DataFrame:
    """Add a ``session`` column holding the ``label`` of the session's first interval.

    ``order`` must begin with the start time and have no ties; a point event has equal start and
    end. An interval starts a new session if it begins more than ``gap`` after all earlier ones end.
    """
    is_new_session = F.coalesce(
        F.col(order[0]) > shift_timestamp("_reach", gap), F.lit(True)
    )
    start_label = F.when(is_new_session, label)
    running_df = with_running_aggregates(
        intervals,
        keys,
        order,
        {"_reach": running_max(F.col(end_col))},
        {"_open": latest(start_label)},
    )
    return running_df.withColumn("session", F.coalesce(start_label, "_open")).drop(
        "_reach", "_open"
    )


def with_value_as_of(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], at: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest change at or before each row's timestamp ``at``.

    ``changes`` must have at most one row per key and timestamp, and no null values.
    """
    timeline = union_all(
        [
            df.withColumn("_asks", F.lit(True)),
            changes.select(
                *keys,
                at,
                F.col(value_col).alias("_change"),
                F.lit(False).alias("_asks"),
            ),
        ]
    )
    # Add a tiebreaker so that many rows with the same timestamp can still be range-partitioned.
    timeline = materialize(
        timeline.withColumn("_copy", F.monotonically_increasing_id())
    )
    filled_df = with_running_aggregates(
        timeline, keys, [at, "_asks", "_copy"], {value_col: latest(F.col("_change"))}
    )
    return filled_df.filter("_asks").drop("_asks", "_change", "_copy")


def totals_in_ranges(
    ranges: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: str,
    length: timedelta,
    at: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Sum integer ``amounts`` over each key's events in ``[start, start + length)``.

    ``ranges`` must be unique on the keys and ``start``, but ranges may overlap. Each total is the
    cumulative sum at the range's end minus the cumulative sum at its start.
    """
    boundaries = F.array(
        F.struct(F.col(start).alias(at), F.lit(-1).alias("_sign")),
        F.struct(shift_timestamp(start, length).alias(at), F.lit(1).alias("_sign")),
    )
    boundary_df = ranges.select(
        *keys, start, F.inline(boundaries), F.lit(False).alias("_event")
    )
    event_totals = events.groupBy(*keys, at).agg(
        F.lit(True).alias("_event"),
        *(F.sum(a).alias(f"_{name}") for name, a in amounts.items()),
    )
    running_sums = {name: total(F.col(f"_{name}")) for name in amounts}
    running_df = with_running_aggregates(
        materialize(union_all([boundary_df, event_totals])),
        keys,
        [at, "_event"],
        running_sums,
    )
    return (
        running_df.filter("NOT _event")
        .groupBy(*keys, start)
        .agg(*(F.sum(F.col("_sign") * F.col(name)).alias(name) for name in amounts))
    )
