"""Replay stored tables through a streaming job for backfills or test runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.sources.scratch import SCRATCH_WRITE_OPTIONS, scratch_folder
from tunemill.sources.stored import TABLE_WRITE_OPTIONS
from tunemill.sources.tables import InputTables
from tunemill.streaming.job import StreamJob

DEFAULT_DELIVERY_COUNT = 3


def split_into_deliveries(
    df: DataFrame, arrival_order: Column, count: int = DEFAULT_DELIVERY_COUNT
) -> list[DataFrame]:
    """Split rows into ``count`` roughly equal deliveries by the numeric ``arrival_order`` column.

    Rows with equal values stay together; rows with a null value go in the last delivery.
    """
    if count == 1:
        return [df]
    quantiles = [i / count for i in range(1, count)]
    boundaries = df.agg(F.percentile_approx(arrival_order, quantiles, 100)).first()[
        0
    ] or [0] * len(quantiles)
    deliveries, remaining_df = [], df
    for boundary in boundaries:
        deliveries.append(remaining_df.filter(arrival_order <= boundary))
        remaining_df = df.filter(arrival_order.isNull() | (arrival_order > boundary))
    return [*deliveries, remaining_df]


def replay(job: StreamJob, **deliveries: Sequence[DataFrame]) -> DataFrame:
    """Feed each named table's deliveries to the job one at a time and return its final output.

    The job is stopped after each delivery and resumed from its checkpoint for the next.
    """
    streaming_tables = InputTables(
        job.spark, scratch_folder(job.spark, "inbox")
    ).arriving()
    for delivery_dfs in zip(*deliveries.values(), strict=True):
        for table_name, delivery_df in zip(deliveries, delivery_dfs):
            writer = delivery_df.write.options(
                **SCRATCH_WRITE_OPTIONS, **TABLE_WRITE_OPTIONS
            )
            writer.parquet(
                f"{streaming_tables.data_dir}/{table_name}.parquet", mode="append"
            )
        job.catch_up(job.source(streaming_tables))
    return job.read()
