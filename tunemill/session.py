"""Spark session configuration and concurrent execution of independent jobs.

No result depends on a setting here or on the session time zone; they only affect speed and memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import tunemill

RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hot keys compress so well that the default thresholds miss skew of ten million rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Lets a small cached mart be written as a few files, not one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default, INT96, has no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each Arrow batch sent to Python has several off-heap copies, and the default limit is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many steps generate and reuse more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Observed metrics arrive through this queue, which drops events when many tasks fill it.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "500000",
    # Keeps streaming state (one row per user or track) on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tunemill")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(builder.getOrCreate())


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding any that are already set."""
    listing_parallelism = max(8, spark.sparkContext.defaultParallelism)
    settings = {
        **RUNTIME_SETTINGS,
        # Otherwise listing a partitioned table starts one task per partition folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Pickle the few Python tasks by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(tunemill)
    return spark


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up each job's shuffle files as soon as the job ends, within this context.

    By default they remain until garbage collection, so they accumulate across materialized steps.
    """
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        # Each job needs its own copy of the caller's Spark properties and context variables.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
