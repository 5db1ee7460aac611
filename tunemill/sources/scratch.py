"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tunemill.sources.folders import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Plain encoding writes about twice as fast, and keeps a file's size close to its size in memory.
# Small row groups let the next step split the oversized file written by a skewed task.
SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}

_scratch_roots: dict[str, str] = {}
_scratch_scope: ContextVar[str] = ContextVar("scratch_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for a folder or catalog database."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch root in the shared folder."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _scratch_roots:
            _scratch_roots[app_id] = (
                f"{_get_shared_folder(spark)}/{unique_name('tunemill')}"
            )
        return f"{_scratch_scope.get(_scratch_roots[app_id])}/{unique_name(prefix)}"


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch files on exit, so they do not accumulate in long jobs."""
    scope_folder = scratch_folder(spark, "step")
    token = _scratch_scope.set(scope_folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        _delete_scratch_folder(spark, scope_folder)


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folder, invalidating any DataFrames that read from it."""
    with _lock:
        scratch_root = _scratch_roots.pop(spark.sparkContext.applicationId, None)
    if scratch_root:
        _delete_scratch_folder(spark, scratch_root)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    Besides truncating lineage, this gives Spark accurate size statistics, so a later join
    broadcasts the DataFrame only if it really is small.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "rows")
    df.write.options(**SCRATCH_WRITE_OPTIONS).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    with _lock:
        _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``, such as a loop's previous iteration.

    Other DataFrames are ignored.
    """
    for df in dfs:
        with _lock:
            path = _materialized_paths.pop(df, None)
        if path:
            _delete_scratch_folder(df.sparkSession, path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df``, collecting the row count (``rows``) and ``metrics`` during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(
        df.observe(observation, F.count("*").alias("rows"), *metric_columns)
    )
    return materialized_df, observation.get
