"""Quarantine rejected rows so that none are silently dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunemill.sources.stored import VersionedTable

log = logging.getLogger(__name__)


def set_aside(rejected_df: DataFrame, folder: str) -> int:
    """Quarantine rows with their ``reason``, replacing the previous run's. Return the row count."""
    if row_count := VersionedTable(
        rejected_df.sparkSession, folder, rejected_df.schema
    ).replace(rejected_df):
        log.info("Set aside %d rows in %s", row_count, folder)
    return row_count


def has_quarantine(spark: SparkSession, folder: str) -> bool:
    """Return whether ``set_aside`` has ever completed a write to ``folder``."""
    return VersionedTable(spark, folder, StructType()).exists()


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the most recently quarantined rows from ``folder``."""
    return spark.read.parquet(VersionedTable(spark, folder, StructType()).location())
