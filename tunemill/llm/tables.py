"""Read the corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill.session import apply_runtime_defaults


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its stored schema.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality, toxic; 0/1 labels for a subset of the documents
    - ``benchmark``: item_id, text; evaluation items that must be excluded from training data
    - ``pages``: page_id, url, html
    """
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")
