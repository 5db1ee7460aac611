"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last returns the surviving documents with the input schema, including any extra columns.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill.llm.decontamination import drop_contaminated
from tunemill.llm.languages import (
    drop_unidentified_languages,
    train_language_identifier,
)
from tunemill.llm.near_duplicates import drop_near_duplicates
from tunemill.llm.packing import build_packing_plan
from tunemill.llm.quality_rules import clean_documents
from tunemill.llm.tables import read_table
from tunemill.session import apply_runtime_defaults
from tunemill.sources.scratch import materialize


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines and documents that are null, short, repetitive or lose too much text."""
    return clean_documents(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no language in the ``lang`` column."""
    apply_runtime_defaults(spark)
    return drop_unidentified_languages(docs, train_language_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ID in each group."""
    apply_runtime_defaults(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents without text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token piece a sequence and offset. Null text becomes a single EOS token."""
    apply_runtime_defaults(spark)
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", clean_lines),
    ("language_id", keep_known_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
