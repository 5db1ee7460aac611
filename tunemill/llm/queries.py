"""Queries that run the corpus operators on the full tables in a data directory.

Each model is trained with one fold of the documents excluded and flagged as ``held_out``, so the
output can also be used to evaluate the model on unseen text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.additive import score_texts
from tunemill.llm.crawl_archive import archive_pages, restore_pages
from tunemill.llm.decontamination import find_contamination
from tunemill.llm.html_extraction import extract_main_text
from tunemill.llm.languages import identify_languages, train_language_identifier
from tunemill.llm.near_duplicates import find_near_duplicate_groups
from tunemill.llm.packing import build_packing_plan
from tunemill.llm.ppm import bits_per_byte, train_ppm
from tunemill.llm.quality_ranking import rank_quality
from tunemill.llm.quality_rules import assess_quality
from tunemill.llm.tables import read_table
from tunemill.llm.toxicity import score_toxicity, train_toxicity
from tunemill.llm.unigrams import train_unigrams
from tunemill.session import shuffles_released
from tunemill.sources.scratch import scratch_folder

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7


def _is_held_out(folds: int = 3, fold: int = 1) -> Column:
    """Return whether a document is in the given fold. A null ``doc_id`` is never held out."""
    doc_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return doc_fold.eqNullSafe(fold).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col(kind).alias("label"))


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out(), "score", predicted)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each page's payload metadata."""
    archive_dir = scratch_folder(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    pages = restore_pages(
        spark,
        archive_dir,
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha2("payload", 256),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed character count and ``kept`` flag."""
    assessments = assess_quality(read_table(spark, data_dir, "documents"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessments.select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a preference model trained on labelled documents."""
    labels = _read_training_labels(spark, data_dir, "quality")
    return _apply_threshold(
        rank_quality(read_table(spark, data_dir, "documents"), labels),
        QUALITY_THRESHOLD,
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a word unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7, fold=2)
    with shuffles_released(spark):
        unigram_model = train_unigrams(docs.filter(~held_out))
        scores = score_texts(docs, unigram_model, train_ppm(docs.filter(~held_out)))
    return scores.select(
        "doc_id",
        held_out,
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(unigram_model.total).cast("long").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("ppm_log10").alias("score"),
        bits_per_byte().alias("bits_per_byte"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage and summarize the matched items."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its component of exact and near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumnsRenamed(
        {"group_id": "component_id", "group_size": "component_size"}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a weakly supervised model."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs.filter(~_is_held_out()), _read_training_labels(spark, data_dir, "toxic")
    )
    return _apply_threshold(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language and flag poor matches as ``rejected``."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~_is_held_out()))
    )
    language = F.col("language").alias("lang_pred")
    return predictions.select("doc_id", _is_held_out(), language, "score", "rejected")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a packing plan for all documents that aims to minimize the training sequence count."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))
