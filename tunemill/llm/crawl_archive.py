"""WARC archiving of crawled pages with payload deduplication."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.warc import read_warc, write_warc
from tunemill.operators.groups import first_per_key
from tunemill.operators.joins import join_aggregate
from tunemill.sources.scratch import materialize, materialize_with_metrics

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID so a revisit can reference its response without a lookup."""
    hex_digest = F.md5(F.concat_ws(":", page_id_col, "digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(...).(...)(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _add_original_page_ids(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the lowest page ID per duplicate payload that meets the size threshold."""
    duplicates_df, metrics = materialize_with_metrics(
        pages_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    if not metrics["rows"]:
        return pages_df.withColumn("original", F.col("page_id"))
    return pages_df.join(duplicates_df, "digest", "left")


def archive_pages(
    pages_df: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> None:
    """Write a WARC record for each row of ``pages_df`` (``page_id``, ``url``, ``html``).

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest ID is written
    as a response and the rest as revisits of it. Null HTML becomes an empty payload, and a null URL
    is omitted. Pages with a null ID and duplicates of a response row are written as responses.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    is_revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    fields = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": _record_id("page_id"),
        "date": F.lit(
            f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "target_uri": F.make_valid_utf8(F.col("url").cast("string")),
        "content_type": F.lit("application/http; msgtype=response"),
        "payload_digest": F.concat(F.lit("sha256:"), "digest"),
        "refers_to": F.when(is_revisit, _record_id("original")),
        "headers": F.create_map(
            F.lit(PAGE_ID_FIELD),
            F.col("page_id").cast("string"),
            F.lit("WARC-Profile"),
            F.when(is_revisit, REVISIT_PROFILE),
        ),
        "http_headers": F.format_string(HTTP_HEADERS, F.length("payload")),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    records_df = _add_original_page_ids(hashed_df, min_revisit_bytes)
    write_warc(
        records_df.select(*(expr.alias(name) for name, expr in fields.items())),
        archive_dir,
    )


def restore_pages(
    spark: SparkSession, archive_dir: str, **payload_exprs: Column
) -> DataFrame:
    """Read archived pages, resolving each revisit to the content of its original response.

    The result has ``page_id`` (an integer), ``url``, ``record_type``, ``refers_to`` (the page ID
    of a revisit's response) and ``payload_exprs``, which are expressions over ``payload`` and
    default to the payload itself. A revisit with no matching response gets nulls.
    """
    payload_exprs = payload_exprs or {"payload": F.col("payload")}
    page_cols = (
        F.col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
    )
    responses_df = read_warc(spark, archive_dir, "record_type = 'response'")
    payload_cols = (expr.alias(name) for name, expr in payload_exprs.items())
    responses_df = materialize(
        responses_df.select(*page_cols, "record_id", *payload_cols)
    )
    revisits_df = read_warc(
        spark, archive_dir, "record_type = 'revisit'", payloads=False
    )
    revisits_df = revisits_df.select(*page_cols, F.col("refers_to").alias("record_id"))
    revisits_df, metrics = materialize_with_metrics(revisits_df)
    restored_df = responses_df.withColumn("refers_to", F.lit(None).cast("long"))
    if metrics["rows"]:
        originals_df = responses_df.select(
            "record_id", F.col("page_id").alias("refers_to"), *payload_exprs
        )
        deduplicated_df = first_per_key(originals_df, ["record_id"], ["refers_to"])
        restored_df = restored_df.unionByName(
            join_aggregate(revisits_df, deduplicated_df, ["record_id"], "left")
        )
    return restored_df.select(
        "page_id", "url", "record_type", "refers_to", *payload_exprs
    )
