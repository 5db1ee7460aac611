"""Tests for WARC I/O: round trips, third-party files, splitting and predicate pushdown."""

from __future__ import annotations

import gzip
import io
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows, collect_rows
from tunemill.llm.crawl_archive import archive_pages, restore_pages
from tunemill.llm.warc import read_warc, write_warc
from tunemill.llm.warc_records import RecordStream


def make_warc_record(record_type: str, block: bytes, *extra_headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    page = "é" * 50
    nested_warc = make_warc_record("response", b"inner").decode() * 3
    rows = [
        (7, "http://a/", page),
        (3, "http://b/\r\nWARC-Type: forged", page),
        (3, "http://b/again", page),
        (9, None, page),
        (None, "http://c/", page),
        (10, "http://d/", "x" * 99),
        (11, "http://e/", "x" * 99),
        (12, "http://f/", None),
        (13, "http://g/", nested_warc),
        (14, "http://h/", "long " * 1_000_000),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive_pages(
        pages_df.selectExpr("*", "1 AS payload", "2 AS digest"), str(tmp_path)
    )
    expected = [
        (
            page_id,
            url and url.replace("\r\n", "%0D%0A"),
            *(("revisit", 3) if page_id in (7, 9) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, url, html in rows
    ]
    assert_same_rows(collect_rows(restore_pages(spark, str(tmp_path))), expected)
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\n") and warc_bytes.count(page.encode()) == 3
    )


@pytest.mark.parametrize(
    ("name", "packed"),
    [
        ("plain.warc", b"".join),
        ("members.warc.gz", lambda records: b"".join(map(gzip.compress, records))),
        ("whole.warc.gz", lambda records: gzip.compress(b"".join(records))),
    ],
)
def test_reads_third_party_files_without_an_index(spark, tmp_path, name, packed):
    body = Random(1).randbytes(9000)
    content_type_header = "Content-Type: application/http;\r\n msgtype=response"
    records = [
        make_warc_record("warcinfo", b"software: other"),
        make_warc_record("request", body * 2),
        make_warc_record(
            "response",
            b"HTTP/1.1 200 OK\r\n\r\n" + body,
            content_type_header,
            "WARC-IP-Address: ::1",
        ),
        make_warc_record("metadata", b""),
    ]
    (tmp_path / name).write_bytes(packed(records))
    result_df = read_warc(
        spark, str(tmp_path / name), "record_type != 'request'", partition_bytes=100
    )
    assert collect_rows(result_df, "http_headers", "payload", "headers") == [
        (None, b"software: other", []),
        ("HTTP/1.1 200 OK", body, [("warc-ip-address", "::1")]),
        (None, b"", []),
    ]


@pytest.mark.parametrize(("per_member", "tasks"), [(None, 6), (1, 6), (7, 6), (70, 1)])
def test_splits_unindexed_file_when_enabled(spark, tmp_path, per_member, tasks):
    rng = Random(3)
    # Synthetic payloads that mimic the start of a WARC record or gzip member.
    fake_headers = b"\nWARC/1.0\r\n\r\n" + gzip.compress(b"<html>") + b"\x1f\x8b\x08"
    bodies = [
        fake_headers + rng.randbytes(rng.randrange(4000)) if n % 9 else b""
        for n in range(70)
    ]
    parts = [make_warc_record("response", body) for body in bodies]
    if per_member:
        members = (
            b"".join(parts[n : n + per_member])
            for n in range(0, len(parts), per_member)
        )
        parts = [gzip.compress(member, 0) for member in members]
    split_size = (tmp_path / "crawl").write_bytes(b"".join(parts)) // 6 + 1
    result_df = read_warc(
        spark, str(tmp_path / "crawl"), partition_bytes=split_size, split_unindexed=True
    )
    rows = collect_rows(result_df.selectExpr("payload", "spark_partition_id()"))
    assert [body for body, _ in rows] == bodies and len(
        {partition_id for _, partition_id in rows}
    ) == tasks


@pytest.mark.parametrize("packed", [bytes, partial(gzip.compress, compresslevel=0)])
@pytest.mark.parametrize("nested", [False, True])
def test_split_at_any_offset_reads_each_record_once_or_raises(packed, nested):
    bodies = [
        b"one",
        b"\n" + (packed(make_warc_record("response", b"inner")) if nested else b"two"),
        b"",
    ]
    content = b"".join(packed(make_warc_record("response", body)) for body in bodies)

    def read_split(start: int, stop: int) -> list[bytes]:
        stream = RecordStream(io.BytesIO(content), "crawl")
        stream.confine(start, stop)
        return [
            stream.block(int(headers["content-length"]))
            for headers in iter(stream.headers, None)
        ]

    failures = 0
    for split_offset in range(1, len(content)):
        try:
            assert (
                read_split(0, split_offset) + read_split(split_offset, len(content))
                == bodies
            )
        except ValueError:
            failures += 1
    assert bool(failures) == nested


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rng = Random(2)
    rows = [
        (
            record_type,
            None if n % 7 == 0 else f"http://site{n % 3}/{n}",
            rng.randbytes(3000 + n),
        )
        for n in range(60)
        for record_type in ("request", "response")
    ]
    records_df = spark.createDataFrame(
        rows, "record_type string, target_uri string, payload binary"
    )
    archive_dir = tmp_path_factory.mktemp("archive")
    write_warc(records_df.coalesce(1), str(archive_dir))
    return archive_dir, records_df.selectExpr("*", "length(payload) AS content_length")


def test_splits_indexed_file_into_partitions(spark, archive):
    archive_dir, records_df = archive
    result_df = read_warc(spark, str(archive_dir), partition_bytes=50_000)
    assert result_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(
        collect_rows(result_df, *records_df.columns), collect_rows(records_df)
    )


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('response', 'revisit') AND target_uri LIKE 'http://site1%'",
        "target_uri != 'http://site1/1' AND content_length >= 3030",
        "target_uri IS NULL AND length(payload) % 2 = 0",
    ],
)
def test_predicate_pushdown_matches_sql_semantics(spark, archive, condition):
    archive_dir, records_df = archive
    result_df = read_warc(spark, str(archive_dir), condition)
    assert_same_rows(
        collect_rows(result_df, *records_df.columns),
        collect_rows(records_df.filter(condition)),
    )


def test_dataframe_supports_different_filters_in_one_plan(spark, archive):
    warc_df = read_warc(spark, str(archive[0]))
    union_df = warc_df.filter("record_type = 'request'").union(
        warc_df.filter("content_length < 3010")
    )
    assert dict(collect_rows(union_df.groupBy("record_type").count())) == {
        "request": 70,
        "response": 10,
    }
    assert warc_df.count() == 120


def test_skipped_payloads_are_not_decompressed(spark, archive, tmp_path):
    [index_path] = archive[0].glob("*.offsets")
    content = bytearray(index_path.with_suffix("").read_bytes())
    # Simulate corruption near the end of every request payload.
    for response_start in np.frombuffer(index_path.read_bytes(), "<i8")[1::2]:
        content[response_start - 200 : response_start] = bytes(200)
    (tmp_path / "a.warc.gz").write_bytes(content)
    (tmp_path / "a.warc.gz.offsets").write_bytes(index_path.read_bytes())
    response_filter = "record_type = 'response'"
    result_df = read_warc(spark, str(tmp_path), response_filter)
    assert_same_rows(
        collect_rows(result_df, "payload"),
        collect_rows(archive[1].filter(response_filter), "payload"),
    )
    assert (
        collect_rows(read_warc(spark, str(tmp_path), payloads=False), "payload")
        == [(None,)] * 120
    )
    with pytest.raises(PySparkException, match="damaged"):
        read_warc(spark, str(tmp_path)).count()


@pytest.mark.parametrize("payloads", [True, False])
def test_truncated_file_raises_instead_of_dropping_rows(spark, tmp_path, payloads):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", b"x" * 5000)[:-1000]
    )
    with pytest.raises(PySparkException, match="ends inside a record"):
        read_warc(spark, str(tmp_path), payloads=payloads).count()
