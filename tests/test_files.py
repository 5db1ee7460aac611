"""Tests for reading delivered CSV files and archives, and for writing CSV."""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import deliveries
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_data import make_csv_bytes, make_zip_bytes
from tunemill.catalogue import queries
from tunemill.catalogue.deliveries import (
    TRACK_LAYOUT,
    build_chart_layout,
    scan_delivery,
)
from tunemill.sources import csv_files
from tunemill.sources.csv_splits import UTF_8, read_raw_records
from tunemill.sources.files import files_to_dataframe, list_files, unpack_archives
from tunemill.streaming.queries import stream_catalogue_files

parametrize_datasets = pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])


def read_unarchived_records(
    data_dir: str, source_folder: str, parse_records
) -> list[tuple]:
    return [
        (name, *record)
        for folder, name, member, content in deliveries.iter_delivered_csvs(data_dir)
        if folder == source_folder and member is None
        for record in parse_records(content)
    ]


@parametrize_datasets
def test_track_scan_maps_columns_by_each_file_header(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = read_unarchived_records(data_dir, "tracks", deliveries.track_records)
    assert_same_rows(collect_rows(queries.track_files_scan(spark, data_dir)), expected)


@parametrize_datasets
def test_chart_scan_maps_columns_by_header_pattern(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = read_unarchived_records(data_dir, "chart", deliveries.chart_records)
    assert_same_rows(collect_rows(queries.chart_files_scan(spark, data_dir)), expected)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_archive_members_are_listed_with_checksum_and_record_count(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (
            *origin,
            len(content),
            hashlib.sha256(content).hexdigest(),
            len(deliveries.records(content, "latin-1")[1:]),
        )
        for *origin, content in deliveries.iter_delivered_csvs(data_dir)
        if origin[2] is not None
    ]
    assert_same_rows(collect_rows(queries.archive_unpack(spark, data_dir)), expected)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_file_stream_keeps_first_listing_per_track(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    listings = {}
    for (
        file_name,
        record_no,
        track_id,
        artists,
        _,
        title,
        *_,
        genre,
    ) in read_unarchived_records(data_dir, "tracks", deliveries.track_records):
        listings.setdefault(track_id, []).append(
            (file_name, record_no, artists, title, genre)
        )
    expected = [
        (track, *rows[0], len(rows))
        for track, rows in listings.items()
        if track is not None
    ]
    assert_same_rows(collect_rows(stream_catalogue_files(spark, data_dir)), expected)


@pytest.mark.parametrize("split_bytes", [61, 500])
def test_reader_handles_split_boundaries_inside_quoted_fields(
    spark, tmp_path, split_bytes
):
    rng = Random(8)
    fragments = [
        "a",
        "é",
        ",",
        '"',
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        " ",
        "long line without a quote\n" * 9,
    ]
    weights = [9] * 9 + [1]
    rows = [
        ["".join(rng.choices(fragments, weights, k=rng.randrange(4))) for _ in "abc"]
        for _ in range(200)
    ]
    content = (
        b"\r\n"
        + make_csv_bytes(rows[:99])
        + b'\n12" Mix,"a"b,c""\n\r\n'
        + make_csv_bytes(rows[99:])
    )
    (tmp_path / "large.csv").write_bytes(content)
    files_df = files_to_dataframe(spark, list_files(spark, str(tmp_path)))
    raw_df = read_raw_records(files_df, UTF_8, split_bytes)
    actual = sorted(
        collect_rows(raw_df.select("record_no", csv_files.split_fields(F.col("text"))))
    )
    assert actual == list(enumerate(deliveries.records(content, "utf-8")))


@pytest.mark.parametrize("split_bytes", [37, 1 << 20])
def test_unclosed_quote_falls_back_to_one_row_per_line(spark, tmp_path, split_bytes):
    # Synthetic corruption: one quote closes beyond max_record_bytes, and the last never closes.
    bad_lines = ['a,"open', *(f"line,{n}" for n in range(40))]
    lines = ["h,i", *bad_lines, 'late",b', '"two', 'lines"', *bad_lines]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_text('h\n"open\nend\n')
    files_df = files_to_dataframe(spark, list_files(spark, str(tmp_path)))
    actual_df = read_raw_records(files_df, UTF_8, split_bytes, max_record_bytes=100)
    expected = [(0, False, "h,i"), (0, False, "h"), (2, False, '"two\nlines"')]
    expected += [(1, True, line) for line in (*bad_lines, 'late",b', '"open', "end")]
    expected += [(3, True, line) for line in bad_lines]
    assert_same_rows(collect_rows(actual_df, "record_no", "unclosed", "text"), expected)


def test_scan_reports_every_file_under_its_original_name(spark, tmp_path):
    header = b"track_id,artists,track_name\n"
    valid_files = ["_late.csv", ".dot.csv", "a%20b.csv", "a b.csv", "a+b:[1]*#?.csv"]
    contents = {name: header + b"t1,A,One\n" for name in valid_files}
    contents |= {
        "empty.csv": b"",
        "blank.csv": b"\n\r\n",
        "void.zip": b"",
        "notes.txt": b"x",
    }
    contents["quote.csv"] = header + b't1,A,"One\nt2,B,Two\n'
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    scan = scan_delivery(spark, str(tmp_path), TRACK_LAYOUT)
    assert_same_rows(
        collect_rows(scan.records, "file_name"), [(name,) for name in valid_files]
    )
    assert sorted(collect_rows(scan.rejected, "file_name", "reason")) == [
        ("blank.csv", "empty file"),
        ("empty.csv", "empty file"),
        ("quote.csv", "unclosed quote"),
        ("quote.csv", "unclosed quote"),
        ("void.zip", "unreadable archive"),
    ]
    assert_same_rows(
        collect_rows(scan.files, "file_name"), [(name,) for name in contents]
    )


def expected_manifest_entry(folder: str, file_name: str, content: bytes) -> tuple:
    """Return the expected manifest entry for a file.

    The tuple holds the status, the valid record count, the count of records with extra fields,
    the name of the play count column and whether that column is missing.
    """
    if not file_name.endswith(".csv") or folder not in ("tracks", "chart"):
        return "ignored", None, None, None, None
    is_chart = folder == "chart"
    header, *rows = deliveries.records(
        content, "latin-1" if is_chart else "utf-8-sig"
    ) or [[]]
    columns = [field.lower().replace(" ", "_") for field in header]
    if not ({"track"} if is_chart else {"track_id", "artists", "track_name"}) <= set(
        columns
    ):
        return "missing_column" if header else "empty", None, None, None, None
    malformed = sum(len(row) > len(header) for row in rows)
    plays_col = next(
        (col for col in columns if re.search("platform_stream|^streams$", col)), None
    )
    return (
        "read",
        len(rows) - malformed,
        malformed,
        *((plays_col, not plays_col) if is_chart else [None] * 2),
    )


def test_rejected_files_records_and_archives_are_reported(spark, tmp_path):
    csv_bytes = b"track_id,artists,track_name\nt1,A,One\nt2,B,Two,\n"
    (tmp_path / "a.csv").write_bytes(b"Track Name,artist\nOne,A\n")
    (tmp_path / "b.zip").write_bytes(make_zip_bytes({"in.csv": csv_bytes}))
    (tmp_path / "c.zip").write_bytes(b"not an archive")
    scan = scan_delivery(spark, str(tmp_path), TRACK_LAYOUT)
    assert collect_rows(scan.records, "file_name", "member_name", "track_id") == [
        ("b.zip", "in.csv", "t1")
    ]
    assert sorted(
        collect_rows(scan.rejected, "file_name", "member_name", "record_no", "reason")
    ) == [
        ("a.csv", None, 0, "file lacks track_id, artists"),
        ("b.zip", "in.csv", 2, "surplus fields"),
        ("c.zip", None, None, "unreadable archive"),
    ]
    assert sorted(file.name for file in tmp_path.iterdir()) == [
        "a.csv",
        "b.zip",
        "c.zip",
    ]


def test_play_count_column_is_configurable(spark, tmp_path):
    (tmp_path / "chart.csv").write_bytes(
        b"Track,Radio Streams,Jukebox Streams\nOne,1,2\n"
    )
    scan = scan_delivery(spark, str(tmp_path), build_chart_layout("jukebox_stream"))
    assert collect_rows(scan.records, "platform_streams") == [("2",)]


def test_delivery_without_csv_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No CSV file"):
        scan_delivery(spark, str(tmp_path / "absent"), TRACK_LAYOUT)
    (tmp_path / "notes.zip").write_bytes(make_zip_bytes({"notes.txt": b"nothing here"}))
    with pytest.raises(FileNotFoundError, match="No CSV file"):
        scan_delivery(spark, str(tmp_path), TRACK_LAYOUT)


def test_corrupt_archive_extraction_is_all_or_nothing(spark, tmp_path):
    members = {"../../a.csv": b"h\n" + b"one\n" * 50, "b.csv": b"h\ntwo\n"}
    zip_bytes = make_zip_bytes(members)
    source = tmp_path / "in"
    target = tmp_path / "deep" / "out"
    source.mkdir()
    # Synthetic corruption: write one archive per byte offset, with that byte corrupted.
    for offset, byte in enumerate(zip_bytes):
        (source / f"{offset}.zip").write_bytes(
            zip_bytes[:offset] + bytes([byte ^ 0x84]) + zip_bytes[offset + 1 :]
        )
    unpacked = unpack_archives(spark, list_files(spark, str(source)), str(target))
    extracted_name = F.substring_index("uri", "/", -1)
    extracted = collect_rows(
        unpacked.members.select("file_name", "member_name", extracted_name)
    )
    unreadable = {name for name, in collect_rows(unpacked.unreadable, "file_name")}
    assert extracted and unreadable and not unreadable & {row[0] for row in extracted}
    assert {file.name for file in (tmp_path / "deep").rglob("*.*")} == {
        row[2] for row in extracted
    }
    assert all(
        (target / file).read_bytes() == members[member] for _, member, file in extracted
    )


def test_archive_extraction_is_all_or_nothing_across_tasks(
    spark, tmp_path, monkeypatch
):
    members = {
        f"{n}.csv": b"track_id,artists,track_name\nt%d,A,Song\n" % n for n in range(7)
    }
    zip_bytes = make_zip_bytes(members)
    (tmp_path / "good.zip").write_bytes(zip_bytes)
    # Synthetic corruption affecting only the first member.
    (tmp_path / "bad.zip").write_bytes(zip_bytes[:40] + bytes(8) + zip_bytes[48:])
    unpack_with_small_splits = partial(unpack_archives, share_bytes=300)
    monkeypatch.setattr(
        "tunemill.catalogue.deliveries.unpack_archives", unpack_with_small_splits
    )
    scan = scan_delivery(spark, str(tmp_path), TRACK_LAYOUT)
    actual = sorted(collect_rows(scan.records, "file_name", "track_id"))
    assert actual == [("good.zip", f"t{n}") for n in range(7)]
    assert collect_rows(scan.rejected, "file_name", "reason") == [
        ("bad.zip", "unreadable archive")
    ]


def test_write_csv_preserves_special_characters_and_writes_header_when_empty(
    spark, tmp_path
):
    values = [
        " padded\t",
        'say "hi"',
        "a,b",
        "two\nlines",
        "dos\r\nlines",
        "lone\rreturn",
        "C:\\",
        "#1",
        "語",
    ]
    input_df = spark.createDataFrame(
        zip(values, values), "a string, b string"
    ).coalesce(1)

    def round_trip(df) -> list[list[str]]:
        csv_files.write_csv(df, str(tmp_path))
        parts = map(Path.read_bytes, tmp_path.glob("*.csv"))
        return [
            record for part in parts for record in deliveries.records(part, "utf-8")
        ]

    assert round_trip(input_df) == [["a", "b"], *([value, value] for value in values)]
    assert collect_rows(
        csv_files.read_written_csv(spark, str(tmp_path))
    ) == collect_rows(input_df)
    assert round_trip(input_df.filter("a = 'absent'")) == [["a", "b"]]
