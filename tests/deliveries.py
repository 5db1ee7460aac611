"""Standard-library parsers for landing files, used as a reference for the Spark readers."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator

import pyarrow.parquet as pq

from tests.comparing import arrow_to_tuples
from tunemill.functions.text import NULL_MARKERS
from tunemill.schemas import LISTING_FIELDS


def records(content: bytes, encoding: str) -> list[list[str]]:
    lines = io.StringIO(content.decode(encoding, errors="replace"), newline="")
    return [record for record in csv.reader(lines) if record]


def iter_delivered_csvs(data_dir: str) -> Iterator[tuple[str, str, str | None, bytes]]:
    """Yield (folder, file name, ZIP member name or None, bytes) for each CSV, in sorted order."""
    for file_name, folder, content in sorted(
        arrow_to_tuples(pq.read_table(f"{data_dir}/landing_files.parquet"))
    ):
        if file_name.endswith(".csv"):
            yield folder, file_name, None, content
        elif file_name.endswith(".zip") and zipfile.is_zipfile(io.BytesIO(content)):
            archive = zipfile.ZipFile(io.BytesIO(content))
            for member in sorted(m for m in archive.namelist() if m.endswith(".csv")):
                yield folder, file_name, member, archive.read(member)


def _parse_csv_records(content: bytes, encoding: str) -> Iterator[tuple[int, dict]]:
    header, *data_rows = records(content, encoding) or [[]]
    for row_number, record in enumerate(data_rows, 1):
        if len(record) <= len(header):
            fields = {}
            for name, value in zip(header, record + [""] * len(header)):
                fields.setdefault("_".join(name.lower().split(" ")), value)
            yield row_number, {
                n: None if v in NULL_MARKERS else v for n, v in fields.items()
            }


def track_records(content: bytes, **if_absent: str) -> list[tuple]:
    return [
        (
            row_number,
            *(fields.get(name, if_absent.get(name)) for name in LISTING_FIELDS),
        )
        for row_number, fields in _parse_csv_records(content, "utf-8-sig")
        if {"track_id", "artists", "track_name"} <= fields.keys()
    ]


def chart_records(content: bytes) -> list[tuple]:
    column_patterns = (
        "track|song",
        "artist",
        "platform_stream|^streams$",
        "^release_date$",
        "^released_year$",
    )
    rows = []
    for row_number, fields in _parse_csv_records(content, "latin-1"):
        matches = [
            [value for name, value in fields.items() if re.search(pattern, name)]
            for pattern in column_patterns
        ]
        if "track" in fields:
            rows.append(
                (
                    row_number,
                    bool(matches[1]),
                    *((values or [None])[0] for values in matches),
                )
            )
    return rows
