"""Split CSV files into numbered records, with each task reading a byte range (a *split*).

A line break inside quotes does not end a record, so a task cannot tell on its own whether its
split starts inside a quoted field. A first pass therefore summarizes each split for both cases.
The summaries determine each split's initial parser state, and each task then emits the records
that start in its split. No text is shuffled, and a single-split file is read only once.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.sources.files import estimate_task_count, resolve_uri
from tunemill.sources.scratch import materialize

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

SPLIT_BYTES = 64 << 20

# A record whose quote is still open after this many bytes is treated as malformed.
MAX_RECORD_BYTES = 16 << 20

# A quote is special only at the start of a field, so a title such as 12" Mix needs no escaping.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"[^,]*+|[^",][^,]*+|)'
_OPEN_QUOTE_PATTERN = re.compile(
    rf'(?>{FIELD_PATTERN},)*"{QUOTED_CONTENT_PATTERN}'.encode()
)

_RECORDS_PER_BATCH = 5000


def _iter_lines(uri: str, start: int, encoding: str) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each line that begins at or after ``start``."""
    file_system, path = resolve_uri(uri)
    with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as file:
        if start:
            file.seek(start - 1)
            start += len(file.readline()) - 1
        for line in file:
            strip_bom = not start and encoding == UTF_8
            yield start, line.removeprefix(codecs.BOM_UTF8) if strip_bom else line
            start += len(line)


def _ends_inside_quotes(line: bytes, starts_in_quotes: bool) -> bool:
    if b'"' not in line:
        return starts_in_quotes
    return bool(_OPEN_QUOTE_PATTERN.fullmatch(b'"' * starts_in_quotes + line))


def _strip_line_ending(line: bytes) -> bytes:
    return line.removesuffix(b"\n").removesuffix(b"\r")


def _summarize_split(
    uri: str, start: int, stop: int, in_quotes: bool, encoding: str
) -> tuple[int, bool, int]:
    """Return (records started, ends inside quotes, bytes of the last record) within a split."""
    records_started = record_bytes = 0
    for offset, line in _iter_lines(uri, start, encoding):
        if offset >= stop:
            break
        if not in_quotes:
            records_started = records_started + bool(_strip_line_ending(line))
            record_bytes = 0
        in_quotes = _ends_inside_quotes(line, in_quotes)
        record_bytes = record_bytes + len(line)
    return records_started, in_quotes, record_bytes


def _accumulate_split_states(summaries: pd.DataFrame) -> pd.DataFrame:
    """Compute the running record count and open-record bytes at each split boundary of a file."""
    prior_records, carryover_bytes, rows = 0, 0, []
    for _, candidates in summaries.groupby("stop"):
        [summary] = candidates[
            candidates["from_inside"] == (carryover_bytes > 0)
        ].itertuples()
        prior_records += summary.begun
        carryover_bytes = summary.inside * (
            summary.held + (0 if summary.begun else carryover_bytes)
        )
        rows.append((summary.uri, summary.stop, prior_records, carryover_bytes))
    return pd.DataFrame(rows, columns=["uri", "start", "before", "carried"])


def _records(
    uri: str,
    start: int,
    stop: int,
    prior_records: int,
    carryover_bytes: int,
    encoding: str,
    max_bytes: int,
) -> Iterator[tuple[int, bool, bytes]]:
    """Yield the records that start in a split, and the split's lines of any unclosed record."""
    record_no, pending_bytes, buffer, owns_record = (
        prior_records - 1,
        carryover_bytes,
        [],
        False,
    )
    for offset, line in _iter_lines(uri, start, encoding):
        if offset >= stop and not buffer:
            return
        if not pending_bytes:
            if not _strip_line_ending(line):
                continue
            record_no, owns_record = record_no + 1, True
        buffer.append((offset, line))
        in_quotes = _ends_inside_quotes(line, pending_bytes > 0)
        if pending_bytes > max_bytes:
            yield from (
                (record_no, True, part)
                for part_offset, part in buffer
                if part_offset < stop
            )
            buffer = []
        elif not in_quotes:
            if owns_record:
                yield record_no, False, b"".join([part for _, part in buffer])
            buffer = []
        pending_bytes = (pending_bytes + len(line)) * in_quotes
    yield from (
        (record_no, True, part) for part_offset, part in buffer if part_offset < stop
    )


def _compute_split_states(
    files_df: DataFrame, encoding: str, split_bytes: int, num_tasks: int
) -> DataFrame:
    """Compute the state (``uri``, ``start``, ``before``, ``carried``) at each split boundary."""

    def summarize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                (
                    uri,
                    stop,
                    in_quotes,
                    *_summarize_split(
                        uri, stop - split_bytes, stop, in_quotes, encoding
                    ),
                )
                for uri, stop in batch.itertuples(index=False)
                for in_quotes in (False, True)
            )

    split_size = F.lit(split_bytes).cast("long")
    boundaries_df = files_df.where(F.col("size") > split_size).select(
        "uri", F.explode(F.sequence(split_size, F.col("size") - 1, split_size))
    )
    summary_schema = "uri string, stop long, from_inside boolean, begun long, inside boolean, held long"
    summaries_df = boundaries_df.repartition(num_tasks).mapInPandas(
        summarize_batches, summary_schema
    )
    state_schema = "uri string, start long, before long, carried long"
    return materialize(
        summaries_df.groupBy("uri").applyInPandas(
            _accumulate_split_states, state_schema
        )
    )


def read_raw_records(
    files_df: DataFrame,
    encoding: str,
    split_bytes: int = SPLIT_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read unparsed CSV records from the files listed in ``files_df`` (``uri``, ``size``).

    Returns the columns ``uri``, ``record_no``, ``unclosed`` and ``text``. The header is record 0,
    and empty lines between records are skipped. If a quote is not closed within the file or
    ``max_record_bytes``, each line of its record becomes an ``unclosed`` row.
    """
    file_count, total_bytes, max_file_bytes = files_df.agg(
        F.count("*"), F.sum("size"), F.max("size")
    ).first()
    num_tasks = estimate_task_count(
        files_df.sparkSession, file_count, total_bytes or 0, SPLIT_BYTES
    )
    splits_df = files_df.selectExpr(
        "uri", "0L AS start", "0L AS before", "0L AS carried"
    )
    if (max_file_bytes or 0) > split_bytes:
        splits_df = splits_df.union(
            _compute_split_states(files_df, encoding, split_bytes, num_tasks)
        )

    def read_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            (
                uri,
                record_no,
                unclosed,
                _strip_line_ending(raw_record).decode(encoding, "replace"),
            )
            for batch in batches
            for uri, start, *split_state in batch.itertuples(index=False)
            for record_no, unclosed, raw_record in _records(
                uri,
                start,
                start + split_bytes,
                *split_state,
                encoding,
                max_record_bytes,
            )
        )
        while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
            yield pd.DataFrame(chunk)

    schema = "uri string, record_no long, unclosed boolean, text string"
    return splits_df.repartition(num_tasks).mapInPandas(read_splits, schema)
