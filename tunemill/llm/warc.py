"""A Spark data source for WARC files.

The reader plans partitions of roughly equal size and evaluates pushed-down predicates on each
record's header before reading its payload. The writer adds a sidecar index of record offsets to
each file, which makes it splittable and avoids decompressing filtered-out payloads. An unindexed
file is read by one task, because only an index gives reliable record boundaries. It can optionally
be split too: each task then scans for its first record, and the task reading the preceding split
validates that boundary.
"""

from __future__ import annotations

import io
import operator
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunemill.llm.warc_records import BLANK_LINE, RecordStream, encode_record
from tunemill.session import apply_runtime_defaults
from tunemill.sources.files import resolve_uri
from tunemill.sources.folders import full_uri, make_folder

# Header fields exposed as top-level columns. All others go in the ``headers`` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
WRITE_COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "headers": "map<string, string>",
    "http_headers": "string",
    "payload": "binary",
}
READ_COLUMNS = {"file": "string", "content_length": "long", **WRITE_COLUMNS}

FILE_SUFFIXES = (".warc", ".warc.gz")
INDEX_SUFFIX = ".offsets"
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
READ_AHEAD_BYTES = 1 << 20

_PUSHDOWN_ATTRIBUTES = {
    (column,) for column in (*HEADER_COLUMNS, "file", "content_length")
}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
}


def _can_push_down(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _can_push_down(predicate.child)
    supported_types = (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
    return (
        isinstance(predicate, supported_types)
        and predicate.attribute in _PUSHDOWN_ATTRIBUTES
    )


def _evaluate_predicate(
    predicate: datasource.Filter, row: dict[str, Any]
) -> bool | None:
    """Evaluate a predicate against a row using SQL three-valued logic."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


@dataclass
class FileRanges(datasource.InputPartition):
    """An input partition of file splits, each a (path, start byte, stop byte, has index) tuple."""

    ranges: list[tuple[str, int, int, bool]]


class WarcReader(datasource.DataSourceReader):
    """Reads the records that start within each partition's byte ranges."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema = to_arrow_schema(schema)
        self.uri = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.payloads = options.get("payloads", "true") == "true"
        self.split_unindexed = options.get("splitUnindexed", "false") == "true"
        self.conditions: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.conditions = [
            predicate for predicate in filters if _can_push_down(predicate)
        ]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[FileRanges]:
        filesystem, root = resolve_uri(self.uri)
        if filesystem.get_file_info(root).is_file:
            file_infos = filesystem.get_file_info([root, root + INDEX_SUFFIX])
        else:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {info.path: info.size for info in file_infos if info.is_file}
        partitions = [FileRanges([])]
        remaining_bytes = self.partition_bytes
        for path in sorted(
            path for path in sizes if path == root or path.endswith(FILE_SUFFIXES)
        ):
            has_index, start = path + INDEX_SUFFIX in sizes, 0
            is_splittable = has_index or self.split_unindexed
            while start < sizes[path]:
                if remaining_bytes <= 0:
                    partitions.append(FileRanges([]))
                    remaining_bytes = self.partition_bytes
                stop = (
                    min(start + remaining_bytes, sizes[path])
                    if is_splittable
                    else sizes[path]
                )
                partitions[-1].ranges.append((path, start, stop, has_index))
                remaining_bytes = remaining_bytes - (stop - start)
                start = stop
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_uri(self.uri)
        rows, buffered_bytes = [], 0
        for file_range in partition.ranges:
            for row in self._records(filesystem, *file_range):
                rows.append(row)
                buffered_bytes += 1024 + len(row.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _records(
        self,
        filesystem: fs.FileSystem,
        path: str,
        start: int,
        stop: int,
        has_index: bool,
    ) -> Iterator[dict[str, Any]]:
        offsets = repeat(None)
        if has_index:
            with filesystem.open_input_file(path + INDEX_SUFFIX) as index_file:
                all_offsets = np.frombuffer(index_file.read(), "<i8")
            offsets = all_offsets[
                (all_offsets >= start) & (all_offsets < stop)
            ].tolist()
        with filesystem.open_input_file(path) as warc_file:
            stream = RecordStream(io.BufferedReader(warc_file, READ_AHEAD_BYTES), path)
            if not has_index:
                stream.confine(start, stop)
            for offset in offsets:
                if has_index:
                    stream.jump(offset)
                if (fields := stream.headers()) is None:
                    return
                length = int(fields.pop("content-length"))
                row = {
                    key: fields.pop(name.lower(), None)
                    for key, name in HEADER_COLUMNS.items()
                }
                row.update(file=path, content_length=length, headers=fields)
                is_match = all(
                    _evaluate_predicate(predicate, row) for predicate in self.conditions
                )
                if is_match and self.payloads:
                    row.update(_split_block(stream.block(length), row["content_type"]))
                    stream.verify()
                elif not has_index:
                    stream.skip(length)
                if is_match:
                    yield row


def _split_block(block: bytes, content_type: str | None) -> dict[str, Any]:
    if not (content_type or "").startswith("application/http"):
        return {"payload": block}
    header_bytes, _, payload = block.partition(BLANK_LINE)
    return {"http_headers": header_bytes.decode("latin-1"), "payload": payload}


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes one WARC file and one index per task.

    Both are written to temporary paths and renamed when complete. A retried task overwrites its own
    output, so executor loss leaves no partial WARC files or duplicate records.
    """

    def __init__(self, options: dict[str, str]):
        self.uri = options["path"]
        self.level = (
            int(options.get("level", 4)) if options.get("gzip") != "false" else None
        )
        self.job = uuid.uuid4().hex[:12]

    def write(
        self, iterator: Iterator[pa.RecordBatch]
    ) -> datasource.WriterCommitMessage:
        filesystem, output_dir = resolve_uri(self.uri)
        suffix = FILE_SUFFIXES[self.level is not None]
        path = (
            f"{output_dir}/part-{self.job}-{TaskContext.get().partitionId():05}{suffix}"
        )
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
        with (
            filesystem.open_output_stream(
                temp_path, buffer_size=BATCH_BYTES
            ) as warc_file,
            filesystem.open_output_stream(
                temp_path + INDEX_SUFFIX, buffer_size=1 << 16
            ) as index_file,
        ):
            for batch in iterator:
                for start in range(0, len(batch), 256):
                    for row in batch[start : start + 256].to_pylist():
                        index_file.write(warc_file.tell().to_bytes(8, "little"))
                        warc_file.write(self._encoded(row))
        filesystem.move(temp_path + INDEX_SUFFIX, path + INDEX_SUFFIX)
        filesystem.move(temp_path, path)
        return datasource.WriterCommitMessage()

    def _encoded(self, row: dict[str, Any]) -> bytes:
        fields = [(name, row[key]) for key, name in HEADER_COLUMNS.items()] + (
            row["headers"] or []
        )
        block = row["payload"] or b""
        if row["http_headers"] is not None:
            block = row["http_headers"].encode("latin-1") + BLANK_LINE + block
        headers = {name: value for name, value in fields if value is not None}
        return encode_record(headers, block, self.level)


class WarcDataSource(datasource.DataSource):
    """The ``warc`` format, registered by ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in READ_COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "WARC files can only be added to a folder, never overwritten"
            )
        return WarcWriter(self.options)


def _register(spark: SparkSession) -> None:
    apply_runtime_defaults(spark).conf.set(
        "spark.sql.python.filterPushdown.enabled", "true"
    )
    # Spark resolves Python data sources via the thread's active session, which a new thread lacks.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    partition_bytes: int | None = None,
    split_unindexed: bool = False,
) -> DataFrame:
    """Read a WARC file or directory into a DataFrame with one ``READ_COLUMNS`` row per record.

    Predicates in ``where`` on header columns are pushed down to the reader. HTTP blocks are split
    into ``http_headers`` and ``payload``; if ``payloads`` is false, both are null and blocks are
    skipped. Missing header fields are null, and corrupt files raise an error. ``partition_bytes``
    is the target partition size and defaults to ``spark.sql.files.maxPartitionBytes``.

    ``split_unindexed`` also splits files without an index, unless they are a single gzip stream.
    The rows are the same, but the job fails if a split boundary falls inside a nested WARC payload.
    """
    _register(spark)
    target_bytes = partition_bytes or spark._jconf.filesMaxPartitionBytes()
    reader = spark.read.format("warc").options(
        payloads=payloads, partitionBytes=target_bytes, splitUnindexed=split_unindexed
    )
    # Spark caches the last predicates pushed into a loaded source and reuses them in later queries.
    # The always-true filter is a pushdown barrier, so the pushed predicates never change.
    return (
        reader.load(full_uri(spark, path))
        .where(where)
        .where(F.spark_partition_id() >= 0)
    )


def write_warc(records: DataFrame, output_dir: str, gzip: bool = True) -> None:
    """Append one record per row to a directory, omitting nulls and missing ``WRITE_COLUMNS``."""
    spark = records.sparkSession
    _register(spark)
    make_folder(spark, output_dir)
    columns = (
        (F.col(name) if name in records.columns else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, dtype in WRITE_COLUMNS.items()
    )
    writer = (
        records.select(*columns)
        .write.format("warc")
        .mode("append")
        .option("gzip", gzip)
    )
    writer.save(full_uri(spark, output_dir))
