"""File-level operations: list delivered files, land raw bytes and extract ZIP archives.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and Spark has no
sink for raw bytes, so this module uses Arrow file systems. Each file is written to a temporary path
and renamed when complete, so task retries are idempotent and readers never see a partial file.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.sources.folders import full_uri, make_folder
from tunemill.sources.scratch import materialize

BLOCK_BYTES = 4 << 20

# Opening a file takes about as long as reading this many bytes.
OPEN_COST_BYTES = 32 << 10

# Extraction is parallelized with one shard per this many bytes of archive.
BYTES_PER_SHARD = 128 << 20

# Prefix for names that are percent-encoded because they cannot be stored as is.
ESCAPED_PREFIX = "%escaped%"

# Errors that zipfile raises for a corrupt, encrypted or unsupported archive. Storage failures raise
# OSError, which fails the task so that Spark retries it rather than dropping a valid archive.
ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
)

_MEMBER_COLUMNS = {
    "folder": "string",
    "file_name": "string",
    "member_name": "string",
    "uri": "string",
    "size": "bigint",
    "sha256": "string",
    "error": "string",
}


class DeliveredFile(NamedTuple):
    """A delivered file with its original (unescaped) folder and file names."""

    folder: str
    file_name: str
    uri: str
    size: int


def _escape_name(name: str) -> str:
    is_safe = name not in ("", ".", "..") and not re.search(
        f"[/\0]|^{ESCAPED_PREFIX}", name
    )
    return name if is_safe else ESCAPED_PREFIX + quote(name, safe="")


def _unescape_name(name: str) -> str:
    return (
        unquote(name.removeprefix(ESCAPED_PREFIX))
        if name.startswith(ESCAPED_PREFIX)
        else name
    )


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def list_files(
    spark: SparkSession, folder: str, nested: bool = False
) -> list[DeliveredFile]:
    """List files of any name or size in a folder or, if ``nested``, in its direct subfolders."""
    root_uri = full_uri(spark, folder).rstrip("/")
    file_system, root = resolve_uri(root_uri)
    files = []
    for entry in file_system.get_file_info(FileSelector(root, True, nested)):
        relative_path = entry.path.removeprefix(root)
        if entry.is_file and relative_path.count("/") == 1 + nested:
            names = map(_unescape_name, entry.path.split("/")[-2:])
            files.append(
                DeliveredFile(*names, root_uri + quote(relative_path), entry.size)
            )
    return sorted(files)


def files_to_dataframe(
    spark: SparkSession, files: Sequence[DeliveredFile]
) -> DataFrame:
    """Convert a file listing to a DataFrame."""
    schema = pa.schema(
        zip(DeliveredFile._fields, ["string", "string", "string", "int64"])
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in files], schema)
    )


def estimate_task_count(
    spark: SparkSession, file_count: int, total_bytes: int, bytes_per_task: int
) -> int:
    """Estimate the task count from file count and size, using idle cores unless input is small."""
    cost_bytes = total_bytes + file_count * OPEN_COST_BYTES
    usable_cores = min(spark.sparkContext.defaultParallelism, cost_bytes // BLOCK_BYTES)
    return max(1, usable_cores, total_bytes // bytes_per_task)


def _temp_path(folder: str) -> str:
    return f"{folder}/.{uuid.uuid4().hex}.part"


def _write(
    file_system: FileSystem, path: str, blocks: Iterable[bytes]
) -> tuple[int, str]:
    digest, size = hashlib.sha256(), 0
    with file_system.open_output_stream(path, compression=None) as stream:
        for block in blocks:
            size += stream.write(block)
            digest.update(block)
    return size, digest.hexdigest()


def land_files(files: DataFrame, root: str) -> None:
    """Write each row (``folder``, ``file_name``, ``content``) to ``<root>/<folder>/<name>``."""
    root_uri = full_uri(files.sparkSession, make_folder(files.sparkSession, root))

    def write_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, root_path = resolve_uri(root_uri)
        for batch in batches:
            for file in batch.itertuples():
                folder = f"{root_path}/{_escape_name(file.folder)}"
                file_system.create_dir(folder)
                temp_path = _temp_path(root_path)
                _write(file_system, temp_path, [file.content])
                file_system.move(temp_path, f"{folder}/{_escape_name(file.file_name)}")
            yield batch[["file_name"]]

    files.mapInPandas(write_batches, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _open_archive(uri: str) -> BinaryIO:
    """Open an archive, buffering small ones because Arrow rejects zipfile's seeks in tiny files."""
    file_system, path = resolve_uri(uri)
    file = file_system.open_input_file(path)
    if file.size() > BLOCK_BYTES:
        return file
    with file:
        return io.BytesIO(file.read())


def _blocks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    if member.header_offset < 0:
        raise zipfile.BadZipFile(f"{member.filename} starts before the archive does")
    with archive.open(member) as source:
        while block := source.read(BLOCK_BYTES):
            yield block


def _unpack_shard(
    archive_uri: str, shard_index: int, num_shards: int, target_uri: str, ending: str
) -> list[tuple]:
    """Stream one shard of an archive's members to temp files, renaming them once all are read."""
    file_system, folder = resolve_uri(target_uri)
    temp_paths, members = {}, []
    try:
        with _open_archive(archive_uri) as stream, zipfile.ZipFile(stream) as archive:
            members_by_name = {member.filename: member for member in archive.infolist()}
            for name, member in list(members_by_name.items())[shard_index::num_shards]:
                if not name.endswith(ending):
                    size = sum(map(len, _blocks(archive, member)))
                    members.append((name, None, size, None, None))
                    continue
                # Never use member names as paths: they may collide or allow path traversal.
                member_hash = hashlib.sha256(
                    f"{archive_uri}\0{name}".encode()
                ).hexdigest()[:32]
                output_name = (
                    f"{member_hash}_{re.sub(r'[^A-Za-z0-9._-]', '_', name)[-100:]}"
                )
                temp_paths[output_name] = _temp_path(folder)
                size, sha256 = _write(
                    file_system, temp_paths[output_name], _blocks(archive, member)
                )
                members.append(
                    (name, f"{target_uri}/{output_name}", size, sha256, None)
                )
    except ARCHIVE_ERRORS as error:
        for temp_path in temp_paths.values():
            file_system.delete_file(temp_path)
        return [(None, None, 0, None, f"{type(error).__name__}: {error}")]
    for output_name, temp_path in temp_paths.items():
        file_system.move(temp_path, f"{folder}/{output_name}")
    return members


@dataclass(frozen=True)
class UnpackResult:
    """The result of ``unpack_archives``. ``folder`` and ``file_name`` identify each row's archive.

    ``members`` lists every member of the fully readable archives, with its ``size`` and, if it was
    extracted, its ``uri`` and ``sha256``. ``unreadable`` has the ``error`` of each failed archive.
    """

    members: DataFrame
    unreadable: DataFrame


def unpack_archives(
    spark: SparkSession,
    files: Sequence[DeliveredFile],
    target: str,
    ending: str = ".csv",
    share_bytes: int = BYTES_PER_SHARD,
) -> UnpackResult:
    """Extract members with the suffix ``ending`` from every ``*.zip`` in ``files``, byte for byte.

    Archives are streamed, so they need not fit in memory, and the members of a large archive are
    distributed across several tasks.
    """
    target_uri = full_uri(spark, make_folder(spark, target))
    archives = [file for file in files if file.file_name.endswith(".zip")]
    num_tasks = estimate_task_count(
        spark, len(archives), sum(file.size for file in archives), share_bytes
    )
    num_shards = F.greatest(F.ceil(F.col("size") / share_bytes), F.lit(1))
    shards_df = files_to_dataframe(spark, archives).select(
        "folder",
        "file_name",
        "uri",
        F.explode(F.sequence(F.lit(0), num_shards - 1)),
        num_shards,
    )

    def unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder, name, *shard in batch.itertuples(index=False, name=None):
                rows = [
                    (folder, name, *row)
                    for row in _unpack_shard(*shard, target_uri, ending)
                ]
                yield pd.DataFrame(rows, columns=list(_MEMBER_COLUMNS))

    schema = ", ".join(map(" ".join, _MEMBER_COLUMNS.items()))
    results_df = materialize(
        shards_df.repartition(num_tasks).mapInPandas(unpack_batches, schema)
    )
    archive_keys = ["folder", "file_name"]
    failures_df = results_df.where("error IS NOT NULL")
    return UnpackResult(
        members=results_df.join(failures_df, archive_keys, "left_anti").drop("error"),
        unreadable=failures_df.groupBy(*archive_keys).agg(
            F.min("error").alias("error")
        ),
    )
