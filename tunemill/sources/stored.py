"""Versioned Parquet tables that can be overwritten atomically, even from their own contents."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.sources.folders import (
    list_child_names,
    exists,
    folder_bytes,
    resolve_hadoop_path,
    make_folder,
    move,
    read_text,
    write_text,
)

# Makes Spark write a _SUCCESS marker after a completed write, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Snappy, the default, compresses IDs and keys poorly.
TABLE_WRITE_OPTIONS = {"compression": "zstd"}

# On object stores, moves are copies and listings are slow, so run them concurrently.
MOVE_THREADS = 16


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether a write with ``SUCCESS_MARKER_OPTIONS`` has completed in ``folder``."""
    return exists(spark, f"{folder}/_SUCCESS")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins and unions."""
    null_columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def read_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition: str | None = None,
    values: Iterable[int | str] | None = None,
) -> DataFrame:
    """Read a Parquet folder that may not exist. With ``values``, list only those partitions."""
    names = list_child_names(spark, folder)
    if values is None:
        paths = [folder] if names else []
    else:
        selected_partitions = {f"{partition}={value}" for value in values}
        paths = [f"{folder}/{name}" for name in names if name in selected_partitions]
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.load(paths, "parquet", schema, basePath=folder).selectExpr(
        *schema.names
    )


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class VersionedTable:
    """A table backed by its latest committed version folder, ``<path>/v<number>``.

    Every write goes to a new folder and is committed only once complete, so an interrupted job
    never leaves a permanent partial write. Old versions are retained; ``superseded`` lists them for
    cleanup. If ``catalog_name`` (``database.table``) is given, every write also updates the Spark
    catalog. Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    catalog_name: str | None = None
    partition: str | None = None
    private_columns: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return has_success_marker(self.spark, self.location())

    def location(self) -> str:
        """Return the folder of the current version."""
        folders = map(self._folder, reversed(self._versions()))
        return next(
            (f for f in folders if has_success_marker(self.spark, f)), self._folder(0)
        )

    def superseded(self) -> list[str]:
        """List the folders of older versions and abandoned writes, which are no longer needed."""
        current_folder = self.location()
        return [
            folder
            for folder in map(self._folder, self._versions())
            if folder < current_folder
        ]

    def partitions(self) -> set[str]:
        """Return the existing partition values as strings."""
        names = list_child_names(self.spark, self.location())
        return {name.partition("=")[2] for name in names if "=" in name}

    def partition_bytes(
        self, partitions: Iterable[int | str] | None = None
    ) -> dict[str, int]:
        """Return the size of each partition, or only the given ones, without opening any files."""
        values = self.partitions()
        prefix = f"{self.location()}/{self.partition}="
        if partitions is not None:
            values &= set(map(str, partitions))
        with ThreadPoolExecutor(MOVE_THREADS) as pool:
            return dict(
                pool.map(lambda v: (v, folder_bytes(self.spark, prefix + v)), values)
            )

    def read(self, partitions: Iterable[int | str] | None = None) -> DataFrame:
        """Read the current version, or only the given partitions. An unwritten table is empty."""
        return read_folder(
            self.spark, self.location(), self.schema, self.partition, partitions
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which may derive from ``read()``. Return the count."""
        row_count = self._write(
            rows, self._folder(max(self._versions(), default=0) + 1)
        )
        self.register()
        return row_count

    def adopt(self, staging_table: VersionedTable) -> None:
        """Overwrite the table by moving a written ``draft_table``'s files, without reading them."""
        source = staging_table.location()
        target = self._folder(max(self._versions(), default=0) + 1)
        make_folder(self.spark, target)
        with ThreadPoolExecutor(MOVE_THREADS) as pool:
            data_paths = [
                name
                for name in list_child_names(self.spark, source)
                if name[0] not in "._"
            ]
            list(
                pool.map(
                    lambda p: move(self.spark, f"{source}/{p}", f"{target}/{p}"),
                    data_paths,
                )
            )
        # Move the marker last so that the version is committed only once all files are in place.
        move(self.spark, f"{source}/_SUCCESS", f"{target}/_SUCCESS")
        self.register()

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` as new files, leaving existing files untouched. Return the row count."""
        if not self.exists():
            return self.replace(rows)
        return self._stage_and_settle(rows, "")

    def append_once(self, rows: DataFrame, name: str) -> None:
        """Append idempotently, skipping the write if an append called ``name`` has completed."""
        if not self.exists():
            self.replace(rows.limit(0))
        if name not in self.settle().appended():
            self._stage_and_settle(rows, name)

    def appended(self) -> set[str]:
        """Return the names of the committed ``append_once`` writes."""
        return set(list_child_names(self.spark, f"{self.path}/appended"))

    def settle(self) -> VersionedTable:
        """Commit every fully staged append, including any whose commit was interrupted.

        Call this before using the table's contents to decide what to append.
        """
        for staged_name in list_child_names(self.spark, f"{self.path}/incoming"):
            folder = f"{self.path}/incoming/{staged_name}"
            if has_success_marker(self.spark, folder):
                self._move_in(folder)
                if append_name := staged_name.partition("_")[2]:
                    make_folder(self.spark, f"{self.path}/appended/{append_name}")
        return self

    def register(self) -> None:
        """Register the current version in the catalog, creating the database and table if needed."""
        if self.catalog_name is None:
            return
        table_name = self.catalog_name
        run_sql = self.spark.sql
        # Use an absolute path, because the catalog resolves relative paths against its own folder.
        folder = make_folder(self.spark, self.location())
        table_location = _quote_sql_string(folder)
        database_location = _quote_sql_string(folder.rsplit("/", 2)[0])
        if self.spark.catalog.tableExists(table_name):
            run_sql(f"ALTER TABLE {table_name} SET LOCATION {table_location}")
        else:
            database = table_name.rpartition(".")[0]
            public_schema = StructType(
                [f for f in self.schema if f.name not in self.private_columns]
            )
            columns_ddl = ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}" for f in public_schema
            )
            partition_clause = (
                f"PARTITIONED BY ({self.partition})" if self.partition else ""
            )
            run_sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}"
            )
            run_sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {table_location}"
            )
        if self.partition:
            self.spark.catalog.recoverPartitions(table_name)
        self.spark.catalog.refreshTable(table_name)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def _versions(self) -> list[int]:
        names = list_child_names(self.spark, self.path)
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d{8}", name)]

    def _write(self, rows: DataFrame, folder: str) -> int:
        observation = Observation()
        rows = cast_to_schema(rows, self.schema).observe(
            observation, F.count("*").alias("rows")
        )
        writer = rows.write.options(**SUCCESS_MARKER_OPTIONS, **TABLE_WRITE_OPTIONS)
        writer.parquet(folder, partitionBy=self.partition)
        return observation.get["rows"]

    def _stage_and_settle(self, rows: DataFrame, name: str) -> int:
        staging_folder = f"{self.path}/incoming/{uuid.uuid4().hex}_{name}"
        row_count = self._write(rows, staging_folder)
        self.settle()
        file_system, hadoop_path = resolve_hadoop_path(self.spark, staging_folder)
        file_system.delete(hadoop_path, True)
        return row_count

    def _move_in(self, source: str) -> None:
        """Move a staged append's files into the table and add its partitions to the catalog."""
        target = self.location()
        staged_names = list_child_names(self.spark, source)
        partitions = [
            name for name in staged_names if name.startswith(f"{self.partition}=")
        ]
        existing_names = set(list_child_names(self.spark, target))
        paths_to_move = [name for name in staged_names if name not in existing_names]
        for name in existing_names.intersection(partitions):
            paths_to_move += [
                f"{name}/{file}"
                for file in list_child_names(self.spark, f"{source}/{name}")
            ]
        # Write the partition manifest before moving anything, so a restart still has the full list.
        manifest_path = f"{source}/_partitions"
        if self.catalog_name and not exists(self.spark, manifest_path):
            write_text(self.spark, manifest_path, "\n".join(partitions))
        with ThreadPoolExecutor(MOVE_THREADS) as pool:
            data_paths = [path for path in paths_to_move if path[0] not in "._"]
            list(
                pool.map(
                    lambda p: move(self.spark, f"{source}/{p}", f"{target}/{p}"),
                    data_paths,
                )
            )
        if self.catalog_name:
            self._list_partitions(read_text(self.spark, manifest_path).splitlines())

    def _list_partitions(self, partition_folders: list[str]) -> None:
        if not self.spark.catalog.tableExists(self.catalog_name):
            self.register()
        elif partition_folders:
            values = (
                _quote_sql_string(folder.partition("=")[2])
                for folder in partition_folders
            )
            partition_specs = " ".join(
                f"PARTITION ({self.partition} = {value})" for value in values
            )
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.catalog_name)


@contextmanager
def draft_table(
    spark: SparkSession, parent: str, schema: StructType
) -> Iterator[VersionedTable]:
    """Yield a temporary staging table for rows whose destination is known only after writing."""
    staging_folder = f"{parent}/{uuid.uuid4().hex}"
    try:
        yield VersionedTable(spark, staging_folder, schema)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, staging_folder)
        file_system.delete(hadoop_path, True)
