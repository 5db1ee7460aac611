"""Test versioned tables and scratch storage."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.comparing import collect_rows
from tunemill.session import run_concurrently
from tunemill.sources import scratch
from tunemill.sources.folders import exists
from tunemill.sources.stored import VersionedTable

# Raises an error partway through a job to simulate a cluster failure.
FAILING_ID_EXPR = "if(id = 7, raise_error('stopped'), id) AS id"


def ids(df) -> list[int]:
    return sorted(int(value) for value, in collect_rows(df, "id"))


@pytest.fixture
def table(spark, tmp_path):
    name = f"{scratch.unique_name('shop')}.numbers"
    return VersionedTable(
        spark, str(tmp_path / "it's here" / "numbers"), spark.range(0).schema, name
    )


def test_table_can_be_replaced_from_its_own_rows(spark, table):
    assert not table.exists() and ids(table.read()) == []
    assert table.replace(spark.range(3)) == 3
    first_version_path = table.location()
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert table.append(spark.range(1)) == 1
    assert ids(table.read()) == ids(spark.table(table.catalog_name)) == [0, 10, 11, 12]
    assert table.superseded() == [first_version_path]


def test_catalog_resolves_table_with_relative_path(spark, table):
    relative_table = replace(table, path=os.path.relpath(table.path))
    relative_table.replace(spark.range(2))
    assert ids(spark.table(table.catalog_name)) == [0, 1]


def test_failed_replace_preserves_previous_version(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(spark.range(9).selectExpr(FAILING_ID_EXPR))
    assert ids(table.read()) == ids(spark.table(table.catalog_name)) == [0, 1, 2]
    table.replace(spark.range(1))
    assert ids(table.read()) == [0]


def test_failed_append_commits_no_rows(spark, table):
    table.append(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.append(spark.range(9).selectExpr(FAILING_ID_EXPR))
    table.append(spark.range(5, 6))
    assert ids(table.read()) == [0, 1, 5]


def test_orphan_files_from_killed_append_are_not_committed(spark, table):
    table.append(spark.range(2, numPartitions=1))
    staging_dir = Path(table.path) / "incoming" / "killed"
    staging_dir.mkdir(parents=True)
    shutil.copy(
        next(Path(table.location()).glob("*.parquet")),
        staging_dir / "part-left.parquet",
    )
    table.append(spark.range(5, 6))
    assert ids(table.read()) == [0, 1, 5]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def write_scratch_file() -> str:
        return scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()[0]

    existing_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
    assert [
        exists(spark, file)
        for file in (existing_file, *scoped_files, write_scratch_file())
    ] == [1, 0, 0, 1]


def mock_cluster_session(app_id: str, shared_folder: str | None):
    context = SimpleNamespace(
        applicationId=app_id, master="yarn", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        conf={scratch.SHARED_FOLDER_SETTING: shared_folder}, sparkContext=context
    )


def test_scratch_on_cluster_requires_shared_folder():
    folder = scratch.scratch_folder(mock_cluster_session("one", "hdfs:/shared/"), "x")
    assert folder.startswith("hdfs:/shared/tunemill_")
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.scratch_folder(mock_cluster_session("two", None), "x")
