"""Partitioned Parquet sinks with idempotent batch writes.

Each batch writes one new folder, then commits a small manifest listing every partition's folders.
This makes batches atomic, lets readers prune partitions, and limits compaction to the partitions
a batch writes to.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.operators.groups import first_per_key, union_all
from tunemill.operators.joins import join_aggregate
from tunemill.sources.folders import list_child_names, exists, read_text, write_text
from tunemill.sources.scratch import materialize_with_metrics
from tunemill.sources.stored import TABLE_WRITE_OPTIONS, cast_to_schema, empty_dataframe

COMPACTION_THRESHOLD = 20

# Number of hash buckets for new tables. Existing tables keep their original bucket count.
KEY_BUCKETS_SETTING = "spark.tunemill.keyBuckets"
DEFAULT_KEY_BUCKETS = 16

# A partition's folders as (name, batch count) pairs, oldest first.
Folders = list[tuple[str, int]]


class _Sink(ABC):
    """Base sink partitioned by the ``partition`` column, a hash bucket of ``bucket_by``, or both."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partition: str | None = None,
        bucket_by: str | None = None,
        compact_every: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(columns)
        self.compact_every = compact_every
        self._buckets = int(
            spark.conf.get(KEY_BUCKETS_SETTING, str(DEFAULT_KEY_BUCKETS))
        )
        self._buckets = self._manifest(None)["buckets"]
        partition_cols = [F.col(partition)] if partition else []
        partition_cols += (
            [F.pmod(F.xxhash64(bucket_by), F.lit(self._buckets))] if bucket_by else []
        )
        self._partitioned = bool(partition_cols)
        self._part = F.concat_ws(
            "_", *(col.cast("string") for col in partition_cols or [F.lit("all")])
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names (``<value>_<bucket>``) for the rows in ``df``."""
        return df.agg(F.collect_set(self._part)).first()[0]

    def partitions(self, before: int | None = None) -> list[str]:
        """List committed partitions, optionally as they were before the given batch."""
        return list(self._manifest(before)["partitions"])

    def superseded(self) -> list[str]:
        """List obsolete folders that neither readers nor a retry of the latest batch need."""
        latest_id = max(self._batch_ids(), default=0)
        live_paths = {
            path
            for before in (latest_id, None)
            for path in self._paths(self._stored(before))
        }
        data_dir = f"{self.path}/data"
        batch_dirs = (
            f"{data_dir}/{n}"
            for n in list_child_names(self.spark, data_dir)
            if int(n[:12]) <= latest_id
        )
        paths = (
            f"{batch_dir}/{name}"
            for batch_dir in batch_dirs
            for name in list_child_names(self.spark, batch_dir)
        )
        return [path for path in paths if "/part=" in path and path not in live_paths]

    @abstractmethod
    def _absorbed(self, folders: Folders) -> Folders:
        """Return the trailing folders of a partition to compact on its next write."""

    def _merged(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting a batch with existing folders."""
        return df

    def _write(self, df: DataFrame, batch_id: int) -> None:
        df = cast_to_schema(df, self.schema)
        if exists(self.spark, self._manifest_path(batch_id)):
            # Already committed, but Spark's state store advances only if the batch is evaluated.
            df.write.format("noop").mode("append").save()
            return
        snapshot = self._stored(batch_id)
        to_compact = {
            part: eligible
            for part, folders in snapshot.items()
            if (eligible := self._absorbed(folders))
        }
        if to_compact:
            df, metrics = materialize_with_metrics(df, parts=F.collect_set(self._part))
            to_compact = {
                part: to_compact[part]
                for part in metrics["parts"]
                if part in to_compact
            }
            needs_compaction = self._part.isin(list(to_compact))
            merged_df = self._merged(
                df.filter(needs_compaction).union(self._scan(to_compact))
            )
            df = df.filter(~needs_compaction).union(merged_df)

        folder_name = f"{batch_id:012d}_{uuid.uuid4().hex[:8]}"
        df = df.withColumn("part", self._part)
        df = df.hint("rebalance", "part") if self._partitioned else df
        df.write.options(**TABLE_WRITE_OPTIONS).parquet(
            f"{self.path}/data/{folder_name}", partitionBy="part"
        )
        for part, compacted_folders in to_compact.items():
            snapshot[part] = snapshot[part][: -len(compacted_folders)]
        for child in list_child_names(self.spark, f"{self.path}/data/{folder_name}"):
            if part := child.partition("=")[2]:
                batch_count = 1 + sum(count for _, count in to_compact.get(part, []))
                snapshot.setdefault(part, []).append((folder_name, batch_count))
        non_empty_partitions = {
            part: folders for part, folders in snapshot.items() if folders
        }
        manifest = {"buckets": self._buckets, "partitions": non_empty_partitions}
        write_text(self.spark, self._manifest_path(batch_id), json.dumps(manifest))

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self.path}/manifests/{batch_id:012d}"

    def _batch_ids(self) -> list[int]:
        return [
            int(n)
            for n in list_child_names(self.spark, f"{self.path}/manifests")
            if n.isdigit()
        ]

    def _manifest(self, before: int | None) -> dict:
        if before and exists(self.spark, self._manifest_path(before - 1)):
            prior_batch_ids = [before - 1]
        else:
            prior_batch_ids = [
                n for n in self._batch_ids() if before is None or n < before
            ]
        if not prior_batch_ids:
            return {"buckets": self._buckets, "partitions": {}}
        return json.loads(
            read_text(self.spark, self._manifest_path(prior_batch_ids[-1]))
        )

    def _stored(
        self, before: int | None, partitions: Iterable[int | str] | None = None
    ) -> dict[str, Folders]:
        snapshot = self._manifest(before)["partitions"]
        requested_partitions = snapshot if partitions is None else map(str, partitions)
        return {
            part: snapshot[part] for part in requested_partitions if part in snapshot
        }

    def _paths(self, snapshot: dict[str, Folders]) -> list[str]:
        return [
            f"{self.path}/data/{name}/part={p}"
            for p in snapshot
            for name, _ in snapshot[p]
        ]

    def _scan(self, snapshot: dict[str, Folders]) -> DataFrame:
        if not (paths := self._paths(snapshot)):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class AppendSink(_Sink):
    """Append-only sink with tiered compaction.

    When a partition reaches ``compact_every`` folders with the same batch count, they are merged.
    Folder count and write amplification therefore grow logarithmically with the number of batches.
    """

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless a previous attempt already committed the batch."""
        self._write(df, batch_id)

    def read(
        self, partitions: Iterable[int | str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or to batch IDs below ``before``."""
        return self._scan(self._stored(before, partitions))

    def _absorbed(self, folders: Folders) -> Folders:
        start = len(folders)
        tier_size = 1
        max_per_tier = self.compact_every - 1
        while (
            0 < max_per_tier <= start and folders[start - max_per_tier][1] == tier_size
        ):
            start = start - max_per_tier
            tier_size = tier_size * self.compact_every
        return folders[start:]


class UpsertSink(_Sink):
    """Merge-on-read sink: batches write only changed rows, and reads return the latest per key.

    The partitioning columns must be among the keys. A partition is fully rewritten when it would
    otherwise exceed ``compact_every`` folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        **layout,
    ):
        super().__init__(
            spark, path, f"{columns}, batch_id bigint, removed boolean", **layout
        )
        self.keys = list(keys)

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Atomically delete the keys in ``removed`` and upsert the rows in ``df``."""
        changes = [df.withColumn("removed", F.lit(False))]
        if removed is not None:
            changes.append(removed.withColumn("removed", F.lit(True)))
        self._write(
            union_all(changes).withColumn("batch_id", F.lit(batch_id)), batch_id
        )

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the table or selected partitions, optionally as they were before the given batch.

        ``prefilter`` filters the stored rows before the merge to reduce the shuffle. If it keeps
        one version of a key, it must also keep all later versions.
        """
        snapshot = self._stored(before, partitions)
        df = self._scan(snapshot)
        if prefilter is not None:
            df = prefilter(df).select(*df.columns)
        if any(len(folders) > 1 for folders in snapshot.values()):
            df = self._merged(df)
        return df.filter("NOT removed").drop("batch_id", "removed")

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return rows matching ``keys_df`` (key columns only), as they were before the given batch."""
        distinct_keys_df = keys_df.distinct()
        return self.read(
            before,
            lambda df: join_aggregate(
                df, distinct_keys_df, keys_df.columns, "left_semi"
            ),
            self.partitions_of(keys_df),
        )

    def last_written(self, before: int) -> DataFrame:
        """Return the rows written by the last non-empty batch before the given one."""
        snapshot = self._stored(before)
        latest_folder = max(
            (folders[-1][0] for folders in snapshot.values()), default=None
        )
        return self._scan(
            {
                part: entries[-1:]
                for part, entries in snapshot.items()
                if entries[-1][0] == latest_folder
            }
        )

    def _absorbed(self, folders: Folders) -> Folders:
        return folders if len(folders) >= self.compact_every else []

    def _merged(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [F.desc("batch_id"), "removed"]).filter(
            "NOT removed"
        )
