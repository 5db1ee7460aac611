"""Access to warehouse tables and quarantined rows on shared storage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators.groups import union_all
from tunemill.session import apply_runtime_defaults
from tunemill.sources.folders import list_child_names
from tunemill.sources.quarantine import has_quarantine, read_quarantine, set_aside
from tunemill.sources.scratch import scratch_folder, unique_name
from tunemill.sources.stored import VersionedTable
from tunemill.sources.tables import InputTables
from tunemill.warehouse.model import TABLES


@dataclass(frozen=True)
class RawData:
    """Source DataFrames for a warehouse load. Subscription events are optional."""

    plays: DataFrame
    artists: DataFrame
    tracks: DataFrame
    subscriptions: DataFrame | None = None

    @classmethod
    def of(cls, tables: InputTables, with_subscriptions: bool = True) -> RawData:
        """Read the raw data from a directory of input tables."""
        events = tables.subscriptions if with_subscriptions else None
        return cls(tables.plays, tables.artists, tables.tracks, events)


class Warehouse:
    """The tables stored under ``<root>/<layer>/``.

    All state is kept in files, so any session can open the warehouse. Tables are also registered
    in the Spark catalog as ``<prefix><layer>.<table>``, unless ``catalog_prefix`` is None.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = ""):
        self.spark = apply_runtime_defaults(spark)
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix

    @classmethod
    def temporary(cls, spark: SparkSession, listed: bool = False) -> Warehouse:
        """Create an empty scratch warehouse, registered in the catalog only if ``listed``."""
        prefix = f"{unique_name('scratch')}_" if listed else None
        return cls(spark, scratch_folder(spark, "warehouse"), prefix)

    def table(self, name: str) -> VersionedTable:
        """Return a handle to a table defined in ``model.TABLES``."""
        spec = TABLES[name]
        return VersionedTable(
            self.spark,
            f"{self.root}/{spec.layer}/{name}",
            spec.schema,
            self._catalog_name(spec.layer, name),
            partition=spec.partition,
            private_columns=spec.private,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, excluding private columns."""
        return self.table(name).read().drop(*TABLES[name].private)

    def raw(self) -> RawData:
        """Read the tables in the raw layer."""
        return RawData(
            *map(self.read, ("streams", "artists", "tracks", "user_subscriptions"))
        )

    def replace_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a mart table with ``df`` and return the stored result."""
        path = f"{self.root}/mart/{name}"
        table = VersionedTable(
            self.spark, path, df.schema, self._catalog_name("mart", name)
        )
        table.replace(df)
        return table.read()

    def inventory(self) -> DataFrame:
        """Return each table's ``column_count`` and ``row_count``, via the catalog if registered."""

        def get_table_stats(name: str) -> DataFrame:
            catalog_name = self._catalog_name(TABLES[name].layer, name)
            df = self.spark.table(catalog_name) if catalog_name else self.read(name)
            return df.agg(
                F.lit(TABLES[name].layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.lit(len(df.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
            )

        return union_all(map(get_table_stats, TABLES))

    def set_aside(self, df: DataFrame, dataset: str, load_id: str) -> int:
        """Quarantine a load's rejected rows for one dataset and return the row count."""
        return set_aside(df, f"{self.root}/quarantine/{dataset}/{load_id}")

    def quarantined(self, dataset: str, load_id: str) -> DataFrame:
        """Read the rows quarantined by the latest run of a load, each with its ``reason``."""
        return read_quarantine(
            self.spark, f"{self.root}/quarantine/{dataset}/{load_id}"
        )

    def all_quarantined(self, dataset: str) -> dict[str, DataFrame]:
        """Return a dataset's currently quarantined rows, keyed by load id."""
        folder = f"{self.root}/quarantine/{dataset}"
        load_ids = list_child_names(self.spark, folder)
        completed = (
            load_id
            for load_id in load_ids
            if has_quarantine(self.spark, f"{folder}/{load_id}")
        )
        return {load_id: self.quarantined(dataset, load_id) for load_id in completed}

    def _catalog_name(self, layer: str, name: str) -> str | None:
        return (
            None
            if self.catalog_prefix is None
            else f"{self.catalog_prefix}{layer}.{name}"
        )
