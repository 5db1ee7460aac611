"""Streaming jobs that maintain artist history from snapshots and catalogue listings from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunemill.catalogue.deliveries import TRACK_LAYOUT
from tunemill.functions import measures
from tunemill.operators.groups import union_all
from tunemill.operators.ordered import assign_surrogate_keys
from tunemill.session import run_concurrently
from tunemill.sources.csv_files import scan_csv
from tunemill.sources.folders import make_folder
from tunemill.sources.quarantine import set_aside
from tunemill.sources.tables import InputTables
from tunemill.streaming.job import StreamJob
from tunemill.streaming.sinks import UpsertSink
from tunemill.streaming.watch import FolderWatcher
from tunemill.warehouse.artists import ANY_CHANGE, ATTRIBUTES, with_validity_range
from tunemill.warehouse.model import TABLES


class ArtistVersions(StreamJob):
    """Maintains SCD Type 2 history of all artist attributes. Snapshots must arrive in date order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = UpsertSink(
            spark,
            f"{folder}/versions",
            TABLES["dim_artist"].columns,
            keys=["artist_id", "valid_from"],
            bucket_by="artist_id",
        )

    def source(self, streaming_tables: InputTables) -> DataFrame:
        return streaming_tables.snapshots

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "artist_id", *ATTRIBUTES, F.col("snapshot_date").alias("valid_from")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        current_df = self.versions.lookup(
            batch_df.select("artist_id"), batch_id
        ).filter("is_current")
        # An artist has at most one row per day, which bounds the window partition size.
        window = Window.partitionBy("artist_id").orderBy(
            "valid_from", F.desc("artist_key")
        )
        attributes = F.struct(*ATTRIBUTES)
        previous_attributes = F.col("previous")
        versions_df = (
            union_all([current_df, batch_df])
            .withColumn("previous", F.lag(attributes).over(window))
            .filter(
                previous_attributes.isNull()
                | ANY_CHANGE.differs(previous_attributes, attributes)
            )
            .drop("previous")
        )
        changed_df = with_validity_range(versions_df).filter(
            "artist_key IS NULL OR NOT is_current"
        )
        # Every non-empty write adds a version, so the latest one holds the maximum surrogate key.
        max_key = (
            self.versions.last_written(batch_id).agg(F.max("artist_key")).first()[0]
            or 0
        )
        keyed_df = assign_surrogate_keys(
            changed_df, "artist_key", ["valid_from", "artist_id"], above=max_key
        )
        self.versions.upsert(keyed_df, batch_id)

    def read(self) -> DataFrame:
        return self.versions.read()


class CatalogueFiles(StreamJob):
    """Maintains each track's listing count and first listing, by file name and record number."""

    FIRST = ("file_name", "record_no", "artists", "track_name", "track_genre")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tracks = UpsertSink(
            spark,
            f"{folder}/tracks",
            """track_id string, file_name string, record_no bigint, artists string,
            track_name string, track_genre string, listings bigint""",
            keys=["track_id"],
            bucket_by="track_id",
        )

    def source(self, streaming_tables: InputTables) -> DataFrame:
        """Return a stream of the CSV files that land in ``<data_dir>/tracks``."""
        landing_dir = make_folder(self.spark, f"{streaming_tables.data_dir}/tracks")
        self._watch = FolderWatcher(
            self.spark, landing_dir, f"{self.folder}/notes", ".csv"
        )
        return self._watch.stream()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self._watch.note_overlooked()
        return super().start(stream_df, trigger_interval)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._watch.note_overlooked()
        scan = scan_csv(batch_df, TRACK_LAYOUT)
        listings_df = scan.records.filter("track_id IS NOT NULL").select(
            "track_id", *self.FIRST, F.lit(1).alias("listings")
        )
        merged_df = (
            listings_df.unionByName(
                self.tracks.lookup(listings_df.select("track_id"), before=batch_id)
            )
            .groupBy("track_id")
            .agg(
                F.min(F.struct(*self.FIRST)).alias("first"),
                *measures.sum_columns("listings"),
            )
            .select("track_id", "first.*", "listings")
        )
        run_concurrently(
            self.spark,
            lambda: set_aside(
                scan.rejected, f"{self.folder}/rejects/batch_id={batch_id}"
            ),
            lambda: self.tracks.upsert(merged_df, batch_id),
        )

    def read(self) -> DataFrame:
        return self.tracks.read()
