"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunemill.session import apply_runtime_defaults
from tunemill.sources.scratch import scratch_scope
from tunemill.sources.tables import InputTables


class StreamJob(ABC):
    """A streaming job that keeps its output tables and checkpoint under ``folder``.

    On restart, Spark retries the last incomplete batch with the same ID. A job reads only state
    from earlier batches and overwrites its own batch's output, so each row counts exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_runtime_defaults(spark)
        self.folder = folder

    @classmethod
    def over(cls, tables: InputTables, folder: str) -> StreamJob:
        """Create the job, using ``tables`` for any static lookups it needs."""
        return cls(tables.spark, folder)

    def source(self, streaming_tables: InputTables) -> DataFrame:
        """Return the job's input stream from a data directory's streaming tables."""
        return streaming_tables.plays

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, using Spark's state store."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``5 minutes``), or run until caught up."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(stream_df).awaitTermination()


class LookupJob(StreamJob):
    """A job that validates plays against the track and artist tables, reloaded for each batch."""

    def __init__(self, spark: SparkSession, folder: str, lookup_tables: InputTables):
        super().__init__(spark, folder)
        self.registers = lookup_tables

    @classmethod
    def over(cls, tables: InputTables, folder: str) -> LookupJob:
        return cls(tables.spark, folder, tables)
