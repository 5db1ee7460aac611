"""Ingest track and chart files from delivery folders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.catalogue.cleaning import MISSING_COLUMN_DEFAULTS
from tunemill.operators.groups import union_all
from tunemill.schemas import LISTING_FIELDS
from tunemill.sources.csv_files import SURPLUS_FIELDS, CsvLayout, header_in, scan_csv
from tunemill.sources.csv_splits import LATIN_1, UTF_8
from tunemill.sources.files import (
    DeliveredFile,
    files_to_dataframe,
    list_files,
    unpack_archives,
)
from tunemill.sources.scratch import materialize_with_metrics, scratch_folder

# Record order within a delivery, which determines the listing kept by deduplication.
DELIVERY_ORDER_COLUMNS = ("file_name", "member_name", "record_no")

PLAYS_HEADER = "platform_stream"

_SOURCE_FILE_COLUMNS = ("folder", "file_name", "member_name")

TRACK_LAYOUT = CsvLayout(
    encoding=UTF_8,
    columns={field: header_in(field) for field in LISTING_FIELDS},
    required=("track_id", "artists", "track_name"),
)


def build_chart_layout(plays_header: str = PLAYS_HEADER) -> CsvLayout:
    """Build the chart CSV layout, using substring matching because headers vary by publisher.

    ``plays_header`` is the substring that identifies the target platform's play count column.
    """
    return CsvLayout(
        encoding=LATIN_1,
        columns={
            "track": lambda header: header.contains("track") | header.contains("song"),
            "artist": lambda header: header.contains("artist"),
            "platform_streams": lambda header: header.contains(plays_header)
            | (header == "streams"),
            "release_date": header_in("release_date"),
            "released_year": header_in("released_year"),
        },
        required=("track",),
    )


@dataclass(frozen=True)
class DeliveryScan:
    """The result of scanning a delivery. Archive members share their archive's ``file_name``.

    ``files`` has the ``outcome`` of every file and member: a ``CsvScan`` outcome, ``unpacked``,
    ``unreadable`` or ``ignored``. ``rejected`` also lists the unreadable archives.
    """

    files: DataFrame
    records: DataFrame
    rejected: DataFrame
    csv_count: int

    def manifest(self) -> DataFrame:
        """Return ``files`` with ``records`` and ``set_aside`` counts for each file that was read."""
        parts = [
            self.files,
            self.records.selectExpr(*_SOURCE_FILE_COLUMNS, "true AS records"),
            self.rejected.selectExpr(
                *_SOURCE_FILE_COLUMNS, f"reason = '{SURPLUS_FIELDS}' AS set_aside"
            ),
        ]
        was_read = F.max("outcome") == "read"
        detail_columns = self.files.drop(*_SOURCE_FILE_COLUMNS, "outcome").columns
        return (
            union_all(parts)
            .groupBy(*_SOURCE_FILE_COLUMNS)
            .agg(
                F.max("outcome").alias("outcome"),
                *(
                    F.when(was_read, F.count_if(name)).alias(name)
                    for name in ("records", "set_aside")
                ),
                *(F.when(was_read, F.max(name)).alias(name) for name in detail_columns),
            )
        )


def _expand_archives(spark: SparkSession, files: Sequence[DeliveredFile]) -> DataFrame:
    """Unpack archives and list all files and members, setting ``error`` on unreadable archives."""
    files_df = files_to_dataframe(spark, files)
    if not any(file.file_name.endswith(".zip") for file in files):
        return files_df.selectExpr(
            "*", "string(NULL) AS member_name", "string(NULL) AS error"
        )
    unpacked = unpack_archives(spark, files, scratch_folder(spark, "unpacked"))
    file_status = files_df.join(unpacked.unreadable, ["folder", "file_name"], "left")
    return union_all([file_status, unpacked.members])


def _unscanned_file_outcome() -> Column:
    is_archive = F.col("member_name").isNull() & F.col("file_name").endswith(".zip")
    outcome = F.when(F.col("error").isNotNull(), "unreadable").when(
        is_archive, "unpacked"
    )
    return outcome.otherwise("ignored").alias("outcome")


def scan_delivered_files(
    spark: SparkSession, files: Sequence[DeliveredFile], layout: CsvLayout
) -> DeliveryScan:
    """Scan the CSV files in ``files``, including those inside ZIP archives."""
    is_csv = F.coalesce("member_name", "file_name").endswith(".csv")
    all_files, metrics = materialize_with_metrics(
        _expand_archives(spark, files), csv=F.count_if(is_csv)
    )
    scan = scan_csv(
        all_files.filter(is_csv).select(*_SOURCE_FILE_COLUMNS, "uri", "size"), layout
    )
    non_csv_files = all_files.filter(~is_csv).select(
        *_SOURCE_FILE_COLUMNS, _unscanned_file_outcome()
    )
    unreadable = all_files.filter("error IS NOT NULL").selectExpr(
        *_SOURCE_FILE_COLUMNS,
        "'unreadable archive' AS reason",
        "array(error) AS fields",
    )
    rejected = union_all([scan.rejected, unreadable])
    return DeliveryScan(
        union_all([scan.files, non_csv_files]), scan.records, rejected, metrics["csv"]
    )


def scan_delivery(
    spark: SparkSession, folder: str, layout: CsvLayout, archives: bool = True
) -> DeliveryScan:
    """Scan a folder with ``scan_delivered_files``, skipping ZIP files if ``archives`` is false.

    Raises ``FileNotFoundError`` if no CSV file is found.
    """
    files = [
        f
        for f in list_files(spark, folder)
        if archives or not f.file_name.endswith(".zip")
    ]
    delivery = scan_delivered_files(spark, files, layout)
    if not delivery.csv_count:
        raise FileNotFoundError(f"No CSV file in {folder}")
    return delivery


def build_delivery_manifest(
    track_scan: DeliveryScan, chart_scan: DeliveryScan
) -> DataFrame:
    """Union the track and chart manifests, adding ``play_column`` and ``lacks_plays`` for charts."""
    common_columns = (*_SOURCE_FILE_COLUMNS, "outcome", "records", "set_aside")
    chart_manifest = chart_scan.manifest().selectExpr(
        *common_columns,
        "platform_streams_header AS play_column",
        "if(outcome = 'read', platform_streams_header IS NULL, NULL) AS lacks_plays",
    )
    return union_all([track_scan.manifest().select(*common_columns), chart_manifest])


def build_misplaced_file_manifest(
    spark: SparkSession, files: Sequence[DeliveredFile]
) -> DataFrame:
    """Return the outcomes of files outside the ingested folders. Archives are only validated."""
    return _expand_archives(spark, files).select(
        *_SOURCE_FILE_COLUMNS, _unscanned_file_outcome()
    )


def records_to_listings(records: DataFrame) -> DataFrame:
    """Convert scanned records to listings, using defaults for columns missing from their file."""
    defaulted_columns = {
        field: F.when(F.col(f"has_{field}"), F.col(field)).otherwise(default)
        for field, default in MISSING_COLUMN_DEFAULTS.items()
    }
    return records.withColumns(defaulted_columns).select(
        *DELIVERY_ORDER_COLUMNS, *LISTING_FIELDS
    )


def records_to_chart_entries(records: DataFrame) -> DataFrame:
    """Convert scanned records to chart entries. ``has_artist`` flags files with an artist column."""
    return records.select(
        "file_name", "record_no", "has_artist", *build_chart_layout().columns
    )
