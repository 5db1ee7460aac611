"""The catalogue job, from delivered files to published outputs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tunemill.catalogue import deliveries
from tunemill.catalogue.audits import build_catalogue_with_counts
from tunemill.catalogue.deliveries import DeliveryScan
from tunemill.catalogue.marts import build_run_summary
from tunemill.catalogue.publishing import MANIFEST_TABLE, MERGED_TABLE, Destination
from tunemill.catalogue.selection import Selection
from tunemill.operators.groups import union_all
from tunemill.session import apply_runtime_defaults, run_concurrently
from tunemill.sources.database import Database
from tunemill.sources.quarantine import set_aside

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogueReport:
    """Metrics for one run. Rejected records are stored in the destination's rejects directory."""

    rejected: dict[str, int]
    charts_without_plays: int
    stage_counts: dict[str, int]
    summary: dict[str, Any]


def write_rejects_and_manifest(
    tracks: DeliveryScan,
    chart: DeliveryScan,
    destination: Destination,
    *extra_manifests: DataFrame,
) -> tuple[dict[str, int], int]:
    """Quarantine rejected records from both deliveries and write the file manifest.

    Returns the reject count per delivery and the number of chart files with no play count column.
    """

    def write_manifest() -> int:
        manifest = union_all(
            [deliveries.build_delivery_manifest(tracks, chart), *extra_manifests]
        )
        destination.replace_table(MANIFEST_TABLE, manifest)
        return destination.table(MANIFEST_TABLE).filter("lacks_plays").count()

    charts_without_plays, *reject_counts = run_concurrently(
        destination.spark,
        write_manifest,
        lambda: set_aside(tracks.rejected, f"{destination.rejects_dir}/tracks"),
        lambda: set_aside(chart.rejected, f"{destination.rejects_dir}/chart"),
    )
    if charts_without_plays:
        log.warning(
            "%d chart files have no play column; see table %s",
            charts_without_plays,
            MANIFEST_TABLE,
        )
    return dict(zip(("tracks", "chart"), reject_counts)), charts_without_plays


def run_catalogue(
    tracks_dir: str,
    chart_dir: str,
    selection: Selection,
    destination: Destination,
    export_to: Database | None = None,
    plays_header: str = deliveries.PLAYS_HEADER,
) -> CatalogueReport:
    """Extract, read and merge both deliveries, then publish the catalogue and its marts.

    The job is idempotent and safe to restart: inputs are read-only and all outputs are overwritten.
    """
    spark = apply_runtime_defaults(destination.spark)
    tracks, chart = run_concurrently(
        spark,
        lambda: deliveries.scan_delivery(spark, tracks_dir, deliveries.TRACK_LAYOUT),
        lambda: deliveries.scan_delivery(
            spark, chart_dir, deliveries.build_chart_layout(plays_header)
        ),
    )

    def build_and_publish() -> tuple[dict[str, int], dict[str, Any]]:
        inputs = deliveries.records_to_listings(
            tracks.records
        ), deliveries.records_to_chart_entries(chart.records)
        catalogue, stage_counts = build_catalogue_with_counts(
            *inputs, selection, deliveries.DELIVERY_ORDER_COLUMNS
        )
        _, summary = run_concurrently(
            spark,
            lambda: destination.publish(catalogue),
            lambda: build_run_summary(catalogue).first(),
        )
        return stage_counts, summary.asDict()

    publish_metrics, ingest_metrics = run_concurrently(
        spark,
        build_and_publish,
        lambda: write_rejects_and_manifest(tracks, chart, destination),
    )
    if export_to is not None:
        export_to.replace_as_text(destination.table(MERGED_TABLE), MERGED_TABLE)
    report = CatalogueReport(*ingest_metrics, *publish_metrics)
    log.info("Catalogue published: %s", report)
    return report
