"""The end-to-end ETL job, from downloaded files to the serving table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.times import DateTimeLike
from kerbline.operators.containment import PolygonIndex
from kerbline.plans.datatable import (
    DATATABLE,
    read_progress,
    refresh_datatable,
    replace_datatable,
)
from kerbline.plans.ingest import LoadReport, ingest_new_files
from kerbline.plans.serving import publish_datatable
from kerbline.schemas import CRASHES, SERVING_SINCE, VIOLATIONS
from kerbline.session import materialize_with_metrics, run_concurrently
from kerbline.sinks.store import Store
from kerbline.sources.database import Database
from kerbline.sources.files import read_binary_files, read_text_files
from kerbline.sources.shapefiles import decode_layers, sound_polygons

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedReport:
    """One feed's load report, total staged row count, and row count from the cutoff on."""

    load: LoadReport
    staged_rows: int
    extracted_rows: int


def run_etl(
    spark: SparkSession,
    *,
    crash_files: str | DataFrame,
    violation_files: str | DataFrame,
    boundary_files: str,
    layer: str,
    staging_folder: str,
    serving_folder: str,
    since: DateTimeLike = SERVING_SINCE,
    name_field: str = "community",
    incremental: bool = False,
    database: Database | None = None,
    table: str = DATATABLE,
) -> dict[str, FeedReport]:
    """Ingest new files into staging, then replace the serving table if both loads succeed.

    Each feed's input is a folder, or a DataFrame with one row per file. `layer` names the shapefile
    with the area boundaries. Ingestion is idempotent, so the job can be rerun on the same folders.
    New columns in the crash feed are added to the serving table as strings.

    With `incremental`, an existing serving table with the same cutoff is kept and only days with
    new rows are rebuilt. Disable it after the boundaries have changed.

    If `database` is given, its `table` is then replaced too, and its row count must match the
    number of extracted crashes.
    """
    staging = Store(spark, staging_folder)
    source_files = (
        read_text_files(spark, files) if isinstance(files, str) else files
        for files in (crash_files, violation_files)
    )
    load_reports, areas = run_concurrently(
        spark,
        lambda: ingest_new_files(staging, *source_files),
        lambda: build_layer_index(
            read_binary_files(spark, boundary_files), layer, name_field
        ),
    )
    serving = Store(spark, serving_folder)
    update_datatable = refresh_datatable if incremental else replace_datatable
    update_datatable(serving, staging, areas, since)
    progress = read_progress(serving)
    if database:
        publish_datatable(
            serving, database, table, progress[CRASHES.name].extracted_rows
        )
    return {
        feed: FeedReport(
            load_report, progress[feed].staged_rows, progress[feed].extracted_rows
        )
        for feed, load_report in zip((CRASHES.name, VIOLATIONS.name), load_reports)
    }


def build_layer_index(
    files: DataFrame, layer: str, name_field: str = "community"
) -> PolygonIndex:
    """Build a polygon index for a shapefile layer; empty if the layer is missing or rejected."""
    decoded, metrics = materialize_with_metrics(
        decode_layers(files, name_field, only=layer),
        polygons="count(poly_seq)",
        why="max(reason)",
    )
    if not metrics["polygons"]:
        log.warning(
            "Layer %s gives no places: %s", layer, metrics["why"] or "it has no records"
        )
    return PolygonIndex(sound_polygons(decoded), name=name_field).prepared()
