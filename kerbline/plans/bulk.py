"""Untyped, unkeyed bulk loads of additional feed exports, reconciled against their sources.

Every job accepts files of any size, from a file table or a directory. Files in a directory are
numbered in name order.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbline.functions.times import try_leading_date
from kerbline.operators.columns import MAX_COLUMNS, array_to_columns
from kerbline.schemas import CRASH_FIELDS, VIOLATION_CELLS
from kerbline.session import (
    materialize,
    observe_metrics,
    run_concurrently,
    materialize_as_table,
)
from kerbline.sinks.clustered import append_date_clustered
from kerbline.sinks.store import Store
from kerbline.sources.csv_files import csv_documents, scan_csv_inferred
from kerbline.sources.files import distribute_file_contents, read_text_files
from kerbline.sources.json_files import (
    envelope_entries,
    json_documents,
    parse_json_records,
    filter_valid_records,
    filter_corrupt_records,
)
from kerbline.sources.shapefiles import decode_layers, rejected_layers, sound_polygons

log = logging.getLogger(__name__)

LOAD_CHECKS_TABLE = "load_checks"
FAILED_CHECK_SQL = "NOT readable OR loaded_rows != source_rows"


def load_exports(
    spark: SparkSession,
    *,
    crash_json: str,
    violation_csv: str,
    violation_json: str,
    output: str,
) -> DataFrame:
    """Run `bulk_load_and_reconcile` on three directories or files, using the store at `output`."""
    paths = crash_json, violation_csv, violation_json
    exports = (read_text_files(spark, path, list_empty=True) for path in paths)
    return bulk_load_and_reconcile(Store(spark, output), *exports)


def bulk_load_and_reconcile(
    store: Store,
    crash_json: DataFrame,
    violation_csv: DataFrame,
    violation_json: DataFrame,
) -> DataFrame:
    """Append all records of each export to its own table, clustered by `event_day`.

    Returns one row per file with a `readable` flag and the source and loaded row counts. These
    checks are also appended to the `load_checks` table, and all four tables are committed in a
    single transaction.
    """

    def load_export(
        table: str, files: DataFrame, parser, raw_date: Column
    ) -> DataFrame:
        files = distribute_file_contents(files, "file_name")
        records = materialize(parser(files.drop("file_name")))
        valid_records = filter_valid_records(records).withColumn(
            "event_day", try_leading_date(raw_date)
        )
        loaded = append_date_clustered(
            txn, table, valid_records, "event_day", ["file_id", "record_no"]
        )
        return _reconcile_row_counts(table, files, records, loaded)

    load_specs = [
        ("crash_json_files", crash_json, json_documents, col("document")["CRASH_DATE"]),
        (
            "violation_csv_files",
            violation_csv,
            csv_documents,
            col("document")["VIOLATION_DATE"],
        ),
        (
            "violation_json_files",
            violation_json,
            _parse_violation_entries,
            col("violation_date"),
        ),
    ]
    with store.transaction() as txn:
        checks = run_concurrently(
            store.spark, *(partial(load_export, *spec) for spec in load_specs)
        )
        checks, observation = observe_metrics(
            reduce(DataFrame.union, checks), failed=f"count_if({FAILED_CHECK_SQL})"
        )
        checks = txn.append(LOAD_CHECKS_TABLE, checks)
    if failed_count := observation.get["failed"]:
        log.warning(
            "%d files were unreadable or not loaded in full; see %s",
            failed_count,
            LOAD_CHECKS_TABLE,
        )
    return checks


def _parse_violation_entries(files: DataFrame) -> DataFrame:
    surplus_sql = (
        f"nullif(slice(cells, {len(VIOLATION_CELLS) + 1}, size(cells)), array())"
    )
    entries = envelope_entries(files).selectExpr("*", f"{surplus_sql} AS surplus_cells")
    return array_to_columns(entries, "cells", VIOLATION_CELLS)


def _reconcile_row_counts(
    feed: str, files: DataFrame, records: DataFrame, loaded: DataFrame
) -> DataFrame:
    kind_sql = "if(record_no IS NULL, 'unreadable', 'source') AS kind"
    counts = (
        records.selectExpr("file_id", kind_sql)
        .union(loaded.selectExpr("file_id", "'loaded'"))
        .groupBy("file_id")
        .pivot("kind", ["unreadable", "source", "loaded"])
        .count()
    )
    return files.join(counts, "file_id", "left").selectExpr(
        *(
            f"'{feed}' AS feed",
            "file_id",
            "file_name",
            "unreadable IS NULL AS readable",
        ),
        *("nvl(source, 0) AS source_rows", "nvl(loaded, 0) AS loaded_rows"),
    )


def load_inferred_csv(
    store: Store, table: str, files: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Overwrite `table` with CSV data using schema inference, and return the inferred types."""
    records, inferred_types = scan_csv_inferred(
        distribute_file_contents(files), max_columns
    )
    store.replace(table, records)
    return inferred_types


def read_crash_json(store: Store, files: DataFrame) -> DataFrame:
    """Parse crash JSON into `CRASH_FIELDS` as strings, and record unreadable files in the store."""
    json_keys = [name.upper() for name in CRASH_FIELDS]
    records = materialize_as_table(
        parse_json_records(
            distribute_file_contents(files, "file_name"), json_keys, CRASH_FIELDS
        )
    )
    store.replace(
        "unreadable_files",
        filter_corrupt_records(records).select("file_id", "file_name"),
    )
    return filter_valid_records(records).drop("file_name")


def stage_documents(store: Store, table: str, files: DataFrame) -> None:
    """Append JSON objects to `table` as schemaless documents, preserving all keys."""
    store.append(
        table, filter_valid_records(json_documents(distribute_file_contents(files)))
    )


def profile_document_completeness(documents: DataFrame) -> DataFrame:
    """Count non-null rows, null rows and files with a value for each key in staged documents."""
    return (
        documents.selectExpr("file_id", "explode(document) AS (column_name, value)")
        .groupBy("column_name", "file_id")
        .agg(expr("count(value) AS filled"))
        .groupBy("column_name")
        .agg(
            expr("sum(filled) AS filled_rows"),
            expr(f"{documents.count()}L - sum(filled) AS null_rows"),
            expr("count_if(filled > 0) AS filled_files"),
        )
    )


def load_boundaries(
    store: Store, files: DataFrame, name_field: str = "community"
) -> DataFrame:
    """Return the polygons of valid shapefile layers, and record rejected layers in the store."""
    decoded = materialize(decode_layers(files, name_field))
    store.replace("rejected_layers", rejected_layers(decoded))
    return sound_polygons(decoded)
