"""Queries that read the feeds' alternative export formats and boundary layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.columns import deduplicate_names
from kerbline.plans import bulk
from kerbline.queries.data import DataFolder, create_temp_store
from kerbline.sources import csv_files, json_files
from kerbline.sources.files import distribute_file_contents


def scan_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the violation CSV exports as strings, using the union of their header columns."""
    files = DataFolder(spark, data_dir).table("violation_csv_files")
    return csv_files.scan_csv_strings(distribute_file_contents(files)).drop(
        "surplus_fields"
    )


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the violation CSV exports with an inferred schema; return column types and counts."""
    files = DataFolder(spark, data_dir).table("violation_csv_files")
    return bulk.load_inferred_csv(create_temp_store(spark), "violation_exports", files)


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each entry of the parseable violation JSON files as an array of cells."""
    files = DataFolder(spark, data_dir).table("violation_json_files")
    return json_files.filter_valid_records(
        json_files.envelope_entries(distribute_file_contents(files))
    )


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crash JSON exports into the standard crash columns, as strings."""
    files = DataFolder(spark, data_dir).table("crash_json_files")
    return bulk.read_crash_json(create_temp_store(spark), files)


def scan_staged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the crash JSON exports as schemaless documents and profile completeness per key."""
    store = create_temp_store(spark)
    bulk.stage_documents(
        store, "documents", DataFolder(spark, data_dir).table("crash_json_files")
    )
    documents = store.read("documents")
    flattened = json_files.flatten_documents(documents, keep=["file_id", "record_no"])
    store.replace(
        "document_table", flattened.toDF(*deduplicate_names(flattened.columns))
    )
    return bulk.profile_document_completeness(documents)


def scan_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polygons of every valid shapefile layer, in record order."""
    files = DataFolder(spark, data_dir).table("boundary_files")
    return bulk.load_boundaries(create_temp_store(spark), files)
