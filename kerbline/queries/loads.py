"""Jobs that ingest files into staging and build the serving table from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import forall, lower

from kerbline.functions.text import quoted, text_literal
from kerbline.functions.times import is_on_dates
from kerbline.operators.ordering import split_into_ranges
from kerbline.plans import bulk, cleaning, datatable, ingest, screening, serving
from kerbline.queries.data import DataFolder, create_temp_store
from kerbline.schemas import (
    CRASH_FIELDS,
    CRASHES,
    DATATABLE_COLUMNS,
    RECENT_SINCE,
    VIOLATION_CELLS,
    VIOLATIONS,
)
from kerbline.session import run_concurrently
from kerbline.sources.csv_files import parse_header_names

INITIAL_BUILD_FILTER = "load_date < DATE '2024-07-01'"
BACKFILLED_PERIOD = ("2023-03-15", "2023-10-15")


def etl_files_to_datatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on the source files and a shapefile, and return the serving table."""
    _, serving_store = DataFolder(spark, data_dir).etl_stores()
    return datatable.read_datatable(serving_store).selectExpr(
        "file_id", "record_no", *DATATABLE_COLUMNS
    )


def etl_with_new_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table's values for columns added to the crash schema between ETL runs."""
    data = DataFolder(spark, data_dir)
    stores = (create_temp_store(spark), create_temp_store(spark))
    crash_files = data.table("crash_csv_files")
    violation_files = data.table("violation_json_files")
    all_columns_known = forall(
        parse_header_names("body"), lambda name: lower(name).isin(CRASH_FIELDS)
    )
    data.run_etl(*stores, crash_files.filter(all_columns_known), violation_files)
    data.run_etl(
        *stores, crash_files.filter(~all_columns_known), violation_files.limit(0)
    )

    known_columns = {CRASHES.seq, "file_id", "record_no", *DATATABLE_COLUMNS}
    dtypes = datatable.read_datatable(stores[1]).dtypes
    new_columns = [
        name
        for name, dtype in dtypes
        if name not in known_columns and dtype == "string"
    ]
    map_entries = ", ".join(
        f"{text_literal(name)}, {quoted(name)}" for name in new_columns
    )
    statement = f"""
        SELECT file_id, record_no, crash_date, crash_place,
               explode(cast(map({map_entries}) AS map<string, string>)) AS (column_name, field_value)
        FROM datatable"""
    return serving.scan_sql(spark, stores[1].folder, statement)


def backfill_datatable_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ETL job's serving table after backfilling one period with different boundaries."""
    data = DataFolder(spark, data_dir)
    (staging, serving_store), areas = run_concurrently(
        spark, data.etl_stores, data.areas.prepared
    )
    datatable.rebuild_period(serving_store, staging, areas, *BACKFILLED_PERIOD)
    return datatable.read_datatable(serving_store).selectExpr(
        "file_id", "record_no", *DATATABLE_COLUMNS
    )


def ingest_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crash CSV files into an empty staging store and return the staged rows."""
    staging = create_temp_store(spark)
    ingest.ingest_crashes(staging, DataFolder(spark, data_dir).table("crash_csv_files"))
    return staging.read(CRASHES.name).selectExpr("file_id", "record_no", *CRASH_FIELDS)


def ingest_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the violation JSON files into a copy of the staged table and return the new rows."""
    data = DataFolder(spark, data_dir)
    staging = create_temp_store(spark)
    staging.append(VIOLATIONS.name, data.violations)
    ingest.ingest_violations(staging, data.table("violation_json_files"))
    inserted = staging.read(VIOLATIONS.name).filter("file_id IS NOT NULL")
    return inserted.selectExpr("file_id", "entry_no", *VIOLATION_CELLS)


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after ingesting half of the files, then all of them twice."""
    data = DataFolder(spark, data_dir)
    feeds = [data.table("crash_csv_files"), data.table("violation_json_files")]
    first_halves = [split_into_ranges(files, "file_id", 2)[0] for files in feeds]
    staging = create_temp_store(spark)
    for available_files in (first_halves, feeds, feeds):
        ingest.ingest_new_files(staging, *available_files)
    return ingest.read_ledger(staging).select(
        "feed", "file_id", "outcome", "staged_rows"
    )


def validate_crash_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined validation errors that cause a crash file to be rejected."""
    files = DataFolder(spark, data_dir).table("crash_csv_files")
    quarantined = screening.quarantine_crash_records(create_temp_store(spark), files)
    return quarantined.selectExpr("file_id", "record_no", "inline(faults)")


def validate_violation_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined validation errors that cause a violation file to be rejected."""
    files = DataFolder(spark, data_dir).table("violation_json_files")
    quarantined = screening.quarantine_violation_entries(
        create_temp_store(spark), files
    )
    return quarantined.selectExpr("file_id", "record_no AS entry_no", "inline(faults)")


def bulk_load_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three untyped bulk loads and return the source and loaded row counts per file."""
    data = DataFolder(spark, data_dir)
    exports = map(
        data.table, ["crash_json_files", "violation_csv_files", "violation_json_files"]
    )
    return bulk.bulk_load_and_reconcile(create_temp_store(spark), *exports).drop(
        "file_name"
    )


def clean_recent_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaning step on recent crashes, without any joins."""
    cleaned = cleaning.clean_crashes(DataFolder(spark, data_dir).crashes, RECENT_SINCE)
    return cleaning.log_shape(cleaned, "Recent crashes")


def clean_recent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaning step on recent violation rows, including unpaired ones."""
    cleaned = cleaning.clean_violations(
        DataFolder(spark, data_dir).violations, RECENT_SINCE
    )
    return cleaning.log_shape(cleaned, "Recent violation rows")


def build_datatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table from the two staged feeds."""
    return datatable.read_datatable(DataFolder(spark, data_dir).serving_store())


def refresh_datatable_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table from earlier loads, refresh it and flag the rebuilt days."""
    data = DataFolder(spark, data_dir)
    feeds = (data.crashes, data.violations)
    serving_store = create_temp_store(spark)
    datatable.replace_datatable(
        serving_store, [df.filter(INITIAL_BUILD_FILTER) for df in feeds], data.areas
    )
    rebuilt_days = datatable.refresh_datatable(serving_store, feeds, data.areas)
    return datatable.read_datatable(serving_store).withColumn(
        "refreshed", is_on_dates("date_r", rebuilt_days)
    )
