"""Streaming jobs, backfilled by replaying full tables with a restart before each input batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries.data import DataFolder, create_temp_store
from kerbline.schemas import VIOLATIONS
from kerbline.streaming import bursts, counts, loads, pairs
from kerbline.streaming.replay import replay


def stream_crashes_to_located_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean crashes from a stream of CSV files and enrich each with its place."""
    data = DataFolder(spark, data_dir)
    store = create_temp_store(spark)
    job = partial(loads.load_located_crashes, store=store, areas=data.areas)
    replay(job, (data.table("crash_csv_files"), "file_id"))
    return store.read(loads.LOCATED_CRASHES_TABLE).selectExpr(
        "file_id",
        "record_no",
        "crash_record_id",
        "crash_date",
        "injuries_total",
        "crash_longitude",
        "crash_latitude",
        "crash_place",
    )


def stream_ingest_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of violation JSON files, keeping the first entry for each key."""
    files = DataFolder(spark, data_dir).table("violation_json_files")
    staging = create_temp_store(spark)
    replay(partial(loads.load_violations, staging=staging), (files, "file_id"))
    return staging.read(VIOLATIONS.name).selectExpr(
        "row_id",
        "file_id",
        "entry_no",
        "address",
        "camera_id",
        "violation_date",
        "violations",
        "latitude",
        "longitude",
    )


def stream_positional_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and join them by row position within each day."""
    data = DataFolder(spark, data_dir)
    store = create_temp_store(spark)
    replay(
        partial(pairs.keep_positional_pairs, store=store),
        (data.crashes.select("crash_seq", "crash_date"), "crash_seq"),
        (
            data.violations.select("entry_seq", "violation_date", "violations"),
            "entry_seq",
        ),
    )
    return pairs.read_pairs(store)


def stream_place_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily crash and injury counts per place from a stream of crashes."""
    data = DataFolder(spark, data_dir)
    crashes = data.crashes.select(
        "crash_seq",
        "load_date",
        "crash_date",
        "injuries_total",
        "latitude",
        "longitude",
    )
    store = create_temp_store(spark)
    job = partial(counts.keep_place_day_counts, store=store, areas=data.areas)
    replay(job, (crashes, "crash_seq"))
    return store.read(counts.PLACE_DAY_COUNTS_TABLE)


def stream_top_crash_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five crash places from a stream of reports and their amendments."""
    data = DataFolder(spark, data_dir)
    crashes = data.crashes.select(
        "crash_seq", "crash_record_id", "crash_date", "latitude", "longitude"
    )
    store = create_temp_store(spark)
    job = partial(counts.keep_top_crash_places, store=store, areas=data.areas)
    replay(job, (crashes, "crash_seq"))
    return store.read(counts.TOP_PLACES_TABLE)


def stream_crash_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more reports on the same street in a stream of crashes."""
    crashes = DataFolder(spark, data_dir).crashes.select(
        "crash_seq", "crash_record_id", "crash_date", "street_name"
    )
    store = create_temp_store(spark)
    replay(partial(bursts.keep_crash_bursts, store=store), (crashes, "crash_seq"))
    return bursts.read_crash_bursts(store)
