"""Ingest downloaded files into staging tables partitioned by event time.

The rows and the ledger of processed files are committed in one transaction. Each staged row gets a
sequence number ordered by `file_id`, then by position in the file. Each load saves the next
sequence number in the store's commit marker, so later loads do not need to scan staging.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from kerbline.functions.times import try_iso_timestamp
from kerbline.operators.ordering import first_per_key
from kerbline.plans.screening import (
    STRICT_CRASH_FIELDS,
    ValidationResult,
    validate_crash_files,
    validate_violation_files,
)
from kerbline.schemas import CRASHES, VIOLATIONS, Feed
from kerbline.session import (
    broadcast_if_small,
    materialize_with_metrics,
    observe_metrics,
    run_concurrently,
)
from kerbline.sinks.compaction import compact_when_due
from kerbline.sinks.keyed import rebuild_key_index_if_stale, insert_if_absent, key_table
from kerbline.sinks.layout import build_time_layout
from kerbline.sinks.store import Store, Transaction
from kerbline.sources.files import assign_file_ids

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """File and row counts for one load. `skipped_rows` counts duplicate keys in accepted files."""

    loaded_files: int
    rejected_files: int
    staged_rows: int
    skipped_rows: int


def crash_rows(validation: ValidationResult) -> DataFrame:
    """Return typed records from the accepted crash files. Extra fields are in `other_fields`."""
    typed_cols = {name: parse(name) for name, parse in STRICT_CRASH_FIELDS.items()}
    return validation.accepted().drop("surplus_fields").withColumns(typed_cols)


def prepare_violations_for_staging(
    validation: ValidationResult, first: int
) -> DataFrame:
    """Return accepted violation entries as staging rows, with named columns and a parsed date."""
    entries = (
        validation.accepted().drop("cells").withColumnRenamed("record_no", "entry_no")
    )
    typed_df = entries.withColumn("violation_date", try_iso_timestamp("violation_date"))
    return _with_sequence_numbers(VIOLATIONS, typed_df, first)


def _with_sequence_numbers(feed: Feed, df: DataFrame, first: int) -> DataFrame:
    return df.selectExpr(f"{first} + arrival AS {feed.seq}", "* EXCEPT (arrival)")


def next_arrival(txn: Transaction, feed: Feed) -> int:
    """Return the next sequence number, scanning only if rows were written outside of a load."""
    staging = txn.store
    txn.rely_on(feed.name)
    if not staging.has_table(feed.name):
        return 0
    if (next_seq := staging.entry(feed.name).facts.get("next_arrival")) is not None:
        return next_seq
    return (
        staging.read(feed.name)
        .selectExpr(f"coalesce(max({feed.seq}) + 1, 0)")
        .first()[0]
    )


def with_file_ids(store: Store, feed: Feed, files: DataFrame) -> DataFrame:
    """Add `file_id` if the column is missing, continuing from the highest ID in the ledger."""
    if "file_id" in files.columns:
        return files
    if not store.has_table(_ledger(feed)):
        return assign_file_ids(files)
    (first_id,) = (
        store.read(_ledger(feed)).selectExpr("coalesce(max(file_id) + 1, 0)").first()
    )
    return assign_file_ids(files, first_id)


def read_ledger(store: Store) -> DataFrame:
    """Read both feeds' ledgers: one row per processed file version, with its outcome."""
    tables = [_ledger(CRASHES), _ledger(VIOLATIONS)]
    return reduce(
        DataFrame.union,
        map(store.read, list(filter(store.has_table, tables)) or tables),
    )


def _ledger(feed: Feed) -> str:
    """Return the feed's ledger table name. Separate tables let both feeds load concurrently."""
    return f"{feed.name}_ledger"


def compact_earlier_loads(store: Store, feed: Feed, table: str) -> None:
    """Compact `table`, its key index and the feed's ledger when compaction is due."""
    compact_when_due(store, table, key_table(table), _ledger(feed))


def record_in_ledger(
    txn: Transaction, feed: Feed, validation: ValidationResult, written_df: DataFrame
) -> LoadReport:
    """Record each validated file's outcome and its row count in `written_df` in the ledger."""
    file_outcomes = validation.verdicts
    entries, observation = observe_metrics(
        file_outcomes.join(
            written_df.groupBy("file_id").count(), "file_id", "left"
        ).selectExpr(
            f"'{feed.name}' AS feed",
            f"{txn.store.version()}L AS load_no",
            *file_outcomes.columns,
            "coalesce(count, 0) AS staged_rows",
        ),
        loaded_files="count_if(outcome = 'loaded')",
        rejected_files="count_if(outcome = 'rejected')",
        staged_rows="coalesce(sum(staged_rows), 0)",
        skipped_rows="coalesce(sum(records - staged_rows), 0)",
    )
    txn.append(_ledger(feed), entries)
    report = LoadReport(**observation.get)
    log.info("Loaded %s: %s", feed.name, report)
    return report


def ingest_crashes(
    staging: Store, files: DataFrame, replaced: DataFrame | None = None
) -> LoadReport:
    """Append the records of all valid crash files. There is no key, so a rerun adds duplicates.

    A file is skipped if its content matches the ledger entry with the same name in `replaced`.
    """
    compact_earlier_loads(staging, CRASHES, CRASHES.name)
    validation = validate_crash_files(with_file_ids(staging, CRASHES, files), replaced)
    with staging.transaction() as txn:
        first_seq = next_arrival(txn, CRASHES)
        crashes = _with_sequence_numbers(CRASHES, crash_rows(validation), first_seq)
        written_df = txn.append(
            CRASHES.name, crashes, build_time_layout(staging.spark, CRASHES.time)
        )
        txn.vouch(CRASHES.name, next_arrival=first_seq + validation.record_count)
        return record_in_ledger(txn, CRASHES, validation, written_df)


def ingest_violations(
    staging: Store,
    files: DataFrame,
    replaced: DataFrame | None = None,
    notes: dict | None = None,
) -> LoadReport:
    """Insert the first entry of each `row_id` that is not staged yet. A rerun inserts nothing."""
    compact_earlier_loads(staging, VIOLATIONS, VIOLATIONS.name)
    validation, _ = run_concurrently(
        staging.spark,
        lambda: validate_violation_files(
            with_file_ids(staging, VIOLATIONS, files), replaced
        ),
        lambda: rebuild_key_index_if_stale(staging, VIOLATIONS.name, "row_id"),
    )
    with staging.transaction(notes) as txn:
        first_seq = next_arrival(txn, VIOLATIONS)
        entries = prepare_violations_for_staging(validation, first_seq)
        layout = build_time_layout(staging.spark, VIOLATIONS.time)
        written_df = insert_if_absent(
            txn,
            VIOLATIONS.name,
            entries,
            "row_id",
            VIOLATIONS.seq,
            validation.record_count,
            layout,
        )
        txn.vouch(VIOLATIONS.name, next_arrival=first_seq + validation.record_count)
        return record_in_ledger(txn, VIOLATIONS, validation, written_df)


def ingest_new_files(
    staging: Store, crash_files: DataFrame, violation_files: DataFrame
) -> tuple[LoadReport, LoadReport]:
    """Ingest each new file version of both feeds exactly once; safe to interrupt and rerun.

    A file is already processed if its ID is in the ledger or, for a file from a folder, if its size
    and modification time match the latest entry for its path. Any other file is read, and marked
    'unchanged' if its content matches the previous version. Files with a load date before that of
    the oldest new file are not opened.
    """

    def ingest_feed(feed: Feed, files: DataFrame) -> LoadReport:
        ingest = ingest_crashes if feed is CRASHES else ingest_violations
        if not (staging.has_table(feed.name) and staging.has_table(_ledger(feed))):
            return ingest(staging, files)
        ledger = staging.read(_ledger(feed))
        latest_entries = first_per_key(
            ledger, ["file_name"], desc("load_no"), desc("file_id")
        )
        has_ids = "file_id" in files.columns
        join_keys, processed_files = (
            (["file_id"], ledger)
            if has_ids
            else (["file_name", "stamp"], latest_entries)
        )
        new_files, metrics = materialize_with_metrics(
            files.select(*join_keys, "load_date").join(
                processed_files, join_keys, "left_anti"
            ),
            files="count(*)",
            oldest="min(load_date)",
        )
        if not metrics["files"]:
            return LoadReport(0, 0, 0, 0)
        new_files = broadcast_if_small(new_files.select(join_keys), metrics["files"])
        recent_files = files.filter(col("load_date") >= metrics["oldest"])
        return ingest(staging, recent_files.join(new_files, join_keys), latest_entries)

    crash_report, violation_report = run_concurrently(
        staging.spark,
        lambda: ingest_feed(CRASHES, crash_files),
        lambda: ingest_feed(VIOLATIONS, violation_files),
    )
    return crash_report, violation_report
