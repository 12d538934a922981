"""Streaming ingestion from sources with one row per downloaded file, such as `watch_text_files`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.times import DateTimeLike
from kerbline.operators.containment import PolygonIndex
from kerbline.plans.cleaning import clean_crashes
from kerbline.plans.datatable import with_crash_place
from kerbline.plans.ingest import (
    compact_earlier_loads,
    crash_rows,
    ingest_violations,
    record_in_ledger,
    with_file_ids,
)
from kerbline.plans.screening import validate_crash_files
from kerbline.schemas import CRASHES, SERVING_SINCE
from kerbline.sinks.layout import build_time_layout
from kerbline.sinks.store import Store
from kerbline.streaming.commits import Trigger, start_stream

LOCATED_CRASHES_TABLE = "located_crashes"


def load_located_crashes(
    files: DataFrame,
    store: Store,
    areas: PolygonIndex,
    since: DateTimeLike = SERVING_SINCE,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Clean incoming crashes, assign places and append them. Record rejections in the ledger."""

    def commit_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        compact_earlier_loads(store, CRASHES, LOCATED_CRASHES_TABLE)
        validation_result = validate_crash_files(
            with_file_ids(store, CRASHES, batch_df)
        )
        located_df = with_crash_place(
            clean_crashes(crash_rows(validation_result).drop("arrival"), since), areas
        )
        with store.transaction(commit_metadata) as txn:
            written = txn.append(
                LOCATED_CRASHES_TABLE,
                located_df,
                build_time_layout(store.spark, CRASHES.time),
            )
            record_in_ledger(txn, CRASHES, validation_result, written)

    return start_stream(files, store, LOCATED_CRASHES_TABLE, commit_batch, trigger)


def load_violations(
    files: DataFrame, staging: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Ingest incoming violation files, keeping the first entry for each `row_id`.

    Deduplication uses the staging key table, so duplicates are dropped no matter how late they
    arrive and the stream itself is stateless.
    """

    def commit_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        ingest_violations(staging, batch_df, notes=commit_metadata)

    return start_stream(files, staging, "violation_load", commit_batch, trigger)
