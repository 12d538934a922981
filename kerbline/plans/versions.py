"""Deduplication, upserts and change tracking for crash reports and violation records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, explode, expr, when

from kerbline.functions.numbers import coerce_float
from kerbline.functions.text import is_filled, quoted, text_literal
from kerbline.operators.components import connected_components
from kerbline.operators.membership import split_by_keys
from kerbline.operators.ordering import first_per_key, with_previous_value
from kerbline.operators.skew import salted_join
from kerbline.plans.ingest import (
    LoadReport,
    compact_earlier_loads,
    next_arrival,
    prepare_violations_for_staging,
    record_in_ledger,
    with_file_ids,
)
from kerbline.plans.screening import validate_violation_files
from kerbline.schemas import VIOLATIONS
from kerbline.session import broadcast_if_small, materialize, materialize_with_metrics
from kerbline.sinks.compaction import compact_when_due
from kerbline.sinks.key_tables import add_entries
from kerbline.sinks.keyed import (
    rebuild_key_index_if_stale,
    insert_if_absent,
    key_table,
    find_existing_keys,
    upsert,
)
from kerbline.sinks.layout import build_time_layout
from kerbline.sinks.store import Store, Transaction

FIRST_REPORTS_TABLE = "first_reports"
CURRENT_REPORTS_TABLE = "current_reports"
KEYLESS_CRASHES_TABLE = "keyless_crashes"
_MERGED_ROWS = "merged_crash_rows"

_REPORT_KEY = "crash_record_id"
_ADDRESS_COLUMNS = ["street_no", "street_direction", "street_name"]


def insert_new_reports(store: Store, batch: DataFrame) -> None:
    """Insert staged crashes, keeping only the first version of each report."""
    _compact_reports(store, FIRST_REPORTS_TABLE)
    row_count = batch.count()
    keyed = batch.filter(is_filled(_REPORT_KEY))
    with store.transaction() as txn:
        txn.meanwhile(lambda: _insert_keyless_crashes(txn, batch, row_count))
        insert_if_absent(
            txn, FIRST_REPORTS_TABLE, keyed, _REPORT_KEY, "crash_seq", row_count
        )


def upsert_current_reports(store: Store, batch: DataFrame) -> None:
    """Upsert staged crashes, keeping only the latest version of each report.

    The row with the highest `crash_seq` is stored in full, along with the report's `first_seq` and
    its number of `versions`. Merged sequence numbers are tracked, so batches may be replayed,
    overlap or arrive out of order. Versions are counted using only the ids, and full rows are
    shuffled for deduplication only when a report has multiple versions.
    """
    _compact_reports(store, CURRENT_REPORTS_TABLE, _MERGED_ROWS)
    row_count = batch.count()
    layout = build_time_layout(store.spark, "crash_date")
    new_rows = batch.filter(is_filled(_REPORT_KEY))
    if store.has_table(_MERGED_ROWS):
        existing_seqs = find_existing_keys(
            store, _MERGED_ROWS, batch, "crash_seq", row_count
        )
        existing_seqs, overlap = materialize_with_metrics(
            existing_seqs, arrivals="count(*)"
        )
        _, new_rows = split_by_keys(
            new_rows, existing_seqs, "crash_seq", overlap["arrivals"]
        )
    new_rows = new_rows.selectExpr("*", "crash_seq AS first_seq", "1L AS versions")

    def select_latest_versions(stored: DataFrame) -> DataFrame:
        candidates = new_rows.unionByName(stored, allowMissingColumns=True)
        version_stats = candidates.groupBy(_REPORT_KEY).agg(
            expr("min(first_seq) AS first_seq"),
            expr("sum(versions) AS versions"),
            expr("count(*) AS _contenders"),
        )
        conflicts = version_stats.filter("_contenders > 1").drop("_contenders")
        conflicts, metrics = materialize_with_metrics(conflicts, reports="count(*)")
        duplicates, unique = split_by_keys(
            candidates, conflicts, _REPORT_KEY, metrics["reports"]
        )
        latest = first_per_key(
            duplicates.drop("first_seq", "versions"), [_REPORT_KEY], desc("crash_seq")
        )
        deduplicated = latest.join(
            broadcast_if_small(conflicts, metrics["reports"]), _REPORT_KEY
        )
        return deduplicated.unionByName(unique)

    with store.transaction() as txn:
        merged_seqs = new_rows.select("crash_seq")
        txn.meanwhile(
            lambda: add_entries(txn, _MERGED_ROWS, merged_seqs, "crash_seq", row_count)
        )
        txn.meanwhile(lambda: _insert_keyless_crashes(txn, batch, row_count))
        upsert(
            txn,
            CURRENT_REPORTS_TABLE,
            new_rows,
            _REPORT_KEY,
            row_count,
            layout,
            select_latest_versions,
        )


def _compact_reports(store: Store, reports_table: str, *other_tables: str) -> None:
    keyed_tables = reports_table, KEYLESS_CRASHES_TABLE
    compact_when_due(store, *keyed_tables, *map(key_table, keyed_tables), *other_tables)


def _insert_keyless_crashes(txn: Transaction, batch: DataFrame, size: int) -> None:
    keyless = batch.filter(~is_filled(_REPORT_KEY))
    insert_if_absent(
        txn, KEYLESS_CRASHES_TABLE, keyless, "crash_seq", "crash_seq", size
    )


def get_latest_violations(violations: DataFrame) -> DataFrame:
    """Return the latest row per `row_id` by `updated_at`, breaking ties by earliest arrival."""
    return first_per_key(
        violations, ["row_id"], coerce_float("updated_at").desc(), VIOLATIONS.seq
    )


def merge_corrected_violations(staging: Store, files: DataFrame) -> LoadReport:
    """Upsert violation files into staging, applying the publisher's corrections.

    An entry replaces a staged row only if its `updated_at` is greater, and inherits that row's
    sequence number. Written rows have a `last_change` of 'inserted' or 'updated'.
    """
    compact_earlier_loads(staging, VIOLATIONS, VIOLATIONS.name)
    validated = validate_violation_files(with_file_ids(staging, VIOLATIONS, files))
    row_count = validated.record_count
    layout = build_time_layout(staging.spark, VIOLATIONS.time)
    rebuild_key_index_if_stale(staging, VIOLATIONS.name, "row_id")
    with staging.transaction() as txn:
        first_seq = next_arrival(txn, VIOLATIONS)
        entries = materialize(
            get_latest_violations(prepare_violations_for_staging(validated, first_seq))
        )
        merge_fn = partial(_select_entries_to_upsert, entries)
        written = upsert(
            txn, VIOLATIONS.name, entries, "row_id", row_count, layout, merge_fn
        )
        txn.vouch(VIOLATIONS.name, next_arrival=first_seq + row_count)
        return record_in_ledger(txn, VIOLATIONS, validated, written)


def _select_entries_to_upsert(entries: DataFrame, stored: DataFrame) -> DataFrame:
    stored = stored.select(
        "row_id",
        col(VIOLATIONS.seq).alias("_stored_seq"),
        coerce_float("updated_at").alias("_stored_version"),
    )
    is_new = col("_stored_seq").isNull()
    return (
        entries.join(stored, "row_id", "left")
        .filter(is_new | (coerce_float("updated_at") > col("_stored_version")))
        .withColumn(VIOLATIONS.seq, coalesce("_stored_seq", VIOLATIONS.seq))
        .withColumn("last_change", when(is_new, "inserted").otherwise("updated"))
        .drop("_stored_seq", "_stored_version")
    )


def build_amendment_log(crashes: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive versions of a crash report.

    Versions are linked using only the id and sequence number. Full rows are fetched only for
    reports with multiple versions.
    """
    compared_dtypes = crashes.drop("crash_seq", "load_date", _REPORT_KEY).dtypes
    version_keys = crashes.filter(is_filled(_REPORT_KEY)).select(
        _REPORT_KEY, "crash_seq"
    )
    seq = col("crash_seq")
    pairs = with_previous_value(
        version_keys, [_REPORT_KEY], ["crash_seq"], seq, "previous_seq"
    )
    pairs, metrics = materialize_with_metrics(
        pairs.filter("previous_seq IS NOT NULL"), links="count(*)"
    )
    exploded_pairs = pairs.selectExpr(
        "*", "explode(array(previous_seq, crash_seq)) AS seq"
    )
    values_sql = ", ".join(f"string({quoted(name)})" for name, _ in compared_dtypes)
    names_sql = ", ".join(text_literal(name) for name, _ in compared_dtypes)
    is_timestamp = f"array({', '.join(str('timestamp' in dtype) for _, dtype in compared_dtypes)})[field]"

    def format_value_sql(version: str) -> str:
        return f"if({is_timestamp}, substring_index({version}[field], '.', 1), {version}[field])"

    return (
        crashes.withColumnsRenamed({"crash_seq": "seq", _REPORT_KEY: "_report"})
        .join(broadcast_if_small(exploded_pairs, 2 * metrics["links"]), "seq")
        .selectExpr(*exploded_pairs.columns, f"array({values_sql}) AS new")
        .selectExpr("*", "lag(new) OVER (PARTITION BY crash_seq ORDER BY seq) AS old")
        .filter("old IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {len(compared_dtypes) - 1})) AS field")
        .filter("old[field] IS DISTINCT FROM new[field]")
        .selectExpr(
            *pairs.columns,
            f"array({names_sql})[field] AS column_name",
            f"{format_value_sql('old')} AS old_value",
            f"{format_value_sql('new')} AS new_value",
        )
    )


def link_duplicate_reports(crashes: DataFrame) -> DataFrame:
    """Group staged crashes into incidents: `crash_seq`, `incident_seq` and `incident_rows`.

    Incidents are the connected components of rows that share a report id, or a time and street
    address. Each row is linked only to the first row with its match key, avoiding all-pairs edges.
    """
    report_key = when(is_filled(_REPORT_KEY), array(_REPORT_KEY))
    event_key = when(
        is_filled(*_ADDRESS_COLUMNS) & col("crash_date").isNotNull(),
        array(col("crash_date").cast("string"), *_ADDRESS_COLUMNS),
    )
    match_keys = crashes.select(
        col("crash_seq").alias("a"),
        explode(array(report_key, event_key)).alias("trait"),
    ).filter("trait IS NOT NULL")
    duplicate_groups = (
        match_keys.groupBy("trait")
        .agg(expr("min(a) AS b"), expr("count(*) AS sharers"))
        .filter("sharers > 1")
    )
    incidents = connected_components(
        salted_join(match_keys, duplicate_groups, ["trait"])
    )
    return (
        crashes.select("crash_seq")
        .join(incidents.withColumnRenamed("node", "crash_seq"), "crash_seq", "left")
        .selectExpr(
            "crash_seq",
            "coalesce(component, crash_seq) AS incident_seq",
            "coalesce(component_size, 1) AS incident_rows",
        )
    )
