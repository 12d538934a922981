"""Parse and validate downloaded files, reporting errors per record and an outcome per file.

Files are read and parsed once into a temporary table that is not visible to store readers. File
outcomes are computed from its narrow columns: one invalid record rejects the entire file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, expr, when

from kerbline.functions.digest import text_digest
from kerbline.functions.numbers import try_integer
from kerbline.functions.times import try_iso_timestamp, try_us_timestamp
from kerbline.operators.columns import array_to_columns
from kerbline.operators.ordering import with_preceding_sum
from kerbline.operators.skew import salted_join
from kerbline.schemas import CRASH_FIELDS, VIOLATION_CELLS
from kerbline.session import (
    materialize_with_metrics,
    ensure_min_parallelism,
    materialize_as_table,
)
from kerbline.sinks.store import Store
from kerbline.sources.csv_files import parse_csv_records
from kerbline.sources.json_files import envelope_entries

# Crash fields that must parse successfully when present in the header.
STRICT_CRASH_FIELDS = {
    "crash_date": try_us_timestamp,
    "date_police_notified": try_us_timestamp,
    "posted_speed_limit": try_integer,
}

_FILE_VERSION_COLUMNS = ["file_name", "stamp", "digest"]


@dataclass(frozen=True)
class ValidationResult:
    """Parsed `records` with their validation errors (`faults`), and per-file results (`verdicts`).

    Each `verdicts` row has the file's `outcome`, accepted `records` count and rejection `reason`.
    """

    records: DataFrame
    verdicts: DataFrame
    file_count: int
    record_count: int

    def accepted(self) -> DataFrame:
        """Return the loaded files' records as strings, with a 0-based `arrival` sequence number."""
        files = self.verdicts.filter("records > 0")
        files = with_preceding_sum(
            files, [], ["file_id"], "records", "arrival", self.file_count
        )
        records = self.records.drop(*_FILE_VERSION_COLUMNS, "faults")
        file_offsets = files.select("file_id", "arrival")
        records = salted_join(
            records, file_offsets, ["file_id"], lookup_rows=self.file_count
        )
        return records.withColumn("arrival", expr("arrival + record_no"))

    def faulty(self) -> DataFrame:
        """Return the records that failed validation."""
        return self.records.filter("size(faults) > 0").drop("stamp", "digest")


def validate_crash_files(
    files: DataFrame, previous_files: DataFrame | None = None
) -> ValidationResult:
    """Validate each crash CSV file and mark it as loaded or rejected.

    A file is marked 'unchanged' instead if `previous_files` has the same `file_name` and `digest`.
    """
    records = parse_csv_records(
        _with_file_version(files),
        dict(zip(CRASH_FIELDS, CRASH_FIELDS)),
        lower_case=True,
        padded=STRICT_CRASH_FIELDS,
        keep_empty=True,
        keep_unclosed=False,
    )
    is_record = col("record_no").isNotNull()
    faults = [
        _fault_array_if(col("unclosed"), "broken_quoting", "''"),
        *(
            _fault_array_if(
                is_record & col(name).isNotNull() & parse(name).isNull(), name, name
            )
            for name, parse in STRICT_CRASH_FIELDS.items()
        ),
        _fault_array_if(col("surplus_fields").isNotNull(), "surplus_fields", "''"),
    ]
    return _build_validation_result(
        records.withColumn("faults", concat(*faults)).drop("unclosed"), previous_files
    )


def validate_violation_files(
    files: DataFrame, previous_files: DataFrame | None = None
) -> ValidationResult:
    """Validate violation JSON files, with the same outcomes as `validate_crash_files`.

    Only invalid entries retain their raw `cells`.
    """
    entries = envelope_entries(_with_file_version(files), keep_empty=True)
    records = array_to_columns(
        entries.selectExpr("*", "cells AS _named"), "_named", VIOLATION_CELLS
    )
    is_entry = col("record_no") >= 0
    faults = concat(
        _fault_array_if(col("record_no").isNull(), "unreadable"),
        _fault_array_if(is_entry & col("row_id").isNull(), "row_id"),
        _fault_array_if(
            is_entry & try_iso_timestamp("violation_date").isNull(), "violation_date"
        ),
    )
    cells_if_invalid = expr("if(size(faults) > 0, cells, NULL)")
    return _build_validation_result(
        records.withColumn("faults", faults).withColumn("cells", cells_if_invalid),
        previous_files,
    )


def _with_file_version(files: DataFrame) -> DataFrame:
    stamp = col("stamp") if "stamp" in files.columns else expr("string(NULL)")
    return ensure_min_parallelism(files).withColumns(
        {"stamp": stamp, "digest": text_digest("body")}
    )


def _fault_array_if(
    condition: Column, fault: str, raw_text_expr: str | None = None
) -> Column:
    """Return an array containing the fault if `condition` is true, otherwise an empty array."""
    raw_text_field = f", {raw_text_expr} AS raw_text" if raw_text_expr else ""
    return when(
        condition, expr(f"array(struct('{fault}' AS fault{raw_text_field}))")
    ).otherwise(array())


def _build_validation_result(
    validated: DataFrame, previous_files: DataFrame | None
) -> ValidationResult:
    records = materialize_as_table(validated)
    # File-level faults have a null record number, so they sort first.
    first_fault = "get(faults.fault, 0)"
    fault_struct = f"struct(if({first_fault} = 'broken_quoting', NULL, record_no) AS at, {first_fault} AS fault)"
    verdicts = (
        records.groupBy("file_id", *_FILE_VERSION_COLUMNS)
        .agg(
            expr("count_if(record_no >= 0) AS records"),
            expr(
                f"min({fault_struct}) FILTER (WHERE {first_fault} IS NOT NULL) AS first"
            ),
        )
        .selectExpr(
            "*", "first.fault || coalesce(' in record ' || first.at, '') AS reason"
        )
        .selectExpr("*", "nvl2(reason, 'rejected', 'loaded') AS outcome")
    )
    if previous_files is not None:
        previous_digests = previous_files.selectExpr(
            "file_name", "digest", "'unchanged' AS verdict"
        )
        verdicts = verdicts.join(previous_digests, ["file_name", "digest"], "left")
        verdicts = verdicts.withColumn("outcome", coalesce("verdict", "outcome"))
    accepted_count_expr = "if(outcome = 'loaded', records, 0) AS records"
    verdicts, metrics = materialize_with_metrics(
        verdicts.selectExpr(
            "file_id", *_FILE_VERSION_COLUMNS, "outcome", "reason", accepted_count_expr
        ),
        file_count="count(*)",
        record_count="coalesce(sum(records), 0)",
    )
    return ValidationResult(records, verdicts, **metrics)


def quarantine_crash_records(store: Store, files: DataFrame) -> DataFrame:
    """Quarantine invalid crash records with their `faults` so the source files can be fixed."""
    return store.replace("crash_quarantine", validate_crash_files(files).faulty())


def quarantine_violation_entries(store: Store, files: DataFrame) -> DataFrame:
    """Quarantine invalid violation entries and names of unreadable files, with their `faults`."""
    return store.replace(
        "violation_quarantine", validate_violation_files(files).faulty()
    )
