"""Helpers for comparing a job's output with expected rows or its reference SQL statement."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbline.queries.statements import load_statement_with_dependencies
from kerbline.sinks.layout import PARTITION_COLUMN
from kerbline.sinks.store import Store
from tests.conftest import configured


def rows_of(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as plain tuples. Arrow preserves timezone-naive timestamps exactly."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing floating-point tolerance."""
    actual, expected = (
        sorted(rows_of(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@cache
def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source_path = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source_path}'")
    return connection


def materialize_statement(data_dir: str, name: str) -> duckdb.DuckDBPyConnection:
    """Materialize the named statement and its dependencies as tables and return the connection."""
    connection = duckdb_over(data_dir)
    for table_name, sql in load_statement_with_dependencies(name).items():
        connection.execute(f"CREATE TABLE IF NOT EXISTS {table_name} AS {sql}")
    return connection


def assert_matches_statement(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    """Assert that the result's column names, types and rows match the named SQL statement."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = pa.table(materialize_statement(data_dir, name).table(name))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


@contextmanager
def damaged_except(store: Store, parts: Collection[int]) -> Iterator[None]:
    """Temporarily corrupt every partition of the store's tables except those in `parts`."""
    files = Path(store.folder).rglob(f"{PARTITION_COLUMN}=*/*.parquet")
    backups = {
        f: f.read_bytes()
        for f in files
        if int(f.parent.name.split("=")[1]) not in parts
    }
    assert backups
    for path in backups:
        path.write_bytes(b"damaged on purpose, so that reading it would fail")
    yield
    for path, content in backups.items():
        path.write_bytes(content)


def collect_scan_metrics(df: DataFrame) -> list[dict]:
    """Execute the DataFrame and return the metrics and partition filters of each Parquet scan."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.alias("planned anew")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return [
        {
            name: scan.metrics().apply(name).value()
            for name in ("numPartitions", "numOutputRows")
        }
        | {"PartitionFilters": scan.partitionFilters().toString()}
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
    ]


def capture_physical_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Return the physical plans of the queries run by `action`, from Spark's status store."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return [executions.apply(i) for i in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_execution_id
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written by `action`, from Spark's stage metrics."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )
