"""Expose the stored serving table through SQL, the catalog or a database."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.datatable import DATATABLE, read_datatable, require_datatable
from kerbline.schemas import CRASHES, VIOLATIONS
from kerbline.session import (
    run_concurrently,
    ensure_min_parallelism,
    materialize_as_table,
)
from kerbline.sinks.catalog import Day, publish_by_day
from kerbline.sinks.database import replace_database_table
from kerbline.sinks.store import MissingTableError, Store
from kerbline.sources.database import Database, read_query, read_table
from kerbline.sources.named_tables import NamedTable, is_query, run_sql

# Logical plan node name prefixes for read-only commands that are not queries.
_METADATA_COMMANDS = ("Describe", "Show", "Explain")
_STATEMENT_END = re.compile(r";(?:[\s;]|--[^\n']*(?:\n|\Z))*\Z")


class PublishError(RuntimeError):
    """Raised when a published database table does not have the expected row count."""


class NotReadOnlyError(ValueError):
    """Raised when a SQL statement is not read-only."""


def scan_sql(
    spark: SparkSession,
    source: str | Database,
    statement: str,
    staging: str | None = None,
) -> DataFrame:
    """Run read-only SQL on `datatable`, in Spark for a serving folder or else in the database.

    Spark accepts queries, DESCRIBE, SHOW and EXPLAIN. A `staging` folder also exposes the
    `crashes` and `violations` tables. Each table's month partitions are pruned using the
    statement's date predicates. A database receives the statement as a subquery, so commands
    fail to parse there.
    """
    if isinstance(source, Database):
        return read_query(spark, source, _STATEMENT_END.sub("", statement) + "\n")
    _require_read_only(spark, statement)
    serving = require_datatable(Store(spark, source))
    feeds = (CRASHES, VIOLATIONS)
    tables = {DATATABLE: NamedTable(serving, DATATABLE, [feed.time for feed in feeds])}
    if staging:
        tables |= {
            feed.name: NamedTable(Store(spark, staging), feed.name) for feed in feeds
        }
    return run_sql(spark, tables, statement)


def _require_read_only(spark: SparkSession, statement: str) -> None:
    parser = spark._jsparkSession.sessionState().sqlParser()
    node_name = parser.parsePlan(statement).nodeName()
    if not node_name.startswith(_METADATA_COMMANDS) and not is_query(spark, statement):
        raise NotReadOnlyError(f"Only read-only statements are run, not {node_name}.")


def publish_to_catalog(
    serving: Store, base_path: str, staging: Store | None = None, prefix: str = ""
) -> dict[str, set[Day]]:
    """Publish `datatable` to the catalog, plus `crashes` and `violations` if `staging` is given.

    Each table is partitioned by `date_r` and stored under `base_path`. `prefix` is prepended to
    table names and may include a database, as in `roads.`. Returns the days written for each table.
    """
    stores = {DATATABLE: require_datatable(serving)}
    if staging:
        stores |= {feed.name: staging for feed in (CRASHES, VIOLATIONS)}
    publish_tasks = (
        partial(
            publish_by_day,
            store,
            table,
            prefix + table,
            f"{base_path}/{table}",
            "date_r",
        )
        for table, store in stores.items()
    )
    return dict(zip(stores, run_concurrently(serving.spark, *publish_tasks)))


def read_serving_columns(
    spark: SparkSession,
    source: Store | Database,
    columns: Sequence[str],
    table: str = DATATABLE,
) -> DataFrame:
    """Read `columns` from the serving table.

    A database source is materialized so it is read only once and comparisons are not pushed down,
    where the database's own rules, such as collation, would apply.
    """
    if isinstance(source, Store):
        return read_datatable(source).select(*columns)
    try:
        df = read_table(spark, source, table, split_by=CRASHES.seq)
    except (Py4JJavaError, PySparkException) as error:
        hint = "Check the address, and run the ETL job first."
        raise MissingTableError(
            f"The database gives no serving table {table}. {hint}"
        ) from error
    return materialize_as_table(df.select(*columns))


def publish_datatable(
    serving: Store,
    database: Database,
    table: str = DATATABLE,
    expected_count: int | None = None,
) -> DataFrame:
    """Overwrite the database's `table` with the serving table and return the published table.

    Raises `PublishError` if its row count differs from `expected_count`, which defaults to the
    serving table's row count.
    """
    spark = serving.spark
    datatable = read_datatable(serving)
    replace_database_table(ensure_min_parallelism(datatable), database, table)
    expected_count = datatable.count() if expected_count is None else expected_count
    (actual_count,) = read_query(
        spark, database, f"SELECT COUNT(*) AS n FROM {table}"
    ).first()
    if actual_count != expected_count:
        raise PublishError(
            f"Table {table} has {actual_count} rows instead of {expected_count}."
        )
    return read_table(spark, database, table, split_by=CRASHES.seq)
