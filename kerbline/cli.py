"""The command line."""

from __future__ import annotations

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.columns import MissingColumnsError
from kerbline.operators.containment import PolygonIndex
from kerbline.plans.audit import audit_datatable
from kerbline.plans.bulk import FAILED_CHECK_SQL, load_exports
from kerbline.plans.datatable import DATATABLE, read_datatable, rebuild_period
from kerbline.plans.etl import build_layer_index, run_etl
from kerbline.plans.reports import run_all_reports
from kerbline.plans.serving import (
    NotReadOnlyError,
    publish_datatable,
    publish_to_catalog,
    scan_sql,
)
from kerbline.queries.catalogue import discover_jobs
from kerbline.schemas import CRASHES, SERVING_SINCE, VIOLATIONS
from kerbline.session import build_session
from kerbline.sinks.catalog import NameTakenError
from kerbline.sinks.compaction import (
    TARGET_FILE_BYTES,
    compact_table,
    list_unreferenced_folders,
)
from kerbline.sinks.store import MissingTableError, Store
from kerbline.sources.database import Database
from kerbline.sources.files import read_binary_files

PASSWORD_VARIABLE = "KERBLINE_DB_PASSWORD"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (
        MissingTableError,
        MissingColumnsError,
        NameTakenError,
        NotReadOnlyError,
    ) as error:
        print(f"kerbline: {error}", file=sys.stderr)
        return 1


def _etl(options: argparse.Namespace) -> None:
    """Stage new downloads and bring the serving table up to date."""
    feeds = run_etl(
        _get_spark_session(options),
        crash_files=options.crashes,
        violation_files=options.violations,
        boundary_files=options.boundaries,
        layer=options.layer,
        name_field=options.name_field,
        staging_folder=options.staging,
        serving_folder=options.serving,
        since=options.since,
        incremental=options.incremental,
        database=_get_database(options),
        table=options.table,
    )
    for feed, report in feeds.items():
        print(
            f"{feed}: {report.load.loaded_files} files loaded, {report.load.rejected_files} "
            f"rejected; {report.staged_rows} rows staged, {report.extracted_rows} extracted"
        )


def _load(options: argparse.Namespace) -> int:
    """Append three exports untyped, and count their records against the loaded rows."""
    checks = load_exports(
        _get_spark_session(options),
        crash_json=options.crash_json,
        violation_csv=options.violation_csv,
        violation_json=options.violation_json,
        output=options.output,
    )
    totals = checks.groupBy("feed").sum("source_rows", "loaded_rows")
    for feed, records, rows in sorted(totals.collect()):
        print(f"{feed}: {records} records in the files, {rows} rows loaded")
    failed = checks.filter(FAILED_CHECK_SQL)
    if failed.isEmpty():
        return 0
    print("These files were unreadable or not loaded in full:")
    failed.show(truncate=False)
    return 1


def _backfill(options: argparse.Namespace) -> None:
    """Rebuild one period of the serving table from staging, for instance under new boundaries."""
    serving, staging = (
        Store(_get_spark_session(options), path)
        for path in (options.serving, options.staging)
    )
    rebuild_period(
        serving, staging, _load_area_index(options), options.start, options.end
    )


def _audit(options: argparse.Namespace) -> None:
    """List the days on which the stored serving table differs from what staging gives."""
    serving, staging = (
        Store(_get_spark_session(options), path)
        for path in (options.serving, options.staging)
    )
    feeds = staging.read(CRASHES.name), staging.read(VIOLATIONS.name)
    days = audit_datatable(
        read_datatable(serving), *feeds, _load_area_index(options), options.since
    )
    _write_or_show(
        days.filter("missing_rows + surplus_rows + changed_rows > 0"), options.output
    )


def _reports(options: argparse.Namespace) -> None:
    """Run the eight standard reports on the serving table and save them."""
    spark = _get_spark_session(options)
    source = _get_database(options) or Store(spark, options.serving)
    saved = run_all_reports(source, Store(spark, options.results), options.table)
    for name, rows in saved.items():
        print(name)
        rows.show(truncate=False)


def _sql(options: argparse.Namespace) -> None:
    """Run a query on datatable and, with --staging, on crashes and violations."""
    source = _get_database(options) or options.serving
    _write_or_show(
        scan_sql(
            _get_spark_session(options), source, options.statement, options.staging
        ),
        options.output,
    )


def _catalog(options: argparse.Namespace) -> None:
    """Update the catalog's daily partitions of datatable and, with --staging, of both feeds."""
    spark = _get_spark_session(options)
    serving = Store(spark, options.serving)
    staging = Store(spark, options.staging) if options.staging else None
    for table, days in publish_to_catalog(
        serving, options.output, staging, options.prefix
    ).items():
        print(f"{options.prefix}{table}: {len(days)} days written")


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files of a folder's tables."""
    store = Store(_get_spark_session(options), options.folder)
    for table in options.tables or store.tables():
        print(
            f"{table}: {len(compact_table(store, table, options.file_bytes))} parts rewritten"
        )


def _unused(options: argparse.Namespace) -> None:
    """List the folders that no table reads any more, for a retention policy."""
    store = Store(_get_spark_session(options), options.folder)
    for table in options.tables or store.tables():
        sys.stdout.writelines(
            f"{folder}\n" for folder in list_unreferenced_folders(store, table)
        )


def _publish(options: argparse.Namespace) -> None:
    """Replace a table in a relational database by the serving table."""
    publish_datatable(
        Store(_get_spark_session(options), options.serving),
        _get_database(options),
        options.table,
    )


def _run(options: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder."""
    _write_or_show(
        discover_jobs()[options.job](_get_spark_session(options), options.data),
        options.output,
    )


def _jobs(options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {job.__doc__}")


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    settings = dict(setting.partition("=")[::2] for setting in options.conf)
    return SparkSession.getActiveSession() or build_session(settings=settings)


def _get_database(options: argparse.Namespace) -> Database | None:
    password = os.environ.get(PASSWORD_VARIABLE)
    return Database(options.url, options.user, password) if options.url else None


def _load_area_index(options: argparse.Namespace) -> PolygonIndex:
    files = read_binary_files(_get_spark_session(options), options.boundaries)
    return build_layer_index(files, options.layer, options.name_field)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbline", description=sys.modules["kerbline"].__doc__
    )
    commands = parser.add_subparsers(required=True)

    def command(run) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.add_argument(
            "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
        )
        added.set_defaults(command=run)
        return added

    etl, backfill, audit, reports = map(command, (_etl, _backfill, _audit, _reports))
    load, sql, publish, run, _ = map(command, (_load, _sql, _publish, _run, _jobs))
    catalog, compact, unused = map(command, (_catalog, _compact, _unused))
    catalog.add_argument(
        "--output", required=True, help="folder for the catalog tables' files"
    )
    catalog.add_argument(
        "--prefix", default="", help="put before the names, such as 'roads.'"
    )
    compact.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="the wanted file size"
    )
    load.add_argument(
        "--crash-json", required=True, help="folder of JSON arrays of crashes"
    )
    load.add_argument(
        "--violation-csv", required=True, help="folder of violation CSV files"
    )
    load.add_argument(
        "--violation-json", required=True, help="folder of violation JSON files"
    )
    load.add_argument(
        "--output", required=True, help="folder of the tables to append to"
    )
    etl.add_argument("--crashes", required=True, help="folder of crash CSV files")
    etl.add_argument(
        "--violations", required=True, help="folder of violation JSON files"
    )
    etl.add_argument(
        "--incremental", action="store_true", help="rebuild only the touched days"
    )
    backfill.add_argument("--start", required=True, help="the period's first day")
    backfill.add_argument("--end", required=True, help="the day after its last")
    reports.add_argument(
        "--results", required=True, help="folder for the report tables"
    )
    sql.add_argument("statement")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the jobs command"
    )
    run.add_argument("--data", required=True, help="folder of Parquet tables")

    either = [
        part.add_mutually_exclusive_group(required=True) for part in (reports, sql)
    ]
    for part in (etl, backfill, audit):
        part.add_argument(
            "--staging", required=True, help="folder of the staging tables"
        )
        part.add_argument("--boundaries", required=True, help="folder of shapefiles")
        part.add_argument(
            "--layer", required=True, help="the areas' shapefile, without its ending"
        )
        part.add_argument(
            "--name-field", default="community", help="the field that names an area"
        )
    for part in (sql, catalog):
        part.add_argument("--staging", help="folder of the staging tables")
    for part in (compact, unused):
        part.add_argument("folder", help="a staging, serving or other folder of tables")
        part.add_argument("tables", nargs="*", help="by default all")
    for part in (etl, audit):
        part.add_argument(
            "--since", default=SERVING_SINCE, help="the cutoff (default %(default)s)"
        )
    for part in (etl, backfill, audit, catalog, publish, *either):
        part.add_argument(
            "--serving", required=part not in either, help="the serving folder"
        )
    for part in (etl, publish, *either):
        part.add_argument(
            "--url", required=part is publish, help="the database's JDBC address"
        )
    for part in (etl, publish, reports, sql):
        part.add_argument(
            "--user", help=f"database user; the password is ${PASSWORD_VARIABLE}"
        )
    for part in (etl, publish, reports):
        part.add_argument(
            "--table", default=DATATABLE, help="the table in the database"
        )
    for part in (audit, sql, run):
        part.add_argument(
            "--output", help="new Parquet folder for all rows; else some are shown"
        )
    return parser
