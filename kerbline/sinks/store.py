"""A store of partitioned Parquet tables with atomic commits.

    <table>/_rows/store_write=7/store_part=20240100/*.parquet
    <table>/_columns/7/*.parquet     schema only; saved when a write adds columns
    _markers/0000000042.json         commit manifest

Every write goes to a new partition folder, which becomes visible only when a new manifest
references it. As a result, an interrupted job exposes no partial data, multiple tables can be
committed together, and a table can be overwritten from its own data. The latest manifest holds the
full state, and older ones are never read. Spark handles partition discovery, partition pruning and
schema merging. Nothing is deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.session import resolve_hadoop_path
from kerbline.sinks.layout import (
    PARTITION_COLUMN,
    WRITE_COLUMN,
    Layout,
    layout_from_dict,
)
from kerbline.sources.files import BINARY_FILE_SCHEMA

_COMMIT_LOCK = threading.RLock()


class MissingTableError(LookupError):
    """Raised when a required table has not been written yet."""


class SchemaMismatchError(TypeError):
    """Raised when an incoming column's type conflicts with the table schema."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. None of the transaction's writes become visible."""


@dataclass(frozen=True)
class TableMetadata:
    """A table's entry in the manifest.

    `writes` lists the write IDs to read, and `columns` lists those that define the table schema.
    `parts` maps each partition to the first and last write ID with live rows in it. `facts` holds
    table properties recorded by the last writer; any later write clears them.
    """

    layout: dict
    last_write: int = 0
    writes: list[int] = field(default_factory=list)
    columns: list[int] = field(default_factory=list)
    parts: dict[str, list[int]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)


class Store:
    """A collection of tables under `folder`, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files, root_path = resolve_hadoop_path(spark, folder)
        self.folder = folder.rstrip("/")
        self._address = self._files.makeQualified(root_path).toString()
        self._markers = root_path.suffix("/_markers")
        self._marker: dict = {"version": 0, "tables": {}, "notes": {}}
        self._schemas: dict[tuple, StructType] = {}

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._newest()["version"]

    def tables(self) -> list[str]:
        """Return the names of all committed tables."""
        return list(self._newest()["tables"])

    def has_table(self, table: str) -> bool:
        """Return whether anything has been committed to `table`."""
        return table in self.tables()

    def note(self, name: str) -> Any:
        """Return the latest commit metadata value stored under `name`, or None if there is none."""
        return self._newest()["notes"].get(name)

    def entry(self, table: str) -> TableMetadata:
        """Return the table's metadata from the latest manifest."""
        if (raw_metadata := self._newest()["tables"].get(table)) is None:
            raise MissingTableError(f"There is no table {table} in {self.folder}.")
        return TableMetadata(**raw_metadata)

    def layout(self, table: str, default: Layout | None = None) -> Layout:
        """Return the table's layout (fixed until it is replaced), or `default` for a new table."""
        if default and not self.has_table(table):
            return default
        return layout_from_dict(self.entry(table).layout)

    def schema(self, table: str) -> StructType:
        """Return the merged schema of the table's writes."""
        return self._merged_schema(table, self.entry(table).columns)

    def read(self, table: str, partition_filter: Column | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally filtered. Later commits do not affect it."""
        df = self.scan(table)
        return (df if partition_filter is None else df.filter(partition_filter)).drop(
            WRITE_COLUMN, PARTITION_COLUMN
        )

    def read_or_empty(
        self, table: str, template_df: DataFrame, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the table, or return an empty copy of `template_df` if it does not exist yet."""
        return (
            self.read(table, partition_filter)
            if self.has_table(table)
            else template_df.limit(0)
        )

    def scan(self, table: str) -> DataFrame:
        """Read the table, including its two partition columns."""
        metadata = self.entry(table)
        schema = self._merged_schema(table, metadata.columns)
        return _filter_live_rows(self._scan(table, metadata.writes, schema), metadata)

    def files(self, table: str) -> DataFrame:
        """List each data file's `path`, `length` and partition columns without opening it."""
        metadata = self.entry(table)
        schema = StructType.fromDDL(BINARY_FILE_SCHEMA)
        files_df = _filter_live_rows(
            self._scan(table, metadata.writes, schema, "binaryFile"), metadata
        )
        return files_df.select("path", "length", WRITE_COLUMN, PARTITION_COLUMN)

    def write_folder(self, table: str, write_id: int | str) -> str:
        """Return the path of a write's data folder."""
        return f"{self._address}/{table}/_rows/{WRITE_COLUMN}={write_id}"

    def append(self, table: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Run `Transaction.append` in its own transaction."""
        with self.transaction() as txn:
            return txn.append(table, df, layout)

    def replace(
        self, table: str, df: DataFrame, layout: Layout = Layout()
    ) -> DataFrame:
        """Run `Transaction.replace` in its own transaction."""
        with self.transaction() as txn:
            return txn.replace(table, df, layout)

    @contextmanager
    def transaction(self, notes: dict[str, Any] | None = None) -> Iterator[Transaction]:
        """Open a multi-table transaction that commits on success, with `notes` as its metadata."""
        with ThreadPoolExecutor() as pool:
            txn = Transaction(self, pool)
            yield txn
            for future in txn.steps:
                future.result()
        with _COMMIT_LOCK:
            manifest = self._newest()
            if any(
                manifest["tables"].get(table) != expected
                for table, expected in txn.began_with.items()
            ):
                raise ConcurrentWriteError(
                    f"A table in {self.folder} changed meanwhile."
                )
            updated_tables = {
                table: asdict(metadata) for table, metadata in txn.entries.items()
            }
            notes = manifest["notes"] | (notes or {})
            self._put(
                manifest["version"] + 1, manifest["tables"] | updated_tables, notes
            )

    def _scan(
        self,
        table: str,
        write_ids: list[int],
        schema: StructType,
        file_format: str = "parquet",
    ) -> DataFrame:
        read_schema = (
            StructType(list(schema))
            .add(WRITE_COLUMN, "integer")
            .add(PARTITION_COLUMN, "integer")
        )
        folders = [self.write_folder(table, write_id) for write_id in write_ids]
        base_path = f"{self._address}/{table}/_rows"
        return self.spark.read.load(
            folders, file_format, read_schema, basePath=base_path
        )

    def _columns_folder(self, table: str, write_id: int) -> str:
        return f"{self._address}/{table}/_columns/{write_id}"

    def _merged_schema(self, table: str, write_ids: list[int]) -> StructType:
        """Merge the schema-only files, so reads need not open the footer of every data file."""
        if (table, *write_ids) not in self._schemas:
            folders = (self._columns_folder(table, write_id) for write_id in write_ids)
            merged_df = self.spark.read.parquet(*folders, mergeSchema=True)
            self._schemas[(table, *write_ids)] = merged_df.schema
        return self._schemas[(table, *write_ids)]

    def _marker_file(self, version: int) -> Any:
        return self._markers.suffix(f"/{version:010d}.json")

    def _newest(self) -> dict:
        with _COMMIT_LOCK:
            cached_version = self._marker["version"]
            cached_exists, next_exists = (
                self._files.exists(self._marker_file(cached_version + i))
                for i in (0, 1)
            )
            if next_exists or not cached_exists:
                if manifests := self._files.globStatus(self._markers.suffix("/*.json")):
                    stream = self._files.open(manifests[len(manifests) - 1].getPath())
                    try:
                        self._marker = json.loads(stream.readAllBytes())
                    finally:
                        stream.close()
            return self._marker

    def _put(self, version: int, tables: dict, notes: dict) -> None:
        """Publish a manifest atomically with a single rename, never overwriting an existing one."""
        manifest_json = json.dumps(
            {"version": version, "tables": tables, "notes": notes}
        )
        target_path = self._marker_file(version)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(manifest_json.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(f"Marker {version} of {self.folder} is taken.")
        self._marker = json.loads(manifest_json)


class Transaction:
    """A group of writes committed atomically. Each write returns its rows as stored."""

    def __init__(self, store: Store, pool: ThreadPoolExecutor):
        self.store = store
        self.entries: dict[str, TableMetadata] = {}
        self.began_with: dict[str, dict | None] = {}
        self.steps: list[Future] = []
        self._pool = pool

    def append(self, table: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Append rows to the table. Not idempotent. `layout` applies only to a new table."""
        return self.replace_parts(table, df, (), layout)

    def replace(
        self, table: str, df: DataFrame, layout: Layout = Layout()
    ) -> DataFrame:
        """Replace the table's schema, layout and rows."""
        return self._write(
            table, df, layout, TableMetadata({}, self._entry(table, layout).last_write)
        )

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partitions: Collection[int],
        layout: Layout = Layout(),
    ) -> DataFrame:
        """Like `append`, but logically delete the existing rows in `partitions`."""
        metadata = self._entry(table, layout)
        if layout != layout_from_dict(metadata.layout):
            df = df.drop(PARTITION_COLUMN)
            layout = layout_from_dict(metadata.layout)
        retained = {
            partition: bounds
            for partition, bounds in metadata.parts.items()
            if int(partition) not in partitions
        }
        return self._write(table, df, layout, replace(metadata, parts=retained))

    def replace_writes(
        self, table: str, df: DataFrame, first_write_id: int, layout: Layout
    ) -> DataFrame:
        """Like `append`, but logically delete the existing writes from `first_write_id` onward."""
        metadata = self._entry(table, layout)
        retained = [
            write_id for write_id in metadata.writes if write_id < first_write_id
        ]
        return self._write(table, df, layout, replace(metadata, writes=retained))

    def rely_on(self, table: str) -> None:
        """Fail the commit if another writer modifies the table after this call.

        Writing to a table enables the same conflict check automatically.
        """
        self._entry(table, Layout())

    def vouch(self, table: str, **facts: Any) -> None:
        """Record table properties that hold at commit, so the next transaction can skip a scan."""
        metadata = self._entry(table, Layout())
        self.entries[table] = replace(metadata, facts=metadata.facts | facts)

    def meanwhile(self, step: Callable[[], Any]) -> None:
        """Run a step, such as another write, in the background. It must succeed before commit."""
        self.steps.append(
            self._pool.submit(inheritable_thread_target(self.store.spark)(step))
        )

    def _entry(self, table: str, layout: Layout) -> TableMetadata:
        snapshot = self.began_with.setdefault(
            table, self.store._newest()["tables"].get(table)
        )
        return self.entries.get(table) or (
            TableMetadata(**snapshot) if snapshot else TableMetadata(asdict(layout))
        )

    def _write(
        self, table: str, df: DataFrame, layout: Layout, base: TableMetadata
    ) -> DataFrame:
        store = self.store
        schema = df.drop(PARTITION_COLUMN).schema
        # Uncommitted writes leave orphaned folders, so skip their write IDs.
        for write_id in count(base.last_write + 1):
            fs, folder = resolve_hadoop_path(
                store.spark, store.write_folder(table, write_id)
            )
            if not fs.exists(folder) and fs.mkdirs(folder):
                break
        schema_write_ids = self._with_columns(table, base.columns, schema, write_id)
        layout.write(df, store.write_folder(table, write_id))
        partition_folders = fs.globStatus(folder.suffix(f"/{PARTITION_COLUMN}=*"))
        written_partitions = [
            status.getPath().getName().partition("=")[2] for status in partition_folders
        ]
        partitions = base.parts | {
            partition: [base.parts.get(partition, [write_id])[0], write_id]
            for partition in written_partitions
        }
        write_ranges = {range(first, last + 1) for first, last in partitions.values()}
        live_write_ids = [
            w
            for w in (*base.writes, write_id)
            if any(w in write_range for write_range in write_ranges)
        ]
        self.entries[table] = TableMetadata(
            asdict(layout), write_id, live_write_ids, schema_write_ids, partitions
        )
        return store._scan(table, [write_id], schema).drop(
            WRITE_COLUMN, PARTITION_COLUMN
        )

    def _with_columns(
        self,
        table: str,
        schema_write_ids: list[int],
        new_schema: StructType,
        write_id: int,
    ) -> list[int]:
        """Evolve the schema if this write adds columns, and return the write IDs that define it."""
        store = self.store

        def save_schema() -> None:
            empty_df = store.spark.range(0).select().to(new_schema.toNullable())
            empty_df.write.parquet(store._columns_folder(table, write_id))

        if not schema_write_ids:
            store._schemas[table, write_id] = new_schema
            self.meanwhile(save_schema)
            return [write_id]
        existing_columns = {
            column.simpleString()
            for column in store._merged_schema(table, schema_write_ids)
        }
        added_columns = [
            column.simpleString()
            for column in new_schema
            if column.simpleString() not in existing_columns
        ]
        if not added_columns:
            return schema_write_ids
        save_schema()
        try:
            store._merged_schema(table, [*schema_write_ids, write_id])
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise SchemaMismatchError(
                f"{table} holds another type for one of {added_columns}."
            ) from error
        return [*schema_write_ids, write_id]


def _filter_live_rows(df: DataFrame, metadata: TableMetadata) -> DataFrame:
    """Use a partition filter to exclude rows written before their partition's last overwrite."""
    if not metadata.parts:
        return df.limit(0)
    first_writes_json = json.dumps(
        {
            partition: first_write_id
            for partition, (first_write_id, _) in metadata.parts.items()
        }
    )
    return df.filter(
        f"{WRITE_COLUMN} >= from_json('{first_writes_json}', 'map<string, int>')[string({PARTITION_COLUMN})]"
    )
