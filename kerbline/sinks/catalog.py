"""Publish stored tables as date-partitioned catalog tables that can be queried with plain SQL.

Any session sharing the catalog can read these tables without this library, and date filters
benefit from partition pruning. The tables are external: each publish writes the changed periods to
a new directory and then updates the partition locations. Files are never modified or deleted, so
running queries keep reading the data they started with.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kerbline.functions.text import quoted, text_literal
from kerbline.session import resolve_hadoop_path
from kerbline.sinks.layout import TimeLayout, build_partition_filter
from kerbline.sinks.store import Store

Day = dt.date | None

# Table properties that record the source table and its last published write.
_SOURCE_PROPERTY = "kerbline.source"
_LAST_WRITE_PROPERTY = "kerbline.lastWrite"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class NameTakenError(ValueError):
    """The name is taken by a catalog table or view that was not published from a store."""


def publish_by_day(
    store: Store, table: str, name: str, folder: str, day: str
) -> set[Day]:
    """Sync the catalog table `name` with a stored table and return the dates written.

    The partition column `day` comes last and replaces any column of that name. It holds the date
    of the source layout's time column, or null. Files are written under `folder`.

    Only source partitions changed since the last publish are read, unless the schema or source has
    changed. Each daily partition is swapped atomically, and an interrupted publish is completed by
    the next run. Skewed days are split across tasks.
    """
    spark = store.spark
    entry = store.entry(table)
    layout = store.layout(table)
    if not isinstance(layout, TimeLayout):
        raise ValueError(f"{table} is not laid out by time.")
    target = _DailyTable(spark, name, day)
    source = store.write_folder(table, "*")

    def read_with_date(partitions: Collection[int]) -> DataFrame:
        df = store.read(table, build_partition_filter(partitions))
        data_cols = [
            quoted(column) for column in df.columns if column.lower() != day.lower()
        ]
        return df.select(*data_cols, col(quoted(layout.time)).cast("date").alias(day))

    properties = target.properties()
    empty_df = read_with_date(())
    is_incremental = (
        properties.get(_SOURCE_PROPERTY) == source
        and spark.table(name).dtypes == empty_df.dtypes
    )
    last_published = int(properties[_LAST_WRITE_PROPERTY]) if is_incremental else 0
    unchanged = {
        int(partition)
        for partition, (_, last_write) in entry.parts.items()
        if last_write <= last_published
    }
    changed = set(map(int, entry.parts)) - unchanged

    fs, hadoop_path = resolve_hadoop_path(
        spark, f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    )
    base_uri = fs.makeQualified(hadoop_path).toString()
    written_days = (
        _write_daily_partitions(read_with_date(changed), base_uri, day, layout.time)
        if changed
        else set()
    )
    if is_incremental:
        existing_days = target.days()
        target.add(written_days - existing_days, base_uri)
        target.move(written_days & existing_days, base_uri)
        target.drop(
            {
                d
                for d in existing_days - written_days
                if (layout.part_on(d) if d else 0) not in unchanged
            }
        )
        target.note(source, entry.last_write)
    else:
        temp_table = _DailyTable(spark, f"{name}_{uuid.uuid4().hex}", day)
        temp_table.create(empty_df.schema, base_uri)
        temp_table.add(written_days, base_uri)
        temp_table.note(source, entry.last_write)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {temp_table.name} RENAME TO {name}")
    spark.catalog.refreshTable(name)
    return written_days


@dataclass(frozen=True)
class _DailyTable:
    """DDL helper for an external table whose partition column is `day`."""

    spark: SparkSession
    name: str
    day: str

    def properties(self) -> dict[str, str]:
        if not self.spark.catalog.tableExists(self.name):
            return {}
        props = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if (
            _SOURCE_PROPERTY not in props
            or self.spark.catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise NameTakenError(
                f"{self.name} was not published from a store; take another name."
            )
        return props

    def days(self) -> set[Day]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition_date(partition) for (partition,) in partitions}

    def create(self, schema: StructType, base_uri: str) -> None:
        self.spark.sql(f"""
            CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet
            PARTITIONED BY ({quoted(self.day)}) LOCATION {text_literal(base_uri)}""")

    def add(self, days: Collection[Day], base_uri: str) -> None:
        if days:
            clauses = (
                f"{self._partition(d)} LOCATION {self._folder(d, base_uri)}"
                for d in days
            )
            self._alter(f"ADD {' '.join(clauses)}")

    def move(self, days: Collection[Day], base_uri: str) -> None:
        for day in days:
            self._alter(
                f"{self._partition(day)} SET LOCATION {self._folder(day, base_uri)}"
            )

    def drop(self, days: Collection[Day]) -> None:
        if days:
            self._alter(f"DROP {', '.join(map(self._partition, days))}")

    def note(self, source: str, last_write: int) -> None:
        assignments = f"'{_SOURCE_PROPERTY}' = {text_literal(source)}, '{_LAST_WRITE_PROPERTY}' = '{last_write}'"
        self._alter(f"SET TBLPROPERTIES ({assignments})")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _partition(self, day: Day) -> str:
        return f"PARTITION ({quoted(self.day)} = {text_literal(str(day)) if day else 'NULL'})"

    def _folder(self, day: Day, base_uri: str) -> str:
        return text_literal(f"{base_uri}/{self.day}={day or _NULL_PARTITION}")


def _write_daily_partitions(
    df: DataFrame, base_uri: str, day: str, time_col: str
) -> set[Day]:
    """Write one partition per day, sorted by `time_col` to enable Parquet data skipping."""
    sorted_df = df.hint("rebalance", quoted(day)).sortWithinPartitions(
        quoted(day), quoted(time_col)
    )
    sorted_df.write.parquet(base_uri, partitionBy=day)
    fs, pattern = resolve_hadoop_path(df.sparkSession, f"{base_uri}/{day}=*")
    return {
        _parse_partition_date(status.getPath().getName())
        for status in fs.globStatus(pattern)
    }


def _parse_partition_date(partition: str) -> Day:
    value = partition.rpartition("=")[2]
    return None if value == _NULL_PARTITION else dt.date.fromisoformat(value)
