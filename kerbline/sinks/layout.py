"""Partitioning and bucketing layouts for stored tables."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.functions.text import quoted
from kerbline.session import get_max_task_rows

TIME_GRAIN = "spark.kerbline.timeGrain"
KEY_BUCKETS = "spark.kerbline.keyBuckets"

# Partition columns of every stored table: the ID of the write that added a row, and its partition.
WRITE_COLUMN = "store_write"
PARTITION_COLUMN = "store_part"

# A row group of this size has a 1 MB Bloom filter, with few false positives in thousands of probes.
_KEYS_PER_ROW_GROUP = 200_000
_BLOOM_FILTER_FPP = 1e-6


@dataclass(frozen=True)
class Layout:
    """Default layout that stores all rows in partition 0.

    Subclasses can define partitions that are read or overwritten independently.
    """

    @property
    def part(self) -> str:
        """SQL expression for a row's integer partition ID."""
        return "0"

    def is_by(self, time_column: str) -> bool:
        """Return whether the layout is time-partitioned on `time_column`."""
        return False

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition IDs of the rows in `df`."""
        return {
            partition for (partition,) in df.selectExpr(self.part).distinct().collect()
        }

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the partition column. DataFrames that have it are written without another shuffle."""
        return df.withColumn(PARTITION_COLUMN, expr(self.part))

    def gather_evenly(self, df: DataFrame, id_column: str) -> DataFrame:
        """Distribute rows to keep write tasks small. `id_column` should be unique per row."""
        return df

    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` to an empty folder, with one subfolder per partition."""
        df.drop(PARTITION_COLUMN).write.parquet(f"{folder}/{PARTITION_COLUMN}=0")


@dataclass(frozen=True)
class TimeLayout(Layout):
    """Layout partitioned by day (20240131) or month (20240100). Null dates go in partition 0."""

    time: str
    is_daily: bool

    @property
    def part(self) -> str:
        date_expr = f"date({quoted(self.time)})"
        day_term = f" + day({date_expr})" if self.is_daily else ""
        return f"coalesce(year({date_expr}) * 10000 + month({date_expr}) * 100{day_term}, 0)"

    def is_by(self, time_column: str) -> bool:
        return time_column == self.time

    def part_on(self, day: dt.date) -> int:
        """Return the ID of the partition containing `day`."""
        return day.year * 10_000 + day.month * 100 + day.day * self.is_daily

    def span(self) -> tuple[str, str]:
        """Return SQL deriving a partition's first and last day from its ID (null for ID 0)."""
        year = f"nullif({PARTITION_COLUMN}, 0) div 10000"
        month = f"{PARTITION_COLUMN} div 100 % 100"
        first_day = f"make_date(int({year}), int({month}), greatest({PARTITION_COLUMN} % 100, 1))"
        return first_day, first_day if self.is_daily else f"last_day({first_day})"

    def gather(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it, so larger partitions get more tasks."""
        return self.mark(df).hint("rebalance", PARTITION_COLUMN)

    def gather_evenly(self, df: DataFrame, id_column: str) -> DataFrame:
        """Rebalance like `gather`, salting partitions that are too large for one task.

        An extra pass over the time column finds these partitions, which are salted by `id_column`.
        Spark never splits a single map task's output for a partition, and for date-ordered input
        that output is everything the task read.
        """
        max_rows = get_max_task_rows(df.sparkSession)
        partitioned_df = self.mark(df)
        oversized = (
            partitioned_df.groupBy(PARTITION_COLUMN)
            .count()
            .filter(f"count > {max_rows}")
            .collect()
        )
        if not oversized:
            return self.gather(df)
        salt_counts = ", ".join(
            f"{partition}, {math.ceil(row_count / max_rows)}"
            for partition, row_count in oversized
        )
        salt = expr(
            f"pmod(xxhash64({quoted(id_column)}), nvl(map({salt_counts})[{PARTITION_COLUMN}], 1))"
        )
        return (
            partitioned_df.withColumn("_slice", salt)
            .hint("rebalance", PARTITION_COLUMN, "_slice")
            .drop("_slice")
        )

    def write(self, df: DataFrame, folder: str) -> None:
        (df if PARTITION_COLUMN in df.columns else self.gather(df)).write.parquet(
            folder, "append", PARTITION_COLUMN
        )


@dataclass(frozen=True)
class KeyLayout(Layout):
    """Single-partition layout bucketed by `key`, with a Bloom filter on it in each row group.

    Each write sizes its Bloom filters for `expected_rows`.
    """

    key: str
    buckets: int
    expected_rows: int = field(compare=False)

    def write(self, df: DataFrame, folder: str) -> None:
        expected_ndv = min(
            self.expected_rows // self.buckets + 100, _KEYS_PER_ROW_GROUP
        )
        options = {
            "path": f"{folder}/{PARTITION_COLUMN}=0",
            "parquet.block.row.count.limit": _KEYS_PER_ROW_GROUP,
            f"parquet.bloom.filter.enabled#{self.key}": True,
            f"parquet.bloom.filter.expected.ndv#{self.key}": expected_ndv,
            f"parquet.bloom.filter.fpp#{self.key}": _BLOOM_FILTER_FPP,
        }
        writer = df.repartition(self.buckets, self.key).write.bucketBy(
            self.buckets, self.key
        )
        with external_table(df.sparkSession) as temp_table:
            writer.sortBy(self.key).saveAsTable(temp_table, "parquet", **options)


def build_time_layout(spark: SparkSession, column: str) -> TimeLayout:
    """Build a monthly layout on `column`, or a daily one if the session's time grain is `day`."""
    grain = spark.conf.get(TIME_GRAIN, "month")
    if grain not in ("month", "day"):
        raise ValueError(f"{TIME_GRAIN} must be month or day, not {grain}.")
    return TimeLayout(column, is_daily=grain == "day")


def build_key_layout(spark: SparkSession, column: str, expected_rows: int) -> KeyLayout:
    """Build a key layout with the session's bucket count, which defaults to one per core."""
    num_buckets = spark.conf.get(
        KEY_BUCKETS, str(spark.sparkContext.defaultParallelism)
    )
    return KeyLayout(column, int(num_buckets), expected_rows)


def layout_from_dict(fields: dict) -> Layout:
    """Deserialize a layout from its `dataclasses.asdict` representation."""
    return (
        TimeLayout if "time" in fields else KeyLayout if "key" in fields else Layout
    )(**fields)


def build_partition_filter(partitions: Iterable[int]) -> Column:
    """Build a filter that selects the given partitions."""
    in_list = ", ".join(map(str, partitions))
    return expr(f"{PARTITION_COLUMN} IN ({in_list})" if in_list else "false")


@contextmanager
def external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark supports bucketing only through the catalog. The table must be created with an explicit
    location so that its files survive the drop.
    """
    name = f"kerbline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
