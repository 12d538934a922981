"""Compaction of the small files produced by incremental loads and late-arriving rows."""

from __future__ import annotations

import logging
import math
from dataclasses import replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from kerbline.functions.text import quoted
from kerbline.session import resolve_hadoop_path, materialize
from kerbline.sinks.layout import (
    PARTITION_COLUMN,
    WRITE_COLUMN,
    KeyLayout,
    TimeLayout,
    build_key_layout,
    build_partition_filter,
)
from kerbline.sinks.store import Store, Transaction

log = logging.getLogger(__name__)

COMPACT_EVERY = "spark.kerbline.compactEvery"
TARGET_FILE_BYTES = 128_000_000

# A partition is compacted only once its average file size is below the target by this factor, so
# a large partition is not rewritten every time a few late rows arrive.
_FILE_COUNT_TOLERANCE = 4

# Each partition compacted without a shuffle adds a scan to the query plan, so cap their number.
_MAX_SCANS = 64


def get_partition_sizes(store: Store, table: str) -> DataFrame:
    """Return the data file count (`files`) and total size (`bytes`) of each partition."""
    size_aggs = expr("count(*) AS files"), expr("sum(length) AS bytes")
    return store.files(table).groupBy(PARTITION_COLUMN).agg(*size_aggs)


def compact_table(
    store: Store, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> list[int]:
    """Compact fragmented partitions into files of about `file_bytes` and return their IDs.

    Compaction is idempotent and leaves row contents and other partitions unchanged. New files are
    committed atomically, so it is safe to interrupt. Time-partitioned data is sorted by time, and
    a key table is rebucketed to the session's current bucket count.
    """
    if isinstance(store.layout(table), KeyLayout):
        return _compact_buckets(store, table)
    compacted: set[int] = set()
    # Compacted files can be much smaller than their combined inputs, which requires another pass.
    while (
        fragmented := get_partition_sizes(store, table)
        .filter(_has_too_many_files(file_bytes))
        .collect()
    ):
        fragmented.sort(key=lambda row: row.bytes, reverse=True)
        file_counts = {
            row[PARTITION_COLUMN]: math.ceil(row.bytes / file_bytes)
            for row in fragmented
        }
        files_before = sum(row.files for row in fragmented)
        with store.transaction() as txn:
            files_after = len(_rewrite_partitions(txn, table, file_counts).inputFiles())
            txn.vouch(table, **store.entry(table).facts)
        log.info("Merged %d files of %s into %d", files_before, table, files_after)
        compacted.update(file_counts)
        if files_after >= files_before:
            break
    return sorted(compacted)


def compact_when_due(store: Store, *tables: str) -> None:
    """Compact each table whose latest write ID is a multiple of the session's `compactEvery`.

    Tables are single-writer, so a separate job cannot compact them while a stream is running.
    Loads call this before writing, so a compaction failure leaves none of the load committed.
    """
    interval = int(store.spark.conf.get(COMPACT_EVERY, "64"))
    for table in filter(store.has_table, tables):
        if interval and store.entry(table).last_write % interval == 0:
            is_key_table = isinstance(store.layout(table), KeyLayout)
            (_merge_recent_writes if is_key_table else compact_table)(store, table)


def list_unreferenced_folders(store: Store, table: str) -> list[str]:
    """List the folders of superseded or uncommitted data for a retention policy to delete.

    They are safe to delete once all readers and writers started before this call have finished.
    """
    partitions = store.entry(table).parts
    write_ids = set(store.entry(table).writes)
    fs, pattern = resolve_hadoop_path(
        store.spark, f"{store.write_folder(table, '*')}/{PARTITION_COLUMN}=*"
    )

    def is_referenced(folder: str) -> bool:
        write_id, partition = (
            segment.partition("=")[2] for segment in folder.split("/")[-2:]
        )
        return (
            int(write_id) in write_ids
            and partition in partitions
            and int(write_id) >= partitions[partition][0]
        )

    folders = (status.getPath().toString() for status in fs.globStatus(pattern))
    return [folder for folder in folders if not is_referenced(folder)]


def _has_too_many_files(file_bytes: int) -> str:
    return f"files > 1 + bytes * {_FILE_COUNT_TOLERANCE} / {file_bytes}"


def _compact_buckets(store: Store, table: str) -> list[int]:
    layout = store.layout(table)
    if len(store.entry(table).writes) == 1 and layout == build_key_layout(
        store.spark, layout.key, 0
    ):
        return []
    with store.transaction() as txn:
        txn.rely_on(table)
        entries_df = store.read(table)
        txn.replace(
            table,
            entries_df,
            build_key_layout(store.spark, layout.key, entries_df.count()),
        )
    return [0]


def _merge_recent_writes(store: Store, table: str) -> None:
    """Merge a key table's most recent writes into one (size-tiered compaction).

    The merge starts at the oldest write that is not much larger than all later writes combined, so
    both the number of writes and the write amplification grow logarithmically with table size.
    """
    write_sizes = sorted(
        store.files(table).groupBy(WRITE_COLUMN).sum("length").collect()
    )
    newer_bytes = sum(write_bytes for _, write_bytes in write_sizes)
    for write_id, write_bytes in write_sizes[:-1]:
        newer_bytes -= write_bytes
        if write_bytes <= _FILE_COUNT_TOLERANCE * newer_bytes:
            with store.transaction() as txn:
                txn.rely_on(table)
                entries_df = store.read(table, col(WRITE_COLUMN) >= write_id)
                layout = replace(store.layout(table), expected_rows=entries_df.count())
                txn.replace_writes(table, entries_df, write_id, layout)
            return


def _rewrite_partitions(
    txn: Transaction, table: str, file_counts: dict[int, int]
) -> DataFrame:
    """Rewrite each partition into its target number of files.

    `file_counts` must list the largest partitions first. Each output file gets its own task. For a
    single-file partition, that task reads the compressed files directly, which is several times
    less data than it would receive from a shuffle.
    """
    txn.rely_on(table)
    layout = txn.store.layout(table)
    scan_df = txn.store.scan(table)
    sort_columns = [quoted(layout.time)] if isinstance(layout, TimeLayout) else []
    columns = [*map(quoted, txn.store.schema(table).names), PARTITION_COLUMN]
    to_coalesce = [partition for partition, count in file_counts.items() if count == 1][
        :_MAX_SCANS
    ]
    dfs = [
        scan_df.filter(build_partition_filter([partition])).coalesce(1)
        for partition in to_coalesce
    ]
    if to_shuffle := {
        partition: count
        for partition, count in file_counts.items()
        if partition not in to_coalesce
    }:
        dfs.append(_repartition_into_files(scan_df, to_shuffle, sort_columns))
    # Spark runs a union of single-partition inputs as one task. An empty scan prevents that.
    dfs.append(scan_df.filter(f"{WRITE_COLUMN} < 0"))
    merged_df = reduce(DataFrame.union, (df.selectExpr(*columns) for df in dfs))
    return txn.replace_parts(
        table,
        merged_df.sortWithinPartitions(PARTITION_COLUMN, *sort_columns),
        file_counts,
        layout,
    )


def _repartition_into_files(
    scan_df: DataFrame, file_counts: dict[int, int], sort_columns: list[str]
) -> DataFrame:
    """Shuffle each table partition into evenly sized Spark partitions, one per output file.

    A row's file is derived from the number of earlier-dated rows in its table partition. Rows from
    the same day are salted by source file and row index, so a skewed day spans several files.
    """
    salted_df = (
        scan_df.filter(build_partition_filter(file_counts))
        .withColumn("_lot", expr("xxhash64(_metadata.file_path, _metadata.row_index)"))
        .withColumn(
            "_day",
            expr(
                f"nvl(unix_date(date({sort_columns[0]})), 0)" if sort_columns else "0"
            ),
        )
    )
    file_offsets = accumulate(file_counts.values(), initial=0)
    values_sql = ", ".join(
        map(str, zip(file_counts, file_counts.values(), file_offsets))
    )
    daily_counts_df = materialize(
        salted_df.groupBy(PARTITION_COLUMN, "_day")
        .agg(expr("count(*) AS _size"))
        .join(
            salted_df.sparkSession.sql(
                f"VALUES {values_sql} AS t({PARTITION_COLUMN}, _files, _first_file)"
            ),
            PARTITION_COLUMN,
        )
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {PARTITION_COLUMN} ORDER BY _day) - _size AS _earlier",
        )
        .selectExpr("*", f"sum(_size) OVER (PARTITION BY {PARTITION_COLUMN}) AS _total")
    )
    file_index = expr(
        "int(_first_file + (_earlier + pmod(_lot, _size)) * _files div _total)"
    )
    joined_df = salted_df.join(
        broadcast(daily_counts_df), [PARTITION_COLUMN, "_day"]
    )  # Broadcasts at most one row per day.
    return joined_df.repartitionById(sum(file_counts.values()), file_index)
