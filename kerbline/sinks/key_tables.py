"""Narrow, append-only index tables for looking up a batch's keys without shuffling stored keys.

Key tables use Spark bucketing and Parquet Bloom filters. The lookup strategy depends on batch size:

- small batches use a pushed-down IN filter, so Parquet skips row groups with no matching keys;
- medium batches use a broadcast join;
- large batches are shuffled to match the table's buckets and use a bucketed join.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from kerbline.functions.text import quoted, text_literal
from kerbline.session import (
    get_max_broadcast_rows,
    get_max_lookup_keys,
    materialize_as_table,
)
from kerbline.sinks.layout import (
    PARTITION_COLUMN,
    WRITE_COLUMN,
    build_key_layout,
    external_table,
)
from kerbline.sinks.store import Store, Transaction


def add_entries(
    txn: Transaction, table: str, entries_df: DataFrame, key: str, size: int
) -> None:
    """Append entries to a key table, creating it if needed. `size` is their maximum row count."""
    layout = txn.store.layout(
        table, build_key_layout(entries_df.sparkSession, key, size)
    )
    txn.append(table, entries_df, replace(layout, expected_rows=size))


def lookup_entries(
    store: Store, table: str, batch_df: DataFrame, size: int
) -> DataFrame:
    """Return the key table entries matching keys in `batch_df`, which has at most `size` rows."""
    key = store.layout(table).key
    keys_df = batch_df.select(key)
    if size <= get_max_lookup_keys(store.spark) and keys_df.dtypes[0][1] in (
        "string",
        "int",
        "bigint",
    ):
        return store.read(table).filter(_build_in_filter(keys_df))
    if size <= get_max_broadcast_rows(store.spark):
        return store.read(table).join(broadcast(keys_df), key, "left_semi")
    return _join_by_bucket(store, table, keys_df)


def _build_in_filter(keys_df: DataFrame) -> Column:
    """Build an IN filter for string or integer keys.

    Strings are hex-encoded so that SQL parsing cannot alter them.
    """
    in_list = ", ".join(
        f"string(X'{key.encode().hex()}')" if isinstance(key, str) else str(key)
        for (key,) in set(keys_df.dropna().collect())
    )
    return expr(f"{quoted(keys_df.columns[0])} IN ({in_list})" if in_list else "false")


def _join_by_bucket(store: Store, table: str, keys_df: DataFrame) -> DataFrame:
    spark = store.spark
    layout = store.layout(table)
    schema = store.schema(table)
    base_path = store.write_folder(table, 0).rpartition("/")[0]
    write_ids = store.entry(table).writes
    partition_specs = " ".join(
        f"PARTITION ({WRITE_COLUMN} = {write_id}, {PARTITION_COLUMN} = 0)"
        for write_id in write_ids
    )
    with external_table(spark) as temp_table:
        spark.sql(f"""
            CREATE TABLE {temp_table} ({schema.toNullable().toDDL()}, {WRITE_COLUMN} int, {PARTITION_COLUMN} int)
            USING parquet PARTITIONED BY ({WRITE_COLUMN}, {PARTITION_COLUMN}) LOCATION {text_literal(base_path)}
            CLUSTERED BY ({quoted(layout.key)}) INTO {layout.buckets} BUCKETS""")
        spark.sql(f"ALTER TABLE {temp_table} ADD {partition_specs}")
        lookup_df = (
            keys_df.distinct().repartition(layout.buckets, layout.key).hint("merge")
        )
        return materialize_as_table(
            spark.table(temp_table)
            .join(lookup_df, layout.key, "left_semi")
            .select(schema.names)
        )
