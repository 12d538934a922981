"""Idempotent keyed loads whose cost scales with the affected data rather than the full history.

Each keyed table has a key table that indexes its keys by partition. A duplicate key can arrive with
any date, so it is looked up in the index, and full rows are read only from the matching partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbline.functions.text import quoted
from kerbline.operators.membership import split_by_keys
from kerbline.operators.ordering import first_per_key
from kerbline.session import broadcast_if_small, materialize_with_metrics
from kerbline.sinks.key_tables import add_entries, lookup_entries
from kerbline.sinks.layout import (
    PARTITION_COLUMN,
    WRITE_COLUMN,
    Layout,
    build_key_layout,
    build_partition_filter,
)
from kerbline.sinks.store import Store, Transaction


def key_table(table: str) -> str:
    """Return the name of the key table that indexes `table`."""
    return f"{table}_keys"


def rebuild_key_index_if_stale(store: Store, table: str, key: str) -> None:
    """Rebuild the key table if the last write to `table` was not a keyed load.

    The rebuild is committed separately and does not change any rows in `table`.
    """
    if store.has_table(table) and store.entry(table).facts.get("indexed") != key:
        with store.transaction() as txn:
            entries_df = _build_key_entries(
                store, store.read(table), key, store.layout(table)
            )
            txn.replace(
                key_table(table),
                entries_df,
                build_key_layout(store.spark, key, entries_df.count()),
            )
            txn.vouch(table, indexed=key)


def find_existing_keys(
    store: Store, index_table: str, batch_df: DataFrame, key: str, size: int
) -> DataFrame:
    """Return the keys in `batch_df` (at most `size` rows) that already exist in `index_table`."""
    if not store.has_table(index_table):
        return batch_df.select(key).limit(0)
    return broadcast_if_small(
        lookup_entries(store, index_table, batch_df, size).select(key).distinct(), size
    )


def insert_if_absent(
    txn: Transaction,
    table: str,
    batch_df: DataFrame,
    key: str,
    order_by: str,
    size: int,
    layout: Layout = Layout(),
) -> DataFrame:
    """Insert the first row for each new key, ordered by `order_by`, and return the inserted rows.

    Existing rows are never updated. `batch_df` must have no null keys and at most `size` rows.
    """
    store = txn.store
    rebuild_key_index_if_stale(store, table, key)
    txn.rely_on(table)
    existing_keys_df = find_existing_keys(store, key_table(table), batch_df, key, size)
    new_df = (
        first_per_key(batch_df, [key], order_by)
        .join(existing_keys_df, key, "left_anti")
        .to(batch_df.schema)
    )
    inserted_df = txn.append(table, new_df, layout)
    _add_keys(txn, table, inserted_df, key, size, store.layout(table, layout))
    txn.vouch(table, indexed=key)
    return inserted_df


def upsert(
    txn: Transaction,
    table: str,
    batch_df: DataFrame,
    key: str,
    size: int,
    layout: Layout = Layout(),
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert a batch by key and return the upserted rows.

    `batch_df` must have no null keys and at most `size` rows. If `merge_fn` is given, it receives
    the stored rows matching the batch's keys, and its result is upserted instead. Only partitions
    that contain or receive one of these keys are rewritten. Regardless of batch size, their rows
    are compared only against the keys found in the key table.
    """
    store = txn.store
    rebuild_key_index_if_stale(store, table, key)
    txn.rely_on(table)
    layout = store.layout(table, layout)
    if not store.has_table(table):
        updates_df = merge_fn(batch_df.limit(0)) if merge_fn else batch_df
        updates_df = txn.append(table, layout.gather_evenly(updates_df, key), layout)
        _add_keys(txn, table, updates_df, key, size, layout)
    else:
        target_df = store.scan(table)
        existing_keys_df, match_count, partitions = _lookup_latest_entries(
            store, table, batch_df, key, size
        )

        def split_target_rows(
            partitions: set[int], keys_df: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            pruned_df = target_df.filter(build_partition_filter(partitions)).drop(
                WRITE_COLUMN, PARTITION_COLUMN
            )
            return split_by_keys(pruned_df, keys_df, key, match_count)

        matched_df, _ = split_target_rows(partitions, existing_keys_df)
        updates_df, metrics = materialize_with_metrics(
            merge_fn(matched_df) if merge_fn else batch_df,
            parts=f"collect_set({layout.part})",
        )
        _add_keys(txn, table, updates_df, key, size, layout)
        partitions = partitions.union(metrics["parts"]) if metrics["parts"] else set()
        updated_keys_df, _ = split_by_keys(
            updates_df.select(key), existing_keys_df, key, match_count
        )
        _, unchanged_df = split_target_rows(partitions, updated_keys_df.distinct())
        merged_df = unchanged_df.unionByName(updates_df, allowMissingColumns=True)
        txn.replace_parts(
            table, layout.gather_evenly(merged_df, key), partitions, layout
        )
    txn.vouch(table, indexed=key)
    return updates_df


def _lookup_latest_entries(
    store: Store, table: str, batch_df: DataFrame, key: str, size: int
) -> tuple[DataFrame, int, set[int]]:
    """Return the latest index entries for the batch's keys, their count, and their partitions."""
    entries_df = lookup_entries(store, key_table(table), batch_df, size)
    rank_expr = (
        f"rank() OVER (PARTITION BY {quoted(key)} ORDER BY _version DESC) AS _age"
    )
    latest_df = (
        entries_df.selectExpr(quoted(key), "_part", rank_expr)
        .filter("_age = 1")
        .drop("_age")
    )
    latest_df, metrics = materialize_with_metrics(
        latest_df, matches="count(*)", parts="collect_set(_part)"
    )
    return latest_df, metrics["matches"], set(metrics["parts"])


def _add_keys(
    txn: Transaction, table: str, df: DataFrame, key: str, size: int, layout: Layout
) -> None:
    entries_df = _build_key_entries(txn.store, df, key, layout)
    txn.meanwhile(lambda: add_entries(txn, key_table(table), entries_df, key, size))


def _build_key_entries(
    store: Store, df: DataFrame, key: str, layout: Layout
) -> DataFrame:
    return df.selectExpr(
        quoted(key), f"{layout.part} AS _part", f"{store.version()}L AS _version"
    )
