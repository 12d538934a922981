"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled into one stream, which is repeated until it reaches its target
and split into equal-sized blocks. Slot `i` is assigned to the source whose share of the unit
interval contains the fractional part of `i` times the golden ratio, and a source's nth slot gets
its nth block. This keeps even short spans of the mix close to the target weights.

Only built-in functions are used, and planning shuffles document sizes rather than text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    signum,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from kerbline.llm.frames import (
    DOCUMENT_KEY,
    boxed,
    document_key,
    unnest_row,
    extract_words,
)
from kerbline.session import (
    broadcast_if_small,
    get_shuffle_partitions,
    materialize_as_table,
    get_max_task_rows,
)

# Fixed-point scale of the unit interval, and the odd step closest to scale / golden ratio.
_FIXED_POINT_SCALE = 2**31
_GOLDEN_RATIO_STEP = 1_327_217_885


@dataclass(frozen=True)
class MixPlan:
    """The document layout and read schedule for a mix.

    `layout` has one row per input row: `doc_id`, `source`, `size`, its `start` offset in the source
    stream, `source_size` and `target`. `pieces` is the schedule: ordered by `slot` and `position`,
    each row reads `length` tokens of `doc_id`, starting at token `offset`, in the given `epoch`.
    """

    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `layout` with `taken`, the number of tokens read from each row across all epochs.

        `first_slot` is the first slot that reads the row, or null if the row is never read.
        """
        first_slot = get("openings", 0)["slot"]
        return self._readings().withColumn("first_slot", first_slot).drop("openings")

    def repeat_documents(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of `docs` as many times as it is scheduled, rounded to whole documents.

        Copies are sorted by their start position in the schedule. Rows with the same id, text and
        source each get the group's mean number of copies, at the positions of its first row.
        """
        join_keys = [*DOCUMENT_KEY, "source_key"]
        source_key = xxhash64("source").alias("source_key")
        copy_count_sql = "int(round(sum(taken) / sum(size)))"
        copies = materialize_as_table(
            self._readings()
            .filter("size > 0")
            .groupBy(*DOCUMENT_KEY, source_key)
            .agg(
                expr(f"slice(min_by(openings, start), 1, {copy_count_sql}) AS openings")
            )
            .select(*join_keys, inline("openings"))
        )
        copies = broadcast_if_small(copies, copies.count())
        scheduled_docs = boxed(docs, *document_key(), source_key).join(
            copies, join_keys
        )
        return unnest_row(scheduled_docs.orderBy("slot", "position"))

    def _readings(self) -> DataFrame:
        """Return `layout` with `taken` and `openings`, the start slot and position per epoch."""
        join_keys = ["source_no", "start", "size"]
        read_start = when(col("offset") == 0, struct("slot", "position"))
        read_stats = self.pieces.groupBy(*join_keys).agg(
            F.sum("length").alias("taken"),
            sort_array(collect_list(read_start)).alias("openings"),
        )
        return self.layout.join(read_stats, join_keys, "left").fillna(0, ["taken"])


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to sources sorted by name, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_idx % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_tokens: int = 1024,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the token count of `docs` (`doc_id`, `text`, `source`).

    `weight` is an expression over `source` and `source_size`; null or negative values count as 0.
    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. Each source meets its target to the nearest token, so its last block may be partial.
    `size` is a document's token count and defaults to its word count.

    A null source is treated like any other. Null and empty texts have size 0 and are never
    scheduled. Duplicate rows count as separate documents. A long text may span several blocks, and
    empty input produces an empty mix. The plan is deterministic given the rows and `seed`.
    """
    size = F.size(extract_words(col("text"))) if size is None else size
    size = greatest(size.cast("long"), lit(0)).alias("size")
    doc_sizes = materialize_as_table(
        docs.select("doc_id", *document_key(), "source", size)
    )
    sources = materialize_as_table(
        _compute_source_targets(doc_sizes, weight, budget, max_epochs)
    )
    source_count, total_tokens = sources.agg(
        count("*"), zeroifnull(F.sum("quota"))
    ).first()

    lookup = broadcast_if_small(
        sources.withColumnRenamed("source", "name"), source_count
    )
    with_targets = doc_sizes.join(lookup, expr("source <=> name")).drop("name")
    layout = materialize_as_table(
        _shuffle_into_streams(with_targets, doc_sizes.count(), source_count, seed)
    )

    slot_count = math.ceil(total_tokens / block_tokens)
    slots = _assign_slots(sources, source_count, slot_count)
    # A source's slot count can be off by a few, so append any unassigned blocks at the end.
    overflow_slot = slot_count + col("block") * source_count + col("source_no")
    pieces = _split_into_blocks(layout, block_tokens).join(
        slots, ["source_no", "block"], "left"
    )
    return MixPlan(layout, pieces.withColumn("slot", coalesce("slot", overflow_slot)))


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Return one row per source with its token `target` and the rounded value as `quota`.

    Sources reach their caps in order of cap / weight. Assuming the first k are capped gives a
    tokens-per-unit-weight rate for the rest, and the actual rate is the maximum over all k.
    """
    global_window = Window.partitionBy()
    cap_order_window = Window.orderBy(try_divide("cap", "weight"), "source_no")
    remaining_budget = budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum("cap", cap_order_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        "weight", cap_order_window
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("source_no", row_number().over(Window.orderBy("source")) - 1)
        .withColumn("cap", signum("weight") * max_epochs * col("source_size"))
        .withColumn("level", try_divide(remaining_budget, remaining_weight))
        .withColumn(
            "target", least("cap", col("weight") * F.max("level").over(global_window))
        )
        .selectExpr(
            "source",
            "source_no",
            "source_size",
            "target",
            "bigint(round(target)) quota",
        )
    )


def _shuffle_into_streams(
    doc_sizes: DataFrame, row_count: int, source_count: int, seed: int
) -> DataFrame:
    num_runs = _run_count(doc_sizes, row_count)
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), *DOCUMENT_KEY))
    hashed = hashed.withColumn("run", pmod("draw", lit(num_runs)))
    return _with_start_offset(
        hashed, ["draw", *DOCUMENT_KEY, "size"], num_runs * source_count
    ).drop("draw")


def _assign_slots(sources: DataFrame, source_count: int, slot_count: int) -> DataFrame:
    """Assign each `slot` to a `source_no`, with its rank within that source as `block`."""
    num_cells = 16 * max(source_count, get_shuffle_partitions(sources.sparkSession))
    cell_width = math.ceil(_FIXED_POINT_SCALE / num_cells)
    preceding_quota = _exclusive_running_sum("quota", Window.orderBy("source_no"))
    total_quota = F.sum("quota").over(Window.partitionBy())
    source_intervals = (
        sources.filter("quota > 0")
        .select(
            "source_no",
            floor(preceding_quota / total_quota * _FIXED_POINT_SCALE).alias("low"),
            floor(
                (preceding_quota + col("quota")) / total_quota * _FIXED_POINT_SCALE
            ).alias("high"),
        )
        .withColumn(
            "cell",
            expr(f"explode(sequence(low div {cell_width}, high div {cell_width}))"),
        )
    )
    num_runs = _run_count(sources, slot_count)
    slots = (
        sources.sparkSession.range(0, slot_count, numPartitions=num_runs)
        .selectExpr(
            "id AS slot",
            f"id % {_FIXED_POINT_SCALE} * {_GOLDEN_RATIO_STEP} % {_FIXED_POINT_SCALE} AS point",
        )
        .withColumn("cell", expr(f"point div {cell_width}"))
        .join(broadcast_if_small(source_intervals, num_cells + source_count), "cell")
        .filter("low <= point AND point < high")
        .selectExpr(
            "source_no",
            "slot",
            f"slot div {slot_count // num_runs + 1} AS run",
            "1 AS size",
        )
    )
    ranked = _with_start_offset(slots, ["slot"], num_runs * source_count)
    return ranked.selectExpr("source_no", "start AS block", "slot")


def _split_into_blocks(layout: DataFrame, block_tokens: int) -> DataFrame:
    """Split documents at block boundaries, returning one row per document, epoch and block."""
    first_block = f"since div {block_tokens}"
    last_block = f"(until - 1) div {block_tokens}"
    return (
        layout.filter("size > 0 AND start < quota")
        .withColumn(
            "epoch", expr("explode(sequence(0, (quota - start - 1) div source_size))")
        )
        .withColumn("since", expr("epoch * source_size + start"))
        .withColumn("until", expr("least(since + size, quota)"))
        .withColumn("block", expr(f"explode(sequence({first_block}, {last_block}))"))
        .withColumn("cut", expr(f"greatest(since, block * {block_tokens})"))
        .selectExpr(
            *("doc_id", "source", "source_no", "start", "size", "epoch", "block"),
            f"cut % {block_tokens} AS position",
            "cut - since AS offset",
            f"least(until, (block + 1) * {block_tokens}) - cut AS length",
        )
    )


def _with_start_offset(
    df: DataFrame, order_by: Sequence[str], max_runs: int
) -> DataFrame:
    """Add `start`, the total `size` of the source's preceding rows, ordered by `run`, `order_by`.

    Each run is summed separately, so even a very large source is distributed across all tasks.
    """
    run_keys = ["source_no", "run"]
    runs = df.groupBy(*run_keys).agg(F.sum("size").alias("size"))
    run_offset = _exclusive_running_sum(
        "size", Window.partitionBy("source_no").orderBy("run")
    )
    runs = broadcast_if_small(
        runs.select(*run_keys, run_offset.alias("start")), max_runs
    )
    offset_in_run = _exclusive_running_sum(
        "size", Window.partitionBy(*run_keys).orderBy(*order_by)
    )
    return (
        df.join(runs, run_keys)
        .withColumn("start", col("start") + offset_in_run)
        .drop("run")
    )


def _run_count(df: DataFrame, row_count: int) -> int:
    spark = df.sparkSession
    return max(
        get_shuffle_partitions(spark), math.ceil(row_count / get_max_task_rows(spark))
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
