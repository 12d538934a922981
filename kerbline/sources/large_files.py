"""Split and parse files of any size. Shared by all text readers.

A file too large for one task is read in parallel as blocks of whole lines. A block's effect on the
parser state (quoting and nesting depth) depends only on that block, so running totals over one
summary row per block give each block's start state, and from that its first record boundary. Only
the few bytes before that boundary move to the previous part; the rest is never shuffled.

Each part is then parsed as a standalone file, and its records are renumbered across parts. A file's
records, validity and digest are therefore independent of both file size and part size.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error

from kerbline.functions.digest import digest_contribution, text_digest
from kerbline.session import (
    broadcast_if_small,
    resolve_hadoop_path,
    materialize,
    materialize_with_metrics,
    get_part_bytes,
    materialize_as_table,
)

PART_COLUMNS = ["part_of", "part_no"]
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_BLOCK_KEYS = ["part_of", "split_start", "slot"]
_BLOCK_SCHEMA = (
    "part_of string, file_size long, split_start long, slot long, content binary"
)
_FILE_WINDOW = "OVER (PARTITION BY part_of)"
_PRECEDING_BLOCKS_WINDOW = (
    f"OVER (PARTITION BY part_of ORDER BY split_start, slot {PRECEDING_ROWS_FRAME})"
)
_ONE_ROW_PER_GROUP_OPTIONS = {"parquet.block.row.count.limit": "1"}
_SNIFFED_BYTES = 2**16
_NARROW_ROW_BYTES = 100
_MISSING_BODY_MESSAGE = "A file has no body. Keep the column `unread`, which stands for that of a large file."


class TextFormat(ABC):
    """Rules for splitting a file format at record boundaries. `text` is always a SQL expression."""

    # Whether to keep an unterminated final record in full, even though it may span most of the file.
    keeps_unclosed = False

    @abstractmethod
    def line_end(self, sample: bytes) -> str:
        """Choose a frequent character as the line separator, given the file's first bytes."""

    @abstractmethod
    def ends_in_quotes(self, text: str) -> str:
        """Build SQL that checks whether `text`, starting outside quotes, ends inside them."""

    def deepening(self, text: str) -> str:
        """Build SQL for the net change in nesting depth over `text`, starting outside quotes."""
        return "0"

    def may_start(self, text: str) -> str:
        """Build SQL that checks whether a valid file can start with `text`."""
        return "true"

    @abstractmethod
    def first_cut(self) -> str:
        """Build SQL for the character offset of a block's first record boundary, or null if none.

        The expression can reference the block's `text` and its start state, `in_quotes` and `depth`.
        """

    @abstractmethod
    def with_bodies(self, parts: DataFrame) -> DataFrame:
        """Add a `body` column holding each part's `text` as a standalone file.

        A file's first part has `part_no` 0. `is_closed` is true if all the file's quotes and
        brackets are balanced.
        """


def parse_files(
    files: DataFrame, text_format: TextFormat, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `parse` to files of any size, with the same result as if each fit in one task.

    `parse` takes files with a `body`, passes their other columns through, and assigns a 0-based
    `record_no` within each file. A file without records produces one row, with `record_no` -1 if
    the file is valid or null if it is corrupt. One corrupt part makes the whole file corrupt.
    """
    files = split_large_files(files, text_format).withColumn(
        "body", coalesce("body", raise_error(_MISSING_BODY_MESSAGE))
    )
    if "part_no" not in files.columns:
        return parse(files)
    unsplit_records = parse(files.filter("part_no IS NULL").drop(*PART_COLUMNS))
    return unsplit_records.unionByName(
        _renumber_records(
            materialize_as_table(parse(files.filter("part_no IS NOT NULL")))
        )
    )


def split_large_files(files: DataFrame, text_format: TextFormat) -> DataFrame:
    """Replace each `unread` file with parts that have a `body` and the `PART_COLUMNS`.

    If `files` has a `digest` column (the `text_digest` of the body), it is also populated for the
    split files.
    """
    if "unread" not in files.columns:
        return files
    small_files = files.filter("unread IS NULL").drop("unread")
    large_files = files.filter("unread IS NOT NULL")
    # Collecting is acceptable: Spark's readers take paths and list files on the driver anyway.
    paths = {path for (path,) in large_files.select("unread.path").collect()}
    if not paths:
        return small_files
    parts = text_format.with_bodies(
        _split_at_record_boundaries(
            _read_blocks(files.sparkSession, sorted(paths), text_format), text_format
        )
    )
    file_metadata = large_files.withColumn("part_of", col("unread.uri")).drop(
        "unread", "body", "digest"
    )
    parts = join_summary(
        parts.select(*PART_COLUMNS, "body", "digest"), file_metadata, ["part_of"]
    )
    return small_files.unionByName(
        parts.select(*small_files.columns, *PART_COLUMNS), allowMissingColumns=True
    )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    text: str = "''",
) -> DataFrame:
    """Join a per-file or per-block summary, broadcasting it if it is small.

    Its size is estimated from the row count and the total bytes of the SQL expression `text`.
    """
    size_sql = f"count(*) + nvl(sum(octet_length({text})), 0) div {_NARROW_ROW_BYTES}"
    summary, metrics = materialize_with_metrics(summary, size=size_sql)
    return df.join(broadcast_if_small(summary, metrics["size"]), list(keys), how)


def _renumber_records(records: DataFrame) -> DataFrame:
    """Renumber per-part records by file, keeping one placeholder row per empty or corrupt file."""
    first_corrupt_part = f"min(if(size IS NULL, part_no, NULL)) {_FILE_WINDOW}"
    parts = records.groupBy(PART_COLUMNS).agg(expr("max(record_no) + 1 AS size"))
    parts = parts.selectExpr(
        *PART_COLUMNS,
        f"nvl(sum(size) OVER (PARTITION BY part_of ORDER BY part_no {PRECEDING_ROWS_FRAME}), 0) AS _first",
        f"""CASE WHEN {first_corrupt_part} IS NOT NULL THEN part_no = {first_corrupt_part}
                 WHEN sum(size) {_FILE_WINDOW} = 0 THEN part_no = max(part_no) {_FILE_WINDOW}
                 ELSE size > 0 END AS counts""",
    )
    with_offsets = join_summary(
        records, parts.filter("counts").drop("counts"), PART_COLUMNS
    )
    return with_offsets.withColumn("record_no", expr("_first + record_no")).drop(
        *PART_COLUMNS, "_first"
    )


def _read_blocks(
    spark: SparkSession, paths: list[str], text_format: TextFormat
) -> DataFrame:
    """Read files as blocks of `text`, each with the parser state at its start."""
    paths_by_separator = defaultdict(list)
    for path in paths:
        paths_by_separator[text_format.line_end(_read_file_head(spark, path))].append(
            path
        )
    lines = reduce(
        DataFrame.union,
        (_read_lines(spark, *group) for group in paths_by_separator.items()),
    )
    quote_prefixed = """('"' || text)"""
    blocks = materialize_as_table(
        lines.mapInArrow(
            partial(_assemble_blocks, size=get_part_bytes(spark)), _BLOCK_SCHEMA
        )
        .selectExpr("*", "make_valid_utf8(string(content)) AS text")
        .selectExpr(
            "* EXCEPT (content)",
            "length(content) AS bytes_read",
            f"{text_format.ends_in_quotes('text')} AS opens",
            f"{text_format.ends_in_quotes(quote_prefixed)} AS stays",
            f"{text_format.deepening('text')} AS step",
            f"{text_format.deepening(quote_prefixed)} AS step_from_quotes",
        ),
        _ONE_ROW_PER_GROUP_OPTIONS,
    )
    blocks = join_summary(
        blocks.select(*_BLOCK_KEYS, "text"), _compute_start_states(blocks), _BLOCK_KEYS
    )
    return blocks.withColumn(
        "text", expr("if(is_padded, left(text, length(text) - 1), text)")
    )


def _compute_start_states(blocks: DataFrame) -> DataFrame:
    # A block either preserves the quote state, toggles it, or resets it to a fixed value.
    last_reset = f"last(if(opens = stays, int(opens) + flips, NULL), true) {_PRECEDING_BLOCKS_WINDOW}"
    # Reading appends a separator to the last line even if it had none, and skips a byte order mark.
    has_extra_separator = f"sum(bytes_read) {_FILE_WINDOW} - file_size IN (1, -2)"
    return (
        blocks.selectExpr(
            "* EXCEPT (text)",
            f"count(*) {_PRECEDING_BLOCKS_WINDOW} AS block_no",
            f"count(*) {_PRECEDING_BLOCKS_WINDOW} + 1 = count(*) {_FILE_WINDOW} AS ends_file",
            f"nvl(sum(int(opens AND NOT stays)) {_PRECEDING_BLOCKS_WINDOW}, 0) AS flips",
        )
        .selectExpr("*", f"(flips + nvl({last_reset}, 0)) % 2 = 1 AS in_quotes")
        .selectExpr(
            *(*_BLOCK_KEYS, "block_no", "ends_file", "in_quotes"),
            f"nvl(sum(if(in_quotes, step_from_quotes, step)) {_PRECEDING_BLOCKS_WINDOW}, 0) AS depth",
            f"ends_file AND {has_extra_separator} AS is_padded",
        )
    )


def _split_at_record_boundaries(
    blocks: DataFrame, text_format: TextFormat
) -> DataFrame:
    """Split the `text` at each block's first record boundary, and add the file's `digest`."""
    resumed_text = """(if(in_quotes, '"', '') || text)"""
    is_balanced = f"NOT {text_format.ends_in_quotes(resumed_text)} AND depth + {text_format.deepening(resumed_text)} = 0"
    block_summaries = materialize_as_table(
        blocks.selectExpr(
            "*", f"if(block_no = 0, 0, {text_format.first_cut()}) AS cut"
        ).select(
            *("part_of", "block_no", "cut"),
            expr("nvl(left(text, cut), text) AS head"),
            expr(f"block_no > 0 OR {text_format.may_start('text')} AS starts_well"),
            expr(f"NOT ends_file OR {is_balanced} AS ends_well"),
            expr("octet_length(text) AS bytes"),
            text_digest("text").alias("digest"),
        ),
        _ONE_ROW_PER_GROUP_OPTIONS,
    )
    preceding_window = (
        f"OVER (PARTITION BY part_of ORDER BY block_no {PRECEDING_ROWS_FRAME})"
    )
    boundaries = materialize(
        block_summaries.selectExpr(
            *("part_of", "block_no", "cut", "digest"),
            f"max(nvl2(cut, block_no, NULL)) {preceding_window} AS part_before",
            f"max(nvl2(cut, block_no, NULL)) {_FILE_WINDOW} AS last_part",
            f"min(starts_well AND ends_well) {_FILE_WINDOW} AS is_closed",
            f"sum(bytes) {_FILE_WINDOW} - nvl(sum(bytes) {preceding_window}, 0) - bytes AS bytes_after",
        )
        .withColumn("digest", digest_contribution("digest", "bytes_after"))
        .withColumn("digest", expr(f"bit_xor(digest) {_FILE_WINDOW}"))
    )
    join_keys = ["part_of", "block_no"]
    sorted_heads = "sort_array(collect_list(struct(block_no, head))).head"
    part_tails = (
        join_summary(
            block_summaries.select(*join_keys, "head").filter("head != ''"),
            boundaries,
            join_keys,
        )
        .filter(f"{text_format.keeps_unclosed} OR is_closed OR part_before < last_part")
        .groupBy("part_of", col("part_before").alias("block_no"))
        .agg(expr(f"array_join({sorted_heads}, '') AS ending"))
    )
    start_blocks = join_summary(
        blocks.select(*join_keys, "text"),
        boundaries.filter("cut IS NOT NULL"),
        join_keys,
    )
    return join_summary(
        start_blocks, part_tails, join_keys, "left", text="ending"
    ).selectExpr(
        *("part_of", "block_no AS part_no", "block_no = last_part AS is_last"),
        *("is_closed", "digest", "substring(text, cut + 1) || nvl(ending, '') AS text"),
    )


def _read_file_head(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readNBytes(_SNIFFED_BYTES)
    finally:
        stream.close()


def _read_lines(spark: SparkSession, separator: str, paths: list[str]) -> DataFrame:
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return spark.read.text(escaped_paths, lineSep=separator).select(
        col("_metadata.file_path").alias("part_of"),
        col("_metadata.file_size"),
        col("_metadata.file_block_start").alias("split_start"),
        concat("value", lit(separator)).cast("binary").alias("line"),
    )


def _assemble_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's lines, which arrive in order, into blocks of about `size` bytes."""
    for block_key, runs in groupby(
        _iter_line_runs(batches, size), key=lambda run: run[0]
    ):
        content = b"".join(content for _, content in runs)
        yield pa.RecordBatch.from_pylist([block_key | {"content": content}])


def _iter_line_runs(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[dict, bytes]]:
    def find_run_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
        change_points = np.flatnonzero(np.any(np.diff(keys), axis=0)) + 1
        return pairwise([0, *change_points.tolist(), len(keys[0])])

    last_split, offset = None, 0
    for batch in filter(len, batches):
        file_indices = batch["part_of"].dictionary_encode().indices.to_numpy()
        for first, stop in find_run_bounds(
            file_indices, batch["split_start"].to_numpy()
        ):
            (split,) = batch.drop_columns(["line"]).slice(first, 1).to_pylist()
            lines = batch["line"][first:stop]
            lengths = pc.binary_length(lines).to_numpy()
            end_offsets = np.cumsum(lengths, dtype=np.int64) + (
                offset if split == last_split else 0
            )
            block_indices = (end_offsets - lengths) // size
            last_split = split
            offset = end_offsets[-1]
            for start, end in find_run_bounds(block_indices):
                content = b"".join(lines[start:end].to_numpy(zero_copy_only=False))
                yield split | {"slot": int(block_indices[start])}, content
