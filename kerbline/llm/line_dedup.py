"""Remove near-duplicate lines from a corpus using an exact similarity join.

Word frequencies are computed over the whole corpus, each line is indexed under its rarest words,
and prefix filtering (`prefix_filter`) generates candidate pairs from each word's postings. The few
remaining pairs are verified against their full word sets.

One earlier match is enough to remove a line, so the search runs in passes: a few candidates per
line at first, then progressively more for unresolved lines. A large cluster of similar lines thus
costs only a few pairs per line, and even very frequent words are distributed across many tasks.
A pair's words may be processed in different passes, so its votes are accumulated across passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.arrays import run_start_mask, mix64, split_words, rebatch_by_text_size
from kerbline.llm.frames import (
    DOCUMENT_KEY,
    boxed,
    document_key,
    exact_threshold,
    let,
    unnest_row,
    extract_words,
)
from kerbline.llm.prefix_filter import (
    FINDINGS_SCHEMA,
    LEVELS_PER_DOUBLING,
    LINE_KEY,
    POSTING_DTYPE,
    build_line_postings,
    search,
    hashes_to_tokens,
)
from kerbline.session import (
    broadcast_if_small,
    get_shuffle_partitions,
    ensure_min_parallelism,
    materialize_as_table,
    get_max_task_rows,
)

_INITIAL_QUOTA = 3
_QUOTA_GROWTH = 16
_POSTINGS_PER_BATCH = 200_000


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int = 2**22
) -> DataFrame:
    """Remove the lines found by `find_similar_lines` from `text` and add a `removed_lines` count.

    All rows are retained, even if their text becomes empty, and null text stays null. An existing
    `removed_lines` column is overwritten. Long texts and lines are not truncated, and empty input
    returns no rows.
    """
    similar_lines = find_similar_lines(docs, threshold, counters)
    joined = boxed(docs, *document_key()).join(
        _group_lines_by_document(similar_lines), DOCUMENT_KEY, "left"
    )
    text = col("row.text")
    removed_line_nos = col("line_nos")

    def join_remaining_lines(lines):
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removed_line_nos
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduped_text = when(removed_line_nos.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
    return unnest_row(
        joined,
        text=deduped_text,
        removed_lines=zeroifnull(array_size(removed_line_nos)),
    )


def find_similar_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int = 2**22
) -> DataFrame:
    """Return the document key and 0-based `line_no` of each line that matches an earlier line.

    Two lines match if the Jaccard similarity of their word sets is at least `threshold`; lines
    with no words never match. Lines are ordered by `doc_id`, then by position in `text`. Null ids
    sort last, different texts with the same id are ordered by hash, and rows with the same id and
    text count as one document. `counters` is the number of hash buckets used to estimate word
    frequencies and only affects performance.
    """
    spark = docs.sparkSession
    min_similarity = exact_threshold(threshold)
    texts = ensure_min_parallelism(docs.select(*document_key(), "text"))
    findings = _search_all_lines(texts, min_similarity, counters)
    quota = _INITIAL_QUOTA
    removed_by_pass, vote_counts = [], None
    while True:
        findings = materialize_as_table(findings)
        duplicates = findings.where("repeat IS NOT NULL").select("repeat.*")
        vote_counts = materialize_as_table(_count_votes(findings, vote_counts))
        removed_by_pass.append(
            materialize_as_table(
                duplicates.union(
                    _verify_candidates(vote_counts, texts, min_similarity)
                ).distinct()
            )
        )
        postings = _get_pending_postings(findings, removed_by_pass[-1])
        counts = postings.selectExpr(
            "count_if(probing)", "sum(if(probing, slices, 0) + 1)"
        )
        probe_count, replicated_count = counts.first()
        if not probe_count:
            return reduce(lambda acc, df: acc.union(df), removed_by_pass)
        quota *= _QUOTA_GROWTH
        replicated = _replicate_probes_to_slices(postings, probe_count)
        findings = _search_pending_postings(
            replicated, _cell_count(spark, replicated_count), min_similarity, quota
        )


def _search_all_lines(
    texts: DataFrame, threshold: Fraction, counters: int
) -> DataFrame:
    """Run the first pass, packing its many postings by cell to reduce shuffle cost."""
    spark = texts.sparkSession
    levels, word_count = _compute_frequency_levels(texts, counters)
    levels_bc = spark.sparkContext.broadcast(levels)
    rows_per_slice = get_max_task_rows(spark)
    num_cells = _cell_count(spark, math.ceil(word_count * (1.1 - threshold)))

    def build_packed_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_text_size(batches)
        return _pack_postings(
            (
                build_line_postings(batch, levels_bc.value, threshold, rows_per_slice)
                for batch in rebatched
            ),
            num_cells,
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        chunks = [
            np.frombuffer(blob.as_buffer(), np.uint8) for blob in cell["postings"]
        ]
        byte_planes = np.hstack(
            [chunk.reshape(POSTING_DTYPE.itemsize, -1) for chunk in chunks]
        )
        return search(
            byte_planes.T.copy().view(POSTING_DTYPE).ravel(), threshold, _INITIAL_QUOTA
        )

    packed_postings = texts.mapInArrow(
        build_packed_postings, "cell long, postings binary"
    )
    return packed_postings.groupBy("cell").applyInArrow(
        search_cell, from_arrow_schema(FINDINGS_SCHEMA)
    )


def _search_pending_postings(
    postings: DataFrame, num_cells: int, threshold: Fraction, quota: int
) -> DataFrame:
    def search_cell(cell: pa.Table) -> pa.Table:
        records = np.zeros(len(cell), POSTING_DTYPE)
        for name in POSTING_DTYPE.names:
            records[name] = cell[name].to_numpy()
        return search(records, threshold, quota)

    with_cell = postings.withColumn(
        "cell", pmod(xxhash64("token", "slice"), lit(num_cells))
    )
    return with_cell.groupBy("cell").applyInArrow(
        search_cell, from_arrow_schema(FINDINGS_SCHEMA)
    )


def _compute_frequency_levels(
    texts: DataFrame, counters: int
) -> tuple[np.ndarray, int]:
    """Return each counter's log-scaled word count (0 if at most one) and the estimated total."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.int64)
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"])
            batch_counts = np.bincount(words.codes, minlength=len(words.hashes))
            np.add.at(counts, hashes_to_tokens(words.hashes) % counters, batch_counts)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"counter": nonzero_idx, "words": counts[nonzero_idx]})

    partial_counts = texts.select("text").mapInArrow(
        count_words, "counter long, words long"
    )
    level = expr(f"ceil({LEVELS_PER_DOUBLING} * log2(sum(words))) AS level")
    nonzero_levels = partial_counts.groupBy("counter").agg(level).where("level > 0")
    levels = np.zeros(counters, np.uint8)
    for level_batch in (
        nonzero_levels.selectExpr("int(counter)", "smallint(level)")
        .toArrow()
        .to_batches()
    ):
        levels[level_batch["counter"].to_numpy()] = level_batch["level"].to_numpy()
    unique_levels, level_counts = np.unique(levels[levels > 0], return_counts=True)
    return levels, int(level_counts @ np.exp2(unique_levels / LEVELS_PER_DOUBLING))


def _pack_postings(
    chunks: Iterable[np.ndarray], num_cells: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of postings to one blob per cell, byte-transposed for compression."""

    def pack(postings: np.ndarray) -> pa.RecordBatch:
        key = ((postings["slice"] << 31) + postings["token"]).view(np.uint64)
        cell_ids = (mix64(key) % np.uint64(num_cells)).view(np.int64)
        order = np.argsort(cell_ids, kind="stable")
        starts = np.flatnonzero(run_start_mask(cell_ids[order]))
        row_bytes = (
            postings.take(order).view(np.uint8).reshape(-1, POSTING_DTYPE.itemsize)
        )
        blobs = [
            cell_bytes.T.tobytes() for cell_bytes in np.split(row_bytes, starts[1:])
        ]
        return pa.record_batch({"cell": cell_ids[order[starts]], "postings": blobs})

    buffer: list[np.ndarray] = []
    for chunk in filter(len, chunks):
        buffer.append(chunk)
        if sum(map(len, buffer)) >= _POSTINGS_PER_BATCH:
            yield pack(np.concatenate(buffer))
            buffer.clear()
    if buffer:
        yield pack(np.concatenate(buffer))


def _cell_count(spark: SparkSession, posting_count: int) -> int:
    return max(
        4 * get_shuffle_partitions(spark),
        math.ceil(posting_count / _POSTINGS_PER_BATCH),
    )


def _count_votes(findings: DataFrame, previous_counts: DataFrame | None) -> DataFrame:
    """Aggregate `votes` and `needed` per pair, carrying over previous counts below `needed`."""
    votes = findings.where("vote IS NOT NULL").selectExpr("vote.*", "1L AS votes")
    if previous_counts is not None:
        votes = votes.unionByName(previous_counts.where("votes < needed"))
    agg_exprs = F.sum("votes").alias("votes"), F.min("needed").alias("needed")
    return votes.groupBy("line", "earlier").agg(*agg_exprs)


def _verify_candidates(
    vote_counts: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later line of each pair with enough votes that passes the exact Jaccard check."""
    pairs = vote_counts.where("votes >= needed").select("line", "earlier")
    candidate_lines = materialize_as_table(
        pairs.selectExpr("inline(array(line, earlier))").distinct()
    )

    def build_word_sets(lines):
        def build_line_struct(line_no):
            line_key = struct(*DOCUMENT_KEY, line_no.alias("line_no"))
            words = array_join(array_distinct(extract_words(get(lines, line_no))), " ")
            return struct(line_key.alias("place"), words.alias("words"))

        return transform("line_nos", build_line_struct)

    candidate_docs = texts.join(_group_lines_by_document(candidate_lines), DOCUMENT_KEY)
    word_sets = materialize_as_table(
        candidate_docs.select(
            inline(let(split("text", "\n"), build_word_sets))
        ).distinct()
    )
    line_words = split("mine", " ")
    earlier_words = split("theirs", " ")
    overlap = size(array_intersect(line_words, earlier_words)).cast("long")
    numerator = threshold.numerator
    total_size = (size(line_words) + size(earlier_words)).cast("long")
    return (
        pairs.join(word_sets.toDF("earlier", "theirs"), "earlier")
        .join(word_sets.toDF("line", "mine"), "line")
        .where(overlap * (numerator + threshold.denominator) >= total_size * numerator)
        .select("line.*")
    )


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    """Collect `line_nos` per document from materialized `lines`, broadcasting only if small."""
    grouped = lines.groupBy(*DOCUMENT_KEY).agg(collect_set("line_no").alias("line_nos"))
    return broadcast_if_small(grouped, lines.count())


def _get_pending_postings(findings: DataFrame, removed_lines: DataFrame) -> DataFrame:
    """Return the pending postings, with `probing` disabled for those in `removed_lines`."""
    removed_flags = removed_lines.withColumn("removed", lit(True))
    postings = (
        findings.where("open IS NOT NULL")
        .select("open.*")
        .join(removed_flags, LINE_KEY, "left")
    )
    return postings.withColumn("probing", expr("probing AND removed IS NULL")).drop(
        "removed"
    )


def _replicate_probes_to_slices(postings: DataFrame, probe_count: int) -> DataFrame:
    """Replicate a sliced token's probes to all of its slices, salting them to bound group size."""
    max_rows = get_max_task_rows(postings.sparkSession)
    needs_replication = expr("probing AND slices > 1")
    hot_tokens = (
        postings.where(needs_replication)
        .groupBy("token")
        .count()
        .where(f"count > {max_rows}")
    )
    hot_tokens = hot_tokens.selectExpr("token", f"ceil(count / {max_rows}) AS parties")
    with_salt_count = postings.join(
        broadcast_if_small(hot_tokens, probe_count // max_rows), "token", "left"
    )
    with_salt_count = with_salt_count.fillna(1, ["parties"])
    index_side = with_salt_count.withColumn(
        "probing", col("probing") & ~needs_replication
    )
    index_side = index_side.withColumn(
        "party", expr("explode(sequence(0, parties - 1))")
    )
    probe_side = (
        with_salt_count.where(needs_replication)
        .withColumns(
            {"indexed": lit(False), "party": pmod(xxhash64(*LINE_KEY), "parties")}
        )
        .withColumn("slice", expr("explode(sequence(0L, slices - 1))"))
    )
    salted_slice_cols = {"slice": expr("party * slices + slice"), "slices": lit(1)}
    return (
        index_side.unionByName(probe_side)
        .withColumns(salted_slice_cols)
        .select(*POSTING_DTYPE.names)
    )
