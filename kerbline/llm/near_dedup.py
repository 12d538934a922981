"""Cluster near-duplicate documents using MinHash LSH and odd sketches, with exact verification.

1. Compute each text's LSH bands and sketch in one pass, and deduplicate identical shingle sets.
2. Compare the sketches of sets that share a band. Matches form candidate groups (`family`), which
   contain whole components. An oversized bucket joins one group unfiltered, for checking in step 3.
3. Compute full shingle sets for group members only. Split each group into blocks and compare each
   block with itself and the next, by sketch and then exactly. This resolves small groups and
   connects a large cluster of near-duplicates in linear time.
4. In large groups, prune sets that share too few shingles with other components to match, such as
   pages from one template. Compare the remaining blocks pairwise, skipping pairs within a single
   component. Only this step is quadratic, in the sets that are mostly shared text but not linked.

Each step emits at most one edge per input set, rather than all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    monotonically_increasing_id,
)

from kerbline.llm import odd_sketch
from kerbline.llm.arrays import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    rebatch_by_text_size,
)
from kerbline.llm.frames import exact_threshold
from kerbline.llm.shingles import min_hashes, count_overlaps, shingle_sets
from kerbline.operators.components import connected_components
from kerbline.operators.ordering import with_preceding_sum
from kerbline.operators.skew import salted_join
from kerbline.session import (
    broadcast_if_small,
    materialize_with_metrics,
    ensure_min_parallelism,
    materialize_as_table,
)

_ROW_KEY = ["id_or_zero", "text_hash"]
_SET_KEY = ["sum_a", "sum_b"]
_SIGNATURE_SCHEMA = """doc_id long, id_or_zero long, text_hash long, n_shingles long, sum_a long, sum_b long,
    sketch binary, buckets array<long>"""
_SHINGLE_SETS_SCHEMA = "node long, shingles array<long>"
_LINKS_SCHEMA = "a long, b long"
_SHINGLES_PER_SLOT = 500
_PAIRS_PER_BATCH = 500_000


@dataclass(frozen=True)
class _MatchConfig:
    threshold: Fraction
    shingle_words: int
    sieve: odd_sketch.SketchFilter
    block_docs: int

    def sets_of(self, texts: pa.Array) -> pa.ListArray:
        return shingle_sets(pc.ascii_lower(texts), self.shingle_words)


def near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_docs: int = 1000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    Each text is ASCII-lowercased and converted to a set of 64-bit shingle hashes, `shingle_words`
    words per shingle; a shorter text is one shingle. Two rows are linked if the Jaccard similarity
    of their full sets is at least `threshold`. There are no false positives, and a pair exactly at
    the threshold is missed with probability at most `miss_rate`. `component_id` is the minimum
    `doc_id` in the row's connected component, and rows with that id are kept.

    Null, empty and blank texts have no shingles or links. Duplicate rows get identical results.
    Rows with a null id are linked normally, but kept only if every id in their component is null.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows. A task
    compares two blocks of at most `block_docs` documents each, or fewer if the documents are long.
    """
    sketch_filter = odd_sketch.SketchFilter.for_threshold(threshold, miss_rate)
    rule = _MatchConfig(
        exact_threshold(threshold), shingle_words, sketch_filter, block_docs
    )
    texts = ensure_min_parallelism(
        docs.selectExpr("bigint(doc_id)", "text")
    ).selectExpr(
        "doc_id", "nvl(doc_id, 0) AS id_or_zero", "xxhash64(text) AS text_hash", "text"
    )
    signatures = texts.mapInArrow(
        partial(_compute_signatures, rule=rule), _SIGNATURE_SCHEMA
    )
    signatures = materialize_as_table(
        signatures.withColumn("row", monotonically_increasing_id())
    )
    grouped_by_set = signatures.filter("n_shingles > 0").groupBy(_SET_KEY)
    set_counts = grouped_by_set.agg(expr("min(row) AS first"), expr("count(*) AS n"))
    df = _join_lookup(
        signatures, set_counts.filter("n > 1").drop("n"), _SET_KEY, "left"
    )
    df = df.withColumn("node", coalesce("first", "row"))

    distinct_signatures = df.filter("row = node AND n_shingles > 0")
    members = _join_lookup(
        distinct_signatures,
        _assign_candidate_groups(distinct_signatures, rule),
        ["node"],
    )
    components = _find_verified_components(texts, members, rule)

    df = _join_lookup(df, components.select("node", "component"), ["node"], "left")
    df = df.selectExpr(
        "doc_id", "n_shingles", "row", "coalesce(component, first) AS group"
    )
    min_doc_ids = (
        df.filter("group IS NOT NULL")
        .groupBy("group")
        .agg(expr("min(doc_id) AS lowest"))
    )
    df = _join_lookup(
        df.withColumn("group", coalesce("group", "row")), min_doc_ids, ["group"], "left"
    )
    df = df.selectExpr(
        "doc_id", "n_shingles", "coalesce(lowest, doc_id) AS component_id"
    )
    return df.withColumn("kept", expr("doc_id <=> component_id"))


def _join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Materialize and count `lookup`, then use a broadcast join if small, else a salted join."""
    lookup, metrics = materialize_with_metrics(lookup, size="count(*)")
    return salted_join(df, lookup, join_keys, how, metrics["size"])


def _assign_candidate_groups(signatures: DataFrame, rule: _MatchConfig) -> DataFrame:
    """Return the candidate group (`family`) of each `node` that has a candidate match."""
    entries = signatures.selectExpr("node", "sketch", "explode(buckets) AS bucket")
    bucket_stats = entries.groupBy("bucket").agg(
        expr("count(*) AS size"), expr("min(node) AS leader")
    )
    entries = _join_lookup(entries, bucket_stats.filter("size > 1"), ["bucket"])
    is_oversized = col("size") > rule.block_docs // 4
    buckets = entries.filter(~is_oversized).groupBy("bucket")
    bucket_sketches = buckets.agg(expr("collect_list((node, sketch)) AS sets")).select(
        "sets"
    )
    sketch_links = bucket_sketches.mapInArrow(
        partial(_link_by_sketch, sieve=rule.sieve), _LINKS_SCHEMA
    )
    links = sketch_links.union(entries.filter(is_oversized).select("node", "leader"))
    return connected_components(links).selectExpr(
        "node", "component AS family", "component_size"
    )


def _find_verified_components(
    texts: DataFrame, members: DataFrame, rule: _MatchConfig
) -> DataFrame:
    """Return the `component` of each candidate `node` that has a verified link."""
    members, metrics = materialize_with_metrics(
        members.selectExpr("* EXCEPT (buckets)", "buckets[0] AS first_bucket"),
        size="count(*)",
        largest="nvl(max(component_size), 0)",
    )
    members = _assign_blocks(
        members, ["first_bucket", "node"], rule, metrics["largest"]
    )
    members, block_metrics = materialize_with_metrics(
        members, last_block="nvl(max(block), 0)"
    )
    member_keys = broadcast_if_small(members.select(*_ROW_KEY, "node"), metrics["size"])
    texts = texts.join(member_keys, _ROW_KEY).select("node", "text").distinct()
    shingles_df = materialize_as_table(
        texts.mapInArrow(
            partial(_compute_shingle_sets, rule=rule), _SHINGLE_SETS_SCHEMA
        )
    )

    adjacent_pairs_sql = "sequence(greatest(block - 1, 0), block) AS meetings"
    links = _compare_block_pairs(
        members.selectExpr("*", "node AS label", adjacent_pairs_sql), shingles_df, rule
    )
    components = connected_components(links)
    if block_metrics["last_block"] < 2:
        return components
    unresolved = _find_unresolved_members(members, components, shingles_df, rule)
    unresolved, metrics = materialize_with_metrics(unresolved, size="count(*)")
    if not metrics["size"]:
        return components
    blocks = _assign_blocks(unresolved, ["label", "node"], rule, metrics["size"])
    additional_links = _compare_block_pairs(
        blocks.join(_all_meetings(blocks), ["family", "block"]), shingles_df, rule
    )
    return connected_components(links.union(additional_links))


def _compare_block_pairs(
    members: DataFrame, shingles_df: DataFrame, rule: _MatchConfig
) -> DataFrame:
    """Link the `label`s of matching members within each of a group's block pairs (`meetings`)."""
    members, metrics = materialize_with_metrics(
        members.select("node", "family", "meetings", "label", "sketch"),
        narrow_rows="nvl(sum(4 + size(meetings) div 4), 0)",
    )
    df = shingles_df.join(broadcast_if_small(members, metrics["narrow_rows"]), "node")
    df = df.withColumn("meeting", explode("meetings")).drop("meetings")
    block_pairs = df.groupBy("family", "meeting")
    return materialize_as_table(
        block_pairs.applyInArrow(
            lambda block_pair: _link_by_exact_jaccard(block_pair, rule), _LINKS_SCHEMA
        )
    )


def _assign_blocks(
    members: DataFrame, order: list[str], rule: _MatchConfig, largest: int
) -> DataFrame:
    """Assign each set a `block` within its candidate group. Large sets take multiple slots."""
    weighted = members.withColumn(
        "seats", expr(f"1 + n_shingles div {_SHINGLES_PER_SLOT}")
    )
    weighted = with_preceding_sum(
        weighted, ["family"], order, "seats", "block", largest
    )
    return weighted.withColumn("block", expr(f"block div {rule.block_docs}")).drop(
        "seats"
    )


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    shingles_df: DataFrame,
    rule: _MatchConfig,
) -> DataFrame:
    """Return members of large groups whose overlap with other `label`s could still give a match."""
    group_stats = members.groupBy("family").agg(
        expr("max(block) AS last_block"), expr("min(n_shingles) AS least")
    )
    members = _join_lookup(members, group_stats.filter("last_block >= 2"), ["family"])
    members = _join_lookup(
        members, components.select("node", "component"), ["node"], "left"
    )
    members = members.withColumn("label", coalesce("component", "node"))
    labelled = _join_lookup(shingles_df, members.select("node", "label"), ["node"])
    postings = labelled.selectExpr("node", "label", "explode(shingles) AS shingle")
    cross_label_flags = postings.groupBy("shingle").agg(
        expr("min(label) != max(label) AS crosses")
    )
    shared_postings = _join_lookup(
        postings,
        cross_label_flags.filter("crosses").drop("crosses"),
        ["shingle"],
        "left_semi",
    )
    p, q = rule.threshold.as_integer_ratio()
    min_match_size_sql = f"greatest(least, n_shingles * {p} div {q})"
    with_shared_count = members.join(shared_postings.groupBy("node").count(), "node")
    return with_shared_count.filter(
        f"count * {p + q} >= (n_shingles + {min_match_size_sql}) * {p}"
    )


def _all_meetings(members: DataFrame) -> DataFrame:
    """List each block's pair ids (`meetings`) within its group, skipping single-label pairs."""
    blocks = members.groupBy("family", "block").agg(
        expr("min(label) AS low"), expr("max(label) AS high")
    )
    label_window_sql = "OVER (PARTITION BY family, low, high)"
    paired_blocks_sql = "filter(sequence(1, blocks), other -> low != high OR other NOT BETWEEN first AND last)"
    pair_id_sql = (
        "other -> shiftleft(bigint(least(no, other)), 32) + greatest(no, other)"
    )
    return (
        blocks.selectExpr(
            "*", "row_number() OVER (PARTITION BY family ORDER BY block) AS no"
        )
        .selectExpr("*", "max(no) OVER (PARTITION BY family) AS blocks")
        .selectExpr(
            "*",
            f"min(no) {label_window_sql} AS first",
            f"max(no) {label_window_sql} AS last",
        )
        .selectExpr(
            "family",
            "block",
            f"transform({paired_blocks_sql}, {pair_id_sql}) AS meetings",
        )
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], rule: _MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        sets = rule.sets_of(batch["text"])
        shingles, offsets = (
            sets.flatten().to_numpy().view(np.uint64),
            sets.offsets.to_numpy(),
        )
        prefix_sums = (
            np.insert(np.cumsum(terms), 0, 0) for terms in (shingles, mix64(~shingles))
        )
        samples = min_hashes(sets, odd_sketch.SAMPLES).astype(np.uint64, order="C")
        buckets = rule.sieve.bands(samples)
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", *_ROW_KEY)}
            | {"n_shingles": np.diff(offsets).astype(np.int64)}
            | {
                name: np.diff(sums[offsets]).view(np.int64)
                for name, sums in zip(_SET_KEY, prefix_sums)
            }
            | {"sketch": odd_sketch.pack_sketches(odd_sketch.build_sketches(samples))}
            | {
                "buckets": list_array(
                    np.arange(len(batch) + 1) * buckets.shape[1], buckets.ravel()
                )
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], rule: _MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        yield pa.record_batch(
            {"node": batch["node"], "shingles": rule.sets_of(batch["text"])}
        )


def _link_by_sketch(
    batches: Iterator[pa.RecordBatch], sieve: odd_sketch.SketchFilter
) -> Iterator[pa.RecordBatch]:
    """Yield links connecting sets in the same bucket that pass the sketch filter."""
    for batch in filter(len, batches):
        bucket_sizes = batch["sets"].value_lengths().to_numpy()
        starts = np.flatnonzero(
            run_start_mask(
                sizes_to_offsets(bucket_sizes**2)[:-1] // (2 * _PAIRS_PER_BATCH)
            )
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            entries = batch["sets"][start:stop].flatten()
            sizes = bucket_sizes[start:stop]
            row_idx = np.arange(len(entries))
            pair_counts = np.repeat(sizes_to_offsets(sizes)[1:], sizes) - row_idx - 1
            left = np.repeat(row_idx, pair_counts)
            right = concat_ranges(row_idx + 1, pair_counts)
            sketches = odd_sketch.unpack_sketches(entries.field("sketch"))
            is_close = odd_sketch.odd_bits(sketches, left, right) <= sieve.odd_bits
            yield _spanning_links(
                entries.field("node").to_numpy(), left[is_close], right[is_close]
            )


def _link_by_exact_jaccard(block_pair: pa.Table, rule: _MatchConfig) -> pa.Table:
    """Link the labels of sets that pass both the sketch filter and the exact Jaccard check."""
    labels = block_pair["label"].to_numpy()
    sets = block_pair["shingles"].combine_chunks()
    row_idx = np.arange(len(labels))
    sketches = odd_sketch.unpack_sketches(block_pair["sketch"])
    is_candidate = (
        odd_sketch.odd_bits(sketches, row_idx[:, None], row_idx) <= rule.sieve.odd_bits
    )
    is_candidate &= labels[:, None] < labels
    left = np.flatnonzero(is_candidate.any(axis=1))
    right = np.flatnonzero(is_candidate.any(axis=0))
    is_link = is_candidate[np.ix_(left, right)]
    if len(left):
        p, q = rule.threshold.as_integer_ratio()
        scaled_sizes = sets.value_lengths().to_numpy().astype(np.int64) * p
        overlap_margin = count_overlaps(sets.take(left), sets.take(right))
        overlap_margin *= p + q
        overlap_margin -= scaled_sizes[left, None]
        is_link &= overlap_margin >= scaled_sizes[right]
    left_idx, right_idx = np.nonzero(is_link)
    return pa.table(_spanning_links(labels, left[left_idx], right[right_idx]))


def _spanning_links(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Link each node to the smallest in its component, using union-find over the index pairs."""
    unique_nodes, codes = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    left = codes[left]
    right = codes[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    is_non_root = unique_nodes[roots] != unique_nodes
    return pa.record_batch(
        {"a": unique_nodes[is_non_root], "b": unique_nodes[roots][is_non_root]}
    )
