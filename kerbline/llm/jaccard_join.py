"""Jaccard self-join on word n-grams: LSH forest candidate generation, then exact verification.

Pairs are never materialized. Texts with identical shingle sets are deduplicated. Texts that collide
in the forest are grouped into blocks of bounded size, and each colliding block pair is compared in
one task, which returns a link count per text and just enough links to keep the classes connected.
Within a large candidate group (`family`), texts close to the consensus shingle set are linked by
the triangle inequality without pairwise comparison. Of the rest, texts with too many unique
shingles to match anything, such as pages built from one template, are pruned before comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from kerbline.llm.arrays import rebatch_by_text_size
from kerbline.llm.frames import (
    DOCUMENT_KEY,
    boxed,
    document_key,
    exact_threshold,
    unnest_row,
)
from kerbline.llm.lsh_forest import LSHForest
from kerbline.llm.shingles import count_overlaps, shingle_sets
from kerbline.operators.components import connected_components
from kerbline.operators.ordering import first_per_key
from kerbline.operators.skew import salted_join
from kerbline.session import (
    broadcast_if_small,
    ensure_min_parallelism,
    materialize_as_table,
    get_max_task_rows,
)


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    target_recall: float = 0.9999,
    trees: int = 32,
) -> DataFrame:
    """Return `doc_id`, the document key, `class_id`, `n_links` and `leads` for each row of `docs`.

    Two rows are linked if the shingle sets of their `text` have a Jaccard similarity of at least
    `threshold`. There are no false positives. A pair exactly at the threshold is found with
    probability at least `target_recall`, and more similar pairs almost always. Classes are connected
    components identified by their lowest `doc_id`, whose row is the representative (`leads`).

    A text with fewer than `shingle_words` words is one shingle. Null and blank texts have no links.
    Duplicate rows are linked to each other. Rows with a null id sort last, so `class_id` is null
    only if no member has an id. Long texts are not truncated; empty input returns no rows.
    """
    min_similarity = exact_threshold(threshold)
    forest = LSHForest.for_recall(threshold, target_recall, trees)
    keyed_docs = ensure_min_parallelism(
        docs.select(col("doc_id").cast("long"), *document_key(), "text")
    )
    signatures = materialize_as_table(
        _compute_signatures(keyed_docs, forest, shingle_words)
    )
    texts = materialize_as_table(
        signatures.filter("size > 0")
        .groupBy("fingerprint", "size", "labels")
        .agg(
            expr("min(struct(doc, version, doc_id)) AS first"),
            expr("count(*) AS copies"),
        )
        .withColumn("text_no", monotonically_increasing_id())
    )
    members = materialize_as_table(forest.shared_nodes(texts))
    candidates = materialize_as_table(
        texts.drop("labels", "fingerprint").join(
            _assign_candidate_groups(members), "text_no"
        )
    )
    shingles = materialize_as_table(
        _shingle_candidates(candidates, keyed_docs, shingle_words)
    )
    blocks = materialize_as_table(_assign_blocks(candidates, shingles, min_similarity))
    block_pairs = _expand_to_block_pairs(
        members, _prune_isolated_texts(blocks, members, shingles, min_similarity)
    )
    links = _compare_blocks(block_pairs.join(shingles, "text_no"), min_similarity)
    classes = materialize_as_table(
        _classes(
            texts, materialize_as_table(links.unionByName(_links_within_cores(blocks)))
        )
    )

    signatures = signatures.select("doc_id", *DOCUMENT_KEY, "fingerprint")
    return salted_join(
        signatures, classes, ["fingerprint"], "left", classes.count()
    ).selectExpr(
        *("doc_id", *DOCUMENT_KEY),
        "if(leader IS NULL, doc_id, leader.doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "leader IS NULL OR leader.doc = doc AND leader.version = version AS leads",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one representative row, with all its columns, per class of `near_duplicate_classes`."""
    linked_docs = near_duplicate_classes(docs, **options).filter("n_links > 0")
    duplicate_keys = materialize_as_table(
        linked_docs.groupBy(*DOCUMENT_KEY, "leads")
        .count()
        .filter("count > 1 OR !leads")
    )
    keyed_docs = boxed(docs, *document_key())
    max_rows = duplicate_keys.count()
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys, max_rows), DOCUMENT_KEY, "left_anti"
    )
    if not (duplicate_leader_keys := duplicate_keys.filter("leads")).isEmpty():
        leader_rows = keyed_docs.join(
            broadcast_if_small(duplicate_leader_keys, max_rows),
            DOCUMENT_KEY,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(leader_rows, DOCUMENT_KEY, col("row").cast("string"))
        )
    return unnest_row(deduplicated)


def _compute_signatures(
    keyed_docs: DataFrame, forest: LSHForest, shingle_words: int
) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles.values.to_numpy()) for shingles in sets
            ]
            yield (
                batch.drop_columns("text")
                .append_column("fingerprint", pa.array(digests))
                .append_column("size", sets.value_lengths())
                .append_column("labels", forest.labels(sets))
            )

    key_schema = "doc_id long, doc long, version int"
    return keyed_docs.mapInArrow(
        hash_partition, f"{key_schema}, fingerprint binary, size int, labels binary"
    )


def _assign_candidate_groups(members: DataFrame) -> DataFrame:
    """Assign each text that shares an LSH node a `family`: the largest node within two hops.

    These groups only determine which texts are co-located, never which are compared.
    """
    max_rows = members.count()

    def get_largest_group_per_text(nodes: DataFrame) -> DataFrame:
        text_groups = salted_join(members, nodes, ["node"], lookup_rows=max_rows)
        return text_groups.groupBy("text_no").agg(F.max("family").alias("family"))

    size_ordered_id = (
        "shiftleft(least(count, 4000000), 40) + shiftrightunsigned(node, 24) AS family"
    )
    shared_nodes = (
        members.groupBy("node")
        .count()
        .filter("count > 1")
        .selectExpr("node", size_ordered_id)
    )
    assigned_members = members.join(get_largest_group_per_text(shared_nodes), "text_no")
    return get_largest_group_per_text(
        assigned_members.groupBy("node").agg(F.max("family").alias("family"))
    )


def _shingle_candidates(
    candidates: DataFrame, keyed_docs: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch({"text_no": batch["text_no"], "shingles": sets})

    candidate_keys = candidates.select("first.doc", "first.version", "text_no")
    texts = keyed_docs.join(
        broadcast_if_small(candidate_keys, candidate_keys.count()), DOCUMENT_KEY
    )
    distinct_texts = texts.select("text_no", "text").distinct()
    return distinct_texts.mapInArrow(
        shingle_partition, "text_no long, shingles array<long>"
    )


def _assign_blocks(
    candidates: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each text a `block`, setting `core` to its group if it is near the group's consensus."""
    max_task_rows = get_max_task_rows(candidates.sparkSession)
    num_candidates = candidates.count()
    texts_per_block = max(2, max_task_rows // 100)
    shingles_per_block = 10 * max_task_rows
    num_blocks = ceil(
        greatest(count("*") / texts_per_block, F.sum("size") / shingles_per_block)
    )
    group_sizes = candidates.groupBy("family").agg(
        num_blocks.alias("parts"), count("*").alias("texts")
    )
    large_groups = materialize_as_table(group_sizes.filter("parts > 1"))
    sized_candidates = candidates.join(
        broadcast_if_small(large_groups, large_groups.count()), "family", "left"
    )
    large_group_texts = sized_candidates.filter("parts > 1").select(
        "text_no", "family", "texts"
    )
    cores = _find_core_texts(
        shingles.join(broadcast_if_small(large_group_texts, num_candidates), "text_no"),
        threshold,
    )
    salt = pmod(xxhash64("text_no"), "parts")
    block = xxhash64("family", isnull("core"), salt).alias("block")
    is_non_core = expr("parts IS NOT NULL AND core IS NULL AS is_loose")
    return sized_candidates.join(cores, "text_no", "left").select(
        "text_no", "copies", "core", block, is_non_core
    )


def _prune_isolated_texts(
    blocks: DataFrame, members: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop non-core texts in large groups that share too few shingles to have a link.

    A link requires at least a `threshold` fraction of a text's shingles to also occur in texts that
    share an LSH node with it.
    """
    non_core_ids = blocks.filter("is_loose").select("text_no")
    max_rows = members.count()
    if non_core_ids.isEmpty():
        return blocks
    non_core_ids = broadcast_if_small(non_core_ids, max_rows)
    nodes = members.join(non_core_ids, "text_no").select("node").distinct()
    colliding_ids = (
        salted_join(members, nodes, ["node"], lookup_rows=max_rows)
        .select("text_no")
        .distinct()
    )

    def explode_shingles(text_ids: DataFrame) -> DataFrame:
        sized_sets = shingles.join(text_ids, "text_no").withColumn(
            "size", size("shingles")
        )
        return sized_sets.selectExpr("text_no", "size", "explode(shingles) AS shingle")

    doc_freqs = (
        explode_shingles(broadcast_if_small(colliding_ids, max_rows))
        .groupBy("shingle")
        .count()
    )
    shared_shingles = materialize_as_table(
        doc_freqs.filter("count > 1").select("shingle")
    )
    shared_postings = salted_join(
        explode_shingles(non_core_ids),
        shared_shingles,
        ["shingle"],
        lookup_rows=shared_shingles.count(),
    )
    has_min_overlap = (
        f"count * {threshold.denominator} >= bigint(size) * {threshold.numerator}"
    )
    eligible_texts = (
        shared_postings.groupBy("text_no", "size").count().filter(has_min_overlap)
    )
    return materialize_as_table(
        blocks.filter("NOT is_loose").union(
            blocks.join(eligible_texts, "text_no", "left_semi")
        )
    )


def _find_core_texts(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return texts within half the allowed Jaccard distance of their group's majority shingles."""
    group_shingles = texts.select(
        "family", "texts", explode("shingles").alias("shingle")
    )
    majority_shingles = materialize_as_table(
        group_shingles.groupBy(group_shingles.columns)
        .count()
        .filter("2 * count > texts")
    )
    consensus = majority_shingles.groupBy("family").agg(
        collect_list("shingle").alias("consensus")
    )
    overlap = size(array_intersect("shingles", "consensus")).cast("long")
    total_size = (size("shingles") + size("consensus")).cast("long")
    return (
        salted_join(texts, consensus, ["family"], lookup_rows=majority_shingles.count())
        .filter(_meets_threshold((1 + threshold) / 2, overlap, total_size))
        .selectExpr("text_no", "family AS core")
    )


def _links_within_cores(blocks: DataFrame) -> DataFrame:
    core_texts = blocks.filter("core IS NOT NULL")
    core_stats = core_texts.groupBy("core").agg(
        expr("sum(copies) total"), expr("min(text_no) root")
    )
    joined = salted_join(core_texts, core_stats, ["core"], lookup_rows=blocks.count())
    return joined.selectExpr("text_no", "total - copies AS links", "root")


def _expand_to_block_pairs(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each text for every block it shares an LSH node with, keyed by the block pair."""
    block_set = collect_set(struct("block", "core")).alias("present")
    node_blocks = members.join(blocks, "text_no").groupBy("node").agg(block_set)
    return (
        salted_join(members, node_blocks, ["node"], lookup_rows=members.count())
        .groupBy("text_no")
        .agg(array_distinct(flatten(collect_list("present"))).alias("met"))
        .join(blocks, "text_no")
        .withColumn("other", explode("met"))
        .filter("(core = other.core) IS NOT TRUE")
        .selectExpr(
            *("text_no", "copies", "block"),
            "least(block, other.block) AS left_block",
            "greatest(block, other.block) AS right_block",
        )
    )


def _compare_blocks(meetings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked text's matching row count (`links`) and component `root` per block pair."""

    def compare_pair(block_pair: pa.Table) -> pa.Table:
        block, copies, text_no = (
            block_pair[c].to_numpy() for c in ("block", "copies", "text_no")
        )
        left = np.flatnonzero(block == block_pair["left_block"][0].as_py())
        right = np.flatnonzero(block == block_pair["right_block"][0].as_py())
        sets = block_pair["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        overlaps = count_overlaps(sets.take(left), sets.take(right))
        is_link = _meets_threshold(
            threshold, overlaps, sizes[left, None] + sizes[right]
        )
        rows, columns = np.nonzero(
            np.triu(is_link, 1) if np.array_equal(left, right) else is_link
        )
        a, b = left[rows], right[columns]
        link_counts = np.bincount(a, copies[b], len(block)) + np.bincount(
            b, copies[a], len(block)
        )
        root = text_no[_label_connected_components(len(block), a, b)]
        result = pa.table(
            {"text_no": text_no, "links": link_counts.astype(np.int64), "root": root}
        )
        return result.filter(link_counts > 0)

    grouped = meetings.groupBy("left_block", "right_block")
    return grouped.applyInArrow(compare_pair, "text_no long, links long, root long")


def _meets_threshold(
    threshold: Fraction, overlap: Column | np.ndarray, total_size: Column | np.ndarray
):
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _label_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its component, given edges from `a` to `b`."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        is_unmerged = labels[a] != labels[b]
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
    return labels


def _classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return `fingerprint`, `leader` and `n_links` for each text that has a duplicate or a link."""
    components = connected_components(links.selectExpr("text_no AS a", "root AS b"))
    linked_texts = materialize_as_table(
        texts.select("fingerprint", "text_no", "first", "copies")
        .join(
            links.groupBy("text_no").agg(F.sum("links").alias("links")),
            "text_no",
            "left",
        )
        .withColumn("n_links", expr("copies - 1 + coalesce(links, 0)"))
        .filter("n_links > 0")
        .join(components.selectExpr("node AS text_no", "component"), "text_no", "left")
        .selectExpr(
            "fingerprint",
            "first",
            "n_links",
            "coalesce(component, text_no) AS component",
        )
    )
    leaders = linked_texts.groupBy("component").agg(F.min("first").alias("leader"))
    with_leaders = salted_join(
        linked_texts, leaders, ["component"], lookup_rows=linked_texts.count()
    )
    return with_leaders.select("fingerprint", "leader", "n_links")
