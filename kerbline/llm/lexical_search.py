"""Exact BM25 search of a whole corpus for many query items at once, using integer arithmetic.

Items are sent to the document partitions in blocks of bounded size. One scan of the texts builds a
postings table of per-document frequencies for the block's terms only. Corpus statistics are
aggregated from that table, and each task then searches its partition with `dual_tree`. A first pass
over an eighth of the table gives every item a score lower bound, so the second pass can prune from
the start. Texts and postings are never shuffled: only term counts and each task's top `k` per item.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    translate,
)

from kerbline.llm.arrays import sizes_to_offsets, run_start_mask, rebatch_by_text_size
from kerbline.llm.dual_tree import (
    ItemNode,
    TopKSearch,
    build_document_tree,
    build_item_tree,
)
from kerbline.operators.ordering import with_preceding_sum
from kerbline.session import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
    ensure_min_parallelism,
    materialize_as_table,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_POSTINGS_SCHEMA = """doc_ids array<long>, lengths array<long>, total_length long, postings binary,
    terms array<int>, holders array<long>"""
_HITS_SCHEMA = "item int, doc_id long, score long"
_POSTINGS_PER_TREE = 1_000_000
_SEARCH_PASS_FILTERS = ("lot = 0", "lot > 0")
_NUM_BUCKETS = 8

# Byte translation table that lowercases ASCII letters and maps term delimiters to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class _ScoringContext:
    """The state a task needs to score documents for one block of items."""

    root: ItemNode
    commonness: np.ndarray  # Each term's rank by descending document frequency.
    documents: int
    total_length: int
    k1_tenths: int
    b_percent: int

    def impacts(
        self, term_freqs: np.ndarray, doc_indices: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        b = self.b_percent
        lengths = lengths.astype(object)
        norms = (100 - b + b * lengths * self.documents // self.total_length).astype(
            np.int64
        )
        term_freqs = term_freqs.astype(np.int64)
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * norms[doc_indices])
        ).astype(np.int32)


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 200_000,
) -> DataFrame:
    """Return each item's top `k` documents scoring above 0: `item_id`, `rank`, `doc_id`, `score`.

    `docs` has `doc_id` and `text`, and `items` has `item_id` and `text`; other columns are ignored.
    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    distinct term of an item contributes its IDF, in thousandths, times its saturated term frequency
    in the document, in millionths; both are rounded down. `k1` is rounded to tenths and `b` to
    hundredths.

    Ties are broken by ascending `doc_id`, nulls last. A null or empty text has no terms, so such a
    document is not counted and such an item has no results; empty input returns no rows. Duplicate
    documents are counted and returned separately. Rows with the same `item_id`, including null, are
    merged into one item with all their terms. Long texts are processed in full, in linear time. The
    corpus is scanned once per block of items, each block totalling about `block_terms` terms.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError(
            f"Need k >= 1, k1 >= 0 and b from 0 to 1, not {k}, {k1} and {b}."
        )
    texts = ensure_min_parallelism(docs.selectExpr("bigint(doc_id)", "text"))
    block_results = [
        _search_block(texts, block, k, round(10 * k1), round(100 * b))
        for block in _item_blocks(items, block_terms)
    ]
    empty_df = items.selectExpr(
        "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
    ).limit(0)
    return reduce(DataFrame.union, block_results, empty_df)


def _item_blocks(items: DataFrame, block_terms: int) -> Iterator[pa.Table]:
    """Split items into (`item_id`, `term`) tables, exceeding `block_terms` by at most one item."""
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = explode(regexp_extract_all(lowercase_text, lit(TERM_PATTERN), 0)).alias(
        "term"
    )
    item_terms, metrics = materialize_with_metrics(
        items.select("item_id", terms).distinct(), size="count(*)"
    )
    if metrics["size"] <= block_terms:
        return filter(len, [item_terms.toArrow()])
    sizes = item_terms.groupBy(struct("item_id").alias("item")).count()
    offsets = with_preceding_sum(sizes, [], ["item"], "count", "offset")
    with_offsets = materialize_as_table(
        item_terms.withColumn("item", struct("item_id")).join(offsets, "item")
    )
    block_ids = range(math.ceil(metrics["size"] / block_terms))
    block_dfs = (
        with_offsets.filter(f"offset div {block_terms} = {block_id}")
        for block_id in block_ids
    )
    return filter(len, (df.select("item_id", "term").toArrow() for df in block_dfs))


def _search_block(
    texts: DataFrame, block: pa.Table, k: int, *bm25_params: int
) -> DataFrame:
    spark = texts.sparkSession
    items = block["item_id"].combine_chunks().dictionary_encode("encode")
    terms = block["term"].combine_chunks().dictionary_encode()
    postings, corpus_stats = observe_metrics(
        texts.mapInArrow(
            partial(_count_terms, vocabulary=terms.dictionary), _POSTINGS_SCHEMA
        ),
        documents="nvl(sum(size(doc_ids)), 0)",
        total_length="nvl(sum(total_length), 0)",
    )
    postings = materialize_as_table(
        postings.selectExpr("*", f"pmod(xxhash64(doc_ids), {_NUM_BUCKETS}) AS lot")
    )
    by_term = postings.selectExpr("inline(arrays_zip(terms, holders))").groupBy("terms")
    term_ids, counts = (
        column.to_numpy() for column in by_term.sum("holders").toArrow().columns
    )
    doc_freqs = np.zeros(len(terms.dictionary), np.int64)
    num_docs = corpus_stats.get["documents"]
    doc_freqs[term_ids] = counts
    idf_ratios = ((2 * num_docs + 2) / (2 * doc_freqs + 1)).tolist()
    idf_weights = np.array([math.floor(1000 * math.log(ratio)) for ratio in idf_ratios])
    term_ranks = np.argsort(np.argsort(-doc_freqs))

    # Sort items so that those sharing their most frequent terms are adjacent in the tree.
    item_terms = np.unique(np.column_stack([items.indices, terms.indices]), axis=0)
    vectors = np.split(
        item_terms[:, 1], np.flatnonzero(run_start_mask(item_terms[:, 0]))[1:]
    )
    order = sorted(
        range(len(vectors)), key=lambda item: sorted(term_ranks[vectors[item]].tolist())
    )
    root = build_item_tree(
        [(vectors[item], idf_weights[vectors[item]]) for item in order]
    )
    scoring = _ScoringContext(
        root, term_ranks, num_docs, corpus_stats.get["total_length"], *bm25_params
    )

    top_k = None
    floors = np.ones(len(order), np.int64)
    for pass_filter in _SEARCH_PASS_FILTERS:
        if top_k is not None:
            top_k = materialize(top_k)
            for item, score in (
                top_k.filter(f"rank = {k}").select("item", "score").collect()
            ):
                floors[item] = score
        search_fn = partial(
            _search_partition, scoring=scoring, floors=floors.copy(), k=k
        )
        hits = (
            postings.filter(pass_filter)
            .select("doc_ids", "lengths", "postings")
            .mapInArrow(search_fn, _HITS_SCHEMA)
        )
        top_k = _select_top_k(
            hits if top_k is None else hits.union(top_k.drop("rank")), k
        )
    item_lookup = pa.table(
        {"item": range(len(order)), "item_id": items.dictionary.take(order)}
    )
    results = top_k.join(
        broadcast(spark.createDataFrame(item_lookup)), "item"
    )  # Bounded by block size.
    return results.select("item_id", "rank", "doc_id", "score")


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("item").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        f"rank <= {k}"
    )


def _count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document batch, with postings packed as (document, term, count) triples."""
    for batch in rebatch_by_text_size(batches):
        texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
        normalized = pa.array(
            [text.translate(_NORMALIZATION_TABLE).strip() for text in texts],
            pa.binary(),
        )
        has_terms = pc.greater(pc.binary_length(normalized), 0)
        tokens = pc.ascii_split_whitespace(
            normalized.filter(has_terms).view(pa.string())
        )
        term_ids = pc.index_in(tokens.flatten(), vocabulary).fill_null(-1).to_numpy()
        doc_term_keys = (
            tokens.value_parent_indices().to_numpy() * len(vocabulary) + term_ids
        )[term_ids >= 0]
        doc_term_keys, term_freqs = np.unique(doc_term_keys, return_counts=True)
        postings = np.column_stack(
            [*np.divmod(doc_term_keys, len(vocabulary)), term_freqs]
        ).astype(np.int32)
        terms, doc_freqs = np.unique(postings[:, 1], return_counts=True)
        lengths = tokens.value_lengths().to_numpy().astype(np.int64)
        doc_ids = batch["doc_id"].filter(has_terms)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "lengths": [lengths],
                "total_length": [int(lengths.sum())],
                "postings": [postings.tobytes()],
                "terms": [terms],
                "holders": [doc_freqs],
            }
        )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    scoring: _ScoringContext,
    floors: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    searcher = TopKSearch(scoring.root, floors, k)
    for doc_ids, lengths, (doc_indices, terms, term_freqs) in _chunk_postings(batches):
        # Sort by most common term, then by length, so similar documents are adjacent in the tree.
        min_term_ranks = np.full(len(doc_ids), len(scoring.commonness))
        np.minimum.at(min_term_ranks, doc_indices, scoring.commonness[terms])
        order = np.lexsort([lengths, min_term_ranks])
        leaf_indices = np.argsort(order).astype(np.int32)[doc_indices]
        doc_keys = np.column_stack(
            [doc_ids.is_null().cast(pa.int64()), doc_ids.fill_null(0)]
        )
        impacts = scoring.impacts(term_freqs, doc_indices, lengths)
        searcher.visit(
            build_document_tree(terms, leaf_indices, impacts), doc_keys[order]
        )
    if searcher.best:
        scores, is_null, doc_ids = np.concatenate(list(searcher.best.values())).T
        items = np.repeat(
            list(searcher.best), [len(rows) for rows in searcher.best.values()]
        )
        columns = [items.astype(np.int32), pa.array(doc_ids, mask=is_null > 0), scores]
        yield pa.record_batch(columns, ["item", "doc_id", "score"])


def _chunk_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, lengths and postings in chunks sized for one document tree."""

    def concat_slices(slices: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, postings = zip(*slices)
        offsets = sizes_to_offsets([len(slice_ids) for slice_ids in doc_ids]).tolist()
        reindexed = [
            rows + np.int32([offset, 0, 0]) for rows, offset in zip(postings, offsets)
        ]
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(reindexed).T,
        )

    slices, chunk_size = [], 0
    for batch in batches:
        for doc_ids, lengths, packed in zip(*batch.columns):
            if len(postings := np.frombuffer(packed.as_py(), np.int32).reshape(-1, 3)):
                slices.append((doc_ids.values, lengths.values.to_numpy(), postings))
                chunk_size += len(postings) + len(doc_ids)
            if chunk_size >= _POSTINGS_PER_TREE:
                yield concat_slices(slices)
                slices, chunk_size = [], 0
    if slices:
        yield concat_slices(slices)
