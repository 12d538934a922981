"""Test BM25 search against brute-force scoring. The edge-case texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbline.llm import dual_tree, lexical_search, queries
from tests import brute_force as brute
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, rows_as_documents, words


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_ranking(
    docs: list[tuple], items: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n = len(term_freqs)
    total_tokens = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    query_terms, rows = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))
    for item_id, terms in query_terms.items():
        idf = {
            t: math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freqs[t] + 1)))
            for t in terms
        }
        scores = []
        for doc_id, counts in term_freqs:
            length_norm = 100 - b + b * counts.total() * n // total_tokens
            matched = terms & counts.keys()
            score = sum(
                idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * length_norm))
                for t in matched
            )
            scores += [(doc_id, score)] * (score > 0)
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(scores[:k], start=1)]
    return rows


def items_table(spark, rows):
    return table(spark, "item_id bigint, text string", rows).selectExpr(
        "*", "'mine' AS term"
    )


def test_full_corpus_ranking_matches_reference(spark, data_dir):
    docs = brute.select_fields(
        brute.read_rows(data_dir, "documents"), ["doc_id", "text"]
    )
    items = brute.select_fields(
        brute.read_rows(data_dir, "benchmark"), ["item_id", "text"]
    )
    result = queries.benchmark_matches(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result, reference_bm25_ranking(docs, items, 50))


@pytest.mark.parametrize(
    "block_terms", [10**6, 5000], ids=["one block", "several blocks"]
)
def test_handles_edge_case_rows_and_ties(spark, block_terms):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "...",
        "SAME_text ÜNÏ",
        *(" ".join(words(rng, 6, 9)) for _ in range(600)),
    ]
    docs = [*enumerate(texts), (None, "same text"), (3, "same text"), (-5, "same text")]
    items = [
        *enumerate(texts[:25]),
        (None, "w1"),
        (None, "w2"),
        (3, "it"),
        (99, "unheard of"),
    ]
    corpus = rows_as_documents(spark, docs, "score", "rank", "item_id").repartition(24)
    result = lexical_search.search(
        corpus, items_table(spark, items), 5, block_terms=block_terms
    )
    assert_same_rows(result, reference_bm25_ranking(docs, items, 5, k1=12, b=75))


@pytest.mark.parametrize(
    "texts, items", [([], [(0, "a")]), (["a"], []), ([None], [(0, "a")])]
)
def test_empty_input_returns_no_rows(spark, texts, items):
    result = lexical_search.search(documents(spark, texts), items_table(spark, items))
    assert (result.columns, result.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_dual_tree_prunes_most_pairs_and_returns_exact_top_k():
    rng = np.random.default_rng(0)

    def make_vectors(count: int, density: float) -> np.ndarray:
        """Generate vectors sorted into eight topics that share only a low-weight first term."""
        is_on_topic = np.arange(count)[:, None] * 8 // count == np.arange(400) % 8
        values = (
            rng.integers(1, 100, (count, 400))
            * is_on_topic
            * (rng.random((count, 400)) < density)
        )
        values[:, 0] = 1
        return values

    items = make_vectors(64, 0.2)
    docs = make_vectors(4096, 0.1)
    root = dual_tree.build_item_tree(
        [(np.flatnonzero(item), item[item > 0]) for item in items]
    )
    search = dual_tree.TopKSearch(root, np.ones(64, np.int64), k=3)
    for start in range(16):
        ids = np.arange(start, 4096, 16)
        leaves, terms = np.nonzero(docs[ids])
        search.visit(
            dual_tree.build_document_tree(terms, leaves, docs[ids][leaves, terms]),
            ids[:, None],
        )
    for item, scores in enumerate(items @ docs.T):
        assert (
            search.best[item][:, 1].tolist()
            == np.argsort(-scores, kind="stable")[:3].tolist()
        )
    assert search.scored_pairs < 64 * 4096 / 8
