"""Test near-duplicate components against an all-pairs comparison. The texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from kerbline.llm import near_dedup, odd_sketch, queries
from kerbline.llm.shingles import min_hashes
from tests import brute_force as brute
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    rows_as_documents,
    words,
)


def reference_connected_components(
    docs: list[tuple], shingle_words: int = 4
) -> list[tuple]:
    sets = []
    postings = defaultdict(list)
    components = [{row} for row in range(len(docs))]
    for row, (_, text) in enumerate(docs):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
        sets.append({tuple(tokens[start : start + shingle_words]) for start in starts})
        for other, shared in Counter(
            o for shingle in sets[row] for o in postings[shingle]
        ).items():
            is_similar = 100 * shared >= 80 * (
                len(sets[row]) + len(sets[other]) - shared
            )
            if is_similar and components[row] is not components[other]:
                components[other] |= components[row]
                for member in components[other]:
                    components[member] = components[other]
        for shingle in sets[row]:
            postings[shingle].append(row)
    min_ids = [
        min({docs[row][0] for row in members} - {None}, default=None)
        for members in components
    ]
    return [
        (i, len(shingles), min_id, i == min_id)
        for (i, _), shingles, min_id in zip(docs, sets, min_ids)
    ]


def test_full_corpus_components_match_reference(spark, data_dir):
    expected = reference_connected_components(
        brute.select_fields(brute.read_rows(data_dir, "documents"), ["doc_id", "text"])
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(queries.duplicate_components(spark, data_dir), expected)


def test_handles_edge_case_rows_ties_and_transitive_matches(spark):
    tokens = [f"t{i}" for i in range(200)]
    # Adjacent texts share 40 of 50 shingles, except the last two, which share only 39 of 51.
    chain = [" ".join(tokens[start : start + 48]) for start in (0, 5, 10, 16)]
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[6] + " more",
        "SAME\ttext",
        "same text too",
        "É",
        "é",
        *chain,
        "",
    ]
    docs = [
        *enumerate(texts),
        (None, "same text"),
        (None, "alone"),
        (3, "same text"),
        (3, "other"),
    ]
    corpus = rows_as_documents(spark, docs, "kept", "node", "row", "component_id")
    result = rows_of(near_dedup.near_duplicate_components(corpus, shingle_words=4))
    assert_same_rows(result, reference_connected_components(docs))
    assert {(15, 45, 13, False), (16, 45, 16, True), (None, 1, 3, False)} < set(result)


def test_empty_table_returns_no_rows(spark):
    result = near_dedup.near_duplicate_components(documents(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        0,
    )


def test_clusters_spanning_many_blocks_match_reference(spark, either_scale):
    rng = random.Random(0)
    tight_base = words(rng, 150)
    loose_base = words(rng, 100)
    loose_variants = [apply_random_edits(rng, loose_base, 5) for _ in range(100)]
    texts = [
        *(apply_random_edits(rng, tight_base, rng.randrange(3)) for _ in range(150)),
        *loose_variants,
    ]
    texts += [apply_random_edits(rng, variant, 2) for variant in loose_variants]
    rng.shuffle(texts)
    docs = list(enumerate(map(" ".join, texts)))
    result = near_dedup.near_duplicate_components(
        rows_as_documents(spark, docs), 0.8, 4, block_docs=24
    )
    assert_same_rows(result, reference_connected_components(docs))


def test_templated_pages_and_near_duplicates_skip_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_all_meetings", None)
    rng = random.Random(0)
    template = words(rng, 140)
    original = words(rng, 200)
    pages = [template + words(rng, 60) for _ in range(4000)]
    texts = [
        *pages,
        *(apply_random_edits(rng, original, 1) for _ in range(2000)),
        pages[7][:-1],
    ]
    result = near_dedup.near_duplicate_components(
        documents(spark, map(" ".join, texts)), block_docs=200
    )
    duplicate_counts = result.filter("NOT kept").groupBy("component_id").count()
    assert_same_rows(duplicate_counts, [(7, 1), (4000, 1999)])


def test_sketches_estimate_high_similarity_accurately_and_filter_keeps_similar_pairs():
    rng = np.random.default_rng(0)
    sketch_filter = odd_sketch.SketchFilter.for_threshold(0.8, 1e-5)
    left_rows, pass_counts = np.arange(0, 2000, 2), {}
    for shared, max_rmse in ((196, 0.012), (160, 0.03), (80, 0.07)):
        pools = rng.integers(-(2**63), 2**63 - 1, (1000, 200))
        size = (200 + shared) // 2
        sets = pa.array(
            [subset for pool in pools for subset in (pool[:size], pool[-size:])]
        )
        signatures = min_hashes(sets, odd_sketch.SAMPLES).astype(np.uint64, order="C")
        distances = odd_sketch.odd_bits(
            odd_sketch.build_sketches(signatures), left_rows, left_rows + 1
        )
        assert (
            np.sqrt(
                np.mean((odd_sketch.estimate_similarity(distances) - shared / 200) ** 2)
            )
            < max_rmse
        )
        bands = sketch_filter.bands(signatures)
        pass_counts[shared] = np.sum(
            (bands[::2] == bands[1::2]).any(axis=1)
            & (distances <= sketch_filter.odd_bits)
        )
    assert pass_counts == {196: 1000, 160: 1000, 80: 0}
