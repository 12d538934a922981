"""Test the n-gram Jaccard join against a brute-force comparison of all document pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import jaccard_join, queries
from kerbline.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from kerbline.llm.lsh_forest import LSHForest
from kerbline.llm.shingles import min_hashes, count_overlaps, shingle_sets
from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_similar,
    documents,
    apply_random_edits,
    rows_as_documents,
    split,
    words,
)


def shingles_of(text: str | None) -> set[tuple]:
    tokens = split(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_classes(texts: list[str | None]) -> list[tuple]:
    sets, classes, links = (
        list(map(shingles_of, texts)),
        list(range(len(texts))),
        [0] * len(texts),
    )
    for a, b in combinations(range(len(texts)), 2):
        if are_similar(sets[a], sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((classes[a], classes[b]))
            classes = [low if class_id == high else class_id for class_id in classes]
    return list(zip(range(len(texts)), classes, links))


def make_near_duplicate_texts() -> list[str]:
    """Generate tight and loose clusters, a chain, exact duplicates and texts sharing a passage."""
    rng = random.Random(0)
    tight_base, loose_base, passage, chain_base = (
        words(rng, size) for size in (200, 80, 60, 300)
    )
    texts = [apply_random_edits(rng, tight_base, rng.randrange(6)) for _ in range(25)]
    texts += [apply_random_edits(rng, loose_base, rng.randrange(4)) for _ in range(20)]
    texts += [chain_base[start : start + 94] for start in range(0, 150, 10)]
    texts += [passage + words(rng, rng.randrange(30)) for _ in range(20)] + [
        ["a", "copy"]
    ] * 40
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_classes_and_link_counts_match_brute_force(spark, either_scale):
    texts = make_near_duplicate_texts() + EDGE_CASE_TEXTS
    result = near_duplicate_classes(documents(spark, texts, "class_id", "size"))
    assert_same_rows(
        result.select("doc_id", "class_id", "n_links"), brute_force_classes(texts)
    )


def test_full_corpus_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *brute_force.select_fields(
            brute_force.read_rows(data_dir, "documents"), ["doc_id", "text"]
        )
    )
    expected = [
        (ids[row], ids[root], links) for row, root, links in brute_force_classes(texts)
    ]
    assert_same_rows(queries.near_duplicate_documents(spark, data_dir), expected)


def test_shared_template_alone_does_not_trigger_comparisons(spark, monkeypatch):
    def compare_spy(block_pairs, threshold):
        row_counts.append(block_pairs.count())
        return original_compare(block_pairs, threshold)

    rng = random.Random(0)
    original_compare = jaccard_join._compare_blocks
    row_counts = []
    monkeypatch.setattr(jaccard_join, "_compare_blocks", compare_spy)
    template = words(rng, 140)
    pages = [template + words(rng, 60) for _ in range(16_000)]
    result = near_duplicate_classes(
        documents(spark, map(" ".join, [*pages, pages[7][:-1]]))
    )
    assert_same_rows(
        result.filter("n_links > 0").select("doc_id", "class_id"), [(7, 7), (16_000, 7)]
    )
    assert row_counts[0] < 1600


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    rows = [
        (5, "twin"),
        (5, "twin"),
        (7, "twin "),
        (None, "twin"),
        (5, "other"),
        (None, "alone"),
    ]
    rows += [(8, None), (9, None)]
    deduplicated = drop_near_duplicates(rows_as_documents(spark, rows, "doc", "count"))
    assert_same_rows(
        deduplicated, [(*row, "mine", "mine") for row in (rows[0], *rows[4:])]
    )


def test_overlaps_are_exact_for_common_and_rare_shingles():
    texts = make_near_duplicate_texts()
    sets = shingle_sets(pa.array(texts), 5)
    reference_sets = list(map(shingles_of, texts))
    expected = [[len(a & b) for b in reference_sets[50:]] for a in reference_sets[:70]]
    assert count_overlaps(sets[:70], sets[50:]).tolist() == expected


def test_forest_uses_max_depth_that_meets_target_recall():
    for target in (0.8, 0.99, 0.9999):
        forest = LSHForest.for_recall(0.8, target, trees=32)
        assert (
            LSHForest(32, forest.depth + 1).recall(0.8) < target <= forest.recall(0.8)
        )
    with pytest.raises(ValueError, match="use more"):
        LSHForest.for_recall(0.1, 0.9999, trees=2)


def test_collision_rate_at_threshold_matches_predicted_recall():
    forest = LSHForest.for_recall(0.8, 0.9, trees=8)
    pairs = 2000
    overlapping = range(45), range(5, 50)
    texts = [
        " ".join(f"{i}-{n}" for n in numbers)
        for i in range(pairs)
        for numbers in overlapping
    ]
    hashes = min_hashes(shingle_sets(pa.array(texts), 1), forest.trees * forest.depth)
    matches = (hashes[::2] == hashes[1::2]).reshape(pairs, forest.trees, forest.depth)
    assert np.mean(matches.all(axis=2).any(axis=1)) == pytest.approx(
        forest.recall(0.8), abs=0.02
    )
