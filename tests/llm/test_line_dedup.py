"""Test line deduplication against a brute-force comparison of all line pairs."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import prefix_filter
from kerbline.llm.line_dedup import remove_similar_lines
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


def reference_line_dedup(texts: list[str]) -> list[tuple]:
    seen_word_sets, rows = [], []
    for doc_id, text in enumerate(texts):
        retained_lines, lines = [], text.split("\n")
        for line in lines:
            line_words = set(split(line))
            if not any(are_similar(line_words, other) for other in seen_word_sets):
                retained_lines.append(line)
            seen_word_sets.append(line_words)
        rows.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return rows


def make_varied_lines(seed: int) -> list[str]:
    """Generate near-threshold clusters of varying line length, common-word lines and a hot key."""
    rng, lines = random.Random(seed), []
    for length in (3, 5, 9, 12, 40, 100, 400):
        base = words(rng, length)
        lines += [
            apply_random_edits(rng, base, rng.randrange(2 + length // 3))
            for _ in range(40)
        ]
    lines += [words(rng, rng.randrange(9), vocabulary=9) for _ in range(200)]
    lines += [["all", "rights", "reserved"]] * 240
    rng.shuffle(lines)
    return [" ".join(line) for line in lines]


def test_removes_only_lines_similar_to_an_earlier_line(spark, either_scale):
    lines = make_varied_lines(0)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    result = remove_similar_lines(documents(spark, texts), counters=512)
    assert_same_rows(result, reference_line_dedup(texts))


def test_votes_accumulate_across_passes(spark, either_scale):
    """Each cluster ends in two 90-word lines of similarity exactly 0.8 with only two join keys.

    The rare word is processed in the first pass. Lines just below the threshold defer the common
    word to the second pass, by exhausting the quota or causing its posting list to be sliced.
    """
    texts = []
    for cluster in "abc":
        common = [f"{cluster}{i}" for i in range(79)]
        for line in range(42):
            unique = [f"{cluster}{line}-{i}" for i in range(11)]
            texts.append(
                " ".join(
                    common + (unique if line < 40 else [f"{cluster}-rare", *unique[1:]])
                )
            )
    expected = reference_line_dedup(texts)
    assert [doc_id for doc_id, _, removed in expected if removed] == [41, 83, 125]
    assert_same_rows(remove_similar_lines(documents(spark, texts)), expected)


def collect_findings(lines: list[str], percent: int, quota: int) -> dict[str, list]:
    docs = pa.record_batch({"doc": [0], "version": [0], "text": ["\n".join(lines)]})
    threshold = Fraction(percent, 100)
    postings = prefix_filter.build_line_postings(
        docs, np.ones(8, np.uint8), threshold, slice_rows=100
    )
    findings = prefix_filter.search(postings, threshold, quota)
    return {
        column: findings[column].drop_null().to_pylist()
        for column in findings.column_names
    }


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
def test_filters_have_no_false_negatives(percent):
    lines = list(
        {frozenset(line.split()): line for line in make_varied_lines(percent)}.values()
    )
    votes: dict[tuple, list] = {}
    for vote in collect_findings(lines, percent, quota=10**6)["vote"]:
        pair = vote["earlier"]["line_no"], vote["line"]["line_no"]
        votes.setdefault(pair, []).append(vote["needed"])
    word_sets = [set(line.split()) for line in lines]
    pairs = ((i, j) for j in range(len(word_sets)) for i in range(j))
    matches = {
        (i, j) for i, j in pairs if are_similar(word_sets[i], word_sets[j], percent)
    }
    assert matches <= {
        pair for pair, needed in votes.items() if len(needed) >= needed[0]
    }


def test_large_cluster_yields_few_candidate_pairs_per_line():
    rng = random.Random(0)
    base = words(rng, 50)
    votes = collect_findings(
        [" ".join(apply_random_edits(rng, base, 3)) for _ in range(2000)], 80, quota=3
    )["vote"]
    assert (
        len({(vote["earlier"]["line_no"], vote["line"]["line_no"]) for vote in votes})
        < 20_000
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twin"),
        (20, "twin"),
        (21, "a b\nb a"),
        (21, "c\nd"),
    ]
    rows += [(None, "twin\nnameless"), (22, "1 2 3 4 5\n1 2 3 4\n1 2 3")]
    result = remove_similar_lines(
        rows_as_documents(spark, rows, "row", "doc", "removed_lines")
    )
    changed_texts = {4: "", 10: "a b", 12: "nameless", 13: "1 2 3 4 5\n1 2 3"}
    expected = [
        (doc_id, changed_texts.get(i, text), "mine", "mine", int(i in changed_texts))
        for i, (doc_id, text) in enumerate(rows)
    ]
    assert_same_rows(result, expected)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(documents(spark, []), threshold=80)
