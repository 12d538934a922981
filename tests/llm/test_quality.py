"""Test the quality rules against a pure-Python reference and the quality labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kerbline.llm import queries
from kerbline.llm.quality import Rule, apply_quality_rules
from tests import brute_force
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_physical_plan, split, words

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Synthetic sample text.
PROSE = """The council met on Tuesday and agreed to lower the speed limit near the old school.
Residents had asked for it twice, and a crossing is planned for the spring as well."""


def reference_quality_counts(text: str | None) -> tuple:
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(tokens[pos : pos + 8]) for pos in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols, word_chars = sum(c in "#*$%&|<>" for c in text or ""), len(
        b"".join(tokens).decode()
    )
    return (
        len(tokens),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + ["x\n \nx\nx \n#<>\n \nx", "a " * 8, "a " * 9]
    texts += [" ".join(words(rng, rng.randrange(60), vocabulary=2)) for _ in range(100)]
    result = apply_quality_rules(documents(spark, texts, "counts", "N_WORDS", "a.b"))
    expected = [
        (i, "mine", "mine", *reference_quality_counts(text))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(
        result.select("doc_id", "counts", "`a.b`", *COUNT_COLUMNS), expected
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))


def test_low_quality_texts_fail_expected_rules(spark):
    bad_texts = {
        "too_short": "Hello there.",
        "repeated_passages": f"{PROSE} {PROSE}",
        "many_symbols": PROSE.replace(" ", " | "),
        "few_stop_words": " ".join(
            f"product{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"
        ),
        "shouting": PROSE.upper(),
        "mostly_bullets": "- " + "\n- ".join(PROSE.split()),
        "many_ellipses": PROSE + "..",
    }
    result = apply_quality_rules(documents(spark, [*bad_texts.values(), PROSE]))
    *failed, clean = rows_of(result.orderBy("doc_id").select("failed_rules", "kept"))
    assert all(
        rule in rules and not is_kept
        for rule, (rules, is_kept) in zip(bad_texts, failed)
    )
    assert clean == ([], True)


def test_rule_bounds_are_inclusive_and_unknown_metrics_are_rejected(spark):
    docs = documents(spark, ["a", "a b", "a b c"])
    result = apply_quality_rules(docs, [Rule("pair", "n_words", 2, 2)])
    assert rows_of(result.filter("kept").select("text")) == [("a b",)]
    with pytest.raises(ValueError, match="sparkle"):
        apply_quality_rules(docs, [Rule("dull", "sparkle", low=1)])


def test_full_corpus_matches_reference_counts_and_labels(spark, data_dir):
    results = {
        row[0]: row[1:] for row in rows_of(queries.document_quality(spark, data_dir))
    }
    for doc in brute_force.read_rows(data_dir, "documents"):
        counts = reference_quality_counts(doc["text"])
        base_failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert results[doc["doc_id"]][:6] == (*counts, base_failed)
        assert not (base_failed and results[doc["doc_id"]][6])
    labels = brute_force.read_rows(data_dir, "labels")
    labels = [row for row in labels if not results[row["doc_id"]][5]]
    assert sum(
        results[row["doc_id"]][6] == row["quality"] for row in labels
    ) > 0.98 * len(labels)
