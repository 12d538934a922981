"""Tests for the string kernel and toxicity model. All sentences and insults are synthetic."""

from __future__ import annotations

import math
import random
import subprocess
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import cloudpickle

from kerbline.llm import queries, toxicity
from kerbline.llm.span_search import SpanSearch
from kerbline.llm.spans import read_spans
from kerbline.llm.string_kernel import KernelMachine, SubsequenceKernel, fit_machine
from tests import brute_force
from tests.builders import table
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

INSULTS = ["nincompoop", "blockhead", "dunderpate"]
POLITE_WORDS = "you are a very kind and helpful person who lives one block ahead of the company".split()
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_kernel_sums_over_all_common_subsequences():
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for length in (3, 4):
            for indices in combinations(range(len(padded)), length):
                if (skips := indices[-1] - indices[0] + 1 - length) <= 2:
                    weights["".join(padded[i] for i in indices)] += 0.7**skips
        return Counter(
            {
                key: value / math.hypot(*weights.values())
                for key, value in weights.items()
            }
        )

    words = ["a", "cat", "cart", "banana", "bandana", "aaaaaa", "süß🚗"]
    vectors = list(map(extract_features, words))
    expected = [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    assert np.allclose(SubsequenceKernel().matrix(words, words), expected)


def test_model_matches_exact_svm_when_all_examples_are_landmarks():
    kernel = SubsequenceKernel()
    spans = [*INSULTS, "go eat sand", "eat sandwiches", *POLITE_WORDS]
    signs = np.where(np.arange(len(spans)) < 4, 1.0, -1.0)
    costs = np.full(len(spans), 3.0)
    dual = kernel.matrix(spans, spans) * np.outer(signs, signs) + np.diag(1 / costs)
    alphas = np.zeros(len(spans))
    for i in list(range(len(spans))) * 200:
        alphas[i] = max(0, alphas[i] + (1 + signs[i] - dual[i] @ alphas) / dual[i, i])
    test_spans = [*spans, "nin com poop", "go eat some sand", "block head", "qz"]
    exact_margins = kernel.matrix(test_spans, spans) @ (alphas * signs) - 1
    model = fit_machine(kernel, spans, signs, costs, spans)
    assert np.allclose(model.margins(test_spans), exact_margins, atol=0.01)


def test_read_spans_returns_word_ngrams_and_joined_fragments():
    spans = read_spans(["", "Go, eat s-and now!", "...", "x y z"])
    words = "go eat s and now".split()
    ngrams = {" ".join(words[i : i + size]) for i in range(5) for size in range(1, 5)}
    expected = {(1, span) for span in (*ngrams, "sand")}
    expected |= {(3, span) for span in ("x", "y", "z", "x y", "y z", "x y z", "xyz")}
    assert set(zip(spans.owners.tolist(), spans.texts())) == expected


@pytest.mark.parametrize(
    "letters", ["ab", "abcdef", "".join(map(chr, range(0x4E00, 0x4E60)))]
)
def test_span_search_matches_brute_force_scoring(letters):
    rng = random.Random(1)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(60)]
    landmarks = [" ".join(rng.sample(words, rng.randint(1, 3))) for _ in range(40)]
    model = KernelMachine(
        SubsequenceKernel(), landmarks, [rng.gauss(0, 1) for _ in landmarks]
    )
    texts = [" ".join(rng.choices(words, k=size)) for size in (*range(40), 5000)]
    spans = read_spans(texts)
    expected = np.full(len(texts), -1.0)
    np.maximum.at(expected, spans.owners, model.margins(spans.texts()))
    assert np.allclose(SpanSearch(model).highest(spans, len(texts))[0], expected)


def test_training_and_scoring_code_unpickles_on_worker_without_package():
    worker_script = "import pickle, sys; sys.modules['kerbline'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(
        [toxicity.label_sentences, toxicity.fit, SpanSearch, read_spans]
    )
    subprocess.run([sys.executable, "-c", worker_script], input=payload, check=True)


@pytest.fixture(scope="module")
def examples(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(200):
        sentence = rng.sample(POLITE_WORDS, 6) + [rng.choice(INSULTS)] * (
            doc_id % 5 == 0
        )
        texts.append(" ".join(rng.sample(sentence, len(sentence))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(201)]
    labels += [(0, 1), (None, 1), (1, None)]
    return documents(spark, [*texts, None], "toxic"), table(
        spark, LABELS_SCHEMA, labels
    )


def test_detects_obfuscated_insults_in_texts_of_any_length(spark, examples):
    toxic_texts = [
        "You BLOCKHEAD!",
        "blockkhead",
        "nincxompoop",
        "d.u.n.d.e.r.p.a.t.e",
        "kind,blockhead",
    ]
    toxic_texts += ["you b l o c k h e a d", "very kind " * 50_000 + "dunder-pate"]
    toxic_texts += ["you are a nin com poop", "dun der pate"]
    texts = [*toxic_texts, "one block ahead", *EDGE_CASE_TEXTS]
    scored_df = toxicity.score(
        documents(spark, texts, "score"), toxicity.train(*examples)
    )
    scores = [
        score for _, score in sorted(rows_of(scored_df.select("doc_id", "score")))
    ]
    assert [score >= 0.3 for score in scores] == [text in toxic_texts for text in texts]
    assert scores[texts.index(None)] == scores[texts.index("")] == 0


def test_learns_toxic_phrase_made_of_benign_words(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(600):
        words = rng.sample([*POLITE_WORDS, "go", "kick", "rocks"], 6)
        words.insert(rng.randrange(7), "go kick rocks" * (doc_id % 5 == 0))
        texts.append(" ".join(words))
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    )
    toxic_texts = [
        "Go kick rocks!",
        "you go kiick rocks person",
        "go ki ck rocks",
        "GO-KICK-ROCKS",
    ]
    benign_texts = [
        "go",
        "kick",
        "rocks",
        "go ahead and kick the block of rocks",
        "rocks kick go",
    ]
    model = toxicity.train(documents(spark, texts), labels_df)
    flagged_df = toxicity.score(
        documents(spark, toxic_texts + benign_texts), model
    ).filter("score >= 0.3")
    assert_same_rows(flagged_df.select("text"), [(text,) for text in toxic_texts])


def test_handles_empty_input_and_preserves_duplicate_rows(spark, examples):
    docs_df, labels_df = examples
    model = toxicity.train(docs_df.limit(0), labels_df)
    assert toxicity.score(docs_df.limit(0), model).collect() == []
    assert (
        toxicity.score(docs_df.union(docs_df), model).filter("score < 0.3").count()
        == 402
    )


def test_sliding_window_contains_insult_at_any_offset_in_long_token():
    for offset in range(90):
        token = "x" * offset + "nincompoop" + "y" * (89 - offset)
        assert any("nincompoop" in span for span in read_spans([token]).texts())


def test_flags_nothing_when_trained_without_toxic_examples(spark, examples):
    docs_df, labels_df = examples
    model = toxicity.train(
        docs_df, labels_df.filter("toxic = 0"), max_rows=50, max_chars=500
    )
    assert toxicity.score(docs_df, model).filter("score >= 0.3").isEmpty()


def test_holdout_labels_do_not_leak_into_scores(examples):
    docs_df, labels_df = examples
    flipped_df = labels_df.selectExpr(
        "doc_id", f"if({queries.HOLDOUT_PREDICATE}, 1 - toxic, toxic) AS toxic"
    )
    assert_same_rows(
        *(queries.with_toxicity_score(docs_df, df) for df in (labels_df, flipped_df))
    )


def test_holdout_recall_and_false_positive_rate(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in brute_force.read_rows(data_dir, "labels")
    }
    rows = rows_of(queries.document_toxicity(spark, data_dir))
    confusion = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 1] <= 0.03 * confusion[0, 0]
