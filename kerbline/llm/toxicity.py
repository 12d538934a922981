"""Toxicity scoring with a subsequence-kernel SVM that also detects obfuscated insults.

A sentence is toxic if any of its spans (a word, or a phrase including its spaces) is toxic. The SVM
is therefore trained by multiple-instance learning, with labelled sentences as bags of overlapping
spans (Andrews, Tsochantaridis and Hofmann, 2002). A text's score is the maximum over its spans, so
one insult counts equally in long and short texts. Training runs in a single task on a bounded
sample of labelled texts; scoring needs no shuffle.
"""

from __future__ import annotations

import math
import re
import statistics
import sys
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, xxhash64

from kerbline.llm.arrays import (
    sizes_to_offsets,
    release_memory,
    run_start_mask,
    rebatch_by_text_size,
)
from kerbline.llm.span_search import SpanSearch
from kerbline.llm.spans import (
    MAX_SPAN_LENGTH,
    PHRASE_WORDS,
    read_spans,
    extract_word_spans,
)
from kerbline.llm.string_kernel import KernelMachine, SubsequenceKernel, fit_machine

_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_STEM_LENGTH = 5
_FAMILYWISE_ERROR_RATE = 0.01
_MINING_PASSES = 3
_NEGATIVES_PER_PASS = 1500
# Clean spans below this margin contribute too little loss to be worth mining.
_HARD_NEGATIVE_THRESHOLD = -0.7
_SCORE_SLOPE = 4.0
_CHARS_PER_BATCH = 500_000


class Bag(NamedTuple):
    """The words and discriminative phrases of a sentence or text, with its label and weight."""

    words: Collection[str]
    toxic: bool
    weight: float = 1.0


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    max_chars: int = 6_000_000,
    landmarks: int = 768,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> KernelMachine:
    """Train a model on the `text` of the `docs` whose `doc_id` has `toxic` 0 or 1 in `labels`.

    Samples at most `max_rows` labelled ids and `max_chars` characters per class, by hashing the
    id. Texts may be single sentences or whole documents. Null ids, texts and labels are dropped,
    rows are deduplicated, and an id with conflicting labels is treated as toxic.
    """

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(
            label_sentences(*_take_texts_within_budget(batches, max_chars)),
            landmarks,
            kernel,
        )
        release_memory()
        columns = pa.array(model.landmarks, pa.string()), pa.array(
            model.coefficients, "double"
        )
        yield pa.record_batch(list(columns), ["landmark", "coefficient"])

    sample = (
        _sample_labelled_docs(docs, labels, max_rows)
        .repartition(1)
        .sortWithinPartitions("draw")
    )
    model_params = sample.mapInArrow(
        fit_sample, "landmark string, coefficient double"
    ).toArrow()
    return KernelMachine(kernel, *model_params.to_pydict().values())


def score(
    docs: DataFrame, model: KernelMachine, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with a score from 0 to 1, where 0.5 is the decision boundary.

    Null texts and texts with no words score 0. Each row is scored independently over its full
    `text` in linear time, so duplicates are preserved and empty input gives empty output. Spans
    cover all phrases of up to four words and 40 characters. Words longer than 40 letters are split
    into overlapping windows of 20, so any insult of up to 17 letters fits within one window.
    """

    @arrow_udf("double")
    def score_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = SpanSearch(model)
        for batch in texts:
            margins = np.full(len(batch), -math.inf)
            for offset, text_batch in _batch_texts(batch.fill_null("").to_pylist()):
                spans = read_spans(text_batch)
                non_empty = np.flatnonzero(np.bincount(spans.owners))
                margins[offset + non_empty] = search.highest(spans, len(text_batch))[0][
                    non_empty
                ]
            yield pa.array((1 + np.tanh(margins * _SCORE_SLOPE / 2)) / 2)
        release_memory()

    # Mark the UDF nondeterministic so that filter pushdown on the score never evaluates it twice.
    return docs.withColumn(output_col, score_texts.asNondeterministic()("text"))


def label_sentences(
    texts: Sequence[str], toxic: Sequence[bool]
) -> list[tuple[str, Bag]]:
    """Derive sentence-level labels from text-level labels.

    All sentences of a clean text are labelled clean. In a toxic text, the sentences with the most
    discriminative terms are labelled toxic and the rest stay unlabelled. Duplicate texts are
    down-weighted to count as one; otherwise their repeated harmless words would look predictive.
    """
    sentences_by_text = [sorted(set(_SENTENCE_END.split(text))) for text in texts]
    sentence_counts = Counter(chain.from_iterable(sentences_by_text))
    weights = [
        1 / statistics.median_low(map(sentence_counts.get, sentences))
        for sentences in sentences_by_text
    ]
    phrases = _find_discriminative_phrases(
        texts, np.array(toxic, bool), np.array(weights)
    )
    terms = dict(zip(sentence_counts, extract_terms(list(sentence_counts), phrases)))
    terms_by_text = (
        set().union(*map(terms.get, sentences)) for sentences in sentences_by_text
    )
    term_scores = _score_toxic_associations(map(Bag, terms_by_text, toxic, weights))

    sentence_weights: dict[tuple[str, bool], float] = defaultdict(float)
    for sentences, is_toxic, weight in zip(sentences_by_text, toxic, weights):
        if is_toxic:
            sentence_scores = {
                s: max(map(term_scores.__getitem__, terms[s]), default=0)
                for s in sentences
            }
            sentences = _top_scoring_keys(sentence_scores)
        for sentence in sentences:
            sentence_weights[sentence, is_toxic] += weight
    return [
        (text, Bag(terms[text], label, min(1, w)))
        for (text, label), w in sentence_weights.items()
    ]


def extract_terms(
    texts: Sequence[str], phrases: Collection[str] = ()
) -> Iterator[tuple[str, ...]]:
    """Yield each text's distinct terms, with matching `phrases` replacing the terms they contain."""
    for _, batch in _batch_texts(texts):
        spans = read_spans(batch, PHRASE_WORDS if phrases else 1)
        terms_by_text = [set() for _ in batch]
        for text_id, span in zip(spans.owners.tolist(), spans.texts()):
            if " " not in span or span in phrases:
                terms_by_text[text_id].add(sys.intern(span))
        for terms in terms_by_text:
            for phrase in terms.intersection(phrases):
                terms -= {
                    term
                    for term in terms
                    if term != phrase and f" {term} " in f" {phrase} "
                }
            yield tuple(terms)


def fit(
    sentences: Sequence[tuple[str, Bag]],
    landmarks: int,
    kernel: SubsequenceKernel,
    cost: float = 3.0,
) -> KernelMachine:
    """Fit an SVM that ranks each toxic sentence's witnesses (top terms) above all clean spans.

    Only the highest-scoring span of a clean sentence matters, so hard negatives are mined over
    several passes. The landmarks are the most frequent witnesses and the hardest negatives. If
    there are no witnesses, the model classifies everything as clean.
    """
    term_scores = _score_toxic_associations(bag for _, bag in sentences)
    witness_weights = Counter()
    for _, bag in sentences:
        for word in (
            _top_scoring_keys({w: term_scores[w] for w in bag.words})
            if bag.toxic
            else ()
        ):
            witness_weights[word] += bag.weight
    model = KernelMachine(kernel)
    if not witness_weights:
        return model

    positives = sorted(witness_weights, key=lambda w: (-witness_weights[w], w))
    clean_weights = {text: bag.weight for text, bag in sentences if not bag.toxic}
    negatives: dict[str, tuple[float, float]] = {}
    for passes_left in reversed(range(_MINING_PASSES)):
        hard_negatives = sorted(negatives, key=negatives.get, reverse=True)
        labels = np.repeat([1.0, -1.0], [len(positives), len(hard_negatives)])
        costs = cost * np.array(
            [
                *map(witness_weights.get, positives),
                *(negatives[s][1] for s in hard_negatives),
            ]
        )
        top_positives = positives[
            : max(landmarks // 2, landmarks - len(hard_negatives))
        ]
        model = fit_machine(
            kernel,
            positives + hard_negatives,
            labels,
            costs,
            (top_positives + hard_negatives)[:landmarks],
        )
        if passes_left:
            for span, stats in _mine_hard_negatives(model, clean_weights):
                negatives[span] = tuple(map(max, stats, negatives.get(span, stats)))
    return model


def _mine_hard_negatives(
    model: KernelMachine, sentences: dict[str, float]
) -> list[tuple[str, tuple[float, float]]]:
    """Return the hardest of the sentences' top spans as `(span, (margin, total sentence weight))`."""
    search, negatives = SpanSearch(model), {}
    for _, batch in _batch_texts(list(sentences)):
        spans = read_spans(batch)
        margins, top_spans = search.highest(spans, len(batch), _HARD_NEGATIVE_THRESHOLD)
        for i, span in zip(
            np.flatnonzero(top_spans >= 0), spans.texts(top_spans[top_spans >= 0])
        ):
            negatives[span] = (
                margins[i],
                sentences[batch[i]] + negatives.get(span, (0, 0))[1],
            )
    return sorted(negatives.items(), key=lambda item: item[1], reverse=True)[
        :_NEGATIVES_PER_PASS
    ]


def _find_discriminative_phrases(
    texts: Sequence[str], toxic: np.ndarray, weights: np.ndarray
) -> set[str]:
    """Find phrases whose toxic rate significantly exceeds the base rate and each of their words'."""
    words, _ = extract_word_spans(texts)
    tokens = pc.split_pattern(pa.array([words.line], pa.large_string()), " ").flatten()[
        1:-1
    ]
    word_ids = tokens.dictionary_encode().indices.to_numpy().astype(np.int64)
    llr_threshold = math.log(
        (PHRASE_WORDS * len(word_ids) + 1) / _FAMILYWISE_ERROR_RATE
    )

    def compute_doc_frequencies(
        ngram_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_ids, text_ids = np.divmod(
            pd.unique(ngram_ids * len(texts) + words.owners[positions]), len(texts)
        )
        return tuple(
            np.bincount(term_ids, w[text_ids])[ngram_ids]
            for w in (weights * toxic, weights)
        )

    positions, ngram_ids, phrases = np.arange(len(word_ids)), word_ids, set()
    toxic_counts, total_counts = compute_doc_frequencies(ngram_ids, positions)
    word_rates = np.maximum(
        (toxic_counts + 1) / (total_counts + 2),
        (weights @ toxic + 1) / (weights.sum() + 2),
    )
    for shift in range(1, PHRASE_WORDS):
        # Extending a phrase cannot raise its document frequency, so most prefixes are pruned early.
        can_extend = (
            -toxic_counts * np.log(word_rates[positions]) >= llr_threshold
        ) & (positions + shift < len(word_ids))
        positions, ngram_ids = positions[can_extend], ngram_ids[can_extend]
        is_valid = (
            words.ends[positions + shift] - words.starts[positions]
            <= MAX_SPAN_LENGTH + 1
        )
        is_valid &= words.owners[positions] == words.owners[positions + shift]
        positions = positions[is_valid]
        ngram_ids = pd.factorize(
            ngram_ids[is_valid] * len(word_ids) + word_ids[positions + shift]
        )[0]
        toxic_counts, total_counts = compute_doc_frequencies(ngram_ids, positions)
        base_rate = np.max(
            [word_rates[positions + offset] for offset in range(shift + 1)], axis=0
        )
        for i in positions[
            _log_likelihood_ratio(toxic_counts, total_counts, base_rate)
            >= llr_threshold
        ].tolist():
            phrases.add(words.line[words.starts[i] + 1 : words.ends[i + shift]])
    return phrases


def _log_likelihood_ratio(
    successes: np.ndarray, trials: np.ndarray, base_rate: np.ndarray | float
) -> np.ndarray:
    """Return the binomial log-likelihood ratio against `base_rate`; 0 for rates at or below it."""
    outcomes = ((successes, base_rate), (trials - successes, 1 - base_rate))
    llr = sum(
        count * np.log(np.maximum(count, 1e-9) / trials / prob)
        for count, prob in outcomes
    )
    return np.where(successes > base_rate * trials, llr, 0.0)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(toxic) = 1 AS toxic"))
    )
    class_dfs = valid_labels.where("toxic"), valid_labels.where("NOT toxic")
    toxic_df, clean_df = (
        df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows) for df in class_dfs
    )
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    sample = texts.join(broadcast(toxic_df.union(clean_df)), "doc_id").distinct()
    return sample.selectExpr("text", "toxic", "xxhash64(doc_id, text) AS draw")


def _take_texts_within_budget(
    batches: Iterator[pa.RecordBatch], max_chars: int
) -> tuple[list[str], list[bool]]:
    """Collect whole texts and their labels, up to `max_chars` characters per class."""
    texts, labels, chars_used = [], [], Counter()
    for batch in rebatch_by_text_size(batches):
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            if chars_used[label] + len(text) <= max_chars:
                chars_used[label] += len(text)
                texts.append(text)
                labels.append(label)
    return texts, labels


def _score_toxic_associations(bags: Iterable[Bag]) -> Counter[str]:
    """Score the association with the toxic label of each word that occurs mostly in toxic bags.

    The score sums the log-likelihood ratios of the word and its highest-scoring stem against the
    base rate. Each ratio is capped at the significance threshold so that frequent insults do not
    dominate rare ones. Stems pool variants that each occur only once in a small sample.
    """
    toxic_counts, total_counts = Counter(), Counter()
    for words, is_toxic, weight in bags:
        for word in words:
            total_counts[word] += weight
            if is_toxic:
                toxic_counts[word] += weight
    base_rate = (toxic_counts.total() + 1) / (total_counts.total() + 2)
    llr_threshold = math.log((len(total_counts) + 1) / _FAMILYWISE_ERROR_RATE)
    candidates = [
        word for word in toxic_counts if 2 * toxic_counts[word] > total_counts[word]
    ]

    stem_toxic, stem_total = Counter(), Counter()
    candidate_stems = set(chain.from_iterable(map(_extract_stems, candidates)))
    for word, count in total_counts.items():
        for stem in _extract_stems(word) & candidate_stems:
            stem_toxic[stem] += toxic_counts[word]
            stem_total[stem] += count

    def compute_llrs(
        keys: Collection[str], successes: Counter, trials: Counter
    ) -> dict[str, float]:
        counts = (
            np.array([counter[key] for key in keys], float)
            for counter in (successes, trials)
        )
        return dict(
            zip(
                keys,
                np.minimum(_log_likelihood_ratio(*counts, base_rate), llr_threshold)
                .round(6)
                .tolist(),
            )
        )

    word_llrs = compute_llrs(candidates, toxic_counts, total_counts)
    stem_llrs = compute_llrs(candidate_stems, stem_toxic, stem_total)
    return Counter(
        {
            w: llr + max(map(stem_llrs.get, _extract_stems(w)))
            for w, llr in word_llrs.items()
        }
    )


def _extract_stems(word: str) -> set[str]:
    padded = f" {word} "
    starts = range(max(1, len(padded) - _STEM_LENGTH + 1))
    return {padded[start : start + _STEM_LENGTH] for start in starts}


def _top_scoring_keys(scores: dict[str, float]) -> list[str]:
    threshold = 0.8 * max(scores.values(), default=0)
    return [key for key, value in scores.items() if value > threshold]


def _batch_texts(texts: Sequence[str]) -> Iterator[tuple[int, Sequence[str]]]:
    """Yield `(start index, batch)` pairs of whole texts, sized to bound worker memory."""
    batch_ids = (
        sizes_to_offsets([len(text) + 1 for text in texts])[:-1] // _CHARS_PER_BATCH
    )
    starts = np.flatnonzero(run_start_mask(batch_ids)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield start, texts[start:end]
