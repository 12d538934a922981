"""Test prefix token counts against encoding every prefix with the tokenizers library."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, explode, lit
from tokenizers import Tokenizer

from kerbline.llm import queries, token_counts
from kerbline.llm.prefix_bpe import TextTokenCounter
from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def count(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_tokenizers_library(tokenizer_file, count):
    counter = TextTokenCounter(tokenizer_file.read_text(encoding="utf-8"))
    rng = random.Random(0)
    alphabet = [
        *"ab e'rlvsT.,!<|>=1\n\t\r\x00\x1cİΣßéǅ中🚗",
        "'re",
        "'LL",
        "<|endoftext|>",
        "the",
    ]
    # Combining marks, jamo and symbols that Unicode normalisation composes, decomposes or replaces.
    alphabet += "\u0301\u0327\u0338\u1100\u1161\u11a8\u00a0\u212b\u0958\u200d"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(2000)]
    texts += [
        "".join(rng.choices(letters, k=20))
        for letters in ("a", "ha", "!.", "etaons") * 50
    ]
    decomposed = [
        "e\u0301",
        "c\u0327\u0301",
        "=\u0338",
        "\u1100\u1161",
        "the",
        "'r",
        "'",
        "!!!",
        "1",
    ]
    texts += ["".join(rng.choices(decomposed, k=12)) for _ in range(300)]
    texts += [f"a{chr(code_point)}b." for code_point in range(0x250)]
    for text, counts in zip(texts, counter.prefix_counts(texts)):
        assert counts.tolist() == [
            count(text[:end]) for end in range(len(text) + 1)
        ], ascii(text)


def test_long_decomposed_word_takes_linear_work(tokenizer_file, count, monkeypatch):
    counter = TextTokenCounter(tokenizer_file.read_text(encoding="utf-8"))
    text = "e\u0301" * 3000
    split, lengths = counter._split, []
    monkeypatch.setattr(
        counter,
        "_split",
        lambda normalised: lengths.append(len(normalised)) or split(normalised),
    )
    (counts,) = counter.prefix_counts([text])
    assert counts[-2:].tolist() == [count(text[:-1]), count(text)] and sum(
        lengths
    ) < 10 * len(text)


def test_handles_edge_case_rows(spark, tokenizer_file, count):
    docs = documents(spark, EDGE_CASE_TEXTS, "prefix_tokens", "row")
    result = token_counts.with_prefix_tokens(docs, tokenizer_file)
    totals = result.select(
        "doc_id", "row", token_counts.total_tokens(col("prefix_tokens"))
    )
    assert_same_rows(
        totals, [(i, "mine", count(text)) for i, text in enumerate(EDGE_CASE_TEXTS)]
    )


def test_truncation_keeps_longest_prefix_within_token_limit(
    spark, tokenizer_file, count
):
    text = "Unbelievably, they're photographers!"
    limits = range(-1, 45)
    docs_with_counts = token_counts.with_prefix_tokens(
        documents(spark, [text]), tokenizer_file
    )
    prefix_tokens = col("prefix_tokens")
    limit = col("limit")
    result = docs_with_counts.withColumn("limit", explode(lit(list(limits)))).select(
        token_counts.truncate(col("text"), prefix_tokens, limit),
        token_counts.tokens_up_to(prefix_tokens, limit),
    )

    def find_longest_prefix(max_tokens: int) -> str:
        prefixes = (
            text[:end]
            for end in range(len(text) + 1)
            if count(text[:end]) <= max_tokens
        )
        return max(prefixes, default="")

    assert_same_rows(
        result, [(find_longest_prefix(n), count(text[: max(n, 0)])) for n in limits]
    )


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TextTokenCounter(
            queries.tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
        )


def test_full_corpus_token_counts_match_reference(spark, data_dir, count):
    expected = []
    for doc in brute_force.read_rows(data_dir, "documents"):
        n_bytes = len((doc["text"] or "").encode())
        n_tokens = count(doc["text"])
        expected.append((doc["doc_id"], n_bytes, n_tokens, n_tokens > 2048))
    assert_same_rows(
        queries.document_token_counts(spark, data_dir).drop("fitting_chars"), expected
    )
