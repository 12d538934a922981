"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import itertools
import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from kerbline.llm import byte_bpe, queries
from tests import brute_force
from tests.builders import table
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_physical_plan

GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.from_rank_file(
        queries.tokenizer_file(queries.BYTE_VOCABULARY)
    )


def build_reference_encoder(vocabulary: byte_bpe.Vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=GPT2_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_BLOCK_WORDS", 50)
    monkeypatch.setattr("kerbline.llm.arrays._SLICE_BYTES", 500)
    rng = random.Random(0)
    alphabet = [*"ab e'1.\n\té中🚗\x85\x1f\u088f", "'ll", "  ", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(300)
    ]
    texts += ["".join(rng.choices("etaoin", k=size)) for size in (255, 256, 257, 5000)]
    docs_df = documents(spark, texts, "token_ids", "row", "known").coalesce(1)
    encoded_df = byte_bpe.encode(docs_df, vocabulary)
    reference_encode = build_reference_encoder(vocabulary)
    decoded_col = byte_bpe.decode(col("token_ids"), vocabulary)
    result_df = encoded_df.select("doc_id", "known", "token_ids", decoded_col)
    expected = [
        (i, "mine", reference_encode(t or ""), (t or "").encode())
        for i, t in enumerate(texts)
    ]
    assert_same_rows(result_df, expected)
    assert "+- Exchange" not in get_physical_plan(result_df)


def test_arbitrary_merge_ranks_match_tiktoken(spark):
    rng = random.Random(1)
    tokens = [
        "".join(rng.choices("ab", k=rng.randrange(2, 6))).encode() for _ in range(40)
    ]
    ranked_tokens = dict.fromkeys([*tokens, *(bytes([byte]) for byte in range(256))])
    vocabulary = byte_bpe.Vocabulary(
        {token: rank for rank, token in enumerate(ranked_tokens)}
    )
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(12)] * 20 + [300]]
    encoded_df = byte_bpe.encode(documents(spark, texts), vocabulary).drop("text")
    assert_same_rows(
        encoded_df, enumerate(map(build_reference_encoder(vocabulary), texts))
    )


def test_unicode_character_classes_match_tiktoken():
    # "'s" is one token only if pre-tokenization doesn't attach "'" to the preceding character.
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"'s": 256}
    vocabulary = byte_bpe.Vocabulary(ranks)
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in [*range(0xD800), *range(0xE000, 0x110000)]
    )
    (words,) = (
        vocabulary.split(pa.array([text])).cast(pa.list_(pa.binary())).to_pylist()
    )
    token_ids = [
        token_id for word in words for token_id in ([256] if word == b"'s" else word)
    ]
    assert pa.array(token_ids).equals(
        pa.array(build_reference_encoder(vocabulary)(text))
    )


def test_pretokenization_matches_regex_for_all_short_texts(vocabulary):
    texts = [
        "".join(text)
        for n in range(6)
        for text in itertools.product(" \n'slré1.", repeat=n)
    ]
    texts += ["'re'vex'm'd't'r", "e'v", "e'S\u2003 中🚗  ", None]
    regex_vocabulary = byte_bpe.Vocabulary(vocabulary.ranks, GPT2_PATTERN)
    for batch in (texts, texts[::-1], [], [None], [" "]):
        expected = [regex.findall(GPT2_PATTERN, text or "") for text in batch]
        assert vocabulary.split(pa.array(batch, pa.string())).to_pylist() == expected
        assert (
            regex_vocabulary.split(pa.array(batch, pa.string())).to_pylist() == expected
        )


def test_block_is_exploded_in_chunks_with_shared_word_list(spark, vocabulary):
    texts = [f" qzx{letter} vrk" * 50_000 for letter in "abcdef"]
    batch = pa.record_batch({"row": range(len(texts)), "text": texts})
    rank_bounds = byte_bpe._compute_pair_rank_bounds(vocabulary.ranks)
    (block,) = filter(len, byte_bpe._build_blocks(vocabulary, rank_bounds, [batch]))
    assert ([len(chunk) for chunk in block["parts"][0]], len(block["words"][0])) == (
        [3, 2, 1],
        7,
    )
    encoded_df = byte_bpe.encode(
        documents(spark, texts).coalesce(1), vocabulary, keep_text=False
    )
    assert_same_rows(
        encoded_df, enumerate(map(build_reference_encoder(vocabulary), texts))
    )
    assert "+- Generate explode" in get_physical_plan(encoded_df)


def test_initial_boundaries_exclude_guaranteed_merges():
    rank_bounds = byte_bpe._compute_pair_rank_bounds(
        {b"ab": 1, b"bc": 2, b"xcd": 3, b"cd": 4, b"aa": 5}
    )
    words = pa.array([b"abcab", b"cd", b"xcd", b"aaa", b"a", b"b"])
    expected = [[1, 3, 4, 6], [1, 2, 3], [1, 2, 3, 4], [1, 3, 4], [1, 2], [1, 2]]
    assert byte_bpe._find_initial_boundaries(words, rank_bounds).to_pylist() == expected


@pytest.mark.parametrize("disorder", [1, 2, 100])
def test_applying_guaranteed_merges_first_preserves_token_ids(spark, disorder):
    rng = random.Random(disorder)
    tokens = [
        "".join(rng.choices("abcd", k=rng.randrange(2, 6))).encode() for _ in range(80)
    ]
    tokens.sort(key=lambda token: len(token) + disorder * rng.random())
    ranked_tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *tokens])
    vocabulary = byte_bpe.Vocabulary(
        {token: rank for rank, token in enumerate(ranked_tokens)}
    )
    texts = [
        ".".join(map("".join, itertools.product("abcd", repeat=n))) for n in range(8)
    ]
    encoded_df = byte_bpe.encode(documents(spark, texts), vocabulary, keep_text=False)
    assert_same_rows(
        encoded_df, enumerate(map(build_reference_encoder(vocabulary), texts))
    )


def test_block_without_words_preserves_rows(spark, vocabulary):
    encoded_df = byte_bpe.encode(
        documents(spark, [None, ""]), vocabulary, keep_text=False
    )
    assert_same_rows(encoded_df, [(0, []), (1, [])])


def test_decode_skips_unknown_token_ids(spark, vocabulary):
    ids_df = table(
        spark,
        "ids array<int>",
        [(None,), ([-1, None, vocabulary.ranks[b"\xff"], 10**6],)],
    )
    assert rows_of(ids_df.select(byte_bpe.decode(col("ids"), vocabulary))) == [
        (None,),
        (b"\xff",),
    ]


def test_document_digests_match_reference(spark, data_dir, vocabulary):
    reference_encode = build_reference_encoder(vocabulary)
    expected = []
    for doc in brute_force.read_rows(data_dir, "documents"):
        token_ids = reference_encode(doc["text"] or "")
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            (doc["text"] or "").encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "4m"
