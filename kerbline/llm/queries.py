"""Predefined corpus jobs that take `(spark, data_dir)` and process a full table from `data_dir`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, size, when, zeroifnull

from kerbline.llm import (
    byte_bpe,
    chat_format,
    jaccard_join,
    lexical_search,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    prefix_trie,
    quality,
    token_counts,
    toxicity,
    url_filter,
)
from kerbline.llm.frames import set_default_arrow_batch_size
from kerbline.session import ensure_min_parallelism

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
# Hold out a quarter of the labelled documents from training to measure accuracy.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)

# DuckDB SQL for the first five columns of `conversation_digests`.
CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS whole,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS replies
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256,
    length(replies) AS loss_chars, sha256(replies) AS loss_sha256
FROM joined
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def with_toxicity_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a toxicity `score` from a model trained on the labelled documents outside the holdout."""
    set_default_arrow_batch_size(docs.sparkSession)
    return toxicity.score(
        ensure_min_parallelism(docs),
        toxicity.train(docs, labels.filter(f"NOT ({HOLDOUT_PREDICATE})")),
    )


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus: round-robin source weights 3, 1, 2 and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2
    )


def tokenize_documents(docs: DataFrame, keep_order: bool = False) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256 digests of the packed and decoded ids, and `token_ids`.

    Unless `keep_order` is set, input with too few partitions is repartitioned across all cores.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    vocabulary = byte_bpe.Vocabulary.from_rank_file(tokenizer_file(BYTE_VOCABULARY))
    texts = docs.select("doc_id", "text")
    token_ids = col("token_ids")
    texts = texts if keep_order else ensure_min_parallelism(texts)
    return byte_bpe.encode(texts, vocabulary, keep_text=False).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(byte_bpe.pack_ids(token_ids, vocabulary), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
        token_ids,
    )


def trie_summary(turns: DataFrame, forks: DataFrame | None = None) -> DataFrame:
    """Return each trie node with its counts and a digest of the conversations that end there."""
    trie = prefix_trie.build_trie(turns, forks)
    return prefix_trie.with_end_digests(trie).drop("turn_conv_id", "turn_no")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_toxicity_score(docs, table(spark, data_dir, "labels")).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}) AS predicted",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are near duplicates of an earlier corpus line."""
    set_default_arrow_batch_size(spark)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_similar_lines(docs)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of linked documents."""
    set_default_arrow_batch_size(spark)
    classes = jaccard_join.near_duplicate_classes(table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(table(spark, data_dir, "documents")).drop("token_ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, its failed rules and whether it is kept."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.apply_quality_rules(ensure_min_parallelism(docs)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "arrays_overlap(failed_rules, array('too_short', 'repeated_passages')) AS base_failed",
        *("kept", "failed_rules"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes, tokens and the code points that fit in the context window."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    prefix_tokens = col("prefix_tokens")
    n_tokens = token_counts.total_tokens(prefix_tokens)
    truncated_length = when(
        n_tokens > CONTEXT_TOKENS,
        token_counts.max_prefix_length(prefix_tokens, CONTEXT_TOKENS),
    )
    return token_counts.with_prefix_tokens(
        ensure_min_parallelism(docs), tokenizer_file(WORD_TOKENIZER)
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
        truncated_length.otherwise(size(prefix_tokens) - 1).alias("fitting_chars"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's usage in the standard mix: words taken, first slot and target."""
    usage = standard_mix(table(spark, data_dir, "documents")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by a model trained on the pages."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    lexicon = url_filter.ranked_words(tokenizer_file(WORD_TOKENIZER))
    verdicts = url_filter.classify_crawl(pages, URL_RULES, lexicon=lexicon)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "block_score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item by lexical search."""
    set_default_arrow_batch_size(spark)
    docs = table(spark, data_dir, "documents")
    items = table(spark, data_dir, "benchmark")
    return lexical_search.search(docs, items, k=50, k1=2.0, b=0.5)


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (4-word shingles) and whether it is kept."""
    set_default_arrow_batch_size(spark)
    docs = table(spark, data_dir, "documents")
    return near_dedup.near_duplicate_components(docs, threshold=0.8, shingle_words=4)


def conversation_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including `extra_turns`, and compute digests from the output."""
    turns = table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    turns = turns if extra_turns is None else turns.union(extra_turns)
    return chat_format.audit_formatted_conversations(
        chat_format.format_conversations(turns)
    )
