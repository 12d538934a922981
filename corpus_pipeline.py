"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Every stage takes `(spark, docs, data_dir)`. All but the last preserve the columns of `docs`. Nulls,
duplicate rows and empty tables are handled as documented by the underlying operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from kerbline.llm import jaccard_join, line_dedup, queries
from kerbline.llm.frames import (
    WORD_PATTERN,
    boxed,
    set_default_arrow_batch_size,
    unnest_row,
)
from kerbline.session import materialize_as_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the `labels` table in `data_dir`."""
    labels_df = queries.table(spark, data_dir, "labels")
    scored_df = queries.with_toxicity_score(boxed(docs, "doc_id", "text"), labels_df)
    return unnest_row(scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their words."""
    set_default_arrow_batch_size(spark)
    deduped_df = line_dedup.remove_similar_lines(boxed(docs, "doc_id", "text"))
    text = col("text")
    is_unchanged = col("removed_lines") == 0
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length(text)
        )
    return unnest_row(
        deduped_df.filter(is_unchanged | text.rlike(WORD_PATTERN)), **updates
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    set_default_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the standard source mix, in schedule order."""
    return queries.standard_mix(docs).repeat_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and of the decoded text."""
    return queries.tokenize_documents(docs, keep_order=True)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, materializing intermediate results.

    The source mix is not materialized, because reading a table back does not preserve row order.
    """
    docs = queries.table(spark, data_dir, "documents")
    *filter_stages, (_, mix), (_, encode) = STAGES
    for _, stage in filter_stages:
        docs = materialize_as_table(stage(spark, docs, data_dir))
    return encode(spark, mix(spark, docs, data_dir), data_dir)
