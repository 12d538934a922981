"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import table

# Null, empty, whitespace-only, duplicate, special-character and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "same text",
    "same text",
    "it's Ünïcödé: 中文, 🚗, e\u0301, \x00, \x1c and a\u00a0b\r\n",
    " ".join(f"w{i % 9973}" for i in range(60_000)),
    "a" * 30_000,
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], *conflicting_cols: str
) -> DataFrame:
    """Build documents numbered from 0, adding each of `conflicting_cols` with the value 'mine'."""
    return rows_as_documents(spark, enumerate(texts), *conflicting_cols)


def rows_as_documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_cols: str
) -> DataFrame:
    docs_df = table(spark, "doc_id bigint, text string", rows)
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in conflicting_cols)
    )


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random replacements, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


def split(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()


def are_similar(a: set, b: set, min_jaccard_percent: int = 80) -> bool:
    intersection_size = len(a & b)
    return bool(a) and 100 * intersection_size >= min_jaccard_percent * (
        len(a) + len(b) - intersection_size
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
