"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["doc", "version"]

_FIRST_SURROGATE_ID = 2**63 - 2**60
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda.

    The finish function of an empty aggregate binds the value without building or copying anything.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def document_key() -> list[Column]:
    """Return the non-null `doc` and `version` columns that identify and order documents.

    Rows with a null id sort last. Rows with null or duplicate ids are distinguished by a text hash.
    """
    surrogate_id = _FIRST_SURROGATE_ID + shiftrightunsigned(xxhash64("text"), 4)
    doc = coalesce(col("doc_id").cast("long"), surrogate_id)
    return [doc.alias("doc"), F.hash("text").alias("version")]


def boxed(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in a `row` struct so their names cannot collide with `extra_cols`."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unnest_row(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and add `results`, replacing any columns of the same name."""
    columns = {name: col("row")[name] for name in df.schema["row"].dataType.names}
    columns = {
        name.lower() if name.lower() in results else name: c
        for name, c in columns.items()
    }
    return df.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction to avoid rounding errors at the boundary."""
    if not 0.001 <= threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be from 0.001 to 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(10_000)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a size.

    Spark keeps several off-heap copies of each batch, and its default batch size is much larger.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
