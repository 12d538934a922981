"""Exact token counts at every prefix of a text, and the length questions that they answer.

The counts are computed once (`prefix_bpe`), without a shuffle. Totals, truncation and budgets are
then built-in expressions over them, and nothing is encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    greatest,
    least,
    lit,
    reverse,
    size,
    substring,
    transform,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from kerbline.llm.arrays import list_array, sizes_to_offsets, rebatch_by_text_size
from kerbline.llm.frames import boxed, unnest_row
from kerbline.llm.prefix_bpe import TextTokenCounter


def with_prefix_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add `prefix_tokens`: element `i` is the token count of the first `i` code points of `text`.

    Each count is what the tokenizer gives for that prefix alone, without added special tokens; a
    special token's string in the text is one token. Null and empty texts get `[0]`. Every row is
    counted by itself, so repeated rows stay; an input column named `prefix_tokens` is replaced.
    An empty table gives no rows. Time is linear in a text's length, but quadratic in the number of
    combining marks that are piled on one letter, if normalising changes them.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TextTokenCounter(definition)
        for batch in rebatch_by_text_size(batches):
            counts = counter.prefix_counts(batch["text"].fill_null("").to_pylist())
            lists = list_array(
                sizes_to_offsets(list(map(len, counts))), np.concatenate(counts)
            )
            yield pa.record_batch({"row": batch["row"], "prefix_tokens": lists})
        counter.forget()

    rows = boxed(docs)
    schema = StructType([rows.schema["row"]]).add(
        "prefix_tokens", ArrayType(IntegerType())
    )
    return unnest_row(
        rows.mapInArrow(count, schema), prefix_tokens=col("prefix_tokens")
    )


def total_tokens(prefix_tokens: Column) -> Column:
    """The tokens of the whole text."""
    return element_at(prefix_tokens, -1).cast("long")


def tokens_up_to(prefix_tokens: Column, length: Column | int) -> Column:
    """The tokens that remain if the text is cut to `length` code points."""
    at = least(greatest(lit(length), lit(0)), size(prefix_tokens) - 1)
    return prefix_tokens[at.cast("int")].cast("long")


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """The code points of the longest prefix with at most `budget` tokens; 0 if that is negative.

    A longer prefix can have fewer tokens, so the search runs from the end.
    """
    fits = transform(prefix_tokens, lambda count, at: (count <= budget) | (at == 0))
    return (size(prefix_tokens) - array_position(reverse(fits), True)).cast("int")


def truncate(text: Column, prefix_tokens: Column, budget: Column | int) -> Column:
    """The longest prefix of `text` with at most `budget` tokens."""
    return substring(text, lit(1), max_prefix_length(prefix_tokens, budget))
