"""Flat-map rows with a Python function, for formats that Spark cannot decode natively."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RECORDS_PER_BATCH = 5_000


def flat_map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the `input_cols` of each row and emit one row per tuple it yields.

    The tuples populate the columns of `schema`, and all non-input columns are passed through.
    Output batch size is bounded regardless of how many records one input row produces.
    """
    passthrough_schema = StructType(
        [field for field in df.schema if field.name not in input_cols]
    )
    record_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(record_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                (row_index, *record)
                for row_index in range(batch.num_rows)
                for record in func(
                    *(batch[name][row_index].as_py() for name in input_cols)
                )
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                row_indices, *values = zip(*chunk)
                take_indices = pa.array(row_indices)
                columns = [
                    batch[name].take(take_indices) for name in passthrough_schema.names
                ]
                columns += [
                    pa.array(v, field.type) for v, field in zip(values, arrow_schema)
                ]
                yield pa.record_batch(
                    columns, names=passthrough_schema.names + record_schema.names
                )

    return df.mapInArrow(
        flat_map_batches, StructType(passthrough_schema.fields + record_schema.fields)
    )
