"""Backfill a streaming job from a stored table."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.operators.ordering import split_into_ranges
from kerbline.session import (
    create_scratch_dir,
    get_shuffle_partitions,
    get_max_task_rows,
)


def replay(
    start_query: Callable[..., StreamingQuery],
    *tables: tuple[DataFrame, str],
    num_chunks: int = 3,
) -> None:
    """Replay tables through a streaming job in chunks, splitting each on its ordering column.

    `start_query` receives one file stream per table. The query restarts from its checkpoint for
    each chunk and runs until it has caught up, so chunks are processed in order. `num_chunks` is
    increased if a chunk would exceed the per-task row limit times the number of shuffle partitions.
    """
    spark = tables[0][0].sparkSession
    max_chunk_rows = get_max_task_rows(spark) * get_shuffle_partitions(spark)
    num_chunks = max(
        num_chunks, *(math.ceil(df.count() / max_chunk_rows) for df, _ in tables)
    )
    landing_dirs = [create_scratch_dir(spark, "landing") for _ in tables]
    streams = [
        spark.readStream.schema(df.schema).parquet(landing_dir)
        for (df, _), landing_dir in zip(tables, landing_dirs)
    ]
    for chunks in zip(
        *(split_into_ranges(df, order_col, num_chunks) for df, order_col in tables)
    ):
        for df, landing_dir in zip(chunks, landing_dirs):
            df.write.mode("append").parquet(landing_dir)
        start_query(*streams).awaitTermination()
