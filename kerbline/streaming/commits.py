"""Write streaming micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.sinks.store import Store

Trigger = dict[str, object] | None


def start_stream(
    stream: DataFrame,
    store: Store,
    job_name: str,
    commit_batch: Callable[[DataFrame, dict], object],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start or resume a stream that passes each micro-batch and commit metadata to `commit_batch`.

    `commit_batch` must write all its changes and that metadata in one transaction. Spark replays an
    in-flight batch after a restart, and the metadata shows whether it was already committed. The
    checkpoint is kept in the store. `trigger` holds arguments for `DataStreamWriter.trigger`; by
    default the stream processes all available data and stops.
    """
    last_batch_key = f"{job_name}_last_batch"

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        if store.note(last_batch_key) != batch_id:
            commit_batch(batch, {last_batch_key: batch_id})

    return (
        stream.writeStream.foreachBatch(commit_once)
        .option("checkpointLocation", f"{store.folder}/_checkpoints/{job_name}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
