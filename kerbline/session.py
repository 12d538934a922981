"""Session configuration, scratch directories and checkpointing helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

TASK_ROWS = "spark.kerbline.taskRows"
BROADCAST_ROWS = "spark.kerbline.broadcastRows"
LOOKUP_KEYS = "spark.kerbline.lookupKeys"
PART_BYTES = "spark.kerbline.partBytes"


def build_session(
    app_name: str = "kerbline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any other session gives the same results."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        # Narrow rows compress well, so even a small shuffle can keep all cores busy.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows or polygon edges to broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS, "1000000"))


def get_max_lookup_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys to collect and push down to Parquet as an IN filter."""
    return min(int(spark.conf.get(LOOKUP_KEYS, "2500")), get_max_broadcast_rows(spark))


def get_part_bytes(spark: SparkSession) -> int:
    """Return the target split size, in bytes per task, for parsing large files."""
    return int(spark.conf.get(PART_BYTES, str(16 * 2**20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `max_rows`, a known upper bound on row count, is within the limit."""
    return broadcast(df) if max_rows <= get_max_broadcast_rows(df.sparkSession) else df


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return sc.getCheckpointDir()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/kerbline-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, which survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def materialize_as_table(
    df: DataFrame, options: dict[str, str] | None = None
) -> DataFrame:
    """Write `df` to compressed Parquet on shared storage and read it back.

    The result survives executor loss like a checkpoint, and also supports pruning and cheap counts.
    `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    df.write.options(**options or {}).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def observe_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates that are computed during the first action on the result."""
    observation = Observation()
    metric_cols = [
        expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()
    ]
    return df.observe(observation, *metric_cols), observation


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the SQL aggregates in `metrics` in the same pass."""
    df, observation = observe_metrics(df, **metrics)
    return materialize(df), observation.get


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism only if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
