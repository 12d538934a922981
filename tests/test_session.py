"""Tests for shared scratch directories, lineage truncation and concurrent steps."""

from __future__ import annotations

import threading
from types import SimpleNamespace

import pytest

from kerbline.session import (
    materialize_with_metrics,
    run_concurrently,
    create_scratch_dir,
    get_checkpoint_dir,
)


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///c/"}))
        == "hdfs:///c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_cluster_session({}))


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (create_scratch_dir(spark, "test") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(get_checkpoint_dir(spark))


def test_materialized_dataframe_does_not_reread_source(spark, tmp_path):
    source_path = tmp_path / "lines.txt"
    source_path.write_text("a\nb\n")
    lines_df, metrics = materialize_with_metrics(
        spark.read.text(str(source_path)), size="count(*)"
    )
    source_path.write_text("c\n")
    assert (metrics, [row.value for row in lines_df.collect()]) == (
        {"size": 2},
        ["a", "b"],
    )


def test_steps_run_concurrently_and_inherit_job_description(spark):
    barrier = threading.Barrier(2, timeout=30)

    def step():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.job.description")

    spark.sparkContext.setJobDescription("nightly")
    try:
        assert run_concurrently(spark, step, step) == ["nightly", "nightly"]
    finally:
        spark.sparkContext.setJobDescription(None)
