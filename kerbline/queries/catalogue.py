"""Registry of the predefined jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries import (
    loads,
    places,
    quality,
    reports,
    safety,
    scans,
    steps,
    storage,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name and ordered by topic."""
    return {
        name: job
        for module in (
            loads,
            reports,
            scans,
            storage,
            quality,
            places,
            safety,
            streams,
            steps,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
