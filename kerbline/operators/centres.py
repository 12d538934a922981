"""Weighted 2D k-means with custom initial centroids, which MLlib's DataFrame API lacks."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from kerbline.session import run_concurrently

Point = tuple[float, float]

_SUMMARY_CELLS_PER_SIDE = 128
_MAX_ITERATIONS = 300


def weighted_k_means(
    points: DataFrame, k: int, start: list[Point], tolerance: float = 1e-3
) -> DataFrame:
    """Cluster distinct points (`x`, `y`, `weight`). With at most `k` points, each is a centroid.

    Returns `centre_no` (1-based, ordered by x, then y), `x`, `y`, `weight` and `cost`, the weighted
    sum of squared distances. No cluster is empty, each centroid is within `tolerance` of its
    cluster's mean, and the total cost is no higher than that of `start`. Most iterations run on a
    fixed-size grid summary, so only the last few scan the full data.
    """
    extent = points.selectExpr(
        "count(*) AS points", "greatest(max(x) - min(x), max(y) - min(y)) AS side"
    ).first()
    if extent.points <= k:
        centroids = [(point.x, point.y) for point in points.collect()]
    else:
        summary = _aggregate_to_grid(points, extent.side / _SUMMARY_CELLS_PER_SIDE)
        candidates = run_concurrently(
            points.sparkSession,
            lambda: _compute_cluster_stats(points, start).collect(),
            lambda: _compute_cluster_stats(
                points, _fit_centroids_on_grid(summary, start)
            ).collect(),
        )
        best = min(
            candidates, key=lambda clusters: sum(cluster.cost for cluster in clusters)
        )
        centroids = _refine_centroids(points, best, k, tolerance)
    return _compute_cluster_stats(points, centroids).select(
        "centre_no", "x", "y", "weight", "cost"
    )


def _compute_cluster_stats(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Assign points to their nearest centroid and return statistics for each non-empty cluster."""
    distance_exprs = [
        f"""struct((x - {x}D) * (x - {x}D) + (y - {y}D) * (y - {y}D) AS distance,
                   {number}L AS centre_no, {x}D AS centre_x, {y}D AS centre_y)"""
        for number, (x, y) in enumerate(sorted(centroids) or [(0.0, 0.0)], start=1)
    ]
    return (
        points.selectExpr(
            "*", f"inline(array(array_min(array({', '.join(distance_exprs)}))))"
        )
        .groupBy("centre_no", "centre_x", "centre_y")
        .agg(
            expr("sum(weight) AS weight"),
            expr("sum(weight * distance) AS cost"),
            expr("sum(weight * x) / sum(weight) AS mean_x"),
            expr("sum(weight * y) / sum(weight) AS mean_y"),
            expr("max(distance) AS reach"),
            expr("max_by(x, distance) AS far_x"),
            expr("max_by(y, distance) AS far_y"),
        )
        .withColumnsRenamed({"centre_x": "x", "centre_y": "y"})
    )


def _refine_centroids(
    points: DataFrame, clusters: list[Row], k: int, tolerance: float
) -> list[Point]:
    """Run Lloyd's algorithm on all points, reseeding empty clusters at the farthest points."""
    for _ in range(_MAX_ITERATIONS):
        shifts = [math.hypot(c.x - c.mean_x, c.y - c.mean_y) for c in clusters]
        if len(clusters) == k and max(shifts) <= tolerance:
            return [(c.x, c.y) for c in clusters]
        widest = sorted(clusters, key=lambda c: -c.reach)[: k - len(clusters)]
        centroids = [(c.mean_x, c.mean_y) for c in clusters] + [
            (c.far_x, c.far_y) for c in widest
        ]
        clusters = _compute_cluster_stats(points, centroids).collect()
    raise RuntimeError(f"The centres did not settle in {_MAX_ITERATIONS} steps.")


def _aggregate_to_grid(points: DataFrame, cell_size: float) -> np.ndarray:
    cells = points.groupBy(
        expr(f"floor(x / {cell_size}D)"), expr(f"floor(y / {cell_size}D)")
    ).agg(
        expr("sum(weight * x) / sum(weight) AS x"),
        expr("sum(weight * y) / sum(weight) AS y"),
        expr("sum(weight) AS weight"),
    )
    return np.column_stack(cells.select("x", "y", "weight").toArrow().columns)


def _fit_centroids_on_grid(summary: np.ndarray, start: list[Point]) -> list[Point]:
    cells, weights = summary[:, :2], summary[:, 2]
    centroids, assignments = np.array(start), None
    for _ in range(_MAX_ITERATIONS):
        nearest = ((cells[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(nearest, assignments):
            break
        assignments = nearest
        for cluster_id in np.unique(assignments):
            mask = assignments == cluster_id
            centroids[cluster_id] = np.average(
                cells[mask], axis=0, weights=weights[mask]
            )
    return [tuple(centroid) for centroid in centroids.tolist()]
