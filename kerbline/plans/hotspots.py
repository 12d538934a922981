"""Crash hotspot analysis: grid cells, black spots, camera sites, cluster centres and addresses."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from kerbline.functions.text import is_filled
from kerbline.operators.centres import weighted_k_means
from kerbline.operators.components import connected_components
from kerbline.operators.containment import PolygonIndex
from kerbline.operators.proximity import POSITION_COLUMNS
from kerbline.operators.skew import salted_join
from kerbline.operators.summaries import top_k
from kerbline.plans.cleaning import filter_valid_positions, with_position
from kerbline.session import materialize, materialize_with_metrics

CELLS_PER_DEGREE = 256
MAP_CELL_KEYS = ["cell_x", "cell_y"]

# Exceeds the number of grid rows on the globe, so x * _CELL_KEY_STRIDE + y sorts by x, then y.
_CELL_KEY_STRIDE = 2**20

# Two sites cover a common cell only if one lies in the other's 5 x 5 neighbourhood.
_OVERLAPPING_SITES = 25


def count_rows_per_cell(staged_df: DataFrame, count_col: str = "crashes") -> DataFrame:
    """Count the rows with valid coordinates in each non-empty grid cell, as `count_col`."""
    return (
        filter_valid_positions(staged_df)
        .groupBy(
            expr(f"floor({CELLS_PER_DEGREE} * longitude) AS cell_x"),
            expr(f"floor({CELLS_PER_DEGREE} * latitude) AS cell_y"),
        )
        .agg(expr(f"count(*) AS {count_col}"))
    )


def _explode_to_neighbours(cells: DataFrame) -> DataFrame:
    """Explode each row to its 3 x 3 neighbourhood; `from_x`, `from_y` identify the source cell."""
    return (
        cells.withColumnsRenamed({"cell_x": "from_x", "cell_y": "from_y"})
        .selectExpr("*", "explode(sequence(from_x - 1, from_x + 1)) AS cell_x")
        .selectExpr("*", "explode(sequence(from_y - 1, from_y + 1)) AS cell_y")
        .selectExpr("*", "cell_x = from_x AND cell_y = from_y AS is_own")
    )


def grid_hotspot_scores(crashes: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic of each non-empty cell over its non-empty neighbours."""
    cells, metrics = materialize_with_metrics(
        count_rows_per_cell(crashes),
        n="count(*)",
        mean="avg(crashes)",
        spread="stddev_pop(crashes)",
    )
    n = metrics["n"]
    mean = metrics["mean"] or 0
    stddev = metrics["spread"] or 0
    z_score = f"""try_divide(
        near_crashes - {mean}D * near_cells,
        {stddev}D * sqrt(try_divide({n}L * near_cells - near_cells * near_cells, {n}L - 1)))"""
    return (
        _explode_to_neighbours(cells)
        .groupBy(MAP_CELL_KEYS)
        .agg(
            expr("sum(crashes) FILTER (WHERE is_own) AS crashes"),
            expr("count(*) AS near_cells"),
            expr("sum(crashes) AS near_crashes"),
        )
        .filter("crashes IS NOT NULL")
        .selectExpr("*", f"{z_score} AS z_score")
    )


def crash_blackspot_clusters(crashes: DataFrame) -> DataFrame:
    """Cluster adjacent cells with above-average crash counts using connected components."""
    cells, metrics = materialize_with_metrics(
        count_rows_per_cell(crashes),
        cells="count(*)",
        crashes="coalesce(sum(crashes), 0)",
    )
    dense_cells = cells.filter(
        col("crashes") > metrics["crashes"] // max(metrics["cells"], 1)
    )
    dense_cells = dense_cells.selectExpr(
        "*", f"cell_x * {_CELL_KEY_STRIDE} + cell_y AS node"
    )
    edges = _explode_to_neighbours(
        dense_cells.selectExpr(*MAP_CELL_KEYS, "node AS a")
    ).join(dense_cells.selectExpr(*MAP_CELL_KEYS, "node AS b"), MAP_CELL_KEYS)
    members = dense_cells.join(connected_components(edges), "node", "left").selectExpr(
        *MAP_CELL_KEYS, "crashes", "node", "coalesce(component, node) AS cluster"
    )
    clusters = members.groupBy("cluster").agg(
        expr("min_by(cell_x, node) AS cluster_x"),
        expr("min_by(cell_y, node) AS cluster_y"),
        expr("count(*) AS cluster_cells"),
        expr("sum(crashes) AS cluster_crashes"),
    )
    labelled_cells = salted_join(
        members, clusters, ["cluster"], lookup_rows=metrics["cells"]
    )
    return labelled_cells.drop("cluster", "node")


def propose_camera_sites(
    crashes: DataFrame, violations: DataFrame, num_sites: int = 10
) -> DataFrame:
    """Greedily select the cells whose 3 x 3 neighbourhoods cover the most uncovered crashes.

    Each selection lowers the marginal gain of at most 25 candidates, so every selected site is in
    the initial top 25 * `num_sites`. Searching only those candidates gives the exact greedy result
    with a single pass over the crashes.
    """
    candidates = (
        _explode_to_neighbours(count_rows_per_cell(crashes))
        .groupBy(MAP_CELL_KEYS)
        .agg(
            expr("bool_or(is_own) AS occupied"),
            expr("sum(crashes) AS gain"),
            expr("collect_list(struct(from_x, from_y, crashes)) AS square"),
        )
        .filter("occupied")
        .orderBy(desc("gain"), *MAP_CELL_KEYS)
        .take(_OVERLAPPING_SITES * num_sites)
    )
    columns = ["pick_no", *MAP_CELL_KEYS, "new_crashes", "covered_crashes"]
    site_records = [
        dict(zip(columns, site)) for site in _pick_greedily(candidates, num_sites)
    ]
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    selected_sites = crashes.sparkSession.createDataFrame(
        pa.Table.from_pylist(site_records, schema)
    )
    camera_coverage = (
        _explode_to_neighbours(count_rows_per_cell(violations, "sightings"))
        .groupBy(MAP_CELL_KEYS)
        .count()
    )
    sites_with_coverage = selected_sites.join(camera_coverage, MAP_CELL_KEYS, "left")
    return sites_with_coverage.selectExpr(*columns, "count IS NOT NULL AS has_camera")


def _pick_greedily(candidates: list[Row], num_sites: int) -> Iterator[tuple[int, ...]]:
    uncovered = {(row.cell_x, row.cell_y): set(row.square) for row in candidates}
    covered_crashes = 0
    for pick_no in range(1, num_sites + 1):
        gains = {
            site: sum(cell.crashes for cell in cells)
            for site, cells in uncovered.items()
        }
        if not any(gains.values()):
            return
        best_site = max(sorted(gains), key=gains.get)
        covered_crashes += gains[best_site]
        yield pick_no, *best_site, gains[best_site], covered_crashes
        uncovered = {
            site: cells - uncovered[best_site] for site, cells in uncovered.items()
        }


def crash_cluster_centres(
    crashes: DataFrame, areas: PolygonIndex, k: int = 10
) -> DataFrame:
    """Run k-means on crashes inside the city, seeded from the `k` areas with the most crashes."""
    position_counts = (
        with_position(crashes.select(POSITION_COLUMNS))
        .groupBy(POSITION_COLUMNS)
        .count()
    )
    points = materialize(
        areas.locate(position_counts, seq="poly_seq")
        .filter("poly_seq IS NOT NULL")
        .selectExpr("longitude AS x", "latitude AS y", "count AS weight", "poly_seq")
    )
    top_areas = (
        points.groupBy("poly_seq")
        .agg(
            expr("sum(weight) AS total"),
            expr("sum(weight * x) / sum(weight) AS x"),
            expr("sum(weight * y) / sum(weight) AS y"),
        )
        .orderBy(desc("total"), "poly_seq")
        .take(k)
    )
    centres = weighted_k_means(
        points, k, start=[(area.x, area.y) for area in top_areas]
    )
    return centres.toDF("centre_no", *POSITION_COLUMNS, "crashes", "squared_distance")


def top_crash_addresses(crashes: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` street addresses with the most crashes.

    The counts are exact: a city has far fewer addresses than crashes, so partial aggregation
    leaves little to shuffle and an approximate sketch would save very little.
    """
    address_cols = ["street_no", "street_direction", "street_name"]
    counts = (
        crashes.filter(is_filled(*address_cols))
        .groupBy(address_cols)
        .agg(expr("count(*) AS crashes"))
    )
    total = counts.agg(F.sum("crashes")).scalar()
    return top_k(counts, "crashes", k, address_cols).withColumn("total_rows", total)
