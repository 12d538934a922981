"""Distance joins: nearest polygon border, nearest site, and all sites within a radius.

Each is an equi-join on grid cells followed by an exact distance check. Spherical joins use a 3D
grid of cubes, which avoids discontinuities at the poles and the antimeridian.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbline.functions.coordinates import EARTH_RADIUS_M, haversine_distance_m
from kerbline.operators.columns import with_columns_no_pushdown
from kerbline.operators.grid import CELL_KEYS, map_edges_to_cells, map_points_to_cells
from kerbline.operators.ordering import first_per_key
from kerbline.operators.skew import salted_join
from kerbline.session import materialize, materialize_with_metrics

POSITION_COLUMNS = ["longitude", "latitude"]
SITE_COLUMNS = ["site_longitude", "site_latitude"]

# The nearest-site search subdivides its cubes until none contains more than this many sites.
_SITES_PER_CUBE = 128
_CUBE_DIVISOR = 4
_MAX_SUBDIVISIONS = 10

# Chord distance from a point to a site: a much cheaper lower bound on the great-circle distance.
_CHORD_DISTANCE_SQL = (
    "sqrt(pow(_x - _site_x, 2) + pow(_y - _site_y, 2) + pow(_z - _site_z, 2))"
)


def find_nearest_border(
    positions: DataFrame, layer: DataFrame, radius: float, tie: float
) -> DataFrame:
    """Find the nearest polygon border for each position that has one within `radius`.

    Returns the position with `poly_seq`, `name` and the planar `distance`. Distances within `tie`
    of the minimum count as ties, which are broken by the lowest `poly_seq`.
    """
    edges, metrics = materialize_with_metrics(
        map_edges_to_cells(layer, finest=radius, level_step=3),
        levels="collect_set(level)",
        size="count(*)",
    )
    point_cells = map_points_to_cells(
        positions.select(POSITION_COLUMNS).toDF("x", "y"), metrics["levels"], radius
    )
    length_squared = "pow(x2 - x1, 2) + pow(y2 - y1, 2)"
    projection_sql = (
        f"try_divide((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1), {length_squared})"
    )
    distance_sql = (
        "sqrt(pow(x - x1 - along * (x2 - x1), 2) + pow(y - y1 - along * (y2 - y1), 2))"
    )
    ties = (
        salted_join(point_cells, edges, CELL_KEYS, lookup_rows=metrics["size"])
        .selectExpr("*", f"greatest(0D, least(1D, {projection_sql})) AS along")
        .groupBy("x", "y", "poly_seq", "name")
        .agg(expr(f"min({distance_sql}) AS distance"))
        .filter(col("distance") <= radius)
        .selectExpr("*", "min(distance) OVER (PARTITION BY x, y) AS least")
        .filter(col("distance") <= col("least") + tie)
    )
    nearest = first_per_key(ties, ["x", "y"], "poly_seq").drop("least")
    return nearest.withColumnsRenamed(dict(zip("xy", POSITION_COLUMNS)))


def join_sites_within_radius(
    points: DataFrame, sites: DataFrame, radius_m: float, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every site within `radius_m`, adding the great-circle `distance`.

    `points` must have `POSITION_COLUMNS` and `sites` must have `SITE_COLUMNS`. Pairs must also
    match on `join_keys`.
    """
    candidates = _join_on_cubes(points, sites, radius_m, join_keys).filter(
        f"{_CHORD_DISTANCE_SQL} <= {radius_m + 1}D"
    )
    return _filter_within_radius(
        candidates.select(*points.columns, *sites.drop(*join_keys).columns), radius_m
    )


def filter_points_by_proximity(
    points: DataFrame,
    sites: DataFrame,
    radius_m: float,
    join_keys: Sequence[str] = (),
    predicate: str = "true",
    how: str = "left_semi",
) -> DataFrame:
    """Keep the points that have a site within `radius_m` satisfying `predicate`.

    Sites match as in `join_sites_within_radius`. Use `how="left_anti"` to keep the unmatched points
    instead. No pairs are produced: the search for each point stops at its first match.
    """
    prefilter = expr(f"({predicate}) AND {_CHORD_DISTANCE_SQL} <= {radius_m + 1}D")
    condition = prefilter & (
        haversine_distance_m(*POSITION_COLUMNS, *SITE_COLUMNS) <= radius_m
    )
    return _join_on_cubes(points, sites, radius_m, join_keys, how, condition).select(
        points.columns
    )


def _join_on_cubes(
    points: DataFrame,
    sites: DataFrame,
    radius_m: float,
    join_keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    sites, metrics = materialize_with_metrics(sites, sites="count(*)")
    point_cubes = _with_cartesian_coordinates(points).withColumn(
        "_cube", _cube_key("_", radius_m)
    )
    site_cubes = _with_cartesian_coordinates(sites, "site_").select(
        "*", _explode_neighbour_cubes(radius_m)
    )
    return salted_join(
        point_cubes,
        site_cubes,
        ["_cube", *join_keys],
        how,
        27 * metrics["sites"],
        condition,
    )


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    point_id: str,
    site_id: str,
    radius_m: float,
    tie_m: float,
) -> DataFrame:
    """Find the nearest site for each point that has one within `radius_m`.

    Returns the point id, site id and `distance`. Distances within `tie_m` of the minimum count as
    ties, which are broken by the lowest site id. When sites are dense, most points have one nearby,
    so a small-radius pass runs first and only unmatched points are searched at the full radius.
    """
    distinct_sites = first_per_key(
        sites.select(*SITE_COLUMNS, site_id).distinct(), SITE_COLUMNS, site_id
    )
    sites, metrics = materialize_with_metrics(
        _with_cartesian_coordinates(distinct_sites, "site_"), sites="count(*)"
    )

    def find_nearest(df: DataFrame, search_radius_m: float, depth: int) -> DataFrame:
        ties = _find_nearest_with_ties(
            df, sites, metrics["sites"], search_radius_m, tie_m, depth
        )
        order_by = [site_id, "distance"]
        return first_per_key(ties.select(point_id, *order_by), [point_id], *order_by)

    points = points.select(point_id, *POSITION_COLUMNS)
    depth = _choose_subdivision_depth(sites, radius_m)
    if not depth:
        return find_nearest(points, radius_m, 0)
    initial_radius_m = radius_m / _CUBE_DIVISOR**depth
    matched = materialize(
        find_nearest(points, initial_radius_m, 0).filter(
            col("distance") < initial_radius_m - tie_m
        )
    )
    unmatched = materialize(points.join(matched, point_id, "left_anti"))
    return matched.union(find_nearest(unmatched, radius_m, depth))


def _choose_subdivision_depth(sites: DataFrame, radius_m: float) -> int:
    for depth in range(_MAX_SUBDIVISIONS):
        site_counts = sites.groupBy(
            _cube_key("_site_", radius_m / _CUBE_DIVISOR**depth)
        ).count()
        if site_counts.filter(f"count > {_SITES_PER_CUBE}").isEmpty():
            return depth
    return _MAX_SUBDIVISIONS


def _find_nearest_with_ties(
    points: DataFrame,
    sites: DataFrame,
    site_count: int,
    radius_m: float,
    tie_m: float,
    depth: int,
) -> DataFrame:
    """Join each point to its nearest sites within `radius_m`, including ties.

    The first column of `points` must be the point id. At each subdivision level, the search
    measures the distance to one representative site per cube and prunes the cubes that cannot
    contain the nearest site. The result is exact, and each point is compared with few sites.
    """
    cube_size_m = radius_m
    point_cubes = _with_cartesian_coordinates(points).select(
        *points.columns, _cube_key("_", cube_size_m).alias("_cube")
    )

    def join_nearest_candidates(candidates: DataFrame, tolerance_m: float) -> DataFrame:
        """Join each point to candidates within `tolerance_m` of its minimum distance.

        Point-site pairs are never shuffled.
        """
        is_top_level = cube_size_m == radius_m
        cube_key = (
            _explode_neighbour_cubes(cube_size_m)
            if is_top_level
            else _cube_key("_site_", cube_size_m).alias("_cube")
        )
        lookup = candidates.select("*", cube_key)
        max_rows = site_count * (27 if is_top_level else 1)
        min_distances = (
            salted_join(
                _with_cartesian_coordinates(point_cubes),
                lookup,
                ["_cube"],
                lookup_rows=max_rows,
            )
            .filter(f"{_CHORD_DISTANCE_SQL} <= {radius_m + tolerance_m}D")
            .groupBy(point_cubes.columns)
            .agg(expr(f"min({_CHORD_DISTANCE_SQL}) AS least"))
        )
        if not is_top_level:
            point_window = Window.partitionBy(points.columns[0])
            min_distances = min_distances.withColumn(
                "least", F.min("least").over(point_window)
            )
        pairs = salted_join(
            _with_cartesian_coordinates(min_distances),
            lookup,
            ["_cube"],
            lookup_rows=max_rows,
        )
        return pairs.filter(
            f"{_CHORD_DISTANCE_SQL} <= least(least, {radius_m}D) + {tolerance_m}D"
        )

    for _ in range(depth):
        child_size_m = cube_size_m / _CUBE_DIVISOR
        corner_sql = (
            f"array({', '.join(_cube_indices_sql('_site_', child_size_m))}) AS _corner"
        )
        representatives = first_per_key(
            sites.selectExpr("*", corner_sql), ["_corner"], *SITE_COLUMNS
        )
        candidate_pairs = join_nearest_candidates(
            representatives, tolerance_m=2 * child_size_m + tie_m
        )
        child_key = _cube_key("_site_", child_size_m).alias("_cube")
        point_cubes, cube_size_m = (
            materialize(candidate_pairs.select(*points.columns, child_key)),
            child_size_m,
        )
    return _filter_within_radius(join_nearest_candidates(sites, tie_m), radius_m)


def _filter_within_radius(pairs: DataFrame, radius_m: float) -> DataFrame:
    with_distance = with_columns_no_pushdown(
        pairs, {"distance": haversine_distance_m(*POSITION_COLUMNS, *SITE_COLUMNS)}
    )
    return with_distance.filter(col("distance") <= radius_m)


def _with_cartesian_coordinates(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add Earth-centred Cartesian x, y and z coordinates in metres."""
    longitude, latitude = (f"radians({prefix}{name})" for name in POSITION_COLUMNS)
    return df.selectExpr(
        "*",
        f"{EARTH_RADIUS_M} * cos({latitude}) * cos({longitude}) AS _{prefix}x",
        f"{EARTH_RADIUS_M} * cos({latitude}) * sin({longitude}) AS _{prefix}y",
        f"{EARTH_RADIUS_M} * sin({latitude}) AS _{prefix}z",
    )


def _cube_indices_sql(prefix: str, size_m: float) -> list[str]:
    return [f"floor({prefix}{axis} / {size_m}D)" for axis in "xyz"]


def _cube_key_sql(indices: Sequence[str]) -> str:
    """Pack cube indices into a bigint. Only distant cubes collide, which just adds candidates."""
    return " | ".join(
        f"shiftleft(({index}) & {2**21 - 1}, {21 * i})"
        for i, index in enumerate(indices)
    )


def _cube_key(prefix: str, size_m: float) -> Column:
    return expr(_cube_key_sql(_cube_indices_sql(prefix, size_m)))


def _explode_neighbour_cubes(size_m: float) -> Column:
    """Explode a site into one row for its own cube and one for each of the 26 neighbours."""
    indices = _cube_indices_sql("_site_", size_m)
    key_sql = _cube_key_sql(
        [f"{index} + n div {3**i} % 3 - 1" for i, index in enumerate(indices)]
    )
    return expr(f"explode(transform(sequence(0, 26), n -> {key_sql})) AS _cube")
