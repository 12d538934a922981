"""Validate and repair the polygons of a boundary layer before it is used in spatial joins."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kerbline.operators.polygons import HAS_GEOMETRY, as_layer, find_self_intersections
from kerbline.operators.unpack import flat_map_rows
from kerbline.session import broadcast_if_small, materialize, materialize_with_metrics

Vertex = tuple[float, float]

# A zero-area zone is buffered by this many degrees on each side of its line (about 5 metres).
FLAT_HALF_WIDTH_DEG = 5e-5

# A loop is flat (degenerate) if its mean width is below this many degrees (about a centimetre).
_FLAT_THRESHOLD_DEG = 1e-7

_VERTEX_IN_RANGE_SQL = "abs(get(v, 0)) <= 180 AND abs(get(v, 1)) <= 90"
_RING_FAULT_CHECKS = {
    "too_few_vertices": "size(ring) < 4",
    "unclosed": "slice(get(ring, 0), 1, 2) != slice(get(ring, size(ring) - 1), 1, 2)",
    "out_of_range": f"NOT forall(ring, v -> {_VERTEX_IN_RANGE_SQL})",
}


def validate_zone_geometry(zones: DataFrame) -> DataFrame:
    """Return one row per `zone_seq` and geometry `fault`. Valid zones produce no rows."""
    crossings = find_self_intersections(as_layer(zones, "zone_seq", "zone_name"))
    return zones.selectExpr(
        "zone_seq", f"explode({_ring_faults_sql()}) AS fault"
    ).union(crossings.selectExpr("poly_seq", "'self_crossing'").distinct())


def _ring_faults_sql() -> str:
    """Build SQL that lists the faults in `rings` that can be detected without comparing edges."""
    checks_sql = ", ".join(
        f"if(exists(rings, ring -> {check}), '{name}', NULL)"
        for name, check in _RING_FAULT_CHECKS.items()
    )
    return (
        f"if({HAS_GEOMETRY}, array_compact(array({checks_sql})), array('no_geometry'))"
    )


def _may_have_flat_loop_sql() -> str:
    """Build SQL that tests if any `usable` ring is flat or repeats a vertex (has multiple loops)."""

    def sum_over_edges(term: str) -> str:
        edge_terms = f"transform(slice(ring, 2, size(ring)), (b, i) -> {term})"
        return f"aggregate({edge_terms}, 0D, (total, side) -> total + side)"

    x0 = "ring[0][0]"
    y0 = "ring[0][1]"
    x1 = "ring[i][0]"
    y1 = "ring[i][1]"
    twice_area = sum_over_edges(
        f"({x1} - {x0}) * (b[1] - {y0}) - (b[0] - {x0}) * ({y1} - {y0})"
    )
    perimeter = sum_over_edges(f"hypot(b[0] - {x1}, b[1] - {y1})")
    has_repeated_vertex = (
        "size(array_distinct(transform(ring, v -> xxhash64(v)))) < size(ring) - 1"
    )
    is_flat = f"abs({twice_area}) <= {_FLAT_THRESHOLD_DEG} * {perimeter}"
    return f"exists(usable, ring -> {has_repeated_vertex} OR {is_flat})"


def repair_zone_geometry(zones: DataFrame) -> DataFrame:
    """Return every zone with valid `rings`, its original `faults` and a repair `status`.

    A 'sound' zone is unchanged. A 'repaired' zone has its invalid vertices dropped and its rings
    closed and split at self-intersections into simple loops, which cover the same area under the
    even-odd rule. A zero-area zone is 'widened' by buffering its line. A zone with no valid vertex
    is 'unusable' and gets null rings. Only the few potentially invalid zones are sent to Python.
    """
    usable_rings = f"""transform(array_compact(rings), ring -> transform(
        filter(ring, v -> {_VERTEX_IN_RANGE_SQL}), v -> slice(v, 1, 2))) AS usable"""
    zones = zones.selectExpr("zone_seq", "zone_name", "rings", usable_rings)
    checks = (
        f"{_ring_faults_sql()} AS faults",
        f"{_may_have_flat_loop_sql()} AS may_be_flat",
    )
    zones = materialize(zones.selectExpr("*", *checks))
    crossings = (
        find_self_intersections(
            zones.selectExpr("zone_seq AS poly_seq", "usable AS rings")
        )
        .groupBy(col("poly_seq").alias("zone_seq"))
        .agg(expr("collect_list(struct(ring_no, edge_no, x, y)) AS crossings"))
    )
    repair_candidates = (
        zones.join(crossings, "zone_seq", "left")
        .filter("size(faults) > 0 OR crossings IS NOT NULL OR may_be_flat")
        .selectExpr(
            "zone_seq", "usable", "crossings", "crossings IS NOT NULL AS crosses"
        )
    )
    repair_schema = (
        "mended array<array<array<double>>>, widened boolean, has_flat_loop boolean"
    )
    rebuilt, metrics = materialize_with_metrics(
        flat_map_rows(
            repair_candidates, ["usable", "crossings"], _rebuild_rings, repair_schema
        ),
        vertices="count(*) + coalesce(sum(array_size(flatten(mended))), 0)",
    )
    extra_faults = (
        "array(if(crosses, 'self_crossing', NULL), if(has_flat_loop, 'flat', NULL))"
    )
    status = """CASE WHEN size(faults) = 0 THEN 'sound' WHEN mended IS NULL THEN 'unusable'
                     WHEN widened THEN 'widened' ELSE 'repaired' END"""
    return (
        zones.join(broadcast_if_small(rebuilt, metrics["vertices"]), "zone_seq", "left")
        .withColumn(
            "faults", expr(f"sort_array(concat(faults, array_compact({extra_faults})))")
        )
        .selectExpr(
            "zone_seq",
            "zone_name",
            f"{status} AS status",
            "array_join(faults, ',') AS faults",
            "if(size(faults) = 0, rings, mended) AS rings",
        )
    )


def _rebuild_rings(rings: list | None, crossings: list[dict] | None) -> Iterator[tuple]:
    points_by_edge: dict[tuple[int, int], list[Vertex]] = {}
    for point in crossings or []:
        points_by_edge.setdefault((point["ring_no"], point["edge_no"]), []).append(
            (point["x"], point["y"])
        )
    loops = []
    for ring_no, ring in enumerate(rings or []):
        path = []
        for edge_no, vertex in enumerate(ring):
            split_points = points_by_edge.get((ring_no, edge_no), [])
            path += [
                tuple(vertex),
                *sorted(split_points, key=lambda p: math.dist(vertex, p)),
            ]
        loops += _split_into_simple_loops(path)
    valid_loops = [loop for loop in loops if not _is_flat(loop)]
    vertices = [tuple(vertex) for ring in rings or [] for vertex in ring]
    if valid_loops or not vertices:
        yield valid_loops or None, False, len(valid_loops) < len(loops)
    else:
        yield [_buffer_collinear_vertices(vertices)], True, True


def _split_into_simple_loops(path: list[Vertex]) -> Iterator[list[Vertex]]:
    """Traverse a ring back to its start, splitting off a closed loop at each repeated vertex."""
    stack: dict[Vertex, None] = {}
    for vertex in path + path[:1]:
        if vertex in stack:
            loop = [vertex]
            while (last := stack.popitem()[0]) != vertex:
                loop.append(last)
            if len(loop) > 1:
                yield [vertex, *reversed(loop)]
        stack[vertex] = None


def _is_flat(loop: list[Vertex]) -> bool:
    x0, y0 = loop[0]
    edges = list(zip(loop, loop[1:]))
    twice_area = sum(
        (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in edges
    )
    return abs(twice_area) < _FLAT_THRESHOLD_DEG * sum(
        math.dist(a, b) for a, b in edges
    )


def _buffer_collinear_vertices(vertices: list[Vertex]) -> list[Vertex]:
    """Return a closed rectangular buffer around the segment spanning the collinear vertices."""
    start = max(vertices, key=lambda vertex: math.dist(vertex, vertices[0]))
    end = max(vertices, key=lambda vertex: math.dist(vertex, start))
    angle = math.atan2(end[1] - start[1], end[0] - start[0])
    dx = FLAT_HALF_WIDTH_DEG * math.cos(angle)
    dy = FLAT_HALF_WIDTH_DEG * math.sin(angle)
    corners = [
        (x + along * dx - across * dy, y + along * dy + across * dx)
        for (x, y), along, across in (
            (start, -1, -1),
            (end, 1, -1),
            (end, 1, 1),
            (start, -1, 1),
        )
    ]
    clamped = [
        (max(-180.0, min(180.0, x)), max(-90.0, min(90.0, y))) for x, y in corners
    ]
    return clamped + clamped[:1]
