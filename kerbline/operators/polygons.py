"""Self-intersection detection and area computation for polygon layers.

A layer is a DataFrame with `poly_seq` (unique), `name` and `rings`. Rings are lists of `[x, y]`
vertices that close back to the first vertex, and include both exteriors and holes. Geometry is
planar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbline.functions.text import quoted
from kerbline.operators.grid import map_edges_to_cells
from kerbline.session import materialize

HAS_GEOMETRY = """
    rings IS NOT NULL AND size(rings) > 0 AND forall(rings, ring -> ring IS NOT NULL AND forall(
        ring, v -> v IS NOT NULL AND size(v) >= 2 AND forall(v, c -> c IS NOT NULL)))"""


def as_layer(
    polygons: DataFrame, seq_col: str = "poly_seq", name_col: str = "community"
) -> DataFrame:
    """Project a polygon DataFrame to the layer schema that the geometry operators expect."""
    label_exprs = (
        f"bigint({quoted(seq_col)}) AS poly_seq",
        f"string({quoted(name_col)}) AS name",
    )
    return polygons.selectExpr(*label_exprs, "rings")


def find_self_intersections(layer: DataFrame) -> DataFrame:
    """Find the points where two edges of the same polygon cross, excluding edge endpoints.

    Returns one row per intersection and edge involved: `poly_seq`, `ring_no`, `edge_no`, `x`, `y`.
    Only edges that share a cell of the polygon's own grid are compared.
    """
    edge_cells = map_edges_to_cells(layer.select("poly_seq", "rings")).selectExpr(
        "poly_seq", "cell_x", "cell_y", "struct(ring_no, edge_no, x1, y1, x2, y2) AS a"
    )

    def orientation_sql(edge: str, other: str, endpoint: int) -> str:
        x = f"{other}.x{endpoint}"
        y = f"{other}.y{endpoint}"
        return f"""(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)
                    - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"""

    def straddles_sql(edge: str, other: str) -> str:
        return f"sign({orientation_sql(edge, other, 1)}) * sign({orientation_sql(edge, other, 2)}) < 0"

    fraction = f"try_divide({orientation_sql('b', 'a', 1)}, {orientation_sql('b', 'a', 1)} - {orientation_sql('b', 'a', 2)})"
    other_edge_cells = edge_cells.withColumnRenamed("a", "b").hint("merge")
    return (
        edge_cells.join(other_edge_cells, ["poly_seq", "cell_x", "cell_y"])
        .filter(f"a < b AND {straddles_sql('a', 'b')} AND {straddles_sql('b', 'a')}")
        .selectExpr(
            "poly_seq",
            "inline(array(a, b))",
            f"a.x1 + (a.x2 - a.x1) * {fraction} AS x",
            f"a.y1 + (a.y2 - a.y1) * {fraction} AS y",
        )
        .select("poly_seq", "ring_no", "edge_no", "x", "y")
        .distinct()
    )


def compute_polygon_area(layer: DataFrame) -> DataFrame:
    """Return `poly_seq` and `area` for each polygon, using the even-odd rule.

    Each polygon is split into horizontal slabs at every vertex and self-intersection, so no edges
    cross within a slab. From left to right, a slab's edges alternately enter and exit the interior.
    The result is therefore exact regardless of ring order, orientation, nesting or overlap. Each
    edge is joined only to the slabs it spans. Polygons with malformed geometry are omitted.
    """
    next_vertex = "ring[(i + 1) % size(ring)]"
    edges_sql = f"""inline(transform(ring, (v, i) -> struct(
        v[0] AS x1, v[1] AS y1, {next_vertex}[0] AS x2, {next_vertex}[1] AS y2)))"""
    is_finite = "forall(flatten(flatten(rings)), c -> abs(c) < double('inf'))"
    rings = layer.filter(f"{HAS_GEOMETRY} AND {is_finite}").selectExpr(
        "*", "explode(rings) AS ring"
    )
    upward_sql = "if(y1 < y2, struct(x1, y1, x2, y2), struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2))"
    non_horizontal_edges = rings.selectExpr("poly_seq", edges_sql).filter("y1 != y2")
    upward_edges = non_horizontal_edges.selectExpr(
        "poly_seq", f"{upward_sql} AS edge"
    ).select("poly_seq", "edge.*")
    y_window = "OVER (PARTITION BY poly_seq ORDER BY y)"
    slabs = materialize(
        upward_edges.selectExpr("poly_seq", "explode(array(y1, y2)) AS y")
        .union(find_self_intersections(layer).select("poly_seq", "y"))
        .dropna()
        .distinct()
        .selectExpr(
            "*", f"row_number() {y_window} AS slab", f"lead(y) {y_window} AS top"
        )
    )
    slab_lookup = slabs.drop("top").hint("merge")
    edge_rank = "row_number() OVER (PARTITION BY poly_seq, slab ORDER BY x)"
    return (
        upward_edges.join(
            slab_lookup.toDF("poly_seq", "y1", "lowest"), ["poly_seq", "y1"]
        )
        .join(slab_lookup.toDF("poly_seq", "y2", "above"), ["poly_seq", "y2"])
        .selectExpr("*", "explode(sequence(lowest, above - 1)) AS slab")
        .join(slabs.hint("merge"), ["poly_seq", "slab"])
        .selectExpr(
            "poly_seq",
            "slab",
            "top - y AS height",
            "x1 + (x2 - x1) * ((top + y) / 2 - y1) / (y2 - y1) AS x",
        )
        .selectExpr(
            "*",
            f"{edge_rank} % 2 = 0 AS closes",
            "x - lag(x) OVER (PARTITION BY poly_seq, slab ORDER BY x) AS width",
        )
        .filter("closes")
        .groupBy("poly_seq")
        .agg(expr("sum(width * height) AS area"))
    )
