"""Point-in-polygon join, implemented as an equi-join on grid cells.

Each point is tested only against the polygon edges that intersect its cell, and most cells have
none. The test is a Spark expression, so points never leave the JVM.

Containment follows the even-odd rule over all rings. Holes, edges and vertices count as outside,
and the lowest `poly_seq` takes precedence where polygons overlap.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from kerbline.functions.coordinates import has_coordinates
from kerbline.functions.text import quoted
from kerbline.operators.columns import with_columns_no_pushdown
from kerbline.operators.grid import (
    CELL_KEYS,
    map_polygons_to_cells,
    map_points_to_cells,
)
from kerbline.operators.polygons import as_layer
from kerbline.operators.skew import salted_join
from kerbline.session import (
    get_max_broadcast_rows,
    materialize,
    materialize_with_metrics,
)

# If the borders per cell or the number of grids exceed these limits, each distinct position is
# tested once and the results are joined back. Otherwise rows are joined directly to each grid.
_CROWDED_CELL_THRESHOLD = 64
_MAX_JOINED_GRIDS = 3

_ENTRY_COUNT_SQL = "coalesce(sum(1 + size(flatten(borders.edges))), 0)"


class _Grid(NamedTuple):
    """A layer's grid cells, with an upper bound on the number of cells plus edges per level.

    Each cell has exactly one row unless the grid is `crowded`.
    """

    cells: DataFrame
    entries: dict[int, int]
    crowded: bool


class PolygonIndex:
    """Spatial index for point-in-polygon lookups. Build it once and reuse it across DataFrames.

    If its measured size is small enough, the index is broadcast and the points are not shuffled.
    Otherwise it uses a shuffle join with hot cells salted, so neither side has to be small.
    """

    def __init__(
        self, polygons: DataFrame, seq: str = "poly_seq", name: str = "community"
    ):
        self.layer = as_layer(polygons, seq, name)

    def locate(
        self,
        points: DataFrame,
        longitude: str = "longitude",
        latitude: str = "latitude",
        name: str = "place",
        seq: str | None = None,
    ) -> DataFrame:
        """Add the `name`, and optionally the `seq`, of the first polygon containing each point.

        No rows are dropped or duplicated. A point outside every polygon, or with a coordinate
        of 0, gets nulls.
        """
        if self._grid.crowded or len(self._grid.entries) > _MAX_JOINED_GRIDS:
            located = self._locate_each_position(points, longitude, latitude)
        else:
            located = self._locate_each_row(points, longitude, latitude)
        labels = [f"_polygon.poly_seq AS {quoted(seq)}"] if seq else []
        labels.append(f"_polygon.name AS {quoted(name)}")
        return located.selectExpr(*map(quoted, points.columns), *labels)

    def prepared(self) -> PolygonIndex:
        """Build the index eagerly instead of on first use, e.g. concurrently with other jobs."""
        _ = self._grid
        return self

    def _locate_each_row(
        self, points: DataFrame, longitude: str, latitude: str
    ) -> DataFrame:
        x, y = quoted(longitude), quoted(latitude)
        match_sql = "NULL"
        for n, (level, entries) in enumerate(self._grid.entries.items()):
            join_keys = [f"_x{n}", f"_y{n}"]
            cells = self._grid.cells.filter(f"level = {level}").selectExpr(
                f"cell_x AS _x{n}",
                f"cell_y AS _y{n}",
                f"cover AS _c{n}",
                f"borders AS _b{n}",
            )
            key_exprs = [
                f"floor({axis} / pow(2, {level})) AS {key}"
                for axis, key in zip((x, y), join_keys)
            ]
            points = salted_join(
                points.selectExpr("*", *key_exprs), cells, join_keys, "left", entries
            )
            match_sql = _first_containing_polygon_sql(
                f"least({match_sql}, _c{n})", f"coalesce(_b{n}, array())", x, y
            )
        polygon = when(has_coordinates(longitude, latitude), expr(match_sql))
        return with_columns_no_pushdown(points, {"_polygon": polygon})

    def _locate_each_position(
        self, points: DataFrame, longitude: str, latitude: str
    ) -> DataFrame:
        positions = points.select(longitude, latitude).toDF("x", "y").distinct()
        probes = map_points_to_cells(
            positions.filter(has_coordinates("x", "y")), list(self._grid.entries)
        )
        polygon = expr(_first_containing_polygon_sql("cover", "borders", "x", "y"))
        candidates = salted_join(
            probes,
            self._grid.cells,
            CELL_KEYS,
            lookup_rows=sum(self._grid.entries.values()),
        )
        matches = (
            with_columns_no_pushdown(candidates, {"polygon": polygon})
            .filter("polygon IS NOT NULL")
            .groupBy("x", "y")
            .agg(F.min("polygon"))
            .toDF(longitude, latitude, "_polygon")
        )
        return salted_join(points, matches, [longitude, latitude], "left")

    @cached_property
    def _grid(self) -> _Grid:
        cells, metrics = materialize_with_metrics(
            map_polygons_to_cells(self.layer),
            levels="sort_array(collect_set(level))",
            entries=_ENTRY_COUNT_SQL,
            most_borders="coalesce(max(size(borders)), 0)",
            cuts="count_if(opens_cut)",
        )
        crowded = metrics["most_borders"] > _CROWDED_CELL_THRESHOLD
        if metrics["cuts"] > 1:
            borders = cells.groupBy(*CELL_KEYS).agg(
                expr("sum(size(borders)) AS borders")
            )
            crowded = (
                crowded
                or not borders.filter(f"borders > {_CROWDED_CELL_THRESHOLD}").isEmpty()
            )
            cells = materialize(
                _drop_occluded_polygons(cells) if crowded else _merge_cell_rows(cells)
            )
        entries = dict.fromkeys(metrics["levels"] or [0], metrics["entries"])
        if metrics["entries"] > get_max_broadcast_rows(cells.sparkSession):
            entries = dict(cells.groupBy("level").agg(expr(_ENTRY_COUNT_SQL)).collect())
        return _Grid(cells, entries, crowded)


def _merge_cell_rows(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*CELL_KEYS).agg(
        expr("min(cover) AS cover"),
        expr(
            "flatten(collect_list(borders) FILTER (WHERE size(borders) > 0)) AS borders"
        ),
    )


def _drop_occluded_polygons(cells: DataFrame) -> DataFrame:
    """Drop polygons ordered after one that covers the cell, to limit candidates in overlaps."""
    covered = cells.filter("cover IS NOT NULL").groupBy(*CELL_KEYS)
    first_covers = covered.agg(expr("min(cover.poly_seq) AS hidden_from"))
    visible = (
        "filter(borders, b -> hidden_from IS NULL OR b.polygon.poly_seq < hidden_from)"
    )
    return (
        salted_join(cells, first_covers, CELL_KEYS, "left")
        .selectExpr(*CELL_KEYS, "cover", f"{visible} AS borders", "hidden_from")
        .filter("size(borders) > 0 OR cover.poly_seq = hidden_from")
        .drop("hidden_from")
    )


def _first_containing_polygon_sql(cover: str, borders: str, x: str, y: str) -> str:
    """Build SQL that finds the first polygon in a point's cell that strictly contains the point.

    Edges are oriented upwards. A point on an edge yields null, which excludes that polygon.
    """
    cross_product = f"(_e.x2 - _e.x1) * ({y} - _e.y1) - (_e.y2 - _e.y1) * ({x} - _e.x1)"
    crossings = f"""
        if(_e.turn <= {y}, 1L, 0L) + CASE
            WHEN {y} < _e.y1 OR {y} > _e.y2 OR {x} > greatest(_e.x1, _e.x2) THEN 0L
            WHEN {x} < least(_e.x1, _e.x2) OR {cross_product} > 0 THEN if({y} < _e.y2, 1L, 0L)
            WHEN {cross_product} < 0 THEN 0L
        END"""
    is_inside = f"aggregate(_p.edges, _p.crossed, (_n, _e) -> _n + {crossings}) % 2 = 1"
    is_earlier = "(_best IS NULL OR _p.polygon.poly_seq < _best.poly_seq)"
    merge = f"(_best, _p) -> if({is_earlier} AND {is_inside}, _p.polygon, _best)"
    return f"aggregate({borders}, {cover}, {merge})"
