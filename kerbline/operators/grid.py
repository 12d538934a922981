"""Map polygons to grid cells so that spatial joins become equi-joins on cell keys.

A grid's cell size is 2 ** `level`, so a coordinate's cell is computed exactly. A polygon's
preferred level gives it about one cell per vertex, so the output scales with vertex count rather
than area. Each polygon can be rasterized independently, so the work runs on Arrow batches
without a shuffle. Polygons with a missing or infinite coordinate are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CELL_KEYS = ["level", "cell_x", "cell_y"]

_CELL_SCHEMA = "level int, cell_x bigint, cell_y bigint"
_POLYGON_TYPE = "struct<poly_seq: bigint, name: string>"
_EDGE_TYPE = "struct<x1: double, y1: double, x2: double, y2: double, turn: double>"

# Each grid requires a join, so polygons share grids spaced this many levels apart.
# The smallest polygons, up to a small fraction of all vertices, get no finer grid of their own.
_LEVEL_STEP = 5
_MIN_GRID_LEVEL_SHARE = 0.01
_MAX_CELLS_PER_VERTEX = 48

# Cell size is at most this many bits below a polygon's largest coordinate. Each edge's extent is
# padded by a fraction of a cell that far exceeds any rounding error at that size.
_MAX_PRECISION_BITS = 30
_CELL_TOLERANCE = 2**-10

# About half a million vertices.
_BYTES_PER_CHUNK = 10 * 2**20


def map_points_to_cells(
    points: DataFrame, levels: list[int], radius: float = 0
) -> DataFrame:
    """Return one row per point (`x`, `y`), grid level and cell within `radius` along each axis."""
    level_expr = (
        f"explode(cast(array({', '.join(map(str, levels))}) AS array<int>)) AS level"
    )
    probes = points.selectExpr("*", level_expr)
    for axis in "xy":
        low, high = (
            f"floor(({axis} {sign} {radius}D) / pow(2, level))" for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cell_{axis}"
        )
    return probes


def map_edges_to_cells(
    layer: DataFrame, finest: float = 0, level_step: int = 1
) -> DataFrame:
    """Return one row per edge and cell it may intersect, with all layer columns except `rings`.

    Levels are rounded up to a multiple of `level_step`, and `finest` is the minimum cell size.
    """
    label_schema = layer.drop("rings").schema
    edge_schema = StructType.fromDDL(
        f"{_CELL_SCHEMA}, ring_no bigint, edge_no bigint, x1 double, y1 double, x2 double, y2 double"
    )
    min_level = math.ceil(math.log2(finest)) if finest else None

    def rasterize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for polygons, edges in _iter_polygon_chunks(batches):
            level = (-(-edges.level // level_step) * level_step).clip(lower=min_level)
            edge_cells = _rasterize_edges(edges.assign(level=level))
            columns = {
                name: polygons[name].take(edge_cells.polygon.values)
                for name in label_schema.names
            }
            yield pa.record_batch(
                columns | {name: edge_cells[name] for name in edge_schema.names}
            )

    return layer.mapInArrow(
        rasterize, StructType(label_schema.fields + edge_schema.fields)
    )


def map_polygons_to_cells(layer: DataFrame) -> DataFrame:
    """Return the cells a layer's polygons intersect, with the data for point-in-polygon tests.

    `cover` is the first polygon that fully covers the cell. `borders` lists the earlier polygons
    whose `edges` intersect it. Each has `crossed`, the parity of crossings between the polygon's
    other edges and a ray cast east along the bottom of the cell. Higher up, the parity changes only
    where one of those edges meets an edge in the cell, which stores that y coordinate as `turn`.

    Polygons are processed in chunks, and a cell has one row for each chunk that intersects it.
    `opens_cut` marks the first row of each chunk.
    """
    border = (
        f"struct<polygon: {_POLYGON_TYPE}, crossed: bigint, edges: array<{_EDGE_TYPE}>>"
    )
    schema = f"{_CELL_SCHEMA}, cover {_POLYGON_TYPE}, borders array<{border}>, opens_cut boolean"

    def rasterize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _cells(polygons, edges) for polygons, edges in _iter_polygon_chunks(batches)
        )

    return layer.mapInArrow(rasterize, schema)


def _expand_ranges(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each inclusive range floor(first)..floor(last), returning (range indices, values)."""
    first, last = (np.floor(np.asarray(end)).astype(np.int64) for end in (first, last))
    lengths = last - first + 1
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) - (np.cumsum(lengths) - lengths - first)[range_idx],
    )


def _is_run_start(df: pd.DataFrame, keys: list[str]) -> np.ndarray:
    return np.r_[True, np.diff(df[keys].to_numpy(), axis=0).any(axis=1)]


def _iter_polygon_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pd.DataFrame]]:
    """Yield (polygons, edges) chunks of bounded size, each sorted by `poly_seq`."""
    buffer, buffer_bytes = [], 0
    for batch in chain(batches, [None]):
        if buffer and (batch is None or buffer_bytes + batch.nbytes > _BYTES_PER_CHUNK):
            polygons = pa.concat_batches(buffer).sort_by("poly_seq")
            polygons = polygons.filter(_is_complete(polygons["rings"]))
            if len(edges := _extract_edges(polygons["rings"])):
                yield polygons, edges
            buffer, buffer_bytes = [], 0
        if batch is not None:
            buffer.append(batch)
            buffer_bytes += batch.nbytes


def _is_complete(polygons: pa.ListArray) -> np.ndarray:
    complete = np.ones(len(polygons), bool)
    parts = polygons
    poly_idx = np.arange(len(polygons))
    for is_valid in (
        pc.is_valid,
        lambda v: pc.greater(pc.list_value_length(v), 1),
        pc.is_finite,
    ):
        parts, poly_idx = (
            pc.list_flatten(parts),
            poly_idx[pc.list_parent_indices(parts).to_numpy()],
        )
        complete[poly_idx[~np.asarray(is_valid(parts).fill_null(False))]] = False
    return complete


def _extract_edges(polygons: pa.ListArray) -> pd.DataFrame:
    """Return all edges, including closing edges, with their `polygon` and its preferred `level`."""
    rings = pc.list_flatten(polygons)
    ring_polygon = pc.list_parent_indices(polygons).to_numpy()
    ring = pc.list_parent_indices(rings).to_numpy()
    polygon = ring_polygon[ring]
    vertex = np.arange(len(ring))
    ring_start = ring.searchsorted(ring)
    next_vertex = np.where(np.diff(ring, append=-1) == 0, vertex + 1, ring_start)
    x, y = (pc.list_element(pc.list_flatten(rings), axis).to_numpy() for axis in (0, 1))

    lengths = np.abs(x[next_vertex] - x) + np.abs(y[next_vertex] - y)
    levels = _compute_grid_levels(
        pd.DataFrame({"x": x, "y": y, "step": lengths}, index=polygon)
    )
    edges = levels.reindex(polygon).reset_index(names="polygon")
    edges["ring_no"] = ring - ring_polygon.searchsorted(polygon)
    edges = edges.assign(
        edge_no=vertex - ring_start, x1=x, y1=y, x2=x[next_vertex], y2=y[next_vertex]
    )
    return edges.dropna().astype(dict.fromkeys(levels, np.int32))


def _compute_grid_levels(vertices: pd.DataFrame) -> pd.DataFrame:
    """Compute each polygon's preferred `level` and the `lowest` level within its cell budget."""
    polygons = vertices.groupby(level=0)
    low = polygons[["x", "y"]].min()
    high = polygons[["x", "y"]].max()
    count = polygons.size()
    extent = (high - low).max(axis=1).replace(0, np.nan).ffill().bfill().fillna(1)
    max_cells = _MAX_CELLS_PER_VERTEX * count
    finest = np.maximum.reduce(
        [
            polygons.step.sum() / max_cells,
            np.sqrt((high - low).prod(axis=1) / max_cells),
            (np.maximum(-low, high).max(axis=1) + extent) / 2**_MAX_PRECISION_BITS,
        ]
    )
    cell_size = np.maximum(extent / np.maximum(np.sqrt(count) - 2, 1), finest)
    return np.log2(
        pd.DataFrame({"level": cell_size, "lowest": finest})[cell_size < np.inf]
    ).round()


def _rasterize_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Return one row per edge and cell it may intersect, using scanline rasterization."""
    grid_coords = np.ldexp(
        edges[["x1", "y1", "x2", "y2"]].to_numpy().T, -edges.level.to_numpy()
    )
    edge_idx, cell_y = _expand_ranges(
        grid_coords[[1, 3]].min(axis=0), grid_coords[[1, 3]].max(axis=0)
    )
    x1, y1, x2, y2 = grid_coords[:, edge_idx]
    dy = np.where(y1 == y2, 1, y2 - y1)
    entry_x = x1 + (x2 - x1) * (np.clip(y1, cell_y, cell_y + 1) - y1) / dy
    exit_x = x2 + (x2 - x1) * (np.clip(y2, cell_y, cell_y + 1) - y2) / dy
    span_idx, cell_x = _expand_ranges(
        np.maximum(np.minimum(x1, x2), np.minimum(entry_x, exit_x) - _CELL_TOLERANCE),
        np.minimum(np.maximum(x1, x2), np.maximum(entry_x, exit_x) + _CELL_TOLERANCE),
    )
    edge_cells = edges.take(edge_idx[span_idx]).reset_index(drop=True)
    is_leftmost = np.diff(span_idx, prepend=-1) != 0
    return edge_cells.assign(
        cell_x=cell_x, cell_y=cell_y[span_idx], is_leftmost=is_leftmost
    )


def _choose_shared_levels(edges: pd.DataFrame) -> pd.Series:
    """Use the median level, offset by whole steps for very small or over-budget polygons."""
    median = int(edges.level.median())
    target = edges.level.clip(edges.level.quantile(_MIN_GRID_LEVEL_SHARE), median)
    steps = np.maximum(
        np.rint((target - median) / _LEVEL_STEP),
        np.ceil((edges.lowest - median) / _LEVEL_STEP),
    )
    return median + _LEVEL_STEP * steps.astype(np.int32)


def _cells(polygons: pa.RecordBatch, edges: pd.DataFrame) -> pa.RecordBatch:
    edge_cells = _rasterize_edges(edges.assign(level=_choose_shared_levels(edges)))
    edge_cells = edge_cells.sort_values(["polygon", "cell_y", "cell_x"])
    fragments = _drop_occluded_fragments(_build_cell_fragments(edge_cells))

    labels = polygons.select(["poly_seq", "name"]).to_struct_array()
    cells = fragments[_is_run_start(fragments, CELL_KEYS)]
    covers = fragments[fragments.edges == 0]
    borders = fragments[fragments.edges > 0]
    cover = covers.set_index("cell").polygon.reindex(cells.cell)
    _, edge_rows = _expand_ranges(borders.start, borders.start + borders.edges - 1)
    border_edges = pa.ListArray.from_arrays(
        np.r_[0, borders.edges.cumsum()],
        _orient_edges_upward(edge_cells.iloc[edge_rows]),
    )
    border_items = pa.StructArray.from_arrays(
        [labels.take(borders.polygon.values), pa.array(borders.crossed), border_edges],
        ["polygon", "crossed", "edges"],
    )
    border_offsets = np.searchsorted(borders.cell, np.arange(len(cells) + 1))
    return pa.record_batch(
        {name: pa.array(cells[name]) for name in CELL_KEYS}
        | {
            "cover": labels.take(pa.array(cover, pa.int64())),
            "borders": pa.ListArray.from_arrays(border_offsets, border_items),
            "opens_cut": pa.array(cells.cell == 0),
        }
    )


def _build_cell_fragments(edge_cells: pd.DataFrame) -> pd.DataFrame:
    """Return one row per polygon and cell it intersects.

    `start` and `edges` are the offset and count of the fragment's rows in `edge_cells`, which must
    be sorted by polygon, grid row and column. The bottom of a grid row is crossed an even number
    of times, so the crossings up to a cell have the same parity as those east of it.
    """
    start = np.flatnonzero(_is_run_start(edge_cells, ["polygon", "cell_y", "cell_x"]))
    extends_below = np.minimum(edge_cells.y1, edge_cells.y2) < np.ldexp(
        edge_cells.cell_y, edge_cells.level
    )
    crossings = np.add.reduceat(
        (edge_cells.is_leftmost & extends_below).to_numpy(np.int64), start
    )
    borders = (
        edge_cells[["polygon", *CELL_KEYS]]
        .iloc[start]
        .assign(
            start=start,
            edges=np.diff(start, append=len(edge_cells)),
            crossed=np.cumsum(crossings) % 2,
        )
    )
    inside = np.flatnonzero(borders.crossed)
    border_x = borders.cell_x.to_numpy()
    span_idx, cell_x = _expand_ranges(border_x[inside] + 1, border_x[inside + 1] - 1)
    covers = borders.iloc[inside[span_idx]].assign(cell_x=cell_x, edges=0)
    return pd.concat([borders, covers], ignore_index=True)


def _drop_occluded_fragments(fragments: pd.DataFrame) -> pd.DataFrame:
    """Add a `cell` index and drop fragments ordered after one that fully covers their cell."""
    fragments = fragments.sort_values([*CELL_KEYS, "polygon"])
    fragments["cell"] = np.cumsum(_is_run_start(fragments, CELL_KEYS)) - 1
    covers_cell = fragments.edges == 0
    return fragments[covers_cell.groupby(fragments.cell).cumsum() == covers_cell]


def _orient_edges_upward(edge_cells: pd.DataFrame) -> pa.StructArray:
    names = ["x1", "y1", "x2", "y2"]
    x1, y1, x2, y2, level, cell_x, cell_y = (
        edge_cells[name].to_numpy() for name in names + CELL_KEYS
    )
    east_x, east_y = np.where(x1 > x2, [x1, y1], [x2, y2])
    column, row = np.floor(np.ldexp([east_x, east_y], -level))
    parity_flip_y = np.where((column > cell_x) & (row == cell_y), east_y, np.inf)
    endpoints = np.where(y1 <= y2, [x1, y1, x2, y2], [x2, y2, x1, y1])
    return pa.StructArray.from_arrays([*endpoints, parity_flip_y], [*names, "turn"])
