"""Shard vectors by direction and route each query only to shards that may hold its top matches.

Each vector is assigned to the cell of its nearest centroid. Cells are concatenated and split into
shards of bounded size, so a large cell spans several. A cell's maximum angle and norm range give
upper and lower bounds on its inner products with a query (Ram and Gray, 2012). A cell is pruned if
its upper bound is below the guaranteed k-th best score, so routing never loses a neighbour.

All tables here have `vec_id`, `embedding`, its `length`, and `draw`, a hash of ID and embedding.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline
from pyspark.sql.types import StructType

from kerbline.llm.arrays import list_array, run_start_mask
from kerbline.operators.skew import salted_join
from kerbline.session import materialize_with_metrics, materialize_as_table

_CELLS_PER_SHARD = 64
_SAMPLES_PER_CELL = 8
_CHUNK_ROWS = 256
# Safety margin for rounding error: absolute for angles, relative for norms.
_TOLERANCE = 1e-6


class Routes(NamedTuple):
    """The `vectors` with their `shard`, and `visits` with one row per query and probed shard."""

    vectors: DataFrame
    visits: DataFrame
    shards: int


def route_queries(
    vectors: DataFrame,
    queries: DataFrame,
    wanted: int,
    values_per_shard: int,
    max_cells: int,
) -> Routes:
    """Shard the vectors of each length and find the shards that may hold a query's top `wanted`.

    Rows are deduplicated by ID and length, keeping the one with the lowest `draw`.
    """
    rows_per_shard = f"ceil({values_per_shard} / length)"

    def apply_cogrouped(
        rows: DataFrame, shared: DataFrame, func, extra_fields: str
    ) -> DataFrame:
        schema = StructType([*rows.schema, *StructType.fromDDL(extra_fields)])
        return materialize_as_table(
            cogroup_in_blocks(rows, shared, ["length"], values_per_shard).applyInArrow(
                func, schema
            )
        )

    centres = materialize_as_table(
        _compute_centroids(vectors, rows_per_shard, max_cells)
    )
    assigned = apply_cogrouped(
        vectors, centres, _assign_cells, "cell long, angle double, norm double"
    )
    cells, metrics = materialize_with_metrics(
        assigned.groupBy("length", "cell")
        .agg(
            count("*").alias("size"),
            F.max("angle").alias("widest"),
            F.min("norm").alias("shortest"),
            F.max("norm").alias("longest"),
        )
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY length ORDER BY cell) - size AS start"
        )
        .selectExpr("*", f"start div {rows_per_shard} AS first_shard")
        .selectExpr("*", f"(start + size - 1) div {rows_per_shard} AS last_shard")
        .join(centres, ["length", "cell"]),
        cells="count(*)",
        shards=f"nvl(ceil(sum(size * length) / {values_per_shard}), 1)",
    )
    cell_ranges = cells.select("length", "cell", "start", "size")
    sharded = salted_join(
        assigned, cell_ranges, ["length", "cell"], lookup_rows=metrics["cells"]
    ).selectExpr(
        *vectors.columns, f"(start + pmod(draw, size)) div {rows_per_shard} AS shard"
    )
    runs_ddl = "runs array<struct<first: long, last: long>>"
    probes = (
        apply_cogrouped(queries, cells, partial(_plan_shard_probes, wanted), runs_ddl)
        .select(*queries.columns, inline("runs"))
        .selectExpr(*queries.columns, "explode(sequence(first, last)) AS shard")
    )
    return Routes(sharded, probes, metrics["shards"])


def cogroup_in_blocks(
    rows: DataFrame,
    shared: DataFrame,
    keys: list[str],
    values_per_block: int,
    min_blocks: int = 1,
) -> PandasCogroupedOps:
    """Hash each key's `rows` by ID into bounded blocks, each cogrouped with its `shared` rows."""
    num_blocks = expr(
        f"greatest(ceil(sum(length) / {values_per_block}), {min_blocks}) AS blocks"
    )
    block_counts, metrics = materialize_with_metrics(
        rows.groupBy(keys).agg(num_blocks),
        groups="count(*)",
        tasks="nvl(sum(blocks), 1)",
    )

    def group_by_block(df: DataFrame, block_expr: str):
        joined = salted_join(df, block_counts, keys, lookup_rows=metrics["groups"])
        df = joined.selectExpr(*df.columns, f"{block_expr} AS block")
        return df.repartition(4 * metrics["tasks"], *keys, "block").groupBy(
            *keys, "block"
        )

    grouped_rows = group_by_block(rows, "pmod(hash(vec_id), blocks)")
    return grouped_rows.cogroup(
        group_by_block(shared, "explode(sequence(0, blocks - 1))")
    )


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    values = vectors.combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def _compute_centroids(
    vectors: DataFrame, rows_per_shard: str, max_cells: int
) -> DataFrame:
    """Return `length`, `cell` and `centre`, fitted on a sample of at most about two shards."""
    num_cells = f"{_CELLS_PER_SHARD} * (ceil(count(*) / {rows_per_shard}) - 1) + 1"
    length_stats, metrics = materialize_with_metrics(
        vectors.groupBy("length").agg(
            count("*").alias("size"),
            F.min("draw").alias("lowest_draw"),
            expr(
                f"least({num_cells}, ceil({rows_per_shard} / 4), {max_cells}) AS cells"
            ),
        ),
        lengths="count(*)",
    )
    sample = salted_join(
        vectors, length_stats, ["length"], lookup_rows=metrics["lengths"]
    ).where(f"pmod(draw, size) < {_SAMPLES_PER_CELL} * cells OR draw = lowest_draw")
    by_length = sample.distinct().groupBy("length")
    return by_length.applyInArrow(
        _fit_centroids, "length int, cell long, centre array<double>"
    )


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Compute the centroids of clusters seeded by farthest-first traversal (Gonzalez, 1985).

    Each new cell is numbered next to the one it splits, so that nearby cells share a shard.
    """
    directions, _ = _normalize_vectors(to_matrix(sample.sort_by("draw")["embedding"]))
    seeds = [0]
    assignments = np.zeros(len(sample), np.int64)
    cosines = directions @ directions[0]
    while len(seeds) < sample["cells"][0].as_py() and cosines.min() < 1 - _TOLERANCE:
        farthest = int(cosines.argmin())
        seeds.insert(seeds.index(int(assignments[farthest])) + 1, farthest)
        new_cosines = directions @ directions[farthest]
        assignments[new_cosines > cosines] = farthest
        cosines = np.maximum(cosines, new_cosines)
    # Start from a small offset so that opposite directions in a cell do not sum to zero.
    sums = directions * _TOLERANCE
    np.add.at(sums, assignments, directions)
    num_cells = len(seeds)
    length = directions.shape[1]
    centres = list_array(
        np.arange(num_cells + 1) * length, _normalize_vectors(sums[seeds])[0].ravel()
    )
    lengths = np.full(num_cells, length, np.int32)
    return pa.table(
        {"length": lengths, "cell": np.arange(num_cells), "centre": centres}
    )


def _assign_cells(rows: pa.Table, centres: pa.Table) -> pa.Table:
    """Add each row's `cell`, its `angle` to that cell's centroid, and its `norm`."""
    rows = _deduplicate_by_id(rows)
    cells = np.zeros(len(rows), np.int64)
    angles = np.zeros(len(rows))
    norms = np.zeros(len(rows))
    for chunk, cosines, chunk_norms in _iter_centroid_cosines(
        rows, centres.sort_by("cell")
    ):
        cells[chunk], angles[chunk] = cosines.argmax(axis=1), np.arccos(
            cosines.max(axis=1)
        )
        norms[chunk] = chunk_norms
    names = [*rows.column_names, "cell", "angle", "norm"]
    return pa.table([*rows.columns, cells, angles, norms], names)


def _plan_shard_probes(wanted: int, queries: pa.Table, cells: pa.Table) -> pa.Table:
    """Add `runs`, the shard ranges that may contain any of a query's top `wanted` rows."""
    queries, cells = _deduplicate_by_id(
        queries if len(cells) else queries[:0]
    ), cells.sort_by("cell")
    sizes, max_angles, min_norms, max_norms, first_shards, last_shards = (
        cells[name].to_numpy()
        for name in (
            "size",
            "widest",
            "shortest",
            "longest",
            "first_shard",
            "last_shard",
        )
    )
    max_angles = max_angles + _TOLERANCE
    min_norms = min_norms * (1 - _TOLERANCE)
    max_norms = max_norms * (1 + _TOLERANCE)
    shard_ranges = []
    for _, cosines, _ in _iter_centroid_cosines(queries, cells):
        for angles in np.arccos(cosines):
            max_cosines = np.cos(np.maximum(angles - max_angles, 0))
            min_cosines = np.cos(np.minimum(angles + max_angles, np.pi))
            upper_bounds = np.maximum(max_cosines * min_norms, max_cosines * max_norms)
            lower_bounds = np.minimum(min_cosines * min_norms, min_cosines * max_norms)
            is_candidate = upper_bounds >= _kth_score_lower_bound(
                lower_bounds, sizes, wanted
            )
            shard_ranges.append(
                _merge_ranges(first_shards[is_candidate], last_shards[is_candidate])
            )
    range_type = pa.struct({"first": pa.int64(), "last": pa.int64()})
    return queries.append_column("runs", pa.array(shard_ranges, pa.list_(range_type)))


def _kth_score_lower_bound(
    lower_bounds: np.ndarray, sizes: np.ndarray, wanted: int
) -> float:
    """Return the highest lower bound met by `wanted` rows, or the lowest if there are fewer."""
    order = np.argsort(-lower_bounds)
    return lower_bounds[
        order[min(np.searchsorted(np.cumsum(sizes[order]), wanted), len(order) - 1)]
    ]


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent inclusive ranges, given in ascending order."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1] + 1)
    return list(
        zip(starts[np.append(0, gaps + 1)].tolist(), ends[np.append(gaps, -1)].tolist())
    )


def _iter_centroid_cosines(rows: pa.Table, cells: pa.Table):
    """Yield the slice, cosine similarities to every centroid, and norms for each chunk of rows."""
    if len(rows):
        centres = to_matrix(cells["centre"])
        directions, norms = _normalize_vectors(to_matrix(rows["embedding"]))
        for start in range(0, len(rows), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            yield chunk, np.clip(directions[chunk] @ centres.T, -1, 1), norms[chunk]


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / norms[:, None], norms


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    rows = rows.drop_columns("block").sort_by(
        [("vec_id", "ascending"), ("draw", "ascending")]
    )
    return rows.filter(run_start_mask(rows["vec_id"].to_numpy()))
