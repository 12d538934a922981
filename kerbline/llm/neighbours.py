"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are partitioned by direction into bounded-size shards, and each query is routed only to
shards that could contain a neighbour. Within a shard, binary codes retrieve all candidates within a
Hamming radius of the query, which are then reranked by exact inner product. Each band of similar
norms has its own index and radius, so a few high-norm vectors do not widen the search for the rest.
"""

from __future__ import annotations

import math
from collections import deque
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, size, xxhash64

from kerbline.llm.hamming_index import HammingIndex, learn_rotation
from kerbline.llm.vector_routing import cogroup_in_blocks, to_matrix, route_queries

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_NORM_RATIO = 1.25


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    bits: int = 128,
    sample_rows: int = 4000,
    shard_values: int = 2**21,
    max_cells: int = 4096,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` of each query's top `k` matches.

    Both inputs need `vec_id` and `embedding`. Matches are ranked by inner product, with ties broken
    by the smaller id. A query never matches its own id, and gets all other rows if there are fewer
    than `k`. The search radius grows until a row scoring as well as the kth result would be found
    with probability of about `recall`. Each shard trains its codes on at most `sample_rows` rows
    and indexes every row. Shards and query blocks each hold about `shard_values` scalar values.
    Routing uses at most `max_cells` centroids per embedding size, fitted on about eight sampled
    rows each. If the vectors are unclustered or have more clusters, a query probes most shards.

    Rows are skipped if the id is null or the vector is null, all zeros, or contains a null or
    non-finite value. A query is only compared with vectors of the same dimension, which are
    deduplicated by id using a hash. Other columns are ignored, and empty input returns no rows.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    z_score = NormalDist().inv_cdf(recall)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(query_block):
            ids, embeddings = _ids_and_vectors(shard.sort_by("draw"))
            index = _Shard(
                ids, embeddings, learn_rotation(embeddings[:sample_rows], bits), z_score
            )
            hits += [
                index.search(*query, k) for query in zip(*_ids_and_vectors(query_block))
            ]
        return pa.table(
            list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
        )

    # Route for k + 1 neighbours, since one of the top matches may be the query itself.
    routes = route_queries(vectors, queries, k + 1, shard_values, max_cells)
    blocks_per_shard = math.ceil(parallelism / routes.shards)
    cogrouped = cogroup_in_blocks(
        routes.visits,
        routes.vectors,
        ["length", "shard"],
        shard_values,
        blocks_per_shard,
    )
    return _select_top_k(cogrouped.applyInArrow(search_shard, _HITS_SCHEMA), k)


class _NormBand:
    """Indexed vectors whose norms are within a small ratio of each other."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.index = HammingIndex(vectors @ rotation > 0)
        norms = np.linalg.norm(vectors, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()
        self._bits = rotation.shape[1]

    def radius(self, projection: float, spread: float) -> int:
        """Return the Hamming radius for vectors with at least this projection onto the query.

        Each bit differs with probability theta / pi, where theta is the angle between the vectors.
        """
        cosine = projection / (self._longest if projection > 0 else self._shortest)
        flip_prob = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return round(
            self._bits * flip_prob
            + spread * math.sqrt(self._bits * flip_prob * (1 - flip_prob))
        )


class _Shard:
    """The vector index for one task. `spread` is the radius margin in standard deviations."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, spread: float
    ):
        self._rotation, self._spread = rotation, spread
        norms = np.linalg.norm(vectors, axis=1)
        levels = np.round(np.log(norms / np.median(norms)) / math.log(_NORM_RATIO))
        band_masks = (levels == level for level in np.unique(levels)[::-1])
        self._bands = [
            _NormBand(ids[mask], vectors[mask], rotation) for mask in band_masks
        ]

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query id, vector id and score arrays for the top `k` matches in this shard.

        Bands expand their search radius round-robin, and each stops at the radius implied by the
        current kth score.
        """
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        kth_score = -math.inf
        code = query @ self._rotation > 0
        norm = np.linalg.norm(query)
        queue = deque((band, band.index.rings(code)) for band in self._bands)
        while queue:
            band, rings = queue.popleft()
            radius, row_idx, distances = next(rings)
            in_radius = distances <= band.radius(kth_score / norm, self._spread)
            row_idx = row_idx[in_radius & (band.ids[row_idx] != query_id)]
            # Unlike matmul, einsum gives bitwise-identical scores for identical vectors.
            products = np.einsum("ij,j->i", band.vectors[row_idx], query)
            ids = np.concatenate([ids, band.ids[row_idx[products >= kth_score]]])
            scores = np.concatenate([scores, products[products >= kth_score]])
            top_k_idx = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k_idx], scores[top_k_idx]
            kth_score = scores[-1] if len(ids) == k else kth_score
            if radius < min(band.radius(kth_score / norm, self._spread), len(code)):
                queue.append((band, rings))
        return np.full(len(ids), query_id), ids, scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite_sql = "forall(embedding, x -> abs(x) < double('infinity'))"
    return df.filter(
        f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(embedding, x -> x != 0)"
    ).select(
        col("vec_id").cast("long"),
        col("embedding").alias(
            "embedding"
        ),  # Re-alias: queries and vectors may share a table.
        size("embedding").alias("length"),
        xxhash64("vec_id", "embedding").alias("draw"),
    )


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), to_matrix(table["embedding"])


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
