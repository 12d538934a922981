"""Test nearest-neighbour search against brute force. The vectors are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from kerbline.llm import queries
from kerbline.llm.hamming_index import HammingIndex, learn_rotation
from kerbline.llm.neighbours import _Shard, _filter_valid_vectors, nearest_neighbours
from kerbline.llm.vector_routing import route_queries
from kerbline.session import run_concurrently
from tests import brute_force
from tests.builders import table
from tests.compare import assert_same_rows, rows_of

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results: list[tuple], vectors: dict[int, list], k: int) -> float:
    """Return recall@k against brute-force search, asserting that every score is exact."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    ground_truth = set()
    for query_id in ids[ids % 20 == 0]:
        nearest = ids[np.argsort(-matrix @ vectors[query_id])]
        ground_truth |= {
            (query_id, vec_id) for vec_id in nearest[nearest != query_id][:k]
        }
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


@pytest.mark.parametrize("bits", [20, 64, 100])
def test_probing_finds_every_code_within_each_radius(bits):
    codes = np.random.default_rng(0).random((700, bits)) < 0.2
    retrieved = []
    distances = (codes != codes[0]).sum(axis=1)
    for radius, rows, ring_distances in HammingIndex(codes).rings(codes[0]):
        retrieved += rows.tolist()
        assert sorted(retrieved) == np.flatnonzero(distances <= radius).tolist()
        assert ring_distances.tolist() == distances[rows].tolist()
    assert len(retrieved) == len(codes)


def test_learned_rotation_reduces_quantisation_loss():
    rng = np.random.default_rng(0)
    sample = (
        rng.normal(size=(8, 16))[rng.integers(8, size=500)]
        + rng.normal(size=(500, 16)) / 9
    )
    initial, learned = (
        abs(sample @ learn_rotation(sample, 16, steps)).sum() for steps in (0, 20)
    )
    assert learned > 1.1 * initial


def test_recall_on_embeddings_table(spark, data_dir):
    rows = brute_force.read_rows(data_dir, "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in rows if row["embedding"]}
    assert (
        compute_recall(
            rows_of(queries.embedding_neighbours(spark, data_dir)), vectors, 20
        )
        >= 0.95
    )


def test_recall_across_shards_with_varying_norms_and_nonzero_mean(spark):
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(3000, 24)) + 0.7) * rng.lognormal(
        sigma=0.3, size=(3000, 1)
    )
    vectors = table(spark, SCHEMA, enumerate(points.tolist()))
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 10, shard_values=20_000
    )
    assert compute_recall(rows_of(result), dict(enumerate(points.tolist())), 10) >= 0.95


def make_clustered_vectors(n_clusters: int) -> np.ndarray:
    """Generate 100 vectors of varying norm around each of `n_clusters` random directions."""
    rng = np.random.default_rng(0)
    count = 100 * n_clusters
    points = rng.normal(size=(n_clusters, 32))[np.arange(count) // 100]
    points += rng.normal(size=(count, 32)) / 8
    return (
        points
        / np.linalg.norm(points, axis=1)[:, None]
        * rng.uniform(0.9, 1.1, (count, 1))
    )


def routed(spark, points: np.ndarray) -> tuple[int, Counter]:
    """Return the query-shard pair count and shard sizes, asserting routes cover every top 10."""
    vectors = _filter_valid_vectors(table(spark, SCHEMA, enumerate(points.tolist())))
    routes = route_queries(
        vectors, vectors.filter("vec_id % 20 = 0"), 10, 500 * 32, 4096
    )
    shard_by_vec_id = dict(rows_of(routes.vectors.select("vec_id", "shard")))
    visits = Counter(rows_of(routes.visits.select("vec_id", "shard")))
    assert len(shard_by_vec_id) == len(points) and set(visits.values()) == {1}
    for query in range(0, len(points), 20):
        top_k = np.argsort(-points @ points[query], kind="stable")[:10]
        assert all((query, shard_by_vec_id[vec_id]) in visits for vec_id in top_k)
    return len(visits), Counter(shard_by_vec_id.values())


def test_routing_preserves_recall_scales_linearly_and_splits_duplicates(spark):
    skewed = make_clustered_vectors(30)
    skewed[::3], skewed[1] = skewed[0], 10 * skewed[1]
    (small_visits, _), (large_visits, large_shard_sizes), (_, skewed_shard_sizes) = (
        run_concurrently(
            spark,
            *(
                partial(routed, spark, rows)
                for rows in (
                    make_clustered_vectors(20),
                    make_clustered_vectors(80),
                    skewed,
                )
            ),
        )
    )
    assert (
        len(large_shard_sizes) == 16
        and large_visits < 5 * small_visits
        and large_visits < 2 * 400
    )
    assert max(skewed_shard_sizes.values()) < 600


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors = table(
        spark, SCHEMA, enumerate([[1, 0], [2, 0], [3, 0], [1, 1, 1], [0, 0, 2], [7]])
    )
    expected = [
        (0, 1, 2, 3.0),
        (1, 1, 2, 6.0),
        (2, 1, 1, 6.0),
        (3, 1, 4, 2.0),
        (4, 1, 3, 2.0),
    ]
    assert_same_rows(nearest_neighbours(vectors, vectors, 1), expected)


def test_high_norm_outlier_does_not_inflate_candidate_count(monkeypatch):
    def rings_spy(index, code):
        for ring in original_rings(index, code):
            candidate_counts[-1] += len(ring[1])
            yield ring

    rng = np.random.default_rng(0)
    original_rings = HammingIndex.rings
    candidate_counts = []
    monkeypatch.setattr(HammingIndex, "rings", rings_spy)
    points = (
        rng.normal(size=(100, 32))[np.arange(8000) % 100]
        + rng.normal(size=(8000, 32)) / 5
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    for scale in (1, 10):
        points[-1] *= scale
        shard = _Shard(
            np.arange(8000), points, learn_rotation(points[:500], 128), spread=1.6
        )
        candidate_counts.append(0)
        for query in range(50):
            shard.search(query, points[query], 10)
    assert candidate_counts[1] <= 1.05 * candidate_counts[0] < 50 * 8000 / 10


def test_handles_edge_case_rows_and_ties(spark):
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 5]),
        (2, [2, 5]),
        (4, [-1, 0]),
        (None, [9, 9]),
    ]
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [1, 1, 1]]
    vectors = table(spark, SCHEMA, [*rows, *enumerate(invalid, 10)]).selectExpr(
        "*", "'x' shard"
    )
    result = nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (2, 3, 4)"), 20)
    assert_same_rows(result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1.0)])


def test_empty_vectors_or_queries_return_no_rows(spark):
    non_empty = table(spark, SCHEMA, [(0, [1, 0]), (1, [-1, 0])])
    empty = table(spark, SCHEMA, [])

    def collect_neighbours(vectors, query_vectors) -> list:
        return nearest_neighbours(vectors, query_vectors, 3).collect()

    cases = [(non_empty, empty), (empty, non_empty), (empty, empty)]
    assert not any(
        run_concurrently(spark, *(partial(collect_neighbours, *case) for case in cases))
    )
