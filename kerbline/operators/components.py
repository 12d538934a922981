"""Connected components by iterative graph contraction.

In each step, every node merges into the lowest-ranked node among itself and its neighbours. Ranking
by a fresh hash shrinks any graph by a constant factor in expectation, so even a long chain takes
O(log n) steps (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). Alternate steps rank by node ID, which collapses a star graph immediately.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbline.operators.skew import salted_join
from kerbline.session import materialize, materialize_with_metrics, get_max_task_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the minimum node ID) and `component_size`.

    `edges` has bigint endpoints `a` and `b`. Nodes with only self-loops are excluded.
    """
    contractions = []
    remaining, edge_count = _deduplicate_edges(edges)
    while edge_count > get_max_task_rows(edges.sparkSession):
        leaders = materialize(_choose_leaders(remaining, step=len(contractions)))
        contractions.append(leaders)
        for end, other in (("a", "b"), ("b", "a")):
            joined = salted_join(
                remaining, leaders.withColumnRenamed("node", end), [end]
            )
            remaining = joined.selectExpr(f"leader AS {end}", other).distinct()
        remaining, edge_count = _deduplicate_edges(remaining)

    labels = materialize(
        remaining.coalesce(1).mapInArrow(_find_roots, "node long, root long")
    )
    for leaders in reversed(contractions):
        with_roots = salted_join(
            leaders, labels.toDF("leader", "root"), ["leader"], "left"
        )
        labels = materialize(
            with_roots.selectExpr("node", "coalesce(root, leader) AS root")
        )

    components = labels.groupBy("root").agg(
        expr("min(node) AS component"), expr("count(*) AS component_size")
    )
    max_components = None if contractions else edge_count
    return salted_join(labels, components, ["root"], lookup_rows=max_components).drop(
        "root"
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    distinct, metrics = materialize_with_metrics(
        undirected.distinct(), links="count(*)"
    )
    return distinct, metrics["links"]


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    def rank(node: str) -> str:
        return f"struct({f'xxhash64({node}, {step})' if step % 2 else 0} AS rank, {node} AS id)"

    best = f"least({rank('a')}, {rank('b')}) AS best"
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", best)
    return endpoints.groupBy("node").agg(expr("min(best).id AS leader"))


def _find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on the remaining edges, which are known to fit in a single task."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(b)] = find_root(a)
    nodes = list(parent)
    roots = [find_root(node) for node in nodes]
    yield pa.record_batch(
        [pa.array(ids, pa.int64()) for ids in (nodes, roots)], ["node", "root"]
    )
