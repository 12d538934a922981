"""Dual-tree maximum inner product search over sparse, non-negative vectors within one task.

Items and documents each form a tree whose nodes hold the coordinate-wise maxima of their leaves.
The inner product of two nodes is an upper bound on every score between them. If it is below the
lowest kth-best score among the item node's items, no document in the other node can reach their top
k, and the node pair is pruned (Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014). For
two leaves, the bound is the exact score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kerbline.llm.arrays import concat_ranges, run_start_mask

_ITEM_FANOUT = 4
_DOCUMENT_FANOUT = 4


class ItemNode(NamedTuple):
    """A contiguous range of `items`, with the maximum weight for each of their `terms`."""

    items: slice
    terms: np.ndarray
    weights: np.ndarray
    height: int = 0
    children: tuple[ItemNode, ...] = ()


class Level(NamedTuple):
    """One level of a document tree, storing each term's maximum in every node that contains it.

    Entries are sorted by term and node, so an entry's children are contiguous in the level below,
    from its `firsts` offset up to the next entry's.
    """

    terms: np.ndarray
    nodes: np.ndarray
    maxima: np.ndarray
    firsts: np.ndarray | None = None


def build_item_tree(vectors: list[tuple[np.ndarray, np.ndarray]]) -> ItemNode:
    """Build a tree over items in input order, each given as its ascending terms and their weights."""

    def build_parent(children: list[ItemNode]) -> ItemNode:
        terms, inverse = np.unique(
            np.concatenate([c.terms for c in children]), return_inverse=True
        )
        weights = np.zeros(len(terms), np.int64)
        np.maximum.at(weights, inverse, np.concatenate([c.weights for c in children]))
        items = slice(children[0].items.start, children[-1].items.stop)
        return ItemNode(items, terms, weights, children[0].height + 1, tuple(children))

    nodes = [ItemNode(slice(i, i + 1), *vector) for i, vector in enumerate(vectors)]
    while len(nodes) > 1:
        nodes = [
            build_parent(nodes[i : i + _ITEM_FANOUT])
            for i in range(0, len(nodes), _ITEM_FANOUT)
        ]
    return nodes[0]


def build_document_tree(
    terms: np.ndarray, documents: np.ndarray, values: np.ndarray
) -> list[Level]:
    """Build the tree levels bottom-up. Similar documents should have adjacent indices."""
    order = np.argsort(terms.astype(np.int64) << 32 | documents)
    levels = [Level(terms[order], documents[order], values[order])]
    while (child_level := levels[-1]).nodes.any():
        parents = child_level.nodes // _DOCUMENT_FANOUT
        starts = np.flatnonzero(run_start_mask(child_level.terms, parents))
        maxima = np.maximum.reduceat(child_level.maxima, starts)
        offsets = np.append(starts, len(parents))
        levels.append(
            Level(child_level.terms[starts], parents[starts], maxima, offsets)
        )
    return levels


class TopKSearch:
    """Track each item's top `k` documents across any number of document trees.

    `floors` are known lower bounds on each item's kth-best score; they rise as the top-k lists fill.
    A document is identified by a key of integers, and the lowest key wins a tie.
    """

    def __init__(self, root: ItemNode, floors: np.ndarray, k: int):
        self.root = root
        self.floors = floors.copy()
        self.k = k
        self.best: dict[int, np.ndarray] = {}
        self.scored_pairs = 0

    def visit(self, levels: list[Level], doc_keys: np.ndarray) -> None:
        """Search one document tree and merge its hits into `best` as rows of score and document key."""
        stack = [(self.root, len(levels) - 1, np.arange(len(levels[-1].terms)))]
        while stack:
            node, height, entries = stack.pop()
            level = levels[height]
            entries, bounds = _bounds(node, level, entries)
            is_candidate = bounds >= self.floors[node.items].min()
            if node.height == height == 0:
                self.scored_pairs += np.count_nonzero(bounds)
                self._enter(
                    node.items.start,
                    bounds[is_candidate],
                    doc_keys[np.flatnonzero(is_candidate)],
                )
            elif is_candidate.any():
                entries = entries[is_candidate[level.nodes[entries]]]
                if height > node.height:
                    starts = level.firsts[entries]
                    entries, height = (
                        concat_ranges(starts, level.firsts[entries + 1] - starts),
                        height - 1,
                    )
                stack += [(child, height, entries) for child in node.children or [node]]

    def _enter(self, item: int, scores: np.ndarray, doc_keys: np.ndarray) -> None:
        rows = np.column_stack([scores, doc_keys])
        rows = np.concatenate([self.best.get(item, rows[:0]), rows])
        self.best[item] = rows = rows[
            np.lexsort([*rows.T[:0:-1], -rows[:, 0]])[: self.k]
        ]
        if len(rows) == self.k:
            self.floors[item] = rows[-1, 0]


def _bounds(
    node: ItemNode, level: Level, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `entries` matching `node`'s terms and its score upper bound per document node."""
    terms = level.terms[entries]
    starts = np.searchsorted(terms, node.terms)
    counts = np.searchsorted(terms, node.terms, side="right") - starts
    entries = entries[concat_ranges(starts, counts)]
    doc_nodes = level.nodes[entries]
    bounds = np.zeros(doc_nodes.max(initial=-1) + 1, np.int64)
    np.add.at(
        bounds, doc_nodes, np.repeat(node.weights, counts) * level.maxima[entries]
    )
    return entries, bounds
