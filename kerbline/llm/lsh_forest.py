"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a single sorted table.

Each tree labels a text with a sequence of MinHash values. Sorting by label turns every node of the
prefix trie into a contiguous range of rows, so a single scan finds the nodes that texts share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from kerbline.llm.arrays import run_start_mask, mix64
from kerbline.llm.shingles import min_hashes

_MAX_LABEL_LENGTH = 16
_SYMBOL_DTYPE = np.dtype(">u2")


@dataclass(frozen=True)
class LSHForest:
    """A forest of `trees` tries where texts sharing a prefix of `depth` symbols are candidates.

    In sparse regions of a trie, prefixes are shortened by up to `slack` symbols, provided the node
    contains at most `sparse_node` texts. This improves recall at negligible cost.
    """

    trees: int
    depth: int
    slack: int = 2
    sparse_node: int = 4

    @classmethod
    def for_recall(
        cls, similarity: float, target_recall: float, trees: int
    ) -> LSHForest:
        """Return the deepest forest that reaches `target_recall` for pairs at `similarity`."""
        for depth in range(_MAX_LABEL_LENGTH, 0, -1):
            if (forest := cls(trees, depth)).recall(similarity) >= target_recall:
                return forest
        raise ValueError(
            f"{trees} trees cannot reach a recall of {target_recall}; use more."
        )

    def recall(self, similarity: float) -> float:
        """Return the minimum probability that two sets at this Jaccard similarity share a node."""
        return 1 - (1 - similarity**self.depth) ** self.trees

    def labels(self, shingle_sets: pa.ListArray) -> pa.Array:
        """Return each set's concatenated labels, with every label prefixed by its tree index."""
        symbols = np.empty(
            (len(shingle_sets), self.trees, 1 + self.depth), _SYMBOL_DTYPE
        )
        symbols[:, :, 0] = np.arange(self.trees)
        hashes = min_hashes(shingle_sets, self.trees * self.depth)
        symbols[:, :, 1:] = hashes.reshape(len(shingle_sets), self.trees, self.depth)
        return pa.array([row.tobytes() for row in symbols], pa.binary())

    def shared_nodes(self, texts: DataFrame) -> DataFrame:
        """Return `text_no` and `node` for the `labels` in `texts` that may share a node.

        The range partitioning key includes `text_no`, so large nodes are split across tasks.
        """
        label_width = (1 + self.depth) * _SYMBOL_DTYPE.itemsize
        starts = sequence(lit(1), lit(self.trees * label_width), lit(label_width))
        return (
            texts.select("text_no", "labels", explode(starts).alias("start"))
            .selectExpr(f"substring(labels, start, {label_width}) AS label", "text_no")
            .repartitionByRange("label", "text_no")
            .sortWithinPartitions("label")
            .mapInArrow(self._climb, "text_no long, node long")
        )

    def _climb(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            label_bytes = b"".join(batch["label"].to_numpy(zero_copy_only=False))
            symbols = (
                np.frombuffer(label_bytes, _SYMBOL_DTYPE)
                .reshape(len(batch), -1)
                .astype(np.uint64)
            )
            prefixes = [mix64(symbols[:, 0] + np.uint64(1))]
            for symbol in symbols.T[1:]:
                prefixes.append(mix64(prefixes[-1] + symbol))

            node = prefixes[-1]
            size = self._node_sizes(prefixes[-1])
            for ancestor in reversed(prefixes[max(1, self.depth - self.slack) : -1]):
                ancestor_size = self._node_sizes(ancestor)
                is_sparse = ancestor_size <= self.sparse_node
                node = np.where(is_sparse, ancestor, node)
                size = np.where(is_sparse, ancestor_size, size)
            nodes = pa.record_batch(
                {"text_no": batch["text_no"], "node": node.view(np.int64)}
            )
            yield nodes.filter(size > 1)

    def _node_sizes(self, prefixes: np.ndarray) -> np.ndarray:
        """Return each row's node size. Boundary nodes may span batches, so they count as large."""
        run_ids = np.cumsum(run_start_mask(prefixes)) - 1
        sizes = np.bincount(run_ids)
        sizes[[0, -1]] += self.sparse_node + 1
        return sizes[run_ids]
