"""Binary quantisation of vectors, and task-local multi-index hash tables over the codes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from kerbline.llm.arrays import sizes_to_offsets, concat_ranges


def learn_rotation(
    sample: np.ndarray, num_bits: int, num_iterations: int = 20
) -> np.ndarray:
    """Learn a rotation that minimises the error of quantising vectors to `num_bits` sign bits.

    Applies iterative quantisation (Gong and Lazebnik, 2011) to the normalised sample vectors.
    """
    directions = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    directions -= directions.mean(axis=0)
    rotation = _nearest_orthogonal(
        np.random.default_rng(0).normal(size=(sample.shape[1], num_bits))
    )
    for _ in range(num_iterations):
        # Adding the previous rotation constrains the directions that the sample does not span.
        rotation = _nearest_orthogonal(
            directions.T @ np.sign(directions @ rotation) + rotation
        )
    return rotation


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over rows of boolean `codes`.

    Codes are split into m substrings, each with its own table. By the pigeonhole principle, a code
    that differs from a query in under m(r + 1) bits differs in at most r bits of some substring.
    """

    def __init__(self, codes: np.ndarray):
        num_codes, num_bits = codes.shape
        self._tables = math.ceil(num_bits / max(4, num_codes.bit_length() - 1))
        self._width = math.ceil(num_bits / self._tables)
        self._words = _pack_codes(codes).T.copy()
        buckets = self._buckets(codes).ravel()
        self._rows = np.argsort(buckets, kind="stable") // self._tables
        self._sizes = np.bincount(buckets, minlength=self._tables << self._width)
        self._starts = sizes_to_offsets(self._sizes)
        masks = np.arange(1 << self._width)
        self._flips = [
            masks[np.bitwise_count(masks) == r] for r in range(self._width + 1)
        ]

    def rings(
        self, query_code: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield increasing search radii, each with its newly covered rows and their distances."""
        query_buckets = self._buckets(query_code[None]).T
        query_words = _pack_codes(query_code[None])[0]
        seen = np.zeros(self._words.shape[1], bool)
        for num_flips, masks in enumerate(self._flips):
            probes = (query_buckets ^ masks).ravel()
            seen[
                self._rows[concat_ranges(self._starts[probes], self._sizes[probes])]
            ] = True
            rows = np.flatnonzero(seen)
            radius = self._tables * (num_flips + 1) - 1
            distances = np.zeros(len(rows), np.int32)
            for words, query_word in zip(self._words, query_words):
                distances += np.bitwise_count(words[rows] ^ query_word)
            in_ring = (distances > radius - self._tables) & (distances <= radius)
            yield radius, rows[in_ring], distances[in_ring]

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket in each table, numbering buckets consecutively across tables."""
        buckets = np.tile(np.arange(self._tables) << self._width, (len(codes), 1))
        for bit_index in range(self._width):
            bits = codes[:, bit_index * self._tables : (bit_index + 1) * self._tables]
            buckets[:, : bits.shape[1]] += bits * (1 << bit_index)
        return buckets


def _pack_codes(codes: np.ndarray) -> np.ndarray:
    padded_codes = np.zeros((len(codes), math.ceil(codes.shape[1] / 64) * 64), bool)
    padded_codes[:, : codes.shape[1]] = codes
    return np.packbits(padded_codes, axis=1).view(np.uint64)
