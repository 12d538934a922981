"""Task-local word shingling: shingle sets, MinHash signatures and exact overlap counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_BATCH = 1_000_000
# Approximate per-pair speedup of matrix multiplication over enumerating the pairs.
_MATMUL_SPEEDUP = 256


def shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    A shorter text yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that a short one still fills a complete shingle.
    offsets = sizes_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = hashes * _HASH_MULTIPLIER + padded[shift : shift + len(hashes)]
    hashes = mix64(hashes).view(np.int64)

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(offsets, shingle_counts)
    )
    sets = [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]
    return list_array(
        sizes_to_offsets([len(shingles) for shingles in sets]), np.concatenate(sets)
    )


def min_hashes(sets: pa.ListArray, n_hashes: int) -> np.ndarray:
    """Compute `n_hashes` independent 16-bit MinHash values per set; empty sets get zeros."""
    shingles = sets.flatten().to_numpy().astype(np.uint32)
    non_empty = np.flatnonzero(sets.value_lengths().to_numpy())
    starts = sizes_to_offsets(sets.value_lengths().to_numpy())[non_empty]
    multipliers = mix64(
        np.arange(1, n_hashes + 1, dtype=np.uint64) * _HASH_MULTIPLIER
    ).astype(np.uint32)
    signatures = np.zeros((n_hashes, len(sets)), np.uint32)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(signatures, multipliers | 1):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    return signatures.T.astype(np.uint16)


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in `left` and those in `right`.

    Shingles shared by many pairs are counted by matrix multiplication, the rest pair by pair.
    """
    (left_shingles, left_set_ids), (right_shingles, right_set_ids) = (
        _build_inverted_index(left),
        _build_inverted_index(right),
    )
    left_starts = np.flatnonzero(run_start_mask(left_shingles))
    left_counts = np.diff(left_starts, append=len(left_shingles))
    right_starts = np.searchsorted(right_shingles, left_shingles[left_starts])
    right_counts = (
        np.searchsorted(right_shingles, left_shingles[left_starts], side="right")
        - right_starts
    )
    pair_counts = left_counts * right_counts
    is_frequent = pair_counts * _MATMUL_SPEEDUP > len(left) * len(right)

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for batch in _batch_by_cost(is_frequent * (len(left) + len(right))):
        left_incidence = _build_incidence_matrix(
            left_set_ids, left_starts[batch], left_counts[batch], len(left)
        )
        right_incidence = _build_incidence_matrix(
            right_set_ids, right_starts[batch], right_counts[batch], len(right)
        )
        overlaps += (left_incidence.T @ right_incidence).astype(np.int64)
    for batch in _batch_by_cost(~is_frequent * pair_counts):
        shingle_ids = np.repeat(batch, left_counts[batch])
        rows = np.repeat(
            left_set_ids[concat_ranges(left_starts[batch], left_counts[batch])],
            right_counts[shingle_ids],
        )
        columns = right_set_ids[
            concat_ranges(right_starts[shingle_ids], right_counts[shingle_ids])
        ]
        np.add.at(overlaps.reshape(-1), rows * len(right) + columns, 1)
    return overlaps


def _build_inverted_index(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles in sorted order, with the index of the set each belongs to."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    return shingles[order], sets.value_parent_indices().to_numpy()[order]


def _batch_by_cost(costs: np.ndarray) -> Iterator[np.ndarray]:
    """Split the indices with non-zero cost into batches of bounded total cost."""
    indices = np.flatnonzero(costs)
    batch_ids = sizes_to_offsets(costs[indices])[:-1] // _CELLS_PER_BATCH
    return filter(len, np.split(indices, np.flatnonzero(run_start_mask(batch_ids))))


def _build_incidence_matrix(
    set_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, n_sets: int
) -> np.ndarray:
    matrix = np.zeros((len(starts), n_sets), np.float32)
    matrix[
        np.repeat(np.arange(len(starts)), counts),
        set_ids[concat_ranges(starts, counts)],
    ] = 1
    return matrix
