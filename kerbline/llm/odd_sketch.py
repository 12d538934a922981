"""MinHash LSH banding and odd sketches, computed locally within a task.

Each MinHash sample of a set flips one bit of its sketch. Samples that two sets share cancel in the
XOR of their sketches, so its population count depends only on the samples in which they differ, and
is most precise for the most similar sets (Mitzenmacher, Pagh and Pham, "Efficient estimation for
high similarities using odd sketches", 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import mix64

SAMPLES = 256
BITS = 1024

_WORDS = BITS // 64


@dataclass(frozen=True)
class SketchFilter:
    """Accepts pairs that share a band of `band_rows` samples and differ in at most `odd_bits` bits."""

    band_rows: int
    odd_bits: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> SketchFilter:
        """Return the strictest filter with a false negative rate <= `miss_rate` at `threshold`."""
        miss_probs = {
            r: (1 - threshold**r) ** (SAMPLES // r) for r in range(1, SAMPLES + 1)
        }
        valid_band_rows = (r for r, prob in miss_probs.items() if prob <= miss_rate / 2)
        tail_probs = np.cumsum(_odd_bit_probabilities(threshold)[::-1])[::-1]
        return cls(
            max(valid_band_rows, default=1),
            int(np.count_nonzero(tail_probs > miss_rate / 2)) - 1,
        )

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each MinHash signature to a 64-bit bucket."""
        num_bands = SAMPLES // self.band_rows
        buckets = np.arange(num_bands, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            buckets = mix64(
                buckets + signatures[:, row * num_bands : (row + 1) * num_bands]
            )
        return buckets.view(np.int64)


def build_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build the odd sketch of each MinHash signature as a row of 64-bit words."""
    bit_indices = (
        mix64(signatures + (np.arange(1, SAMPLES + 1, dtype=np.uint64) << 32)) % BITS
    )
    word_indices = np.arange(len(signatures))[:, None] * _WORDS + (
        bit_indices // 64
    ).astype(np.int64)
    sketches = np.zeros(len(signatures) * _WORDS, np.uint64)
    np.bitwise_xor.at(
        sketches, word_indices.ravel(), np.uint64(1) << (bit_indices % 64).ravel()
    )
    return sketches.reshape(-1, _WORDS)


def odd_bits(sketches: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between the sketches at two broadcastable index arrays."""
    distances = np.zeros(np.broadcast_shapes(left.shape, right.shape), np.uint16)
    for words in np.ascontiguousarray(sketches.T):
        distances += np.bitwise_count(words[left] ^ words[right])
    return distances


def estimate_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distances returned by `odd_bits`."""
    parity_bias = np.maximum(1 - 2 * distances.astype(float) / BITS, 1 / BITS)
    return np.maximum(1 + BITS / (4 * SAMPLES) * np.log(parity_bias), 0)


def pack_sketches(sketches: np.ndarray) -> pa.Array:
    """Serialize sketches to an Arrow binary column."""
    return pa.array([sketch.tobytes() for sketch in sketches], pa.binary())


def unpack_sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize a binary column produced by `pack_sketches`."""
    buffer = b"".join(column.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint64).reshape(-1, _WORDS)


def _odd_bit_probabilities(similarity: float) -> np.ndarray:
    """Return the distribution of odd-bit counts. Each differing sample flips two random bits."""
    odd_fraction = np.arange(BITS + 1) / BITS
    probs = np.zeros(BITS + 1)
    conditional_probs = (odd_fraction == 0).astype(float)
    for num_differing in range(SAMPLES + 1):
        combinations = math.comb(SAMPLES, num_differing)
        weight = (
            combinations
            * (1 - similarity) ** num_differing
            * similarity ** (SAMPLES - num_differing)
        )
        probs += weight * conditional_probs
        for _ in range(2):
            decrement_probs = conditional_probs * odd_fraction
            conditional_probs = np.roll(
                conditional_probs - decrement_probs, 1
            ) + np.roll(decrement_probs, -1)
    return probs
