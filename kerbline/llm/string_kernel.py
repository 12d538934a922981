"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM on its Nystroem features.

The similarity of two words or phrases is based on their shared character subsequences, including
spaces, with a decay applied per skipped character. The number of skips is capped, so subsequences
can be enumerated. A trained model therefore reduces to one weight per landmark subsequence, and
scoring cost is independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd

from kerbline.llm.arrays import concat_ranges, run_start_mask

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Features(NamedTuple):
    """Sparse unit vectors (COO format): word `words[i]` has `values[i]` for subsequence `keys[i]`."""

    words: np.ndarray
    keys: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given `lengths` that skip up to `max_skips` characters.

    Each skip multiplies the weight by `decay`, and both word boundaries count as characters. The
    kernel is normalised, so identical words have similarity 1.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_skips: int = 2
    decay: float = 0.7

    def shapes(self) -> list[tuple[int, ...]]:
        """Return all subsequence shapes (gap patterns) as offsets from the first character."""
        return [
            (0, *offsets)
            for length in self.lengths
            for offsets in combinations(range(1, length + self.max_skips), length - 1)
        ]

    def discount(self, shape: tuple[int, ...]) -> float:
        """Return the decayed weight of one occurrence of `shape`."""
        return self.decay ** (shape[-1] + 1 - len(shape))

    def keys(self, chars: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Hash the subsequences of the given shape along the last axis of `chars`."""
        n_positions = max(chars.shape[-1] - shape[-1], 0)
        hashes = chars[..., :n_positions].astype(np.uint64)
        for offset in shape[1:]:
            hashes = (
                hashes * _HASH_MULTIPLIER + chars[..., offset : offset + n_positions]
            )
        return hashes & np.uint64(2 ** (64 - self.max_skips.bit_length()) - 1)

    def features(self, words: Sequence[str], at_once: int = 1000) -> Iterator[Features]:
        """Yield feature vectors in batches of at most `at_once` words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths[lengths + 2 >= min(self.lengths)]):
            word_indices = np.flatnonzero(lengths == length)
            for batch in np.split(
                word_indices, range(at_once, len(word_indices), at_once)
            ):
                padded = "".join([f" {words[i]} " for i in batch.tolist()]).encode(
                    "utf-32-le"
                )
                chars = np.frombuffer(padded, "<u4").reshape(len(batch), -1)
                rows, keys, values = self._of_equal_size(chars.astype(np.uint64))
                yield Features(batch[rows], keys, values)

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `words` and `landmarks`."""
        landmark_features = Features(
            *map(np.concatenate, zip(*self.features(landmarks)))
        )
        landmark_features = Features(
            *(
                column[np.argsort(landmark_features.keys)]
                for column in landmark_features
            )
        )
        result = np.zeros((len(words), len(landmarks)))
        for batch in self.features(words, at_once=16):
            starts = np.searchsorted(landmark_features.keys, batch.keys)
            counts = (
                np.searchsorted(landmark_features.keys, batch.keys, side="right")
                - starts
            )
            matches = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(batch.words * len(landmarks), counts)
                + landmark_features.words[matches]
            )
            products = (
                np.repeat(batch.values, counts) * landmark_features.values[matches]
            )
            np.add.at(result.reshape(-1), flat_indices, products)
        return result

    def _of_equal_size(self, chars: np.ndarray) -> Features:
        """Compute feature vectors for a batch of equal-length words.

        Each occurrence is a hash with its skip count in the low bits, so one sort groups them.
        """
        skip_bits = self.max_skips.bit_length()
        packed = [
            self.keys(chars, s) << skip_bits | s[-1] + 1 - len(s) for s in self.shapes()
        ]
        occurrences = np.sort(np.hstack(packed))
        keys = occurrences.ravel() >> skip_bits
        skips = occurrences.ravel() & 2**skip_bits - 1
        is_group_start = run_start_mask(keys)
        is_group_start[:: occurrences.shape[1]] = True
        discounts = self.decay ** np.arange(self.max_skips + 1)
        values = np.bincount(np.cumsum(is_group_start) - 1, discounts[skips])
        rows = np.flatnonzero(is_group_start) // occurrences.shape[1]
        return Features(
            rows,
            keys[is_group_start],
            values / np.sqrt(np.bincount(rows, values**2))[rows],
        )


class KernelMachine:
    """Kernel model with the decision function `sum(coefficient * kernel(word, landmark)) - 1`."""

    def __init__(
        self,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str] = (),
        coefficients: Sequence[float] = (),
    ):
        self.kernel = kernel
        self.landmarks = landmarks
        self.coefficients = coefficients
        weights = pd.Series([], np.zeros(0, np.uint64), float)
        if landmarks:
            landmark_features = Features(
                *map(np.concatenate, zip(*kernel.features(landmarks)))
            )
            terms = pd.Series(
                landmark_features.values
                * np.asarray(coefficients)[landmark_features.words]
            )
            weights = terms.groupby(landmark_features.keys).sum()
        self._keys = weights.index
        self._weights = np.append(weights.to_numpy(), 0.0)

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Evaluate the decision function for each word."""
        result = np.full(len(words), -1.0)
        for batch in self.kernel.features(words):
            terms = batch.values * self.weights_of(batch.keys)
            starts = np.flatnonzero(run_start_mask(batch.words))
            result[batch.words[starts]] += np.add.reduceat(terms, starts)
        return result

    def weights_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the weight of each subsequence, or 0 if it occurs in no landmark."""
        return self._weights[self._keys.get_indexer(keys)]


def fit_machine(
    kernel: SubsequenceKernel,
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> KernelMachine:
    """Fit a squared hinge loss SVM in the subspace of `landmarks` (Williams and Seeger, 2001).

    `labels` are 1 or -1, and `costs` are per-sample loss weights. The bias is fixed at -1, so a
    word with no similarity to any landmark lies on the negative margin.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    keep_mask = eigenvalues > 1e-8
    whitening = eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])
    features = kernel.matrix(words, landmarks) @ whitening
    coefficients = whitening @ _solve_primal(
        features * labels[:, None], 1 + labels, costs
    )
    return KernelMachine(kernel, list(landmarks), coefficients.tolist())


def _solve_primal(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise `|w|^2 + sum(costs * max(0, targets - features @ w)^2)` by damped Newton steps."""

    def objective(w: np.ndarray) -> float:
        return w @ w + costs @ np.maximum(0, targets - features @ w) ** 2

    w = np.zeros(features.shape[1])
    for _ in range(50):
        is_active = features @ w <= targets
        weighted = features[is_active].T * costs[is_active]
        w_newton = np.linalg.solve(
            np.eye(len(w)) + weighted @ features[is_active],
            weighted @ targets[is_active],
        )
        w_next = min(
            (w + (w_newton - w) / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(w_next) > objective(w) * (1 - 1e-6):
            break
        w = w_next
    return w
