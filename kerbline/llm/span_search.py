"""Find each text's highest-scoring span under a kernel model, using upper-bound pruning.

A span's margin is its total subsequence weight divided by the norm of its feature vector, minus
one. Prefix sums over the text give that weight for any span in constant time. The norm is smallest
when no subsequence repeats, and then depends only on the span length. Together these give an upper
bound on every margin, so only the few spans whose bound exceeds their text's best known margin are
scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd

from kerbline.llm.spans import MAX_SPAN_LENGTH, Spans, code_points
from kerbline.llm.string_kernel import KernelMachine

# Maximum size of a weight table. Characters that do not fit share character class 0.
_TABLE_CELLS = 2**21
# Process characters in blocks small enough to stay in the CPU cache.
_BLOCK_SIZE = 2**14
_ROUNDING_TOLERANCE = 1e-4


class SpanSearch:
    """Span search backed by dense lookup tables of model weights, one per subsequence length."""

    def __init__(self, model: KernelMachine):
        self._machine, kernel = model, model.kernel
        self._shapes = sorted(kernel.shapes())
        self._widths = sorted({shape[-1] + 1 for shape in self._shapes})
        self._radix = int(_TABLE_CELLS ** (1 / max(kernel.lengths)))
        span_lengths = np.arange(MAX_SPAN_LENGTH + 3)
        squared_norms = (
            kernel.discount(s) ** 2 * np.maximum(span_lengths - s[-1], 0)
            for s in self._shapes
        )
        self._least_norms = np.sqrt(np.maximum(sum(squared_norms), _ROUNDING_TOLERANCE))

        landmark_text = " " + " ".join(model.landmarks) + " " * max(self._widths)
        alphabet = "".join(
            char for char, _ in Counter(landmark_text).most_common(self._radix - 1)
        )
        self._classes = np.zeros(ord(max(alphabet)) + 2, np.intp)
        self._classes[code_points(alphabet)] = np.arange(1, len(alphabet) + 1)
        self._tables = {
            length: np.zeros(self._radix**length, np.float32)
            for length in kernel.lengths
        }
        chars = code_points(landmark_text)
        char_classes = self._classes.take(chars, mode="clip")
        for shape, indices in self._cells(char_classes):
            weights = model.weights_of(kernel.keys(chars, shape)[: len(indices)])
            in_alphabet = np.all(
                [char_classes[offset:][: len(indices)] > 0 for offset in shape], axis=0
            )
            self._tables[len(shape)][indices[in_alphabet]] = weights[in_alphabet]
            np.maximum.at(
                self._tables[len(shape)], indices[~in_alphabet], weights[~in_alphabet]
            )

    def highest(
        self, spans: Spans, n_texts: int, min_margin: float = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's highest margin and the index of the corresponding span.

        Texts with no span above `min_margin` get `min_margin` and index -1. `min_margin` must be
        at least -1, the margin of a span with no similarity to any landmark.
        """
        margins = np.full(n_texts, float(min_margin))
        best_spans = np.full(n_texts, -1)
        bounds = self._bounds(spans)
        max_bounds = margins.copy()
        np.maximum.at(max_bounds, spans.owners, bounds)
        has_max_bound = bounds == max_bounds[spans.owners]
        for pass_mask in (has_max_bound, ~has_max_bound):
            candidates = np.flatnonzero(pass_mask & (bounds > margins[spans.owners]))
            codes, unique_spans = pd.factorize(
                np.array(spans.texts(candidates), object)
            )
            exact_margins = self._machine.margins(unique_spans)[codes]
            text_ids = spans.owners[candidates]
            np.maximum.at(margins, text_ids, exact_margins)
            is_best = (exact_margins == margins[text_ids]) & (
                exact_margins > min_margin
            )
            best_spans[text_ids[is_best]] = candidates[is_best]
        return margins, best_spans

    def _bounds(self, spans: Spans) -> np.ndarray:
        kernel = self._machine.kernel
        lookahead = max(self._widths) - 1
        chars = code_points(spans.line + " " * lookahead)
        # Per width, the weight of the subsequences starting at each position, with a leading zero.
        weights = {
            width: np.zeros(len(spans.line) + 1, np.float32) for width in self._widths
        }
        for start in range(0, len(spans.line), _BLOCK_SIZE):
            char_classes = self._classes.take(
                chars[start : start + _BLOCK_SIZE + lookahead], mode="clip"
            )
            for shape, indices in self._cells(char_classes):
                shape_weights = self._tables[len(shape)].take(indices, mode="clip")
                shape_weights *= kernel.discount(shape)
                weights[shape[-1] + 1][
                    start + 1 : start + 1 + len(indices)
                ] += shape_weights
        span_weights = np.zeros(len(spans.starts))
        for width, position_weights in weights.items():
            prefix_sums = np.cumsum(position_weights, dtype=np.float64)
            span_weights += (
                prefix_sums[np.maximum(spans.ends + 2 - width, spans.starts)]
                - prefix_sums[spans.starts]
            )
        bounds = span_weights / self._least_norms[spans.ends - spans.starts + 1] - 1
        return np.where(span_weights > 0, bounds + _ROUNDING_TOLERANCE, -1)

    def _cells(
        self, char_classes: np.ndarray
    ) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
        """Yield each shape with its subsequences' table indices, at positions where all shapes fit."""
        n_positions = len(char_classes) - max(self._widths) + 1
        indices = {(0,): char_classes[:n_positions]}
        for shape in self._shapes:
            for length in range(2, len(shape) + 1):
                if shape[:length] not in indices:
                    indices[shape[:length]] = indices[shape[: length - 1]] * self._radix
                    indices[shape[:length]] += char_classes[shape[length - 1] :][
                        :n_positions
                    ]
            yield shape, indices[shape]
