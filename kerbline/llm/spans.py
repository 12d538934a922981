"""Extract the text spans scored by the string kernel: words, and phrases including their spaces."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import regex

from kerbline.llm.arrays import sizes_to_offsets

PHRASE_WORDS = 4
# Longer words are split into overlapping sliding windows of half this length.
MAX_SPAN_LENGTH = 40
_WINDOW_STEP = 4
_MARK, _LETTER, _BLANK = range(3)
_ANY_LETTER = regex.compile(r"[\pL\pM\pN]")


class Spans(NamedTuple):
    """Text spans stored as offsets into the shared string `line`.

    Span `i` belongs to text `owners[i]` and lies between the spaces at `starts[i]` and `ends[i]`.
    """

    line: str
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    def texts(self, indices: np.ndarray | slice = slice(None)) -> list[str]:
        """Return the text of the selected spans."""
        bounds = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.line[start + 1 : end] for start, end in bounds]


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def extract_word_spans(texts: Sequence[str]) -> tuple[Spans, np.ndarray]:
    """Return lowercased alphanumeric word spans and a mask of the gaps that have no whitespace."""
    lowercased = [text.lower() for text in texts]
    codes = code_points("\n".join(["", *lowercased, ""]))
    categories = _classify_code_points(codes)
    is_letter = categories == _LETTER
    boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
    word_starts = boundaries[::2]
    word_ends = boundaries[1::2]
    keep_mask = is_letter.copy()
    keep_mask[0] = keep_mask[word_ends] = True
    line = (
        np.where(is_letter, codes, np.uint32(ord(" ")))[keep_mask]
        .tobytes()
        .decode("utf-32-le")
    )
    space_offsets = sizes_to_offsets(word_ends - word_starts + 1)
    first_word_indices = np.searchsorted(
        word_starts, sizes_to_offsets([len(text) + 1 for text in lowercased])
    )
    text_ids = np.repeat(np.arange(len(texts)), np.diff(first_word_indices))
    whitespace_before = np.cumsum(categories == _BLANK, dtype=np.int32)[word_starts]
    return (
        Spans(line, space_offsets[:-1], space_offsets[1:], text_ids),
        np.diff(whitespace_before) == 0,
    )


def read_spans(texts: Sequence[str], phrase_words: int = PHRASE_WORDS) -> Spans:
    """Extract all words and phrases of up to `phrase_words` words and `MAX_SPAN_LENGTH` characters.

    Words separated only by punctuation or symbols, and runs of three or more single letters, are
    also emitted as one concatenated word.
    """
    words, is_joined = extract_word_spans(texts)
    lengths = words.ends - words.starts - 1
    is_spelled_out = (
        (lengths[1:] == 1) & (lengths[:-1] == 1) & (np.diff(words.owners) == 0)
    )
    long_word_ranges = (
        (i, i) for i in np.flatnonzero(lengths > MAX_SPAN_LENGTH).tolist()
    )
    extra_spans, extra_text_ids = [], []
    for first, last in (
        *_find_linked_runs(is_joined, 1),
        *_find_linked_runs(is_spelled_out, 2),
        *long_word_ranges,
    ):
        windows = _sliding_windows(
            words.line[words.starts[first] : words.ends[last]].replace(" ", "")
        )
        extra_spans += windows
        extra_text_ids += [words.owners[first]] * len(windows)
    space_offsets = (
        len(words.line) - 1 + sizes_to_offsets([len(span) + 1 for span in extra_spans])
    )

    span_groups = [
        (space_offsets[:-1], space_offsets[1:], np.array(extra_text_ids, np.int64))
    ]
    for shift in range(min(phrase_words, len(lengths))):
        starts = words.starts[: len(lengths) - shift]
        ends = words.ends[shift:]
        text_ids = words.owners
        is_valid = (ends - starts <= MAX_SPAN_LENGTH + 1) & (
            text_ids[shift:] == text_ids[: len(starts)]
        )
        span_groups.append(
            (starts[is_valid], ends[is_valid], text_ids[shift:][is_valid])
        )
    line = words.line + "".join(f"{span} " for span in extra_spans)
    return Spans(line, *map(np.concatenate, zip(*span_groups)))


def _classify_code_points(codes: np.ndarray) -> np.ndarray:
    categories = np.zeros(codes.max() + 1, np.uint8)
    categories[codes] = True
    unique_codes = np.flatnonzero(categories)
    categories[unique_codes] = [
        _LETTER if _ANY_LETTER.match(char) else _BLANK if char.isspace() else _MARK
        for char in map(chr, unique_codes.tolist())
    ]
    return categories.take(codes)


def _find_linked_runs(
    is_linked: np.ndarray, min_links: int
) -> Iterator[tuple[int, int]]:
    """Return the first and last word index of each run with at least `min_links` links.

    `is_linked[i]` indicates that word `i` is linked to word `i + 1`.
    """
    boundaries = np.flatnonzero(np.diff(is_linked, prepend=False, append=False))
    run_starts = boundaries[::2]
    run_ends = boundaries[1::2]
    is_long_enough = run_ends - run_starts >= min_links
    return zip(run_starts[is_long_enough].tolist(), run_ends[is_long_enough].tolist())


def _sliding_windows(word: str) -> list[str]:
    width = MAX_SPAN_LENGTH // 2
    starts = range(0, len(word) - width + _WINDOW_STEP, _WINDOW_STEP)
    return (
        [word]
        if len(word) <= MAX_SPAN_LENGTH
        else [word[start : start + width] for start in starts]
    )
