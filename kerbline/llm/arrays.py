"""NumPy and Arrow helpers for processing data within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 1_000_000


class HashedWords(NamedTuple):
    """Dictionary-encoded word hashes for a batch of texts, in input order.

    Word `i` has hash `hashes[codes[i]]` and belongs to the text at index `owners[i]`.
    """

    owners: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array) -> HashedWords:
    """Split on ASCII whitespace and hash each distinct word once. Null texts yield no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    return HashedWords(
        word_lists.value_parent_indices().to_numpy()[is_word], codes[is_word], hashes
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 1 MB of `text` to bound worker memory.

    If `text` is only nested in the `row` struct, it is added as a top-level column here to avoid
    sending it to the worker twice.
    """
    release_memory()
    for batch in filter(len, batches):
        if "text" not in batch.column_names:
            batch = batch.append_column("text", batch["row"].field("text"))
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            run_start_mask(sizes_to_offsets(sizes)[:-1] // _SLICE_BYTES)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, since Spark keeps workers alive between tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where any key differs from the previous row."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose element `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
