"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Merges run as a fold over each word's bytes, with ranks looked up in a literal map. Within a task,
texts are grouped into dictionary-encoded blocks: the distinct words plus each text's word indices.
Spark encodes each distinct word once, with guaranteed byte-pair merges already applied. It then
concatenates the token IDs, one chunk of texts at a time. No shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    crc32,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_from_entries,
    shiftleft,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from kerbline.llm.arrays import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    run_start_mask,
    rebatch_by_text_size,
)
from kerbline.llm.frames import boxed, let, unnest_row

# Pre-tokenization pattern for the GPT-2 family of rank files. Letters, the most common case, are
# tried first; this does not change the matches.
SPLIT_PATTERN = (
    r""" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Character classes that `SPLIT_PATTERN` distinguishes, identified by capture group number.
_CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
_WHITE_SPACE = 1

# Letters and digits added in Unicode 17 and 18. Splitting follows Unicode 16 to match tiktoken,
# regardless of which of these versions the regex module supports.
_NEWER_UNICODE_LETTER_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_NEWER_UNICODE_LETTER_PATTERN = "[{}]".format(
    "".join(
        "-".join(chr(int(endpoint, 16)) for endpoint in span.split("-"))
        for span in _NEWER_UNICODE_LETTER_RANGES
    )
)
_NON_LETTER_PLACEHOLDER = "\ue000"

_BLOCK_BYTES = 32 * 2**20
_BLOCK_WORDS = 500_000
# Chunk size trade-off: Spark holds each token ID of a chunk as an object, but copies the token IDs
# of the block's words once per chunk.
_PART_WORDS = 250_000
_SPLIT_BATCH_WORDS = 8192
# The fold takes quadratic time, so the rare words longer than this use an equivalent heap merge.
_MAX_FOLD_WORD_BYTES = 256
# A byte position within a word and a rank are packed into the 31 bits of a positive integer.
_POSITION_BITS = (_MAX_FOLD_WORD_BYTES + 1).bit_length()
_NO_RANK = 2 ** (31 - _POSITION_BITS) - 1
_NO_BOUND = 2 * _NO_RANK


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: each token's rank, which is also its ID, and a pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        if not all(0 <= rank < _NO_RANK for rank in self.ranks.values()):
            raise ValueError(f"Ranks must be from 0 to {_NO_RANK - 1}.")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text into matches of the pattern. Null texts yield an empty list."""
        texts = texts.fill_null("")
        if self.pattern == SPLIT_PATTERN:
            return _split_by_char_class(texts.to_pylist())
        pattern = regex.compile(self.pattern)

        def split_masking_newer_letters(text: str) -> list[str]:
            matches = pattern.finditer(
                regex.sub(_NEWER_UNICODE_LETTER_PATTERN, _NON_LETTER_PLACEHOLDER, text)
            )
            return [text[match.start() : match.end()] for match in matches]

        no_newer_letters = not pc.any(
            pc.match_substring_regex(texts, _NEWER_UNICODE_LETTER_PATTERN)
        ).as_py()
        split_text = (
            partial(pattern.findall, concurrent=False)
            if no_newer_letters
            else split_masking_newer_letters
        )
        return pa.array(map(split_text, texts.to_pylist()), pa.list_(pa.string()))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep_text: bool = True
) -> DataFrame:
    """Add a `token_ids` column with the BPE encoding of `text`, without special tokens.

    Null and empty texts yield no IDs. Rows are encoded independently, so duplicates are preserved.
    An existing `token_ids` column is replaced, and `text` is dropped if `keep_text` is false. Empty
    input yields no rows. A long text is encoded in full by a single task, in roughly linear time.
    """
    nested_df = boxed(docs)
    if not keep_text:
        nested_df = nested_df.select(
            col("row").dropFields("text").alias("row"), "row.text"
        )
    int_array_type = ArrayType(IntegerType())
    chunk_type = ArrayType(
        StructType([nested_df.schema["row"]]).add("word_nos", int_array_type)
    )
    block_schema = (
        StructType()
        .add("parts", ArrayType(chunk_type))
        .add("words", ArrayType(BinaryType()))
        .add("cuts", ArrayType(int_array_type))
        .add("long_word_ids", ArrayType(int_array_type))
    )

    def encode_words(ranks: Column) -> Column:
        def encode_word(word: Column, index: Column) -> Column:
            token_ids = _merge_by_fold(
                word, col("cuts")[index], ranks, _bucket_mask(vocabulary.ranks)
            )
            return coalesce(col("long_word_ids")[index], token_ids)

        return transform("words", encode_word)

    def encode_document(doc: Column) -> Column:
        token_ids = flatten(transform(doc["word_nos"], lambda index: col("ids")[index]))
        return struct(doc["row"].alias("row"), token_ids.alias("token_ids"))

    blocks_df = nested_df.mapInArrow(
        partial(_build_blocks, vocabulary, _compute_pair_rank_bounds(vocabulary.ranks)),
        block_schema,
    )
    word_token_ids = let(_build_rank_map(vocabulary.ranks), encode_words)
    # The lambda disables codegen for this step, which would hold all copies of `ids` at once.
    exploded_chunks = explode(F.filter("parts", lambda chunk: chunk.isNotNull()))
    chunks_df = blocks_df.select("parts", word_token_ids.alias("ids")).select(
        "ids", exploded_chunks.alias("part")
    )
    encoded_df = chunks_df.select(inline(transform("part", encode_document)))
    return unnest_row(encoded_df, token_ids=col("token_ids"))


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to bytes. A null array returns null; unknown and null IDs are skipped."""
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    return _concat_token_bytes(
        token_ids,
        [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)],
    )


def pack_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Pack token IDs as little-endian uint32 values, the format that training jobs memory-map."""
    all_ids = range(max(vocabulary.ranks.values()) + 1)
    return _concat_token_bytes(
        token_ids, [token_id.to_bytes(4, "little") for token_id in all_ids]
    )


def _concat_token_bytes(token_ids: Column, bytes_by_id: Sequence[bytes]) -> Column:
    """Look up the bytes for each token ID and concatenate them.

    `array_join` only accepts string arrays; the casts to and from binary are lossless. Values stay
    binary inside `transform`, which would copy each one if it were a string.
    """
    lookup_json = json.dumps(
        [base64.b64encode(value).decode() for value in bytes_by_id]
    )
    lookup_table = from_json(lit(lookup_json), "array<binary>")
    token_bytes = transform(token_ids, lambda token_id: get(lookup_table, token_id))
    return array_join(token_bytes.cast("array<string>"), "").cast("binary")


def _split_by_char_class(texts: list[str]) -> pa.ListArray:
    """Find the matches of `SPLIT_PATTERN` without allocating a Python object per match.

    A word starts where the character class changes, with two exceptions. The last whitespace
    character before a word is split from its run, and is prepended to the word if it is a space.
    A contraction is a separate word.
    """
    joined_text = "".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    char_classes = _classify_code_points(code_points)
    is_interior = np.ones(len(code_points) + 1, bool)
    is_interior[text_offsets] = False
    is_word_start = np.append(run_start_mask(char_classes), True) | ~is_interior

    is_space = char_classes == _WHITE_SPACE
    precedes_word = is_space[:-1] & ~is_space[1:] & is_interior[1:-1]
    is_word_start[:-2] |= precedes_word
    is_word_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[is_interior[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )

    data = joined_text.encode()
    boundaries = np.flatnonzero(is_word_start)
    is_char_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    byte_offsets = pa.py_buffer(np.flatnonzero(is_char_start)[boundaries])
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, byte_offsets, pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets), words.cast(pa.string())
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's `_CHAR_CLASS_PATTERN` group, matching each distinct value once."""
    counts = np.bincount(code_points)
    distinct = np.flatnonzero(counts)
    char_classes = np.zeros(len(counts), np.uint8)
    characters = regex.sub(
        _NEWER_UNICODE_LETTER_PATTERN,
        _NON_LETTER_PLACEHOLDER,
        "".join(map(chr, distinct)),
    )
    char_classes[distinct] = [
        match.lastindex for match in regex.finditer(_CHAR_CLASS_PATTERN, characters)
    ]
    return char_classes.take(code_points)


def _bucket_mask(ranks: dict[bytes, int]) -> int:
    """Return the bitmask that maps a token's CRC to a hash bucket.

    Most buckets are empty, so lookup misses are cheap.
    """
    return 2 ** (len(ranks).bit_length() + 1) - 1


def _build_rank_map(ranks: dict[bytes, int]) -> Column:
    """Build a literal lookup table from token to rank.

    Spark map lookups are linear scans, so the literal is a hash table of many small maps. It is
    serialized as JSON, which a task parses faster than it would deserialize the maps.
    """
    mask = _bucket_mask(ranks)
    buckets: list[list[dict]] = [[] for _ in range(mask + 1)]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) & mask].append(
            {"k": base64.b64encode(token).decode(), "v": rank}
        )

    def parse_buckets(json_col: Column) -> Column:
        entries = from_json(json_col, "array<array<struct<k: binary, v: int>>>")
        return transform(entries, lambda bucket: map_from_entries(bucket))

    buckets_json = json.dumps(
        [bucket or None for bucket in buckets], separators=(",", ":")
    )
    return let(lit(buckets_json), parse_buckets)


def _compute_pair_rank_bounds(ranks: dict[bytes, int]) -> np.ndarray:
    """Compute a lower bound on the merge rank of every byte pair.

    Each entry is twice the lowest rank of any token containing the pair, plus 1 if that token is
    the pair itself.
    """
    bounds = [[_NO_BOUND] * 256 for _ in range(256)]
    for token, rank in ranks.items():
        for first, second in zip(token, token[1:]):
            bounds[first][second] = min(
                bounds[first][second], 2 * rank + (len(token) == 2)
            )
    return np.array(bounds, np.int32)


def _find_initial_boundaries(words: pa.Array, pair_bounds: np.ndarray) -> pa.ListArray:
    """Return each word's initial token boundaries, including both ends, as 1-based positions.

    A byte pair is guaranteed to merge if it ranks ahead of every token that could consume either
    byte. No other merge depends on when that happens, so the boundary within the pair is omitted.
    """
    word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
    data = np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
    rank_bounds = np.empty(len(data) + 1, np.int32)
    rank_bounds[1:-1] = pair_bounds[data[:-1], data[1:]]
    rank_bounds[word_offsets] = _NO_BOUND
    inner_bounds = rank_bounds[1:-1]
    can_premerge = np.zeros(len(rank_bounds), bool)
    can_premerge[1:-1] = (
        (inner_bounds & 1 == 1)
        & (inner_bounds < rank_bounds[:-2])
        & (inner_bounds <= rank_bounds[2:])
    )
    boundaries = np.flatnonzero(~can_premerge)
    start_indices = np.searchsorted(boundaries, word_offsets)
    counts = np.diff(start_indices) + 1
    positions = boundaries[concat_ranges(start_indices[:-1], counts)] - np.repeat(
        word_offsets[:-1] - 1, counts
    )
    return list_array(sizes_to_offsets(counts), positions.astype(np.int32))


def _merge_by_fold(
    word: Column, initial_boundaries: Column, ranks: Column, bucket_mask: int
) -> Column:
    """Apply BPE merges to one word and return its token IDs.

    Spark copies the accumulator at every step, so it is a single array with one packed integer per
    token boundary, including both ends: the rank of the pair spanning the boundary in the high bits
    and its position in the low bits. The minimum identifies the leftmost pair of lowest rank. Each
    step removes that boundary and recomputes the ranks of the two adjacent ones.
    """

    def get_position(boundary: Column) -> Column:
        return boundary.bitwiseAND(2**_POSITION_BITS - 1)

    def get_rank(token: Column) -> Column:
        return ranks[crc32(token).bitwiseAND(bucket_mask)][token]

    def get_span_rank(start: Column, end: Column) -> Column:
        return let(
            substring(word, get_position(start), get_position(end - start)), get_rank
        )

    def pack_boundary(position: Column, rank: Column) -> Column:
        return shiftleft(coalesce(rank, lit(_NO_RANK)), _POSITION_BITS).bitwiseOR(
            position
        )

    def merge_at(boundaries: Column, min_boundary: Column) -> Column:
        def update_rank(boundary: Column, index: Column) -> Column:
            is_adjacent = (boundaries[index] == min_boundary) | (
                boundaries[index + 1] == min_boundary
            )
            rank = get_span_rank(get(boundaries, index - 1), get(boundaries, index + 2))
            return call_function(
                "if", is_adjacent, pack_boundary(get_position(boundary), rank), boundary
            )

        merged = transform(array_remove(boundaries, min_boundary), update_rank)
        return call_function(
            "if", min_boundary < _NO_RANK << _POSITION_BITS, merged, boundaries
        )

    def merge_step(boundaries: Column, _: Column) -> Column:
        return let(
            array_min(boundaries),
            lambda min_boundary: merge_at(boundaries, min_boundary),
        )

    def to_token_ids(boundaries: Column) -> Column:
        ends = array_remove(boundaries, boundaries[0])
        return transform(ends, lambda end, index: get_span_rank(boundaries[index], end))

    def apply_merges(positions: Column) -> Column:
        def init_boundary(position: Column, index: Column) -> Column:
            rank = get_span_rank(get(positions, index - 1), get(positions, index + 1))
            return pack_boundary(position, rank)

        # The word is not in the vocabulary, so at least one interior boundary remains.
        steps = array_repeat(lit(0), size(positions) - 3)
        return aggregate(
            steps, transform(positions, init_boundary), merge_step, to_token_ids
        )

    token_ids = let(initial_boundaries, apply_merges)
    return when(get_rank(word).isNull(), token_ids).otherwise(array(get_rank(word)))


class _Block:
    """A buffer of texts, dictionary-encoded as word indices, with no per-word Python objects."""

    def __init__(self) -> None:
        self.rows: list[pa.Array] = []
        self._words = pa.array([], pa.string())
        self._word_nos = bytearray()
        self._word_counts = []
        self._bytes = 0

    def add(self, batch: pa.RecordBatch, word_lists: pa.ListArray) -> None:
        """Append each `row` of the batch, along with its pre-tokenized text from `word_lists`."""
        encoded = word_lists.flatten().dictionary_encode()
        self._word_nos += self._numbers_of(encoded.dictionary)[
            encoded.indices.to_numpy()
        ].tobytes()
        self._word_counts.append(word_lists.value_lengths().to_numpy())
        # Copy the rows so the batch can be freed; its texts are no longer needed.
        self.rows.append(pa.concat_arrays([batch["row"]]))
        self._bytes += batch.nbytes

    def is_full(self) -> bool:
        """Return whether the block exceeds its limit on bytes or distinct words."""
        return self._bytes > _BLOCK_BYTES or len(self._words) > _BLOCK_WORDS

    def hand_over(
        self, ranks: dict[bytes, int], pair_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Emit the block as a single-row batch.

        Each word has its initial token boundaries, or its token IDs if it is too long to fold.
        The worker and the JVM both retain a batch until the next arrives, so an empty one follows.
        """
        words, long_word_ids = self._words.cast(pa.binary()), [None] * len(self._words)
        is_long = pc.binary_length(words).to_numpy() > _MAX_FOLD_WORD_BYTES
        for index in np.flatnonzero(is_long):
            long_word_ids[index] = _merge_by_heap(words[index].as_py(), ranks)
        words = pc.if_else(is_long, b"", words)
        boundaries = pa.concat_arrays(
            _find_initial_boundaries(
                words.slice(start, _SPLIT_BATCH_WORDS), pair_bounds
            )
            for start in range(0, len(words) + 1, _SPLIT_BATCH_WORDS)
        )
        offsets = sizes_to_offsets(np.concatenate(self._word_counts))
        word_indices = list_array(offsets, np.frombuffer(self._word_nos, np.int32))
        rows = pa.concat_arrays(self.rows)
        docs = pa.StructArray.from_arrays([rows, word_indices], ["row", "word_nos"])
        chunk_starts = np.flatnonzero(run_start_mask(offsets[:-1] // _PART_WORDS))
        chunks = pa.ListArray.from_arrays([*chunk_starts, len(docs)], docs)
        columns = (
            chunks,
            words,
            boundaries,
            pa.array(long_word_ids, pa.list_(pa.int32())),
        )
        list_columns = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in columns
        ]
        batch = pa.record_batch(
            list_columns, ["parts", "words", "cuts", "long_word_ids"]
        )
        release_memory()
        yield batch
        yield pa.RecordBatch.from_pylist([], batch.schema)

    def _numbers_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's dictionary index, appending new words to the dictionary.

        The lookup builds a hash table over `distinct_words` only, not the whole dictionary.
        """
        matches = pc.index_in(self._words, distinct_words)
        indices = np.full(len(distinct_words), -1, np.int32)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_positions = np.flatnonzero(indices < 0)
        indices[new_positions] = len(self._words) + np.arange(len(new_positions))
        self._words = pa.concat_arrays(
            [self._words, distinct_words.take(new_positions)]
        )
        return indices


def _build_blocks(
    vocabulary: Vocabulary, pair_bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group texts into blocks and yield one row per block."""
    block = _Block()
    for batch in rebatch_by_text_size(batches):
        block.add(batch, vocabulary.split(batch["text"]))
        if block.is_full():
            yield from block.hand_over(vocabulary.ranks, pair_bounds)
            block = _Block()
    if block.rows:
        yield from block.hand_over(vocabulary.ranks, pair_bounds)


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    next_boundary = list(range(1, len(word) + 2))
    prev_boundary = list(range(-1, len(word)))
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        end = next_boundary[next_boundary[start]]
        if end <= len(word) and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_boundary[start]
        if middle and next_boundary[middle] == end:
            next_boundary[start], next_boundary[middle], prev_boundary[end] = (
                end,
                0,
                start,
            )
            push_pair(start)
            if start:
                push_pair(prev_boundary[start])
    return [
        ranks[word[start:end]] for start, end in enumerate(next_boundary[:-1]) if end
    ]
