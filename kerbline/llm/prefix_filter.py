"""Candidate filters for an exact set-similarity join, applied to each partition of postings.

Two sets with a high Jaccard similarity share one of the rarest few tokens of each, so a line is
indexed only under that prefix of its tokens. Lines indexed under the same token must then pass the
length and positional filters (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008) and a comparison of 128-bit parity bitmaps. The bitmaps are not selective for long
lines, so those get a slightly longer prefix and must match on several tokens, each counting as one
vote (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). No filter has false negatives.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.arrays import concat_ranges, run_start_mask, mix64, split_words

LINE_KEY = ["doc", "version", "line_no"]

# A frequent token's postings are salted across `slices`. A `probing` posting searches its slice
# for earlier lines; an `indexed` posting can be matched by other probes in that slice.
POSTING_DTYPE = np.dtype(
    [
        *(("doc", "i8"), ("version", "i4"), ("line_no", "i4")),
        *(
            ("token", "i4"),
            ("slice", "i8"),
            ("slices", "i4"),
            ("position", "i4"),
            ("size", "i4"),
        ),
        *(("fingerprint", "i8"), ("low_bits", "i8"), ("high_bits", "i8")),
        *(("probing", "?"), ("indexed", "?")),
    ]
)


def _struct_type(names: list[str]) -> pa.StructType:
    return pa.struct(
        [(name, pa.from_numpy_dtype(POSTING_DTYPE[name])) for name in names]
    )


# Each findings row sets one field: `repeat` (a line with the same word set as an earlier line),
# `vote` (one vote for a candidate pair) or `open` (a posting in a slice that needs further search).
_LINE_TYPE = _struct_type(LINE_KEY)
_VOTE_TYPE = pa.struct(
    [("line", _LINE_TYPE), ("earlier", _LINE_TYPE), ("needed", pa.int64())]
)
FINDINGS_SCHEMA = pa.schema(
    [
        ("repeat", _LINE_TYPE),
        ("vote", _VOTE_TYPE),
        ("open", _struct_type(POSTING_DTYPE.names)),
    ]
)

LEVELS_PER_DOUBLING = 4
_TOKENS_PER_VOTE = 64
_PAIRS_PER_BATCH = 250_000


def hashes_to_tokens(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to the keys used for counting and indexing. Collisions only add candidates."""
    return (hashes >> 33).astype(np.int32)


def build_line_postings(
    docs: pa.RecordBatch,
    frequency_levels: np.ndarray,
    threshold: Fraction,
    slice_rows: int,
) -> np.ndarray:
    """Build postings for every line in `docs` (`doc`, `version`, `text`) that contains a word.

    `frequency_levels` holds each token's count on a logarithmic scale. A line that duplicates an
    earlier line in the same batch gets a single posting, which is neither probing nor indexed.
    """
    doc_lines = pc.split_pattern(docs["text"].fill_null(""), "\n")
    words = split_words(doc_lines.flatten())
    if not len(words.codes):
        return np.zeros(0, POSTING_DTYPE)
    word_levels = frequency_levels[
        hashes_to_tokens(words.hashes) % len(frequency_levels)
    ]
    frequency_order = np.lexsort((words.hashes, word_levels))
    entries = np.sort(words.owners << 32 | np.argsort(frequency_order)[words.codes])
    entries = entries[run_start_mask(entries)]
    word_codes = frequency_order[entries & 0xFFFFFFFF]
    starts = np.flatnonzero(run_start_mask(entries >> 32))

    lines = _init_set_postings(words.hashes[word_codes], starts)
    flat_line_idx = entries[starts] >> 32
    doc_idx = doc_lines.value_parent_indices().to_numpy()[flat_line_idx]
    lines["doc"], lines["version"] = (
        docs[name].to_numpy()[doc_idx] for name in LINE_KEY[:2]
    )
    lines["line_no"] = flat_line_idx - doc_lines.offsets.to_numpy()[doc_idx]
    order = np.lexsort([lines[name] for name in [*reversed(LINE_KEY), "fingerprint"]])
    is_first = run_start_mask(lines["fingerprint"][order])
    earliest_idx = order[is_first][np.cumsum(is_first) - 1]
    lines["probing"][order] = lines["indexed"][order] = ~_comes_before(
        lines, earliest_idx, order
    )

    size = lines["size"].astype(np.int64)
    prefix_len = np.minimum(
        size, size - _min_overlap(size, threshold) + _required_votes(size, threshold)
    )
    prefix_len = np.where(lines["probing"], prefix_len, 1)
    entry_idx = concat_ranges(starts, prefix_len)
    line_idx = np.repeat(np.arange(len(lines)), prefix_len)
    is_shared = word_levels[word_codes[entry_idx]] > 0
    entry_idx = entry_idx[is_shared]
    line_idx = line_idx[is_shared]

    postings = lines.take(line_idx)
    postings["token"] = hashes_to_tokens(words.hashes)[word_codes[entry_idx]]
    postings["position"] = entry_idx - starts[line_idx]
    postings["slices"] = np.ceil(
        np.exp2(word_levels / LEVELS_PER_DOUBLING) / slice_rows
    )[word_codes[entry_idx]]
    salt = mix64(
        (lines["doc"] * 65_537 + lines["version"] + lines["line_no"]).view(np.uint64)
    )
    postings["slice"] = (salt >> 1).view(np.int64)[line_idx] % postings["slices"]
    return postings


def search(postings: np.ndarray, threshold: Fraction, max_candidates: int) -> pa.Table:
    """Search complete slices of postings and return a table with `FINDINGS_SCHEMA`.

    One match is enough to remove a line, so a probe stops at `max_candidates`. It then stays
    open, as does a probe that has not searched the other slices of its token. The votes of an open
    probe are incomplete, so its candidates require only one vote.
    """
    is_active = postings["probing"] | postings["indexed"]
    known_duplicates = postings.compress(~is_active)
    postings, duplicates = _deduplicate_postings(postings.compress(is_active))
    bucket_ids = np.cumsum(run_start_mask(postings["token"], postings["slice"]))
    probe_idx, candidate_idx, has_more = _find_candidates(
        postings, bucket_ids, threshold, max_candidates
    )

    postings["probing"] &= has_more | (postings["slices"] > 1)
    is_open = postings["probing"]
    votes = _required_votes(postings["size"].astype(np.int64), threshold)
    votes_needed = np.where(
        is_open[probe_idx], 1, np.minimum(votes[probe_idx], votes[candidate_idx])
    )
    pair_columns = [
        _to_struct_array(postings.take(idx), _LINE_TYPE)
        for idx in (probe_idx, candidate_idx)
    ]
    findings = {
        "repeat": _to_struct_array(
            np.concatenate([known_duplicates, duplicates]), _LINE_TYPE
        ),
        "vote": pa.StructArray.from_arrays(
            [*pair_columns, pa.array(votes_needed)], fields=list(_VOTE_TYPE)
        ),
        "open": _to_struct_array(
            postings.compress(np.isin(bucket_ids, bucket_ids[is_open])),
            FINDINGS_SCHEMA[2].type,
        ),
    }
    tables = [pa.table({name: column}) for name, column in findings.items()]
    return pa.concat_tables(tables, promote_options="default")


def _init_set_postings(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Create one posting per run of `hashes`, setting only size, fingerprint and parity bitmap."""
    postings = np.zeros(len(starts), POSTING_DTYPE)
    hashes = hashes.view(np.int64)
    bit_masks = 1 << (hashes & 63)
    postings["size"] = np.diff(starts, append=len(hashes))
    postings["fingerprint"] = np.add.reduceat(hashes, starts)
    postings["high_bits"] = np.bitwise_xor.reduceat(
        bit_masks * (hashes >> 6 & 1), starts
    )
    postings["low_bits"] = (
        np.bitwise_xor.reduceat(bit_masks, starts) ^ postings["high_bits"]
    )
    return postings


def _deduplicate_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's earliest posting per slice, sorted by slice and size, and the duplicates."""
    dedup_key = ["token", "slice", "size", "fingerprint"]
    postings = postings.take(
        np.lexsort([postings[name] for name in reversed(dedup_key + LINE_KEY)])
    )
    is_first = run_start_mask(
        *(postings[name] for name in [*dedup_key, "low_bits", "high_bits"])
    )
    group_ids = np.cumsum(is_first) - 1
    deduped = postings.compress(is_first)
    is_duplicate = np.logical_or.reduce(
        [postings[name] != deduped[name][group_ids] for name in LINE_KEY]
    )
    deduped["indexed"][group_ids[postings["indexed"]]] = True
    deduped["probing"][group_ids[postings["probing"] & ~is_duplicate]] = True
    return deduped, postings.compress(is_duplicate & (postings["position"] == 0))


def _find_candidates(
    postings: np.ndarray,
    bucket_ids: np.ndarray,
    threshold: Fraction,
    max_candidates: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to `max_candidates` earlier lines per probe that pass all filters; flag any with more."""
    numer = threshold.numerator
    denom = threshold.denominator
    size = postings["size"].astype(np.int64)
    low_bits, high_bits = (
        postings[name].astype(np.uint64) for name in ("low_bits", "high_bits")
    )
    # Positional filter: the remaining tokens bound the overlap, and therefore the candidate's size.
    max_overlap = np.minimum(
        size, size - postings["position"] + _required_votes(size, threshold) - 1
    )
    max_candidate_size = max_overlap * (numer + denom) // numer - size

    indexed = np.flatnonzero(postings["indexed"])
    sort_keys = ((bucket_ids << 36) + size)[indexed]
    cursor = np.searchsorted(
        sort_keys, (bucket_ids << 36) + _min_overlap(size, threshold)
    )
    end = np.searchsorted(
        sort_keys, (bucket_ids << 36) + max_candidate_size, side="right"
    )

    candidate_counts = np.zeros(len(postings), np.int64)
    scan_width = 16
    pairs = [np.zeros((2, 0), np.int64)]
    active = np.flatnonzero(postings["probing"] & (cursor < end))
    while len(active):
        scan_width = min(2 * scan_width, max(1, _PAIRS_PER_BATCH // len(active)))
        steps = np.minimum(end[active] - cursor[active], scan_width)
        x, y = np.repeat(active, steps), indexed[concat_ranges(cursor[active], steps)]
        hamming_distance = sum(
            np.bitwise_count(bits[x] ^ bits[y]) for bits in (low_bits, high_bits)
        )
        is_close = hamming_distance * np.int64(numer + denom) <= (size[x] + size[y]) * (
            denom - numer
        )
        x, y = x[is_close], y[is_close]
        is_candidate = (size[x] <= max_candidate_size[y]) & _comes_before(
            postings, y, x
        )
        x, y = x[is_candidate], y[is_candidate]
        rank = candidate_counts[x] + np.arange(len(x)) - np.searchsorted(x, x)
        pairs.append(np.stack([x, y])[:, rank < max_candidates])
        np.add.at(candidate_counts, x, 1)
        cursor[active] += steps
        active = active[
            (cursor[active] < end[active])
            & (candidate_counts[active] <= max_candidates)
        ]
    return *np.concatenate(pairs, axis=1), candidate_counts > max_candidates


def _comes_before(
    postings: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    is_before = np.zeros(len(left_idx), bool)
    for name in reversed(LINE_KEY):
        a = postings[name][left_idx]
        b = postings[name][right_idx]
        is_before = (a < b) | ((a == b) & is_before)
    return is_before


def _min_overlap(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-size * threshold.numerator // threshold.denominator)


def _required_votes(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return 1 + _min_overlap(size, threshold) // _TOKENS_PER_VOTE


def _to_struct_array(records: np.ndarray, struct_type: pa.StructType) -> pa.StructArray:
    columns = [
        pa.array(np.ascontiguousarray(records[field.name])) for field in struct_type
    ]
    return pa.StructArray.from_arrays(columns, fields=list(struct_type))
