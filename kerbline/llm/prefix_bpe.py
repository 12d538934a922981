"""BPE token counts for every prefix of a text, computed by dynamic programming within a task.

A token sequence is the BPE encoding of its text if and only if every adjacent pair re-encodes to
the same two tokens. Only one token can therefore end a prefix: the one compatible with the last
token of the prefix preceding it. The token count is that shorter prefix's count plus one.
"""

from __future__ import annotations

import json
import math
import operator
import re
from bisect import bisect_left
from collections.abc import Callable, Hashable, Sequence
from functools import partial
from itertools import accumulate, chain, pairwise
from typing import Any

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbline.llm.arrays import sizes_to_offsets

_MAX_CACHED_CHUNKS = 600_000
# A word with more code points than the longest contraction is a run of letters or of punctuation.
_RUN = 4
_UNMERGED = (-1, "", "")
# Most chunks are one word of Latin letters, which normalize independently, plus optional punctuation.
_PLAIN_WORD = re.compile('([A-Za-zÀ-ÖØ-öø-įı-ž]+)([.,:;!?")#$%&*-]*)')


class MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    def __init__(self, compute: Callable[[Any], Any]):
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        value = self[key] = self._compute(key)
        return value


class WordTokenCounter:
    """Counts tokens in a single word, given as symbols of a tokenizer file's BPE `model`.

    Table entries from the previous word are reused for the prefix it shares with the next word.
    """

    def __init__(self, model: dict):
        self._tokens = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._origins = {a + b: (rank, a, b) for (a, b), rank in self._ranks.items()}
        if len(self._origins) < len(self._ranks):
            raise ValueError("Every token must come from one merge only.")
        token_texts = {token.removesuffix(self._word_end) for token in self._tokens}
        self._beginnings = {
            text[:end] for text in token_texts for end in range(len(text) + 1)
        }
        self._longest = max(map(len, token_texts))
        self._states = MemoDict(self._state)
        self._follows = MemoDict(
            lambda token: MemoDict(partial(self._stay_apart, right=token))
        )
        self._word, self._counts = "", []
        # Per prefix: last token and token count if the word continues, and automaton transitions.
        self._table = [("", 0, self._states[""][0])]

    def prefix_counts(self, word: str) -> list[int]:
        """Return the token count of each non-empty prefix, treating it as a complete word."""
        table, counts = self._table, self._counts
        common_prefix_len = operator.indexOf(
            map(operator.eq, word + " ", self._word + "\n"), False
        )
        del table[common_prefix_len + 1 :], counts[common_prefix_len:]
        self._word = word
        self._extend(table, counts, word[common_prefix_len:])
        return counts.copy()

    def endings(self, word: str) -> Callable[[int, str], int]:
        """Return a function that counts the tokens in `word[:prefix_len] + suffix`."""
        self.prefix_counts(word)
        table = self._table.copy()

        def count_tokens(prefix_len: int, suffix: str) -> int:
            counts: list[int] = []
            self._extend(
                table[max(0, prefix_len - self._longest) : prefix_len + 1],
                counts,
                suffix,
            )
            return counts[-1]

        return count_tokens

    @staticmethod
    def _extend(table: list[tuple], counts: list[int], symbols: str) -> None:
        transitions = table[-1][2]
        for symbol in symbols:
            transitions, inner_tokens, final_tokens = transitions[symbol]
            for offset, _, can_follow in final_tokens:
                prev_token, count, _ = table[offset]
                if can_follow[prev_token]:
                    counts.append(count + 1)
                    break
            for offset, token, can_follow in inner_tokens:
                prev_token, count, _ = table[offset]
                if can_follow[prev_token]:
                    table.append((token, count + 1, transitions))
                    break

    def forget(self) -> None:
        """Clear the token pair compatibility cache."""
        for can_follow in self._follows.values():
            can_follow.clear()

    def _state(self, matched: str) -> tuple[MemoDict, tuple, tuple]:
        """Build a state of the matching automaton: its transitions and the tokens ending there."""
        suffix_state = self._states[matched[1:]] if matched else (None, (), ())
        if matched not in self._beginnings:
            return suffix_state

        def match_token(token: str) -> tuple:
            return (
                ((-len(matched), token, self._follows[token]),)
                if token in self._tokens
                else ()
            )

        transitions = MemoDict(lambda symbol: self._states[matched + symbol])
        return (
            transitions,
            match_token(matched) + suffix_state[1],
            match_token(matched + self._word_end) + suffix_state[2],
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether `left + right` encodes to exactly those two tokens. `left` may be empty.

        Merges adjacent to the token boundary are undone in reverse order. At no step may the pair
        spanning the boundary have a merge that would apply earlier; ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origins.get(left, _UNMERGED)
            right_rank, right_start, _ = self._origins.get(right, _UNMERGED)
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_start:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


class TextTokenCounter:
    """Counts tokens in full texts, given the JSON definition of a `tokenizers` tokenizer.

    The tokenizer must be a byte-level BPE that drops whitespace and splits punctuation from words,
    so that space-delimited chunks can be counted once and cached. The library is used only for
    normalization and pre-tokenization, never for encoding.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        special_tokens = [token["content"] for token in spec["added_tokens"]]
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | overrides))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        is_byte_level = model["type"] == "BPE" and set(ByteLevel.alphabet()) <= set(
            model["vocab"]
        )
        if not is_byte_level or len(self._split(self._normalize("a. \n"))) != 2:
            raise ValueError(
                "The tokenizer must be a byte-level BPE that drops white space."
            )
        self._split_specials = regex.compile(
            r"(\L<specials>)", specials=special_tokens or [" "]
        ).split
        self._words = WordTokenCounter(model)
        self._symbols = MemoDict(
            lambda code_point: self._split(self._normalize(chr(code_point)))[0][0]
        )
        self._symbols[ord(" ")] = " "
        self._letters = MemoDict(lambda code_point: self._normalize(chr(code_point)))
        self._steps: dict[str, bytes] = {}

    def prefix_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token counts of the first 0, 1, 2, ... code points of each text."""
        if len(self._steps) > _MAX_CACHED_CHUNKS:
            self.forget()
        chunked_texts = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set().union(*chunked_texts).difference(self._steps))
        delta_buffers = (
            b"".join(map(self._steps.__getitem__, chunks)) for chunks in chunked_texts
        )
        return [
            np.cumsum(np.frombuffer(buf, np.int16), dtype=np.int32)
            for buf in delta_buffers
        ]

    def forget(self) -> None:
        """Clear the caches to free memory without waiting for the garbage collector."""
        self._steps.clear()
        self._words.forget()

    def _learn(self, chunks: set[str]) -> None:
        """Count and cache the given chunks. Plain words are counted once per normalized form."""
        plain_matches = list(filter(None, map(_PLAIN_WORD.fullmatch, chunks)))
        words = (
            " ".join([match[1] for match in plain_matches])
            .translate(self._letters)
            .split()
        )
        other_chunks = chunks.difference(match[0] for match in plain_matches) | {
            match[2] for match in plain_matches
        }
        other_chunks = list(other_chunks.difference(self._steps))
        self._remember(
            other_chunks,
            np.fromiter(chain(*map(self._of_chunk, other_chunks)), np.int64),
        )

        new_words = sorted(set(words).difference(self._steps))
        text = " ".join(["", *new_words])
        counts_by_byte = []
        for symbols in text.translate(self._symbols).split():
            counts_by_byte += (0, *self._words.prefix_counts(symbols))
        is_char_start = np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10
        self._remember(
            new_words, np.array(counts_by_byte, np.int64)[np.roll(is_char_start, -1)]
        )
        for match, word in zip(plain_matches, words):
            self._steps[match.string] = self._steps[word] + self._steps[match[2]][2:]

    def _remember(self, chunks: list[str], counts: np.ndarray) -> None:
        """Cache each chunk's int16 count delta per code point, with a leading 0 for the space."""
        offsets = sizes_to_offsets(np.fromiter(map(len, chunks), np.int64) + 1)
        deltas = np.diff(counts, prepend=0).astype(np.int16)
        deltas[offsets[:-1]] = 0
        packed = deltas.tobytes()
        byte_ranges = pairwise((2 * offsets).tolist())
        self._steps.update(
            zip(chunks, [packed[start:end] for start, end in byte_ranges])
        )

    def _of_chunk(self, chunk: str) -> list[int]:
        *parts, remainder = self._split_specials(chunk)
        if not parts:
            return self._of_plain(remainder)
        counts = [0]
        for text, special_token in zip(parts[::2], parts[1::2]):
            base_count, partial_counts = counts.pop(), self._of_plain(
                text + special_token[:-1]
            )
            counts += [
                base_count + count
                for count in (*partial_counts, partial_counts[len(text)] + 1)
            ]
        return counts + [counts[-1] + count for count in self._of_plain(remainder)[1:]]

    def _of_plain(self, text: str) -> list[int]:
        normalized = self._normalize(text)
        if len(normalized) == len(text) and normalized == text.lower():
            return self._of_normal(normalized)

        # Normalization merges or splits code points here, but never across grapheme boundaries.
        graphemes = [
            (grapheme, self._normalize(grapheme))
            for grapheme in regex.findall(r"\X", text)
        ]
        normalized = "".join(norm_grapheme for _, norm_grapheme in graphemes)
        norm_counts = self._of_normal(normalized)
        words = [("", (0, 0)), *self._split(normalized)]
        starts = [start for _, (start, _) in words]
        byte_offsets = [0, *accumulate(len(char.encode()) for char in normalized)]
        suffix_counters = MemoDict(
            lambda word_idx: self._words.endings(words[word_idx][0])
        )

        def count_with_suffix(pos: int, suffix: str) -> int:
            """Count the tokens in `normalized[:pos] + suffix` without rescanning a long word."""
            word_idx = max(0, bisect_left(starts, pos) - 1)
            start, stop = words[word_idx][1]
            if not start + _RUN < pos <= stop:
                follows_run = word_idx and starts[word_idx - 1] + _RUN < start
                stable_end = (
                    pos
                    if pos > stop
                    else start if follows_run else starts[max(0, word_idx - 1)]
                )
                return (
                    norm_counts[stable_end]
                    + self._of_normal(normalized[stable_end:pos] + suffix)[-1]
                )
            # Pre-tokenize with the start of the run to find how much of the suffix extends it.
            run_prefix = normalized[start : start + _RUN]
            symbols, (_, end) = self._split(run_prefix + normalized[pos - 1] + suffix)[
                0
            ]
            prefix_len = byte_offsets[pos - 1] - byte_offsets[start]
            run_token_count = suffix_counters[word_idx](
                prefix_len, symbols[len(run_prefix.encode()) :]
            )
            return (
                norm_counts[start]
                + run_token_count
                + self._of_normal(suffix[end - _RUN - 1 :])[-1]
            )

        counts, pos = [0], 0
        for grapheme, norm_grapheme in graphemes:
            for part in (
                self._normalize(grapheme[:end]) for end in range(1, len(grapheme))
            ):
                is_prefix = norm_grapheme.startswith(part)
                counts.append(
                    norm_counts[pos + len(part)]
                    if is_prefix
                    else count_with_suffix(pos, part)
                )
            pos += len(norm_grapheme)
            counts.append(norm_counts[pos])
        return counts

    def _of_normal(self, normalized: str) -> list[int]:
        counts = [0]
        for symbols, (start, end) in self._split(normalized):
            word, base_count = normalized[start:end], counts[-1]
            counts_by_byte = self._words.prefix_counts(symbols)
            counts_by_char = [
                counts_by_byte[size - 1]
                for size in accumulate(map(len, map(str.encode, word)))
            ]
            if len(word) == 3 and word[0] == "'":
                # When truncated, a contraction such as 're is pre-tokenized as two words.
                counts_by_char[1] = self._of_normal(word[:2])[-1]
            counts += [base_count] * (start + 1 - len(counts))
            counts += (
                [base_count + count for count in counts_by_char]
                if base_count
                else counts_by_char
            )
        return counts + counts[-1:] * (len(normalized) + 1 - len(counts))
