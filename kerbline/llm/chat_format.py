"""Format conversations with a chat template that is treated as a black box.

A template is any function from messages to text. It is applied to successively longer prefixes of
a conversation, and the text each output appends to the previous one is that turn's span. A template
whose output does not extend its previous output rewrites history, which makes a loss mask unsafe.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, size, udf, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.arrays import rebatch_by_text_size
from kerbline.operators.ordering import with_group_position

# Opening and closing markers for each role. Any other role name is written between [ROLE] markers.
TURN_MARKERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[REPLY] ", "</s>"),
}
BOS_MARKER = "<s>"
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}

_ESCAPED = re.compile("|".join(ESCAPES.values()))
_CONTROL = re.compile(r"(</?s>|\[/?(?:SYS|INST|REPLY|ROLE)\])")
_RESERVED = re.compile(f"{_CONTROL.pattern}|{_ESCAPED.pattern}")

_SPAN_SCHEMA = (
    "role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean"
)
_RENDERED_SCHEMA = (
    f"text string, turns array<struct<{_SPAN_SCHEMA}>>, rewrites_history boolean"
)
_AUDIT_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean"""


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


class Span(NamedTuple):
    """Zero-based code point offsets of a turn, and of the text between its markers, in the output."""

    role: str
    start: int | None = None
    end: int | None = None
    text_start: int | None = None
    text_end: int | None = None
    loss: bool = False


Template = Callable[[Sequence[Message]], str]


def bracket_template(messages: Sequence[Message]) -> str:
    """Render the default template, escaping markers in roles and texts to prevent injection."""
    parts = [BOS_MARKER]
    for role, text in messages:
        opening, closing = TURN_MARKERS.get(role) or (
            f"[ROLE]{escape(role)}[/ROLE]",
            "</s>",
        )
        parts += [opening, escape(text), closing]
    return "".join(parts)


def parse_brackets(formatted: str) -> Iterator[Message]:
    """Parse the output of `bracket_template` back into messages."""
    role_by_marker = {
        opening.strip(): role for role, (opening, _) in TURN_MARKERS.items()
    }
    parts = iter(_CONTROL.split(formatted.removeprefix(BOS_MARKER))[1:])
    for open_marker, content, close_marker, trailing_text in zip(*[parts] * 4):
        if open_marker == "[ROLE]":
            yield Message(unescape(content), unescape(trailing_text))
            next(parts), next(parts)
        else:
            opening, closing = TURN_MARKERS[role_by_marker[open_marker]]
            text = (open_marker + content + close_marker)[len(opening) : -len(closing)]
            yield Message(role_by_marker[open_marker], unescape(text))


def escape(text: str) -> str:
    """Escape the first character of every marker and every existing escape sequence."""
    return _RESERVED.sub(lambda match: ESCAPES[match[0][0]] + match[0][1:], text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    char_by_escape = {escaped: char for char, escaped in ESCAPES.items()}
    return _ESCAPED.sub(lambda match: char_by_escape[match[0]], text)


def locate_turns(
    template: Template,
    messages: Sequence[Message],
    loss_roles: Sequence[str],
    context: int = 0,
) -> tuple[str, list[Span], bool]:
    """Return the output after the first `context` messages, its spans and a history-rewrite flag.

    A turn's text is located by diffing the outputs for two different placeholder texts. A turn that
    the template later changes or moves gets no offsets and is excluded from the loss mask.
    """
    outputs = (
        template(messages[:n]) if n else "" for n in range(context, len(messages) + 1)
    )
    context_output = next(outputs)
    full_output = template(messages) if messages else ""
    base_offset = _common_prefix_length(context_output, full_output)
    spans = []
    rewrites_history = False
    for n, (previous, current) in enumerate(
        pairwise(chain([context_output], outputs)), context
    ):
        rewrites_history |= not current.startswith(previous)
        role = messages[n].role
        probe_a, probe_b = (
            template([*messages[:n], Message(role, placeholder)])
            for placeholder in "ab"
        )
        text_start = _common_prefix_length(probe_a, probe_b)
        text_end = len(current) - _common_prefix_length(
            probe_a[text_start:][::-1], probe_b[text_start:][::-1]
        )
        start, end = _common_prefix_length(previous, current), _common_prefix_length(
            current, full_output
        )
        if base_offset <= start <= text_start <= text_end <= end:
            offsets = (
                offset - base_offset for offset in (start, end, text_start, text_end)
            )
            spans.append(Span(role, *offsets, loss=role in loss_roles))
        else:
            spans.append(Span(role))
    return full_output[base_offset:], spans, rewrites_history


def format_conversations(
    turns: DataFrame,
    template: Template = bracket_template,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 32,
    context_turns: int | None = None,
) -> DataFrame:
    """Render conversations as `conv_id`, `segment`, `text`, `turns` spans and `rewrites_history`.

    By default the template receives full conversation prefixes, so each conversation is one segment
    and takes time quadratic in its turn count. Setting `context_turns` declares the template's
    maximum lookback, which is already known for `bracket_template`. A conversation is then rendered
    in parallel, in segments of `segment_turns` turns that each receive the preceding `context_turns`
    turns and concatenate to the full output. Keep both values even if roles must alternate.

    Rows (`conv_id`, `turn`, `role`, `text`) are ordered by turn, nulls last, then by role and text.
    Null roles and texts are treated as empty, duplicate rows are separate turns, and rows with a
    null `conv_id` form one conversation. Other columns are ignored, long texts are not truncated,
    and empty input returns no rows.
    """
    if context_turns is None and template is bracket_template:
        context_turns = min(2, segment_turns)
    if context_turns is not None and not 1 <= context_turns <= segment_turns:
        raise ValueError("context_turns must be from 1 to segment_turns.")

    @udf(_RENDERED_SCHEMA, useArrow=True)
    def render(turn_rows, context):
        messages = [Message(row.role, row.text) for row in turn_rows]
        return locate_turns(template, messages, loss_roles, context)

    turns_df = turns.selectExpr(
        "conv_id", "turn IS NULL AS unnumbered", "turn", "role", "text"
    )
    order_cols = ["unnumbered", "turn", "role", "text"]
    if context_turns is None:
        segment, context = lit(0).cast("long"), lit(0)
    else:
        first_segment, last_segment = (
            f"(position + {n}) div {segment_turns}" for n in (0, context_turns)
        )
        segment = expr(f"explode(sequence({first_segment}, {last_segment}))")
        context = when(col("segment") > 0, context_turns).otherwise(0)
    return (
        with_group_position(
            turns_df.fillna("", ["role", "text"]), ["conv_id"], order_cols
        )
        .withColumn("segment", segment)
        .groupBy("conv_id", "segment")
        .agg(expr("sort_array(collect_list(struct(position, role, text))) AS listed"))
        .where(size("listed") > context)
        .select("conv_id", "segment", render("listed", context).alias("rendering"))
        .select("conv_id", "segment", "rendering.*")
    )


def audit_formatted_conversations(segments: DataFrame) -> DataFrame:
    """Audit `bracket_template` output by parsing it and computing digests per conversation.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256` and
    `loss_chars` cover the unescaped text under the loss mask. Hashing is sequential, so a
    conversation's segments are streamed through a single task in small batches.
    """
    schema = StructType(
        [segments.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in rebatch_by_text_size(batches) for row in batch.to_pylist()
        )
        audits = (
            (key, *_compute_digests(group))
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(audits, 10_000)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    sorted_df = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.mapInArrow(audit_partition, schema)


def _compute_digests(segments: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for segment in segments:
        for role, text in parse_brackets(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            turn_count += 1
        for span in filter(itemgetter("loss"), segment["turns"]):
            text = unescape(segment["text"][span["text_start"] : span["text_end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(segment["text"])
        rewrites_history |= segment["rewrites_history"]
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )
