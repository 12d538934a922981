"""Split large JSON files at record boundaries and wrap each part as a standalone JSON document.

A file is valid if and only if all its parts are, so validation is left entirely to the parser.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbline.functions.text import text_literal
from kerbline.sources.large_files import (
    PRECEDING_ROWS_FRAME,
    PART_COLUMNS,
    TextFormat,
    join_summary,
)

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


class _JsonFormat(TextFormat):
    """JSON that starts with `root`, with records enclosed in `brackets` at nesting level `depth`."""

    root: str
    brackets: str
    depth: int

    def line_end(self, sample: bytes) -> str:
        return self.brackets[1] if self.brackets[1].encode() in sample else ","

    def ends_in_quotes(self, text: str) -> str:
        stripped = _strip_escapes_sql(text)
        return f"""((octet_length({stripped}) - octet_length(replace({stripped}, '"'))) % 2 = 1)"""

    def deepening(self, text: str) -> str:
        ignored_pattern = r"""r'(?:"[^"]*+"?|[^"\[\]{}]++)++'"""
        brackets = f"regexp_replace({_strip_escapes_sql(text)}, {ignored_pattern}, '')"
        balance_lambda = "found -> 2L * length(replace(found, ']')) - length(found)"
        return f"transform(array(translate({brackets}, '{{}}', '[]')), {balance_lambda})[0]"

    def may_start(self, text: str) -> str:
        return rf"{text} RLIKE r'\A{_WHITESPACE_PATTERN}(?:\{self.root}|\z)'"

    def first_cut(self) -> str:
        opening, closing = self.brackets
        segment = f"""(if(at.in_quotes, '"', '') || piece || '{closing}')"""
        is_boundary = rf"""NOT at.in_quotes AND at.depth = {self.depth}
            AND piece RLIKE r'\A{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}\{opening}'"""
        return rf"""aggregate(
            split(text, r'\{closing}'),
            struct(in_quotes, depth, 0 AS chars, false AS is_cut),
            (at, piece) -> CASE
                WHEN at.is_cut THEN at
                WHEN {is_boundary} THEN struct(at.in_quotes, at.depth, at.chars, true AS is_cut)
                ELSE struct(
                    {self.ends_in_quotes(segment)} AS in_quotes,
                    at.depth + {self.deepening(segment)} AS depth,
                    at.chars + length(piece) + 1 AS chars,
                    false AS is_cut) END,
            at -> if(at.is_cut, at.chars, NULL))"""


class JsonArrayFormat(_JsonFormat):
    """Splits a top-level array of objects into smaller arrays."""

    root, brackets, depth = "[", "{}", 1

    def with_bodies(self, parts: DataFrame) -> DataFrame:
        return parts.selectExpr("*", _wrap_part_sql("'['", "']'") + " AS body")


@dataclass(frozen=True)
class JsonEnvelopeFormat(_JsonFormat):
    """Splits an envelope into objects that each hold a subset of the entries under `field`.

    A split may also fall in any other member that is an array of arrays. The last duplicate key
    takes precedence, so an empty `field` is prepended to a part as a default, or appended to
    override its entries.
    """

    field: str
    root, brackets, depth = "{", "[]", 2

    def with_bodies(self, parts: DataFrame) -> DataFrame:
        field_literal = text_literal(self.field)
        json_key = json.dumps(self.field)
        wrapped_part = _wrap_part_sql(text_literal('{"":['), "']}'")
        last_key = "if(size(keys) > int(part_no > 0), element_at(keys, -1), NULL)"
        preceding_window = (
            f"OVER (PARTITION BY part_of ORDER BY part_no {PRECEDING_ROWS_FRAME})"
        )
        field_start_part = f"if(array_contains(keys, {field_literal}), part_no, NULL)"
        field_flags = parts.selectExpr(
            *PART_COLUMNS, f"json_object_keys({wrapped_part}) AS keys"
        ).selectExpr(
            *PART_COLUMNS,
            f"last({last_key}, true) {preceding_window} = {field_literal} AS starts_in_field",
            f"part_no < max({field_start_part}) OVER (PARTITION BY part_of) AS precedes_field",
        )
        field_prefix = text_literal("{" + json_key + ":[")
        default_prefix = text_literal("{" + json_key + ':[],"":[')
        override_suffix = text_literal("]," + json_key + ":[]}")
        body_sql = _wrap_part_sql(
            f"if(starts_in_field, {field_prefix}, {default_prefix})",
            f"if(precedes_field, {override_suffix}, ']}}')",
        )
        return join_summary(parts, field_flags, PART_COLUMNS).selectExpr(
            "*", f"{body_sql} AS body"
        )


def _strip_escapes_sql(text: str) -> str:
    return rf"""replace(replace({text}, r'\\'), r'\"')"""


def _wrap_part_sql(prefix_sql: str, suffix_sql: str) -> str:
    """Build SQL that wraps a part's text in a prefix and suffix to complete the split array."""
    prefixed = (
        f"if(part_no = 0, text, {prefix_sql} || substring(text, instr(text, ',') + 1))"
    )
    return f"if(is_closed, {prefixed} || if(is_last, '', {suffix_sql}), '')"
