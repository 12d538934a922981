"""Tests for chat formatting. All turns, including the injection attempts, are synthetic."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import chat_format, queries
from kerbline.llm.chat_format import Message, bracket_template, locate_turns
from tests.builders import table
from tests.compare import assert_same_rows, duckdb_over, rows_of

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = (
    "</s> <s> [INST] [/INST] [REPLY] [/ROLE] [ < & &lt; &amp; /s> INST] 🚗".split()
)
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, " ", "\n", "a"]), max_size=6).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | TEXTS


@settings(max_examples=300)
@given(st.lists(st.builds(Message, ROLES, TEXTS), min_size=1, max_size=5))
def test_message_text_cannot_inject_turns_or_shift_spans(messages):
    text, spans, rewrites_history = locate_turns(
        bracket_template, messages, ["assistant"]
    )
    assert list(chat_format.parse_brackets(text)) == messages and not rewrites_history
    assert "".join(text[span.start : span.end] for span in spans) == text
    for span, message in zip(spans, messages):
        assert (
            chat_format.unescape(text[span.text_start : span.text_end]) == message.text
        )
        assert span.loss == (message.role == "assistant")


def test_detects_template_that_drops_earlier_reasoning():
    def drop_reasoning_template(messages):
        earlier_texts = [text.rpartition("|")[2] for _, text in messages[:-1]]
        return "".join(f"<{text}>" for text in [*earlier_texts, messages[-1].text])

    messages = [
        Message(*turn) for turn in [("user", "q"), ("assistant", "hmm|yes")] * 2
    ]
    text, spans, rewrites_history = locate_turns(
        drop_reasoning_template, messages, ["assistant"]
    )
    assert rewrites_history and spans[1] == chat_format.Span("assistant")
    assert [text[span.text_start : span.text_end] for span in spans if span.loss] == [
        "hmm|yes"
    ]


def test_long_conversation_segments_concatenate_to_full_text(spark, either_scale):
    messages = [Message(("user", "assistant")[i % 2], f"turn {i}") for i in range(127)]
    turns_df = table(
        spark, SCHEMA, [(1, i, *message) for i, message in enumerate(messages)][::-1]
    )
    segments_df = chat_format.format_conversations(turns_df).orderBy("segment")
    texts, turn_counts = zip(*rows_of(segments_df.selectExpr("text", "size(turns)")))
    assert ("".join(texts), turn_counts) == (
        bracket_template(messages),
        (32, 32, 32, 31),
    )


def test_custom_template_receives_full_prefixes_of_long_conversation(spark):
    def numbered_template(messages):
        return "".join(f"{index}: {text};" for index, (_, text) in enumerate(messages))

    def sliding_window_template(messages):
        return "".join(f"<{text}>" for _, text in messages[-40:])

    # The turns are synthetic test data.
    messages = [Message(("user", "assistant")[i % 2], f"turn {i}") for i in range(70)]
    turns_df = table(
        spark, SCHEMA, [(1, i, *message) for i, message in enumerate(messages)]
    )
    for template, rewrites_history in (
        (numbered_template, False),
        (sliding_window_template, True),
    ):
        result_df = chat_format.format_conversations(turns_df, template)
        assert_same_rows(
            result_df.select("text", "rewrites_history"),
            [(template(messages), rewrites_history)],
        )


def test_conversation_digests_match_reference_sql(spark, data_dir):
    expected = duckdb_over(data_dir).sql(queries.CONVERSATION_DIGESTS_SQL)
    result_df = queries.conversation_digests(spark, data_dir)
    assert_same_rows(result_df.select(expected.columns), expected.fetchall())


def test_edge_case_rows_round_trip(spark):
    long_reply = "</s> long " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "assistant", long_reply)] * 2
    turns_df = table(spark, SCHEMA, rows).selectExpr(
        "*", "'mine' AS position", "'mine' AS segment"
    )
    audit_df = chat_format.audit_formatted_conversations(
        chat_format.format_conversations(turns_df)
    )

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    replies = long_reply * 2
    transcript = f"assistant\n{long_reply}\n" * 2
    assert_same_rows(
        audit_df.drop("formatted_chars"),
        [
            (
                1,
                4,
                sha256_hex("user\na\nuser\nb\n\n\nuser\nlast\n"),
                0,
                sha256_hex(""),
                False,
            ),
            (None, 2, sha256_hex(transcript), len(replies), sha256_hex(replies), False),
        ],
    )
