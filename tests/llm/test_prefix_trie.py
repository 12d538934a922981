"""Test the conversation trie against a reference keyed by full turns. The chats are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from kerbline.llm import prefix_trie, queries
from tests import brute_force as brute
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, split

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(turns: list[tuple], forks: dict[int, tuple]) -> list[tuple]:
    turns_by_conv = defaultdict(list)
    members = defaultdict(list)
    normalised_turns = [
        (c, turn is not None, turn or 0, r or "", t or "")
        for c, turn, r, t in turns
        if c is not None
    ]
    for conv_id, *_, role, text in sorted(normalised_turns):
        turns_by_conv[conv_id].append((role, text))
    for conv_id in sorted({*turns_by_conv, *forks}):
        base_id, head_turns = forks.get(conv_id, (None, 0))
        path = (
            *turns_by_conv[base_id][:head_turns],
            *turns_by_conv[conv_id][head_turns:],
        )
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, depth == len(path)))
    children = Counter(node[:-1] for node in members if node)
    leaves = Counter()
    saved_words = Counter()
    rows = []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved_words[node] += (len(members[node]) - 1) * len(split(node[-1][1]))
            leaves[node[:-1]] += leaves[node]
            saved_words[node[:-1]] += saved_words[node]
        parent = members[node[:-1]][0][0] if node else None
        terminal_ids = ",".join(
            str(conv_id) for conv_id, is_end in members[node] if is_end
        )
        counts = len(members[node]), children[node], leaves[node], saved_words[node]
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append((members[node][0][0], len(node), parent, *counts, digest))
    return rows


def forks_table(spark, forks: dict[int, tuple], *extra_rows: tuple):
    rows = [*((conv_id, *fork) for conv_id, fork in forks.items()), *extra_rows]
    return table(spark, "conv_id bigint, base_id bigint, head_turns int", rows)


def test_full_corpus_trie_matches_reference(spark, data_dir):
    turns = brute.select_fields(
        brute.read_rows(data_dir, "conversations"), ["conv_id", "turn", "role", "text"]
    )
    result = queries.trie_summary(queries.table(spark, data_dir, "conversations"))
    assert_same_rows(result, reference_trie(turns, {}))


def test_handles_forks_edge_case_rows_and_long_conversations(spark, either_scale):
    rng = random.Random(0)
    ids = range(-30_000, 30_000, 500)
    turns = [
        (
            conv_id,
            rng.choice([None, turn, turn]),
            rng.choice(["user", None]),
            rng.choice(["a b", "c"]),
        )
        for conv_id in ids
        for turn in range(rng.randrange(5))
    ]
    turns += [
        (conv_id, *row)
        for conv_id in (1, 2)
        for row in zip(range(8), "uauauaua", EDGE_CASE_TEXTS)
    ]
    turns += [(3, turn, "user", f"turn {turn}") for turn in range(300)]
    turns += [
        *turns[:20],
        (None, 0, "user", "lost"),
        (5, 0, "ab", "c"),
        (6, 0, "a", "bc"),
    ]
    forks = {
        c: (rng.choice([None, 7, 0, rng.choice(ids)]), rng.randrange(4))
        for c in ids[::2]
    }
    forks |= {4: (3, 280), 2: (1, 2)}
    turns_with_name_collisions = table(spark, TURNS_SCHEMA, turns).selectExpr(
        "*", "1 AS depth", "2 AS words", "3 AS position"
    )
    result = queries.trie_summary(
        turns_with_name_collisions,
        forks_table(spark, forks, (4, 9, 1), (5, 1, None), (None, 1, 1)),
    )
    assert_same_rows(result, reference_trie(turns, forks))


def test_nodes_refer_to_stored_turns(spark):
    turns = [
        (1, 0, "user", "hi"),
        (1, 1, "bot", "yes"),
        (2, 0, "user", "unused"),
        (2, 1, "bot", "no"),
    ]
    trie = prefix_trie.build_trie(
        table(spark, TURNS_SCHEMA, turns), forks_table(spark, {2: (1, 1)})
    )
    texts = trie.nodes.join(trie.turns, ["turn_conv_id", "turn_no"]).select(
        "depth", "n_convs", "text"
    )
    assert_same_rows(texts, [(1, 2, "hi"), (2, 1, "yes"), (2, 1, "no")])


def test_fingerprint_collisions_trigger_rehash(spark, monkeypatch):
    def check_spy(*args) -> bool:
        check_results.append(original_check(*args))
        return check_results[-1]

    original_check = prefix_trie._have_equal_turns
    check_results = []
    monkeypatch.setattr(prefix_trie, "_have_equal_turns", check_spy)
    turns = [(conv_id, 0, "user", f"text {conv_id}") for conv_id in range(16)]
    trie = prefix_trie.build_trie(table(spark, TURNS_SCHEMA, turns), prime=13)
    assert not check_results[0] and trie.nodes.count() == 17


def test_empty_table_returns_no_nodes(spark):
    assert queries.trie_summary(table(spark, TURNS_SCHEMA, [])).count() == 0
