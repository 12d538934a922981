"""A trie of conversations keyed by their leading turns, used to share work on common prefixes.

A conversation may be a fork: a prefix of another conversation followed by its own later turns.
Forks are never materialized. A sequence's fingerprint is a polynomial in the hashes of its turns,
which forms a monoid:

    fingerprint(a + b) = fingerprint(a) + x ** len(a) * fingerprint(b)

Each stored prefix is therefore fingerprinted once, and a fork's fingerprints are derived from its
base's and its own with one offset and one factor. Prefixes with equal fingerprints form a node.
Each prefix references its last stored turn, and a node's members are verified to have equal last
turns, which by induction makes the full prefixes equal. On a hash collision, the build is retried
with different hash functions.

Subtree aggregates need no traversal either. A conversation passes through nodes that have a member
with a lower id until, from some depth on, its own id is the lowest. That depth alone determines its
contribution to every node.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_count

from kerbline.llm.frames import WORD_PATTERN
from kerbline.operators.ordering import with_group_position, with_preceding_sum
from kerbline.operators.skew import salted_join
from kerbline.session import (
    broadcast_if_small,
    materialize_with_metrics,
    observe_metrics,
    materialize_as_table,
)

PRIME = 2**61 - 1

_NODE_KEY = ["conv_id", "depth"]
_FINGERPRINT_COLUMNS = ["print_a", "print_b"]
_MAX_ATTEMPTS = 8
# Approximate size of a fingerprint row, as a multiple of a narrow row.
_WIDTH = 4
_IDS_PER_CHUNK = 4096


class CollisionError(RuntimeError):
    """Raised when fingerprints of different prefixes collide on every attempt."""


@dataclass(frozen=True)
class Trie:
    """A conversation trie. Nodes are keyed by `depth` and their lowest member id, `conv_id`.

    `nodes` also has `parent_conv_id`, the counts `n_convs` and `n_children`, and the subtree totals
    `n_leaves` and `saved_tokens` (words saved by reading shared turns once, not once per member).
    Its `turn_conv_id` and `turn_no` reference the node's last turn and are null for the root.
    `turns` has those two columns, `role` and `text`. `ends` maps each `member` to its last node.
    """

    nodes: DataFrame
    turns: DataFrame
    ends: DataFrame


@dataclass(frozen=True)
class _PolynomialHash:
    """Builds SQL for a polynomial hash modulo a prime. Uses decimals to keep products exact."""

    name: str
    base: int
    prime: int

    def of_turn(self) -> str:
        return f"pmod(xxhash64({self.base}L, role, text), {self.prime}L)"

    def times(self, a: str, b: str) -> str:
        return self.reduced(f"cast({a} AS decimal(19)) * cast({b} AS decimal(19))")

    def reduced(self, value: str) -> str:
        return f"bigint(pmod({value}, {self.prime}L))"

    def power(self, exponent: str, largest: int, sign: int = 1) -> str:
        """Raise the base or its inverse to `exponent` <= `largest`, using a lookup table per byte."""
        product = None
        for shift in range(0, max(largest.bit_length(), 1), 8):
            digits = range(min(largest >> shift, 255) + 1)
            table = ", ".join(
                f"{pow(self.base, sign * (d << shift), self.prime)}L" for d in digits
            )
            factor = f"array({table})[int(shiftright({exponent}, {shift}) & 255)]"
            product = self.times(product, factor) if product else factor
        return product


def build_trie(
    turns: DataFrame, forks: DataFrame | None = None, prime: int = PRIME
) -> Trie:
    """Build the prefix trie of `turns`, which has columns `conv_id`, `turn`, `role` and `text`.

    Each row of `forks` defines `conv_id` as up to the first `head_turns` stored turns of `base_id`,
    followed by its own turns after the first `head_turns`. A null or negative `head_turns` is
    treated as 0, and a null or unknown base has no turns. If a conversation has several fork rows,
    the one that sorts first is used.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. A null role or text
    is treated as empty, and duplicate rows count as separate turns. Rows with a null `conv_id` and
    any extra columns are ignored. With no conversations, the trie is empty and has no root. Texts
    and conversations may be of any length: each text is shuffled once, and again only for collision
    checks, and long conversations are split across partitions.
    """
    turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS turn_conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    lengths, metrics = materialize_with_metrics(
        turns.groupBy(col("turn_conv_id").alias("conv_id")).agg(
            expr("count(*) AS own_turns")
        ),
        conversations="count(*)",
        turns="nvl(sum(own_turns), 0)",
        longest="nvl(max(own_turns), 0)",
    )
    order_cols = ["turn", "role", "text"]
    turns = with_group_position(
        turns, ["turn_conv_id"], order_cols, largest=metrics["longest"]
    )
    turns = turns.selectExpr("turn_conv_id", "position + 1 AS turn_no", "role", "text")
    turns = materialize_as_table(
        turns.withColumn("words", regexp_count("text", lit(WORD_PATTERN)).cast("long"))
    )
    members = _resolve_forks(lengths, forks, metrics["conversations"])

    rng = random.Random(0)
    for _ in range(_MAX_ATTEMPTS):
        hashers = [
            _PolynomialHash(name, rng.randrange(2, prime), prime)
            for name in _FINGERPRINT_COLUMNS
        ]
        prefixes = _fingerprint_stored_prefixes(turns, hashers, metrics["longest"])
        steps, step_count = _assign_node_ids(
            _steps(members, prefixes, hashers, metrics)
        )
        if _have_equal_turns(steps, turns, step_count):
            ends = steps.filter("depth = length").selectExpr("member", *_NODE_KEY)
            return Trie(_aggregate_nodes(steps, step_count), turns.drop("words"), ends)
    raise CollisionError(
        f"Fingerprints modulo {prime} kept colliding; choose a larger prime."
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Add `ends_sha256` to each node: the digest of the sorted, comma-joined ids that end there.

    SHA-256 is sequential, so a node's ids are concatenated in chunks and hashed incrementally.
    """
    id_chunks = (
        trie.ends.groupBy(*_NODE_KEY, expr(f"member div {_IDS_PER_CHUNK} AS piece"))
        .agg(expr("array_join(sort_array(collect_list(member)), ',') AS ids"))
        .repartition(*_NODE_KEY)
        .sortWithinPartitions(*_NODE_KEY, "piece")
        .drop("piece")
    )
    digests = id_chunks.mapInArrow(
        _compute_end_digests, "conv_id long, depth long, ends_sha256 string"
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, _NODE_KEY, "left").fillna(
        {"ends_sha256": empty_digest}
    )


def _resolve_forks(
    lengths: DataFrame, forks: DataFrame | None, conversations: int
) -> DataFrame:
    """For each `member`, count the turns `taken` from its base and its own turns `skipped`."""
    if forks is None:
        forks = lengths.selectExpr(
            "conv_id", "conv_id AS base_id", "0 AS head_turns"
        ).limit(0)
    min_fork = expr(
        "min(struct(bigint(base_id), greatest(bigint(head_turns), 0) AS head)) AS fork"
    )
    forks = forks.groupBy(expr("bigint(conv_id) AS conv_id")).agg(min_fork).dropna()
    members = lengths.join(forks, "conv_id", "full").select(
        "conv_id", "own_turns", "fork.*"
    )
    members = members.toDF("member", "own_turns", "base_id", "head")
    base_lengths = lengths.toDF("base_id", "base_turns")
    members = salted_join(members, base_lengths, ["base_id"], "left", conversations)
    return members.fillna(0, ["own_turns", "base_turns", "head"]).selectExpr(
        "member",
        "base_id",
        "least(head, base_turns) AS taken",
        "least(head, own_turns) AS skipped",
        "least(head, base_turns) + greatest(own_turns - head, 0) AS length",
    )


def _fingerprint_stored_prefixes(
    turns: DataFrame, hashers: list[_PolynomialHash], longest: int
) -> DataFrame:
    """Compute the fingerprints and `total_words` of the prefix ending at each stored turn."""
    terms = {
        hasher.name: hasher.times(hasher.of_turn(), hasher.power("turn_no", longest))
        + "::decimal(19)"
        for hasher in hashers
    } | {"total_words": "words"}
    turn_terms = turns.selectExpr(
        "turn_conv_id",
        "turn_no",
        "words",
        *(f"{term} AS own_{name}" for name, term in terms.items()),
    )
    for name in terms:
        turn_terms = with_preceding_sum(
            turn_terms, ["turn_conv_id"], ["turn_no"], f"own_{name}", name, longest
        )
    fingerprint_exprs = (
        hasher.reduced(f"{hasher.name} + own_{hasher.name}") + f" AS {hasher.name}"
        for hasher in hashers
    )
    return materialize_as_table(
        turn_terms.selectExpr(
            "turn_conv_id",
            "turn_no",
            "words",
            "total_words + words AS total_words",
            *fingerprint_exprs,
        )
    )


def _steps(
    members: DataFrame,
    prefixes: DataFrame,
    hashers: list[_PolynomialHash],
    metrics: dict,
) -> DataFrame:
    """Return one row per prefix of each `member`, with `depth`, fingerprints and last stored turn."""
    cumulative_cols = [*_FINGERPRINT_COLUMNS, "total_words"]
    prefix_lookup_rows = _WIDTH * metrics["turns"]
    for side, join_keys in (
        ("head", ["base_id", "taken"]),
        ("skipped", ["member", "skipped"]),
    ):
        side_cols = [f"{side}_{name}" for name in cumulative_cols]
        lookup = prefixes.select("turn_conv_id", "turn_no", *cumulative_cols).toDF(
            *join_keys, *side_cols
        )
        members = salted_join(
            members, lookup, join_keys, "left", prefix_lookup_rows
        ).fillna(0, side_cols)

    def build_factor_expr(hasher: _PolynomialHash) -> str:
        max_turns = metrics["longest"]
        factor = hasher.times(
            hasher.power("taken", max_turns), hasher.power("skipped", max_turns, -1)
        )
        return f"{factor} AS factor_{hasher.name}"

    def build_fingerprint_expr(hasher: _PolynomialHash) -> str:
        suffix = hasher.times(
            f"{hasher.name} - skipped_{hasher.name}", f"factor_{hasher.name}"
        )
        return hasher.reduced(f"head_{hasher.name} + {suffix}")

    members, member_metrics = materialize_with_metrics(
        members.selectExpr("*", *map(build_factor_expr, hashers)), size="count(*)"
    )
    inherited_steps = members.filter("taken > 0").selectExpr(
        "member",
        "length",
        "base_id AS turn_conv_id",
        "explode(sequence(1L, taken)) AS turn_no",
    )
    inherited_steps = salted_join(
        inherited_steps,
        prefixes,
        ["turn_conv_id", "turn_no"],
        lookup_rows=prefix_lookup_rows,
    )
    own_steps = prefixes.withColumn("member", col("turn_conv_id"))
    own_steps = salted_join(
        own_steps, members, ["member"], lookup_rows=_WIDTH * member_metrics["size"]
    )
    own_steps = own_steps.filter("turn_no > skipped").withColumns(
        {hasher.name: expr(build_fingerprint_expr(hasher)) for hasher in hashers}
        | {"total_words": expr("head_total_words + total_words - skipped_total_words")}
        | {"depth": expr("taken + turn_no - skipped")}
    )
    root_steps = members.selectExpr(
        "member",
        "length",
        *(f"0L AS {name}" for name in ("depth", "words", *cumulative_cols)),
    )
    steps = inherited_steps.withColumn("depth", col("turn_no"))
    return steps.union(own_steps.select(steps.columns)).unionByName(
        root_steps, allowMissingColumns=True
    )


def _assign_node_ids(steps: DataFrame) -> tuple[DataFrame, int]:
    """Label each step with its node's `conv_id`. Return the steps and their row count."""
    steps, observation = observe_metrics(steps, size="count(*)")
    steps = materialize_as_table(steps)
    group_key = ["depth", *_FINGERPRINT_COLUMNS]
    nodes = steps.groupBy(group_key).agg(
        expr("min(member) AS lowest"),
        expr("max(length) AS deepest"),
        expr("count(*) AS n"),
    )
    shared_nodes, metrics = materialize_with_metrics(
        nodes.filter("n > 1").drop("n"), size="count(*)"
    )
    labeled_steps = salted_join(
        steps, shared_nodes, group_key, "left", _WIDTH * metrics["size"]
    ).selectExpr(
        f"* EXCEPT (lowest, deepest, {', '.join(_FINGERPRINT_COLUMNS)})",
        "nvl(lowest, member) AS conv_id",
        "lowest IS NOT NULL AS is_shared",
        "nvl(deepest, length) = depth AS is_leaf",
    )
    return materialize_as_table(labeled_steps), observation.get["size"]


def _have_equal_turns(steps: DataFrame, turns: DataFrame, count: int) -> bool:
    """Check that all members of each node reference stored turns with the same role and text."""
    turn_refs = (
        steps.filter("is_shared")
        .select(*_NODE_KEY, "turn_conv_id", "turn_no")
        .distinct()
    )
    referenced_turns = turns.join(
        broadcast_if_small(turn_refs, count), ["turn_conv_id", "turn_no"]
    )
    distinct_counts = (
        referenced_turns.select(*_NODE_KEY, "role", "text")
        .distinct()
        .groupBy(_NODE_KEY)
        .count()
    )
    return distinct_counts.filter("count > 1").count() == 0


def _aggregate_nodes(steps: DataFrame, count: int) -> DataFrame:
    paths = steps.groupBy("member").agg(
        expr(
            "max(if(conv_id != member, (depth, conv_id, total_words), NULL)) AS last_shared"
        ),
        expr("bool_or(is_leaf AND conv_id = member) AS names_a_leaf"),
    )
    parent_expr = "if(last_shared.depth = depth - 1, last_shared.conv_id, member)"
    saved_tokens_expr = "if(last_shared.depth >= depth, last_shared.total_words - total_words + words, 0)"
    min_member_filter = "FILTER (WHERE member = conv_id AND depth > 0)"
    return (
        salted_join(steps, paths, ["member"], lookup_rows=count)
        .groupBy(_NODE_KEY)
        .agg(
            expr(f"max({parent_expr}) {min_member_filter} AS parent_conv_id"),
            expr("count(*) AS n_convs"),
            expr(
                "count_if(length > depth AND nvl(last_shared.depth, 0) <= depth) AS n_children"
            ),
            expr("count_if(names_a_leaf) AS n_leaves"),
            expr(f"sum({saved_tokens_expr}) AS saved_tokens"),
            *(
                expr(f"max({name}) {min_member_filter} AS {name}")
                for name in ("turn_conv_id", "turn_no")
            ),
        )
    )


def _compute_end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, depth), node_chunks in groupby(
            chunks, key=lambda chunk: chunk[:2]
        ):
            digest = hashlib.sha256()
            for chunk_idx, (*_, ids) in enumerate(node_chunks):
                digest.update((f",{ids}" if chunk_idx else ids).encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    rows = iter_digests()
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows)
