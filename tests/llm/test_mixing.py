"""Test source mixing: token targets, block sizes and even interleaving of sources."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbline.llm import mixing, queries
from tests.builders import table
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import get_physical_plan, split

SCHEMA = "doc_id bigint, text string, source string"


def reference_mixing_targets(sizes: Counter) -> dict:
    """Allocate a 150% budget by weights 3, 1, 2, redistributing any excess over a source's cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if scale * weight > 2 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: scale * weight for name, weight in weights.items()}
        capped |= {name: 2 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def test_each_source_meets_its_token_target(spark, either_scale):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "a", "a", "é", None, None]
    rows = [(i, "word " * rng.randrange(300), rng.choice(sources)) for i in range(300)]
    rows += [
        rows[0],
        (None, "x y", "tiny"),
        (400, None, "void"),
        (401, "x " * 9000, "a"),
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    docs = table(spark, SCHEMA, rows).selectExpr("*", "'mine' AS size")
    usage = queries.standard_mix(docs).usage()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(usage))

    sampled_tokens = Counter()
    targets = reference_mixing_targets(sizes)
    for row in (usage_rows := usage.collect()):
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert len(usage_rows) == len(rows)
    assert dict(sampled_tokens) == pytest.approx(targets, abs=0.5)


def test_blocks_have_equal_size_and_each_window_matches_weights(spark):
    def build_mix(docs):
        return mixing.mix_sources(
            docs, F.length("source") - 1, budget=0.75, block_tokens=10
        )

    docs = table(
        spark, SCHEMA, [(i, "word " * 33, "s" * (1 + i % 4)) for i in range(400)]
    )
    mix = build_mix(docs)
    slots = sorted(rows_of(mix.pieces.groupBy("slot", "source").sum("length")))
    assert len({slot for slot, _, _ in slots}) == len(slots) == 990
    assert {length for _, _, length in slots} == {10}
    for start in range(0, 900, 30):
        window_counts = Counter(source for _, source, _ in slots[start : start + 60])
        assert dict(window_counts) == pytest.approx(
            {"ss": 10, "sss": 20, "ssss": 30}, abs=2
        )
    assert_same_rows(build_mix(docs.repartition(3)).pieces, mix.pieces)
    source_counts = mix.repeat_documents(docs).groupBy("source").count()
    assert_same_rows(source_counts, [("ss", 50), ("sss", 100), ("ssss", 150)])


def test_repeated_documents_and_first_slots_match_schedule(spark):
    docs = table(
        spark, SCHEMA, [(i, "word " * 10, "s" * (1 + i // 40)) for i in range(120)]
    )
    mix = mixing.mix_sources(docs, F.length("source") - 1, block_tokens=25)
    schedule = mix.pieces.filter("offset = 0").orderBy("slot", "position").collect()
    repeated_ids = [row.doc_id for row in mix.repeat_documents(docs).collect()]
    assert repeated_ids == [piece.doc_id for piece in schedule]
    first_slots = {piece.doc_id: piece.slot for piece in reversed(schedule)}
    assert (len(repeated_ids), len(first_slots)) == (120, 80)
    expected = [(i, first_slots.get(i)) for i in range(120)]
    assert_same_rows(mix.usage().select("doc_id", "first_slot"), expected)
