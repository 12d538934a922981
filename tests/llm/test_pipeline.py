"""Test each corpus pipeline stage, and run every corpus job on empty tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from kerbline.llm import chat_format, queries
from kerbline.session import run_concurrently, materialize_as_table
from tests.builders import table
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, words


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean = [words(rng, 120, vocabulary=400) for _ in range(30)]
    texts = {i: "shared footer line\n" + " ".join(text) for i, text in enumerate(clean)}
    # The toxic examples are synthetic.
    texts |= {40 + i: " ".join([*words(rng, 50, 400), "blockhead"]) for i in range(10)}
    rewrapped = "\n".join(
        " ".join(clean[1][start : start + 40]) for start in (0, 40, 80)
    )
    texts |= {60: texts[0], 61: rewrapped, 62: None}
    rows = [
        (i, text, f"source {i % 2}", len(text or ""), "mine")
        for i, text in texts.items()
    ]
    docs = table(
        spark,
        "doc_id long, text string, source string, n_chars long, score string",
        rows,
    )
    labels = table(
        spark, "doc_id long, toxic int", [(i, int(40 <= i < 50)) for i in texts]
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_table(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    non_toxic, line_deduped, doc_deduped, mixed = map(rows_of, results[1:-1])
    assert {row[0] for row in non_toxic} == {*range(30), 60, 61, 62}
    assert {row[0] for row in line_deduped} == {*range(30), 61, 62}
    assert [row[0] for row in line_deduped if "footer" in (row[1] or "")] == [0]
    assert all(row[3] == len(row[1] or "") for row in line_deduped)
    assert {row[0] for row in doc_deduped} == {*range(30), 62}
    assert Counter(row[2] for row in mixed) == {"source 0": 30, "source 1": 15}
    digests = [(row[0], hashlib.sha256(row[1].encode()).hexdigest()) for row in mixed]
    assert_same_rows(results[-1].select("doc_id", "decoded_sha256"), digests)


def test_each_stage_handles_duplicate_rows_and_long_texts(spark, tmp_path):
    rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    docs = table(spark, "doc_id long, text string, source string", rows)
    table(spark, "doc_id long, toxic int", [(3, 0)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    def count_output_ids(stage) -> Counter:
        return Counter(row[0] for row in rows_of(stage(spark, docs, str(tmp_path))))

    stages = (partial(count_output_ids, stage) for _, stage in corpus_pipeline.STAGES)
    non_toxic, line_deduped, doc_deduped, mixed, encoded = run_concurrently(
        spark, *stages
    )
    assert non_toxic == encoded == Counter(row[0] for row in rows)
    assert set(line_deduped) == set(doc_deduped) == {0, 1, 2, 3, 5, 6, 7}
    assert doc_deduped[6] == 1
    assert mixed[6] in (
        2,
        4,
    )  # Both rows are upsampled 1.5x and rounded in the same direction.


def test_tokenized_output_follows_schedule_order(spark, tmp_path, monkeypatch):
    rows = [(i, "word " * 512, f"source {i // 12}") for i in range(24)]
    docs = table(spark, "doc_id long, text string, source string", rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    schedule = queries.standard_mix(docs).pieces.orderBy("slot", "position").collect()
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [row.doc_id for row in encoded] == [piece.doc_id for piece in schedule]


def test_jobs_return_no_rows_for_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages", "conversations"):
        schema = pq.read_schema(Path(data_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    def audit_chat_format(spark, input_dir):
        turns = queries.table(spark, input_dir, "conversations")
        return chat_format.audit_formatted_conversations(
            chat_format.format_conversations(turns)
        )

    def collect_output(job) -> list:
        return job(spark, str(tmp_path)).collect()

    jobs = [
        corpus_pipeline.run,
        audit_chat_format,
        queries.embedding_neighbours,
        queries.document_quality,
    ]
    jobs += [
        queries.document_token_counts,
        queries.page_url_verdicts,
        queries.source_mix,
    ]
    assert not any(
        run_concurrently(spark, *(partial(collect_output, job) for job in jobs))
    )
