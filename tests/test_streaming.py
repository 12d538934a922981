"""Tests for streaming jobs with late data, out-of-sync streams and failures around commits."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from kerbline.operators.containment import PolygonIndex
from kerbline.plans import ingest
from kerbline.session import PART_BYTES
from kerbline.sinks.compaction import COMPACT_EVERY
from kerbline.sinks.store import Store
from kerbline.sources.files import watch_text_files
from kerbline.streaming import bursts, counts, loads, pairs
from tests import builders as build
from tests.builders import TOWN_POLYGONS, parse_timestamp, day, coordinates
from tests.compare import assert_same_rows, damaged_except
from tests.conftest import configured


class FaultInjectingStore(Store):
    """A store whose next transaction raises just `before` or `after` commit, as set by `stop`."""

    stop: str | None = None

    @contextmanager
    def transaction(self, notes=None):
        fail_at, self.stop = self.stop, None
        with super().transaction(notes) as txn:
            yield txn
            if fail_at == "before":
                raise InterruptedError
        if fail_at == "after":
            raise InterruptedError


@pytest.fixture
def store(spark, tmp_path) -> FaultInjectingStore:
    return FaultInjectingStore(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Write one batch per stream and run the job; with `fail_at`, fail it once and restart it."""

    def run_job(job, *input_dfs, fail_at=None, **job_kwargs):
        streams = []
        for i, df in enumerate(input_dfs):
            folder = str(tmp_path / f"landing-{i}")
            df.coalesce(1).write.mode("append").parquet(folder)
            streams.append(spark.readStream.schema(df.schema).parquet(folder))
        if fail_at:
            store.stop = fail_at
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(*streams, store, **job_kwargs).awaitTermination()
        job(*streams, store, **job_kwargs).awaitTermination()

    return run_job


@pytest.fixture(scope="module")
def town(spark) -> PolygonIndex:
    return PolygonIndex(build.polygons(spark, TOWN_POLYGONS))


def test_crash_files_are_loaded_exactly_once(spark, store, deliver, town):
    body = build.csv_body([{"crash_date": "1/2/2023 1:00:00 AM"} | coordinates(7, 3)])
    for first_id, fail_at in ((0, "after"), (2, "before")):
        files_df = build.text_files(spark, [body, "CRASH_DATE\nnever"], first_id)
        deliver(loads.load_located_crashes, files_df, fail_at=fail_at, areas=town)
    located_df = store.read(loads.LOCATED_CRASHES_TABLE).select(
        "file_id", "crash_place"
    )
    assert_same_rows(located_df, [(0, "BETA"), (2, "BETA")])
    rejected_df = ingest.read_ledger(store).filter("outcome = 'rejected'")
    assert_same_rows(rejected_df.select("file_id"), [(1,), (3,)])


@pytest.mark.parametrize(
    "settings", [{}, {PART_BYTES: "20"}], ids=["whole", "in parts"]
)
def test_watched_folder_is_loaded_in_arrival_order(spark, store, tmp_path, settings):
    folder = tmp_path / "downloads"
    folder.mkdir()
    for name, keys in (("z.json", "ab"), ("a.json", "bc")):
        (folder / name).write_text(
            build.envelope({"row_id": key, "guid": name} for key in keys)
        )
        with configured(spark, settings):
            loads.load_violations(
                watch_text_files(spark, str(folder)), store
            ).awaitTermination()
    staged_df = store.read("violations").select("row_id", "guid", "file_id")
    assert_same_rows(
        staged_df, [("a", "z.json", 0), ("b", "z.json", 0), ("c", "a.json", 1)]
    )


def test_streaming_load_compacts_small_files(spark, store, deliver):
    with configured(spark, {COMPACT_EVERY: "2"}):
        for file_id, keys in enumerate(("ab", "bc", "acd")):
            files_df = build.text_files(
                spark, [build.envelope({"row_id": k} for k in keys)], file_id
            )
            deliver(
                loads.load_violations,
                files_df,
                fail_at="after" if file_id == 2 else None,
            )
    staged_df = store.read("violations").select("row_id", "file_id", "entry_seq")
    assert_same_rows(staged_df, [("a", 0, 0), ("b", 0, 1), ("c", 1, 3), ("d", 2, 6)])
    assert_same_rows(ingest.read_ledger(store).select("file_id"), [(0,), (1,), (2,)])
    assert [store.entry(table).writes for table in store.tables()] == [[3, 4]] * 3


def test_late_rows_update_historical_daily_counts(spark, store, deliver, town):
    on_time_row = {"crash_date": "2024-05-30", "injuries_total": 2} | coordinates(7, 3)
    late_row = {"crash_date": "2020-01-01"}
    for rows, fail_at in (
        ([on_time_row, late_row, {}], "after"),
        ([late_row], "before"),
    ):
        deliver(
            counts.keep_place_day_counts,
            build.crashes(spark, rows),
            fail_at=fail_at,
            areas=town,
        )
    assert_same_rows(
        store.read(counts.PLACE_DAY_COUNTS_TABLE),
        [("BETA", day("2024-05-30"), 1, 2, 0), (None, day("2020-01-01"), 2, 0, 2)],
    )


def test_streaming_spatial_lookup_handles_many_overlapping_polygons(
    spark, store, deliver
):
    overlapping = [
        (f"ZONE {i}", [[[1, 1], [2, 1], [1, 2 + i / 100]]]) for i in range(100)
    ]
    crashes_df = build.crashes(
        spark, [{"crash_date": "2024-05-30"} | coordinates(1.5, 1.7525)] * 2
    )
    deliver(
        counts.keep_place_day_counts,
        crashes_df,
        areas=PolygonIndex(build.polygons(spark, overlapping)),
    )
    assert_same_rows(
        store.read(counts.PLACE_DAY_COUNTS_TABLE),
        [("ZONE 51", day("2024-05-30"), 2, 0, 0)],
    )


def test_amended_reports_update_place_ranking(spark, store, deliver, town):
    def build_versions(*rows):
        columns = ["crash_seq", "crash_record_id", "crash_date", "longitude"]
        return build.crashes(
            spark, [dict(zip(columns, row), latitude=1.5) for row in rows]
        )

    job = counts.keep_top_crash_places
    recent_date = "2023-06-01"
    initial_df = build_versions(
        (5, "a", recent_date, 2), (6, "b", recent_date, 2), (7, "c", recent_date, 7)
    )
    deliver(job, initial_df, areas=town)
    assert_same_rows(
        store.read(counts.TOP_PLACES_TABLE), [(1, "ALPHA", 2), (2, "BETA", 1)]
    )
    moved = (8, "a", recent_date, 7)
    redated = (9, "b", "2022-01-01", 2)
    stale = (1, "c", recent_date, 2)
    deliver(
        job,
        build_versions(moved, redated, stale, (10, "", recent_date, 2)),
        fail_at="after",
        areas=town,
    )
    assert_same_rows(store.read(counts.TOP_PLACES_TABLE), [(1, "BETA", 2)])


def test_small_batch_appends_to_ranking_state_without_rewriting_files(
    spark, store, deliver, town
):
    def process_batch(seqs: range, longitude: int) -> set[str]:
        report = {"crash_date": "2023-06-01"} | coordinates(longitude, 1.5)
        rows = [
            report | {"crash_seq": seq, "crash_record_id": seq % 4000} for seq in seqs
        ]
        deliver(counts.keep_top_crash_places, build.crashes(spark, rows), areas=town)
        return set(store.read("report_places").inputFiles())

    files_before = process_batch(range(4000), 2)
    files_after = process_batch(range(4000, 4100), 7)
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 100
    )
    assert_same_rows(
        store.read(counts.TOP_PLACES_TABLE), [(1, "ALPHA", 3900), (2, "BETA", 100)]
    )
    process_batch(range(8000, 8010), 2)
    assert_same_rows(
        store.read(counts.TOP_PLACES_TABLE), [(1, "ALPHA", 3910), (2, "BETA", 90)]
    )


def test_positional_pairs_match_regardless_of_which_side_arrives_first(
    spark, store, deliver
):
    def process_batch(crash_seqs, entry_seqs, fail_at=None):
        crashes = [{"crash_seq": seq, "crash_date": "2023-05-05"} for seq in crash_seqs]
        entries = [
            {"entry_seq": seq, "violation_date": "2023-05-05"} for seq in entry_seqs
        ]
        input_dfs = build.crashes(spark, crashes), build.violations(spark, entries)
        deliver(pairs.keep_positional_pairs, *input_dfs, fail_at=fail_at)
        return pairs.read_pairs(store).select("crash_seq", "day_position", "entry_seq")

    assert_same_rows(process_batch([2, 1], []), [(1, 0, None), (2, 1, None)])
    assert_same_rows(process_batch([], [10, 20, 30], "after"), [(1, 0, 10), (2, 1, 20)])
    expected = [(1, 0, 10), (2, 1, 20), (3, 2, 30), (4, 3, None)]
    assert_same_rows(process_batch([3, 4], [], "before"), expected)


def test_late_row_merges_two_bursts(spark, store, deliver):
    def process_batch(*events, fail_at=None):
        rows = [
            {
                "street_name": "HIGH ST",
                "crash_record_id": record_id,
                "crash_date": f"2023-05-{time}",
            }
            for record_id, time in events
        ]
        deliver(bursts.keep_crash_bursts, build.crashes(spark, rows), fail_at=fail_at)
        return bursts.read_crash_bursts(store)

    evening_events = [("a", "05 22:45"), ("b", "05 23:15"), ("c", "05 23:45")]
    night_events = [
        ("a", "06 00:45"),
        ("d", "06 00:45"),
        ("e", "06 00:50"),
        ("f", "06 01:20:01"),
    ]
    assert_same_rows(
        process_batch(*evening_events, *night_events),
        [
            (
                "HIGH ST",
                parse_timestamp("2023-05-05 22:45"),
                parse_timestamp("2023-05-05 23:45"),
                3,
            ),
            (
                "HIGH ST",
                parse_timestamp("2023-05-06 00:45"),
                parse_timestamp("2023-05-06 00:50"),
                3,
            ),
        ],
    )
    merged_df = process_batch(("g", "06 00:15"), fail_at="before")
    assert_same_rows(
        merged_df,
        [
            (
                "HIGH ST",
                parse_timestamp("2023-05-05 22:45"),
                parse_timestamp("2023-05-06 00:50"),
                6,
            )
        ],
    )


def test_burst_extends_across_month_boundary(spark, store, deliver):
    times = ["04-30 23:50", "05-01 00:15", "05-01 00:40", "05-01 01:05"]
    rows = [
        {"street_name": "A", "crash_record_id": t, "crash_date": f"2023-{t}"}
        for t in times
    ]
    for batch in (rows[:3], rows[3:]):
        deliver(bursts.keep_crash_bursts, build.crashes(spark, batch))
    expected = [
        (
            "A",
            parse_timestamp("2023-04-30 23:50"),
            parse_timestamp("2023-05-01 01:05"),
            4,
        )
    ]
    assert_same_rows(bursts.read_crash_bursts(store), expected)


@pytest.mark.parametrize("name", ["bursts", "counts", "pairs"])
def test_small_late_batch_reads_only_affected_partition(
    spark, store, deliver, town, name
):
    def build_crashes(*months, first_seq):
        return build.crashes(
            spark,
            [
                {
                    "crash_seq": seq,
                    "crash_record_id": seq,
                    "crash_date": f"2023-0{month}-15",
                }
                | {"street_name": "HIGH ST", **coordinates(7, 3)}
                for seq, month in enumerate(months, first_seq)
            ],
        )

    job, read_output, count_expr = {
        "bursts": (
            bursts.keep_crash_bursts,
            lambda s: bursts.read_crash_bursts(s, 1),
            "reports",
        ),
        "counts": (
            counts.keep_place_day_counts,
            lambda s: s.read("place_day_counts"),
            "crashes",
        ),
        "pairs": (pairs.keep_positional_pairs, pairs.read_pairs, "1"),
    }[name]
    extra_dfs = [build.violations(spark, [])] if name == "pairs" else []
    job_kwargs = {"areas": town} if name == "counts" else {}
    deliver(job, build_crashes(1, 2, 3, 4, first_seq=0), *extra_dfs, **job_kwargs)
    late_df = build_crashes(2, first_seq=4)
    with damaged_except(store, {20230200}):
        deliver(job, late_df, *extra_dfs, **job_kwargs)
    assert_same_rows(read_output(store).selectExpr(f"sum({count_expr})"), [(5,)])
