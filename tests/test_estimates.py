"""Tests of error bounds and holdout accuracy for estimates, samples, searches and models."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from kerbline.models import camera_effect, forecast, injury, place
from kerbline.operators.centres import weighted_k_means
from kerbline.operators.containment import PolygonIndex
from kerbline.plans import hotspots
from kerbline.plans.places import (
    approx_distinct_crash_reports,
    approx_violation_quantiles,
    relabel_after_boundary_change,
    sample_crashes_per_place,
)
from kerbline.queries import places, safety
from kerbline.queries.data import DataFolder
from tests import builders as build
from tests.builders import TOWN_POLYGONS, day, coordinates
from tests.compare import assert_same_rows, rows_of, materialize_statement


@pytest.fixture(scope="module")
def ask(data_dir):
    """Return a function that runs DuckDB SQL on the typed and spatially joined feeds."""
    for name in ("placed_crashes", "placed_violations", "camera_days", "crash_cells"):
        connection = materialize_statement(data_dir, name)
    return lambda query: connection.sql(query).fetchall()


@pytest.fixture(scope="module")
def town(spark) -> PolygonIndex:
    return PolygonIndex(build.polygons(spark, TOWN_POLYGONS))


@pytest.fixture(scope="module")
def odd_crashes(spark):
    """Build edge cases in one place: a report in two months, a duplicate, missing IDs or dates."""
    reports = [
        ("a", "2023-01-31"),
        ("a", "2023-02-01"),
        ("a", "2023-02-01"),
        ("A", "2023-02-02"),
    ]
    reports += [("", "2023-02-03"), (None, "2022-02-03"), ("b", None)]
    rows = [
        {"crash_record_id": key, "crash_date": date} | coordinates(7, 3)
        for key, date in reports
    ]
    return build.crashes(
        spark, [*rows, rows[0] | coordinates("7d", 3), rows[0] | coordinates(5, 3)]
    )


def test_report_in_two_months_is_counted_once_in_totals(odd_crashes, town):
    monthly_counts = [
        (day("2023-01-01"), 1, 1),
        (day("2023-02-01"), 3, 2),
        (None, 4, 2),
    ]
    expected = [
        (place_name, *counts)
        for place_name in ("BETA", None)
        for counts in monthly_counts
    ]
    assert_same_rows(approx_distinct_crash_reports(odd_crashes, town), expected)


def test_sample_includes_sampling_weights(odd_crashes, town):
    sample_df = sample_crashes_per_place(odd_crashes, town, size=2).drop("crash_seq")
    assert_same_rows(sample_df, [("BETA", 1, 5, 2.5), ("BETA", 2, 5, 2.5)])


def test_relabel_keeps_null_place_before_and_after_boundary_change(
    spark, odd_crashes, town
):
    revised_index = PolygonIndex(
        build.polygons(spark, [("BETA", [build.box(4, 1, 9, 5)])])
    )
    expected = [
        ("BETA", "BETA", 7, False),
        (None, "BETA", 1, True),
        (None, None, 1, False),
    ]
    assert_same_rows(
        relabel_after_boundary_change(odd_crashes, town, revised_index), expected
    )


def test_single_location_yields_single_centroid(odd_crashes, town):
    assert rows_of(hotspots.crash_cluster_centres(odd_crashes, town)) == [
        (1, 7.0, 3.0, 7, 0.0)
    ]


def test_quantiles_treat_invalid_counts_as_zero_and_keep_null_place(spark, town):
    rows = [{"violations": text} for text in ("-4.5", "junk", None, "1e2", " 7 ")]
    violations_df = build.violations(spark, [*rows, rows[0] | coordinates(7, 3)])
    expected = [(None, 5, 0, 100, 100, 100), ("BETA", 1, -4, -4, -4, -4)]
    assert_same_rows(approx_violation_quantiles(violations_df, town), expected)


def test_approx_distinct_reports_are_within_five_percent(spark, data_dir, ask):
    exact = ask("""
        SELECT place, date_trunc('month', date_r)::DATE AS month_start, count(*),
               count(DISTINCT crash_record_id)
        FROM placed_crashes
        WHERE place IS NOT NULL AND date_r IS NOT NULL AND crash_record_id <> ''
        GROUP BY CUBE (place, month_start)""")
    estimates = rows_of(places.approx_distinct_crash_reports(spark, data_dir))
    expected = {row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact}
    assert {row[:3]: row[3] for row in estimates} == expected


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, ask):
    counts_by_place = dict(
        ask("SELECT place, list(violations) FROM placed_violations GROUP BY place")
    )
    estimates = rows_of(places.approx_violation_quantiles(spark, data_dir))
    assert len(estimates) == len(counts_by_place)
    for place_name, row_count, *quantiles, max_value in estimates:
        values = np.array(counts_by_place[place_name])
        assert (row_count, max_value) == (len(values), values.max())
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert (
                np.mean(values < value) <= q + 0.005
                and np.mean(values <= value) >= q - 0.005
            )


def test_sample_is_unbiased_and_deterministic(spark, data_dir, ask):
    strata = ask("""
        SELECT place, list(crash_seq ORDER BY crash_seq) FROM placed_crashes
        WHERE place IS NOT NULL AND crash_date >= '2023-01-01' GROUP BY place""")
    sample = rows_of(places.sample_crashes_per_place(spark, data_dir))
    in_first_half = []
    for place_name, seqs in strata:
        size = min(50, len(seqs))
        ranks, sampled_seqs, totals, weights = zip(
            *(row[1:] for row in sample if row[0] == place_name)
        )
        assert (
            sorted(ranks) == list(range(1, size + 1))
            and len(set(sampled_seqs) & set(seqs)) == size
        )
        assert (set(totals), set(weights)) == ({len(seqs)}, {len(seqs) / size})
        in_first_half += [
            seqs.index(seq) < len(seqs) / 2 for seq in sampled_seqs if len(seqs) > size
        ]
    assert abs(np.mean(in_first_half) - 0.5) <= 0.01 + 2 / math.sqrt(len(in_first_half))

    data = DataFolder(spark, data_dir)
    assert_same_rows(
        sample_crashes_per_place(data.crashes.repartition(7), data.areas), sample
    )
    assert set(
        rows_of(sample_crashes_per_place(data.crashes, data.areas, seed=1))
    ) != set(sample)


def test_camera_sites_match_reference_greedy_search(spark, data_dir, ask):
    uncovered = Counter({(x, y): crashes for x, y, crashes in ask("FROM crash_cells")})
    camera_cells_sql = (
        "SELECT floor(256 * x), floor(256 * y) FROM typed_violations WHERE positioned"
    )
    camera_cells = set(ask(camera_cells_sql))
    cells_by_site = {
        (x, y): {*product((x - 1, x, x + 1), (y - 1, y, y + 1))}
        for x, y in sorted(uncovered)
    }
    expected, covered = [], 0
    for pick_no in range(1, 11):
        best_site = max(
            cells_by_site,
            key=lambda site: sum(uncovered[cell] for cell in cells_by_site[site]),
        )
        gain = sum(uncovered.pop(cell, 0) for cell in cells_by_site[best_site])
        covered += gain
        expected.append(
            (
                pick_no,
                *best_site,
                gain,
                covered,
                bool(cells_by_site[best_site] & camera_cells),
            )
        )
    assert_same_rows(safety.propose_camera_sites(spark, data_dir), expected)


def test_camera_site_selection_stops_at_full_coverage(spark):
    crashes_df = build.crashes(
        spark,
        [
            coordinates(1, 1),
            coordinates(1 + 1 / 256, 1),
            coordinates(0, 1),
            coordinates(999, 1),
        ],
    )
    sites_df = hotspots.propose_camera_sites(crashes_df, build.violations(spark, []))
    assert rows_of(sites_df) == [(1, 256, 256, 2, 2, False)]


def assert_valid_centroids(
    centroids: list[tuple], points: np.ndarray, initial_centroids: list[tuple]
) -> None:
    def squared_distances(coords) -> np.ndarray:
        return ((points[:, None] - np.array(coords)) ** 2).sum(axis=2)

    coords = [centroid[1:3] for centroid in centroids]
    assert [c[0] for c in centroids] == list(
        range(1, len(centroids) + 1)
    ) and coords == sorted(coords)
    for i, (_, x, y, weight, cost) in enumerate(centroids):
        in_cluster = squared_distances(coords).argmin(axis=1) == i
        assert (weight, cost) == (
            in_cluster.sum(),
            pytest.approx(squared_distances(coords)[in_cluster, i].sum()),
        )
        assert math.dist((x, y), points[in_cluster].mean(axis=0)) <= 0.002
    assert (
        sum(centroid[4] for centroid in centroids)
        <= squared_distances(initial_centroids).min(axis=1).sum()
    )


def test_clustering_cost_does_not_exceed_busiest_area_baseline(spark, data_dir, ask):
    from_clause = "FROM placed_crashes WHERE poly_seq IS NOT NULL"
    initial_centroids = ask(
        f"SELECT avg(x), avg(y) {from_clause} GROUP BY poly_seq ORDER BY count(*) DESC LIMIT 10"
    )
    centroids = sorted(rows_of(safety.crash_cluster_centres(spark, data_dir)))
    assert len(centroids) == 10
    assert_valid_centroids(
        centroids, np.array(ask(f"SELECT x, y {from_clause}")), initial_centroids
    )


@pytest.mark.parametrize("distinct_points", [3, 11])
def test_k_means_adds_centroids_up_to_k_or_distinct_point_count(spark, distinct_points):
    weighted_points = [
        (0.1 * i * i, -0.3 * (i % 3), 1 + i % 4) for i in range(distinct_points)
    ]
    points_df = build.table(spark, "x double, y double, weight bigint", weighted_points)
    initial_centroids = [(1.0, 0.0), (1.0, 0.0), (500.0, 500.0)]
    centroids = sorted(rows_of(weighted_k_means(points_df, 10, initial_centroids)))
    assert len(centroids) == min(10, distinct_points)
    expanded_points = np.array(
        [(x, y) for x, y, weight in weighted_points for _ in range(weight)]
    )
    assert_valid_centroids(centroids, expanded_points, initial_centroids)


def test_injury_model_auc_and_calibration_on_holdout(spark, data_dir, ask):
    scored_pdf = safety.predict_injury_crash(spark, data_dir).toPandas()
    assert [(len(scored_pdf),)] == ask(
        "SELECT count(*) FROM typed_crashes WHERE year(date_r) >= 2024"
    )
    assert scored_pdf.injury_probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    injured = labelled_pdf.injured.to_numpy(bool)
    risk = labelled_pdf.injury_probability.to_numpy()
    auc = np.mean(risk[injured][:, None] > risk[~injured])
    assert auc >= 0.70
    assert abs(risk.mean() - injured.mean()) <= 0.04


def test_injury_model_scores_without_training_rows(spark, tmp_path):
    rows = [
        {"crash_date": "2024-02-02", "injuries_total": text}
        for text in ("1", "0.7", "n/a")
    ]
    crashes_df = build.crashes(spark, rows)
    model_path = str(tmp_path / "model")
    injury.train_injury_model(crashes_df, model_path)
    expected = [(0, True, 0.5), (1, False, 0.5), (2, None, 0.5)]
    assert_same_rows(injury.score_injury_risk(crashes_df, model_path), expected)


def test_forecast_outperforms_last_value_baseline(spark, data_dir, ask):
    rows = rows_of(safety.forecast_camera_violations(spark, data_dir))
    expected = ask("""
        SELECT *, lag(violations) OVER camera FROM camera_days
        WINDOW camera AS (PARTITION BY camera_id ORDER BY date_r)
        QUALIFY date_r >= '2024-01-01' AND row_number() OVER camera > 14""")
    assert_same_rows([row[:4] for row in rows], expected)
    actual, previous, predicted = np.array([row[2:] for row in rows]).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert abs(predicted - actual).sum() <= 0.9 * abs(previous - actual).sum()


def test_forecast_does_not_leak_future_data(spark, data_dir):
    def forecast_until_march(violations_df):
        forecast_df = forecast.forecast_camera_violations(violations_df).where(
            "date_r <= '2024-03-01'"
        )
        return forecast_df.select("camera_id", "date_r", "forecast")

    violations_df = DataFolder(spark, data_dir).violations
    inflated_count = expr(
        "if(date(violation_date) >= '2024-03-01', '99999', violations)"
    )
    inflated_df = violations_df.withColumn("violations", inflated_count)
    assert_same_rows(
        forecast_until_march(inflated_df), forecast_until_march(violations_df)
    )


def test_place_imputation_accuracy_on_holdout(spark, data_dir, ask):
    rows = rows_of(safety.impute_missing_place(spark, data_dir))
    train_predicate = "(place IS NOT NULL AND crash_date < '2024-01-01')"
    non_training_rows = ask(
        f"SELECT crash_seq, place FROM placed_crashes WHERE {train_predicate} IS NOT TRUE"
    )
    assert_same_rows([row[:2] for row in rows], non_training_rows)
    assert {row[2:] for row in rows} <= set(
        ask(f"SELECT place FROM placed_crashes WHERE {train_predicate}")
    )
    assert (
        np.mean([actual == predicted for _, actual, predicted in rows if actual])
        >= 0.95
    )


def test_place_model_falls_back_from_address_to_beat_to_city(spark, town, either_scale):
    address = {"street_no": 110, "street_direction": "N", "street_name": "ELM ST"}
    beat = {"beat_of_occurrence": 7}
    labelled = [
        address | coordinates(1.5, 1.5),
        beat | coordinates(12.5, 1.5),
        coordinates(7, 3),
        coordinates(7, 3),
    ]
    unlabelled = [
        address | beat | {"street_no": "150B", "street_name": "elm st "},
        beat,
        {},
    ]
    rows = unlabelled + [row | {"crash_date": "2023-01-01"} for row in labelled]
    predictions_df = place.impute_missing_place(build.crashes(spark, rows), town)
    assert_same_rows(
        predictions_df, [(0, None, "ALPHA"), (1, None, "DELTA"), (2, None, "BETA")]
    )


@pytest.mark.parametrize("true_ratio", [1.0, 0.5])
def test_camera_effect_controls_for_seasonality_and_selection_bias(
    spark, town, true_ratio
):
    """Simulate cameras installed at main-road junctions after a quarter with many crashes.

    The baseline crash rate is 50% higher over the next six months. Every third camera is
    permanently deactivated after two of those months, and one has no pre-installation history.
    """
    rng = random.Random(0)
    np_rng = np.random.default_rng(0)
    crashes, cameras = [], []
    for i, j in product(range(35), repeat=2):
        junction = coordinates(7 + (4 * i + 0.5) / 256, 3 + (4 * j + 0.5) / 256)
        on_main_road = i % 2 == 0
        rate = rng.uniform(2, 4) * (2 if on_main_road else 1)
        prior_quarter_crashes = np_rng.poisson(rate / 2)
        has_camera = on_main_road and prior_quarter_crashes >= 4 and rng.random() < 0.7
        last_active_month = (3 if j % 3 == 0 else 7) if has_camera else 0
        days = [
            f"2022-{month:02}-15"
            for month in rng.choices(range(4, 10), k=np_rng.poisson(rate))
        ]
        days += [
            f"2022-{month}-15"
            for month in rng.choices(range(10, 13), k=prior_quarter_crashes)
        ]
        for month in range(2, 8):
            monthly_crashes = np_rng.poisson(
                1.5 * rate / 6 * (true_ratio if month <= last_active_month else 1)
            )
            days += [f"2023-{month:02}-15"] * monthly_crashes
        crashes += [junction | {"crash_date": day} for day in days]
        if has_camera:
            active_period = {
                "violation_date": "2023-01-10",
                "updated_at": f"2023-0{last_active_month}-31",
            }
            cameras.append(junction | active_period | {"camera_id": f"{i}-{j}"})
    existing_camera = coordinates(6, 2) | {
        "camera_id": "x",
        "violation_date": "2022-04-01",
        "updated_at": "2023",
    }
    exploded_dates = expr(
        "explode(sequence(violation_date, cast(updated_at AS timestamp_ntz)))"
    )
    effects_df = camera_effect.estimate_camera_safety_effect(
        build.crashes(spark, [*crashes, {}, coordinates(999, 3)]),
        build.violations(spark, [*cameras, existing_camera]).withColumn(
            "violation_date", exploded_dates
        ),
        town,
    )
    city, beta = effects_df.orderBy("scope").collect()
    assert (city.place, beta.place, city.camera_sites) == (None, "BETA", len(cameras))
    assert (city.sites_without_history, city.sites_without_matches) == (1, 0)
    assert city.crash_ratio == pytest.approx(true_ratio, rel=0.15)
    assert city.ratio_low < true_ratio < city.ratio_high < 1.4 * city.ratio_low
