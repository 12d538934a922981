"""Tests for the camera enforcement effect against a known ratio and a plain Python reference."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from kerbline.models.enforcement import (
    estimate_enforcement_effect,
    get_active_site_days,
)
from kerbline.queries import safety
from tests.builders import parse_timestamp, day, table
from tests.compare import assert_same_rows

CRASHES_SCHEMA = "crash_date timestamp_ntz, longitude string, latitude string"
CAMERA_DAYS_SCHEMA = (
    "camera_id string, violation_date timestamp_ntz, longitude string, latitude string"
)
START = parse_timestamp("2023-01-01")


def test_recovers_known_effect_despite_trend_weekends_and_high_risk_sites(
    spark, either_scale
):
    """Simulate weekday-only cameras that halve nearby crashes and have no effect 330 m away."""
    rng = np.random.default_rng(0)
    crashes = []
    camera_days = []
    control_counts = Counter()
    sites = []
    for junction in range(60):
        longitude, has_camera = str(7 + junction / 50), junction % 3 == 0
        active_days = {d for d in range(30 + junction, 150) if d % 7 < 5 and has_camera}
        camera_days += [
            (f"c{junction}", START + dt.timedelta(d), longitude, "3")
            for d in active_days
        ]
        inner_counts = Counter()
        for d in range(-20, 150):
            rate = (
                (3 if has_camera else 0.5) * (1 + d / 100) * (1 if d % 7 < 5 else 0.4)
            )
            inner_counts[d], outer_count = rng.poisson(
                [rate * (0.5 if d in active_days else 1), rate]
            )
            latitudes = ["3"] * inner_counts[d] + ["3.003"] * outer_count
            crashes += [
                (START + dt.timedelta(d, n), longitude, y)
                for n, y in enumerate(latitudes)
            ]
            control_counts[d] += 0 if has_camera or d < 0 else len(latitudes)
        sites += [(active_days, inner_counts)] * has_camera
    dirty_rows = [
        (None, "7", "3"),
        (START, None, None),
        (START, "999", "junk"),
        *crashes[::9],
    ]

    inputs = table(spark, CRASHES_SCHEMA, crashes + dirty_rows), table(
        spark, CAMERA_DAYS_SCHEMA, 2 * camera_days
    )
    inner, outer = (
        estimate_enforcement_effect(*inputs, START).orderBy("outer_m").collect()
    )

    numerator = denominator = 0.0
    for active_days, inner_counts in sites:
        active_share = (
            sum(control_counts[d] for d in active_days) / control_counts.total()
        )
        numerator += sum(inner_counts[d] for d in active_days) * (1 - active_share)
        denominator += (
            sum(inner_counts[d] for d in range(150) if d not in active_days)
            * active_share
        )
    assert (inner.outer_m, inner.camera_sites) == (200, 20)
    assert inner.crash_ratio == pytest.approx(numerator / denominator)
    assert 0.43 < inner.ratio_low < 0.5 < inner.ratio_high < 0.57
    assert 0.87 < outer.ratio_low < 1 < outer.ratio_high < 1.15


def test_invalid_coordinates_do_not_drop_active_days(spark):
    rows = [
        ("a", "7", "3"),
        ("a", "7", "3"),
        ("a", "3", "7"),
        ("a", "junk", None),
        ("a", "0", "0"),
    ]
    rows += [
        ("a", "", ""),
        (None, "7", "3"),
        ("", "8", "4"),
        ("", "0", "0"),
        ("lost", None, None),
    ]
    dated_rows = [
        (camera_id, START + dt.timedelta(n), *coords)
        for n, (camera_id, *coords) in enumerate(rows)
    ]
    site_days_df = get_active_site_days(
        table(spark, CAMERA_DAYS_SCHEMA, [*dated_rows, ("a", None, "7", "3")])
    )
    expected = [(7.0, 3.0, day(f"2023-01-0{n}")) for n in range(1, 8)]
    assert_same_rows(
        site_days_df.select("site.*", "date_r"),
        [*expected, (8.0, 4.0, day("2023-01-08"))],
    )


def test_too_few_crashes_return_counts_with_null_ratio(spark):
    crashes_df = table(spark, CRASHES_SCHEMA, [(START, "7", "3")])
    camera_days_df = table(spark, CAMERA_DAYS_SCHEMA, [("a", START, "7", "3")])
    effects_df = estimate_enforcement_effect(crashes_df, camera_days_df, START)
    assert_same_rows(effects_df, [(200.0, 1, 1, 0, None, None, None)])


def test_study_region_cameras_reduce_crashes_only_in_inner_band(spark, data_dir):
    effects_df = safety.estimate_enforcement_effect(
        spark, data_dir.replace("sf0.01", "sf0.1")
    )
    inner, outer = effects_df.orderBy("outer_m").collect()
    assert inner.ratio_high < 1
    assert outer.ratio_low < 1 < outer.ratio_high
