"""Test point-in-polygon, area, distance and geometry repair against exact brute-force results."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest

from kerbline.operators.containment import PolygonIndex
from kerbline.operators.polygons import as_layer, compute_polygon_area
from kerbline.operators.proximity import (
    find_nearest_border,
    find_nearest_site,
    join_sites_within_radius,
)
from kerbline.plans.zones import repair_zone_geometry, validate_zone_geometry
from tests.brute_force import contains, find_containing_polygon, great_circle_metres
from tests.builders import TOWN_POLYGONS, box, polygons, table
from tests.compare import assert_same_rows, rows_of

POINT_SCHEMA = "longitude double, latitude double"
SITE_SCHEMA = "site_longitude double, site_latitude double, site int"

BOW_TIE = [[1, 1], [5, 5], [5, 1], [1, 5], [1, 1]]
PENTAGRAM = [[3, 1], [5, 8], [7, 1], [1, 5.5], [9, 5.5], [3, 1]]


def locate(spark, layer: list[tuple], points) -> list[tuple]:
    index = PolygonIndex(polygons(spark, layer))
    return rows_of(index.locate(table(spark, POINT_SCHEMA, points), seq="seq"))


def test_locate_handles_holes_boundaries_and_overlaps(spark, either_scale):
    expected = {
        (1.5, 1.5): "ALPHA",
        (2.5, 2.5): None,  # in a hole
        (2, 2.5): None,  # on a hole's edge
        (5, 3): None,  # on a shared edge
        (1, 1): None,  # on a vertex
        (7, 3): "BETA",
        (4.5, 4.5): "ALPHA",  # matches the first of two overlapping polygons
        (5, 4.5): "GAMMA",  # on two polygons' edges, inside a third
        (12.5, 1.5): "DELTA",  # in the second exterior ring of a multipolygon
        (11.5, 1.5): None,
        (3, 10): None,  # in a concavity
        (2, 9): "EPSILON",  # same latitude as a vertex
        (4, 10): None,  # on a diagonal edge
        (0, 13): None,  # inside, but a zero coordinate is treated as missing
        (0.5, 13): "ZETA",
        (20, 20): None,
        (1e300, -1e300): None,
    }
    actual = locate(spark, TOWN_POLYGONS, [*expected, *expected])
    assert len(actual) == 2 * len(expected)
    assert {(x, y): name for x, y, _, name in actual} == expected


@pytest.fixture(scope="module", params=range(3))
def tangle(request):
    """Return a random polygon layer and points labelled with their containing polygon.

    Integer vertices ensure that many points fall on edges and grid lines.
    """
    rng = random.Random(request.param)

    def make_random_ring(x: int, y: int) -> list:
        return [
            [x + rng.randint(-8, 8), y + rng.randint(-8, 8)]
            for _ in range(rng.randint(1, 25))
        ]

    centres = [(rng.randint(-12, 12), rng.randint(-12, 12)) for _ in range(8)]
    layer = [
        (None, [make_random_ring(x, y) for _ in range(rng.randint(1, 3))])
        for x, y in centres
    ]
    points = [(x / 2, y / 2) for x, y in product(range(-40, 41), repeat=2)]
    return layer, [
        (x, y, find_containing_polygon(layer, x, y), None) for x, y in points
    ]


def test_locate_matches_brute_force_on_self_intersecting_polygons(
    spark, either_scale, tangle
):
    layer, expected = tangle
    assert_same_rows(locate(spark, layer, [row[:2] for row in expected]), expected)


def test_locate_handles_widely_varying_polygon_sizes(spark, either_scale):
    layer = [(f"dot {i}", [box(i, 1, i + 1e-6, 1 + 1e-6)]) for i in range(1, 6)]
    layer += [
        ("spike", [[[7, 1], [7.001, 1], [999, 2]]]),
        ("world", [box(-1e9, -1e9, 1e9, 1e9)]),
    ]
    points = [(3 + 5e-7, 1 + 5e-7), (7.0009, 1 + 1e-7), (3, 1), (-170, 80), (2e9, 1)]
    names = {(x, y): name for x, y, _, name in locate(spark, layer, points)}
    assert [names[point] for point in points] == [
        "dot 3",
        "spike",
        "world",
        "world",
        None,
    ]


def test_locate_handles_many_overlapping_polygons(spark):
    rng = random.Random(1)
    corners = [(1 + rng.random(), 1 + rng.random()) for _ in range(150)]
    layer = [(None, [[[x, y], [x + 1, y], [x, y + 1]]]) for x, y in corners * 2]
    points = [(1 + 2 * rng.random(), 1 + 2 * rng.random()) for _ in range(300)]
    expected = [(x, y, find_containing_polygon(layer, x, y), None) for x, y in points]
    assert_same_rows(locate(spark, layer, points), expected)


def test_malformed_polygons_contain_no_points(spark, either_scale):
    square = box(1, 1, 5, 5)
    malformed = [None, [], [[]], [square, None], [[*square, None]], [[*square, [1]]]]
    malformed += [
        [[*square, [None, 1]]],
        [[*square, [math.nan, 1]]],
        [[*square, [1, math.inf]]],
    ]
    layer = [("broken", rings) for rings in malformed]
    assert locate(spark, layer, [(3, 3)]) == [(3, 3, None, None)]
    assert locate(spark, [], [(3, 3)]) == [(3, 3, None, None)]
    assert locate(spark, [*layer, (None, [square])], [(3, 3)]) == [
        (3, 3, len(layer), None)
    ]


def test_area_follows_even_odd_rule(spark):
    expected = [
        ([box(1, 1, 5, 5)], 16),
        ([box(2, 2, 3, 3), box(1, 1, 5, 5)[::-1]], 15),
        ([box(-4, -4, 4, 4), box(-2, -2, 2, 2), box(-0.0, -0.0, 1, 1)], 49),
        ([box(1, 1, 3, 3), box(2, 2, 4, 4)], 6),
        ([box(1, 1, 5, 5), [[1, 1], [3, 2], [2, 3]]], 14.5),
        ([BOW_TIE], 8),
        ([box(1, 1, 2, 2), box(1, 1, 2, 2)], 0),
    ]
    layer = as_layer(polygons(spark, [(None, rings) for rings, _ in expected]))
    areas = [area for _, area in sorted(rows_of(compute_polygon_area(layer)))]
    assert areas == pytest.approx([area for _, area in expected])


def test_area_of_ring_with_many_vertices(spark):
    vertex_count = 60_000
    angles = (2 * math.pi * i / vertex_count for i in range(vertex_count))
    ring = [[3 + math.cos(angle), 3 + math.sin(angle)] for angle in angles]
    ((_, area),) = rows_of(
        compute_polygon_area(as_layer(polygons(spark, [(None, [ring])])))
    )
    assert area == pytest.approx(
        vertex_count / 2 * math.sin(2 * math.pi / vertex_count), rel=1e-10
    )


def test_nearest_border(spark, either_scale):
    points_df = table(
        spark, POINT_SCHEMA, [(5, 3), (2.5, 2.25), (9.3, 0.6), (20, 20), (9.4, 0.5)]
    )
    nearest_df = find_nearest_border(
        points_df, as_layer(polygons(spark, TOWN_POLYGONS)), radius=0.6, tie=1e-10
    )
    expected = [(5.0, 3.0, 0, "ALPHA", 0.0), (2.5, 2.25, 0, "ALPHA", 0.25)]
    assert_same_rows(nearest_df, [*expected, (9.3, 0.6, 1, "BETA", 0.5)])


def make_random_points(rng: random.Random, count: int, spread: float) -> list[tuple]:
    """Generate random points in a town, across the antimeridian and around the North Pole."""

    def jitter(value: float) -> float:
        return value + rng.uniform(-spread, spread)

    town_points = [(jitter(-64.5), jitter(40.5)) for _ in range(count)]
    antimeridian_points = [
        ((jitter(180) + 180) % 360 - 180, jitter(-17)) for _ in range(count // 4)
    ]
    polar_points = [
        (rng.uniform(-180, 180), 90 - abs(jitter(0))) for _ in range(count // 4)
    ]
    return town_points + antimeridian_points + polar_points


@pytest.mark.parametrize("site_count, site_spread", [(20, 0.02), (1600, 0.002)])
def test_nearest_site_matches_brute_force(spark, either_scale, site_count, site_spread):
    rng = random.Random(site_count)
    points = make_random_points(rng, 200, 0.02)
    sites = make_random_points(rng, site_count, site_spread) * 2
    nearest_df = find_nearest_site(
        table(
            spark,
            f"{POINT_SCHEMA}, point int",
            [(*point, i) for i, point in enumerate(points)],
        ),
        table(spark, SITE_SCHEMA, [(*site, i) for i, site in enumerate(sites)]),
        "point",
        "site",
        radius_m=1000,
        tie_m=1e-6,
    )
    nearest_by_point = {
        p: min((great_circle_metres(p, site), i) for i, site in enumerate(sites))
        for p in points
    }
    expected = {
        p: (i, pytest.approx(d)) for p, (d, i) in nearest_by_point.items() if d <= 1000
    }
    assert 0 < len(expected) < len(points)
    assert {points[n]: (i, d) for n, i, d in rows_of(nearest_df)} == expected


def test_radius_join_matches_brute_force(spark, either_scale):
    rng = random.Random(2)
    points = make_random_points(rng, 200, 0.005)
    sites = make_random_points(rng, 40, 0.005)
    sites_df = table(spark, SITE_SCHEMA, [(*site, i) for i, site in enumerate(sites)])
    joined_df = join_sites_within_radius(
        table(spark, POINT_SCHEMA, points), sites_df, 200
    )
    expected = [
        (*p, i)
        for p in points
        for i, site in enumerate(sites)
        if great_circle_metres(p, site) <= 200
    ]
    assert_same_rows(joined_df.select("longitude", "latitude", "site"), expected)


ZONES = [
    ("", "sound", [box(1, 1, 5, 5), box(2, 2, 3, 3)]),
    ("", "sound", [box(1, 1, 3, 3), box(3, 3, 5, 5)]),
    ("no_geometry", "unusable", None),
    ("no_geometry", "unusable", []),
    ("no_geometry", "repaired", [[[1, 1], [5, 1], None, [5], [5, 5], [1, 1]], None]),
    ("unclosed", "repaired", [box(1, 1, 5, 5)[:-1]]),
    ("too_few_vertices,unclosed", "repaired", [[[1, 1], [5, 1], [5, 5]]]),
    ("too_few_vertices", "repaired", [box(1, 1, 5, 5), []]),
    ("flat,too_few_vertices", "widened", [[[1, 1], [5, 5], [1, 1]]]),
    ("flat", "widened", [[[1, 1], [2, 2], [5, 5], [1, 1]]]),
    ("out_of_range", "repaired", [[[1, 1], [5, 1], [999, 3], [5, 5], [1, 1]]]),
    ("out_of_range", "unusable", [box(1, 91, 2, 92)]),
    ("self_crossing", "repaired", [BOW_TIE]),
    ("self_crossing", "repaired", [PENTAGRAM]),
    ("self_crossing", "repaired", [box(1, 1, 4, 4), box(3, 3, 6, 6)]),
    ("self_crossing,unclosed", "repaired", [[[5, 5], [5, 1], [1, 5], [1, 1]]]),
]


@pytest.fixture(scope="module")
def zones(spark):
    layer_df = polygons(spark, [(None, rings) for _, _, rings in ZONES])
    return layer_df.toDF("zone_seq", "zone_name", "rings")


def test_zone_validation_reports_geometry_errors(zones):
    zone_errors = [
        (i, error) for i, zone in enumerate(ZONES) for error in zone[0].split(",")
    ]
    expected = [(i, error) for i, error in zone_errors if error not in ("", "flat")]
    assert_same_rows(validate_zone_geometry(zones), expected)


def test_repaired_zones_are_valid_and_preserve_containment(zones):
    repaired_df = repair_zone_geometry(zones)
    assert validate_zone_geometry(repaired_df.filter("status != 'unusable'")).isEmpty()
    sample_points = [
        (x / 3 + 0.01, y / 3 + 0.023) for x, y in product(range(30), repeat=2)
    ]
    assert repaired_df.count() == len(ZONES)
    for seq, _, status, errors, rings in rows_of(repaired_df):
        assert (errors, status) == ZONES[seq][:2]
        original_rings = ZONES[seq][2]
        if status == "sound":
            assert rings == original_rings
        elif status == "widened":
            assert contains(rings, 3, 3) and not contains(rings, 3, 3.001)
        elif status == "repaired" and errors not in ("no_geometry", "out_of_range"):
            assert all(
                contains(rings, *p) == contains(original_rings, *p)
                for p in sample_points
            )


def test_repaired_street_zones_are_valid(spark, data_dir):
    repaired_df = repair_zone_geometry(
        spark.read.parquet(f"{data_dir}/street_zones.parquet")
    )
    assert not repaired_df.filter("status = 'repaired'").isEmpty()
    assert validate_zone_geometry(repaired_df.filter("status != 'unusable'")).isEmpty()
