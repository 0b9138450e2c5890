"""Test nearest neighbours and proximity edges against brute-force pairwise distances."""

import itertools
import math
from random import Random

import pytest

from tablon.operators.neighbours import add_nearest_neighbours
from tablon.operators.proximity import LARGE_PAIR_COUNT, build_proximity_edges
from tests.support.brute_force import components
from tests.support.rows import collect_sorted_tuples

SCHEMA = "id bigint, kind string, size int, lat double, lng double"
# A city, the antimeridian, the North Pole and the equator.
CENTRES = ((40.4, -3.7), (-17.0, 180.0), (90.0, 0.0), (0.0, 90.0))


def generate_points(count: int, spreads: list[float]) -> list[tuple]:
    """Generate points around CENTRES, each within a randomly chosen spread in degrees."""
    rng = Random(count)
    points = []
    for point_id in rng.sample(range(10 * count), count):
        (lat, lng), spread = rng.choice(CENTRES), rng.choice(spreads)
        lng_offset = (
            rng.uniform(-180, 180) if lat == 90 else rng.uniform(-spread, spread)
        )
        position = lat - rng.uniform(0, spread), (lng + lng_offset + 180) % 360 - 180
        points.append((point_id, rng.choice("aab"), rng.randint(50, 62), *position))
    return points


def haversine_metres(point_a: tuple, point_b: tuple) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*point_a[3:], *point_b[3:]))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_a - lng_b) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lng_term))
    )


def assert_nearest_are_exact(
    spark, points: list[tuple], k: int, radius_m: int, **options
) -> None:
    expected = []
    for point in sorted(points):
        candidates = [
            other for other in points if other[1] == point[1] and other != point
        ]
        ranked = sorted(
            (math.floor(haversine_metres(point, other) + 0.5), other[0])
            for other in candidates
        )
        nearest = [entry for entry in ranked[:k] if entry[0] <= radius_m]
        expected.append(
            (
                point[0],
                [distance for distance, _ in nearest],
                [neighbour_id for _, neighbour_id in nearest],
            )
        )
    result_df = add_nearest_neighbours(
        spark.createDataFrame(points, SCHEMA),
        "id",
        ["kind"],
        "size",
        k,
        radius_m,
        **options,
    )
    assert (
        collect_sorted_tuples(
            result_df.selectExpr("id", "nearest.metres", "nearest.id AS others")
        )
        == expected
    )


@pytest.mark.parametrize(("k", "radius_m"), [(5, 1000), (1, 0), (12, 40)])
def test_nearest_neighbours_are_exact_at_any_density(spark, k, radius_m):
    assert_nearest_are_exact(
        spark, generate_points(700, [0.0, 0.00001, 0.001, 0.05]), k, radius_m
    )


def test_nearest_neighbours_are_exact_in_dense_clusters(spark):
    # With monotonic IDs along a line, the smallest IDs within a given distance lie right at its boundary.
    collinear_points = [(-i, "a", 50, 10 + i * 3.1e-8, 20.0) for i in range(1, 600)]
    assert_nearest_are_exact(
        spark,
        collinear_points + generate_points(1000, [0.0, 0.000003, 0.00001, 0.001]),
        3,
        1000,
        sites_per_cell=8,
    )


@pytest.mark.parametrize(
    ("radius_m", "size_gap", "many_pairs"), [(30, 2, 20), (60, 0, LARGE_PAIR_COUNT)]
)
def test_proximity_components_match_brute_force(spark, radius_m, size_gap, many_pairs):
    points = generate_points(1200, [0.0, 0.002, 0.003, 0.004])
    brute_force_edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if a[1] == b[1]
        and abs(a[2] - b[2]) <= size_gap
        and haversine_metres(a, b) <= radius_m
    ]
    points_df = spark.createDataFrame(points, SCHEMA)
    edges = collect_sorted_tuples(
        build_proximity_edges(
            points_df, "id", ["kind"], "size", radius_m, size_gap, many_pairs
        )
    )
    assert components([(src, dst) for src, dst in edges if src != dst]) == components(
        brute_force_edges
    )


def test_edge_count_is_linear_for_colocated_points(spark):
    colocated_points = [
        (i, "a", 50 + i % 3, 40.4 + i * 1e-9, -3.7) for i in range(3000)
    ]
    assert (
        build_proximity_edges(
            spark.createDataFrame(colocated_points, SCHEMA),
            "id",
            ["kind"],
            "size",
            30,
            2,
        ).count()
        < 3010
    )
