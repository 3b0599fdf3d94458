"""Test the grid and proximity operators against brute-force implementations."""

import math
import random
from itertools import product

import pytest

from roadtoll.analyses.schools import compute_school_proximity
from roadtoll.operators.grid import find_connected_components
from roadtoll.operators.proximity import find_neighbours_within
from roadtoll.schemas import SCHOOLS
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import make_df


def flood_fill(cells: set) -> list[tuple]:
    unvisited, components = set(cells), []
    while unvisited:
        component = [unvisited.pop()]
        for row, column in component:
            neighbours = {
                (row + dy, column + dx) for dy, dx in product((-1, 0, 1), repeat=2)
            } & unvisited
            unvisited -= neighbours
            component += neighbours
        components.append((*min(component), len(component)))
    return sorted(components)


def _generate_random_cells() -> set:
    rng = random.Random(3)
    return {
        cell
        for cell in product(range(-140, 140), range(1980, 2120))
        if rng.random() < 0.4
    }


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param(_generate_random_cells(), id="scattered over tile borders"),
        pytest.param(
            {
                (step, -2 * step + offset)
                for step in range(-9000, 9001)
                for offset in (0, 1)
            },
            id="long chain",
        ),
        pytest.param(
            {(-1, -1), (0, 0), (-1, 128), (0, 127), (5, 5), (5, 7)},
            id="touching only at tile corners",
        ),
        pytest.param(
            {*product(range(300), (0, 4)), (300, 1), (301, 2), (300, 3)},
            id="joined in another tile",
        ),
        pytest.param(set(), id="none"),
    ],
)
def test_connected_components_match_flood_fill(spark, cells):
    grid_df = make_df(
        spark, "y int, x int, size bigint", ((*cell, 1) for cell in cells)
    )
    assert collect_sorted_rows(
        find_connected_components(grid_df, ["y", "x"], ["size"])
    ) == flood_fill(cells)


def haversine_metres(point_a: tuple, point_b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, position) for position in (point_a, point_b)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


@pytest.mark.parametrize(
    "leaf_size", [10_000, 25], ids=["sparse cells", "crowded cells"]
)
def test_radius_search_matches_brute_force(spark, leaf_size):
    rng = random.Random(5)

    def generate_nearby_point(
        latitude: float, longitude: float, jitter: float
    ) -> tuple:
        wrapped_longitude = (longitude + rng.uniform(-jitter, jitter) + 180) % 360 - 180
        return (
            latitude + rng.uniform(-jitter, jitter),
            wrapped_longitude,
            rng.randrange(-2000, 2000),
        )

    points = [generate_nearby_point(48.85, 2.35, 0.004) for _ in range(900)] + [
        generate_nearby_point(48.851, 2.351, 0) for _ in range(300)
    ]
    points += [(48.85, 2.35, 7)] * 200 + [
        generate_nearby_point(-20.0, 180.0, 0.002) for _ in range(100)
    ]
    points += [
        (90 - rng.uniform(0, 0.003), rng.uniform(-180, 180), day) for day in range(100)
    ]
    probes = [
        (probe_id, lat, lon, day - 1825, day - 1)
        for probe_id, (lat, lon, day) in enumerate(points[::4])
    ]

    expected = []
    for probe_id, latitude, longitude, first_day, last_day in probes:
        candidates = (
            (haversine_metres((latitude, longitude), position), day)
            for *position, day in points
            if first_day <= day <= last_day
        )
        matches = [(distance, day) for distance, day in candidates if distance <= 250]
        if matches:
            expected.append(
                (
                    probe_id,
                    len(matches),
                    max(day for _, day in matches),
                    min(matches)[0],
                )
            )

    neighbours_df = find_neighbours_within(
        make_df(
            spark,
            "probe_id int, latitude double, longitude double, first_day int, last_day int",
            probes,
        ),
        make_df(spark, "latitude double, longitude double, day int", points),
        radius_m=250,
        leaf_size=leaf_size,
    )
    assert_same_rows(collect_sorted_rows(neighbours_df), expected)


def test_school_proximity(spark):
    degrees_per_metre = 180 / (math.pi * 6_371_000)
    positions = {
        "at the gate": (45.0, 5.0),
        "just inside": (45 - 499.9 * degrees_per_metre, 5.0),
        "just outside": (45 - 500.1 * degrees_per_metre, 5.0),
        "placeholder": (0.0, 0.0),
        "unlocated": (None, 5.0),
    }
    accident_rows = ((num_acc, *position) for num_acc, position in positions.items())
    accidents_df = make_df(
        spark, "num_acc string, latitude double, longitude double", accident_rows
    )
    school_rows = [
        (4, 45.0, 5.0),
        (3, 45.0, 5.0),
        (2, 45.001, 5.0),
        (1, 0.0, 0.0),
        (0, None, None),
    ]
    assert_same_rows(
        collect_sorted_rows(
            compute_school_proximity(
                accidents_df, make_df(spark, SCHOOLS, school_rows)
            ).drop("latitude", "longitude")
        ),
        [
            ("at the gate", True, True, 3, 3, 0.0),
            ("just inside", True, True, 2, 3, 499.9),
            ("just outside", True, False, 0, None, None),
            ("placeholder", False, False, 0, None, None),
            ("unlocated", False, False, 0, None, None),
        ],
    )
