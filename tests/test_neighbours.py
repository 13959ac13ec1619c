import random

import numpy as np
import pytest

from meteomart.operators.neighbours import nearest_locations
from meteomart.schema import LOCATION_SCHEMA
from tests.builders import override_settings, table, collect_sorted_tuples


def brute_force_neighbours(places, k):
    names = [name for name, _, _ in places]
    lat, lon = np.radians([[place[1:] for place in places]]).reshape(-1, 2).T
    rows = []
    for index, name in enumerate(names):
        sin_half_dlat = np.sin((lat - lat[index]) / 2)
        sin_half_dlon = np.sin((lon - lon[index]) / 2)
        haversine = np.clip(
            sin_half_dlat**2 + np.cos(lat) * np.cos(lat[index]) * sin_half_dlon**2, 0, 1
        )
        distances = np.round(2 * 6371 * np.arcsin(np.sqrt(haversine)), 3)
        candidates = sorted(
            pair for pair in zip(distances.tolist(), names) if pair[1] != name
        )
        rows += [
            (name, rank, neighbour, distance_km)
            for rank, (distance_km, neighbour) in enumerate(candidates[:k], 1)
        ]
    return sorted(rows)


def generate_cluster(rng, lat, lon, stddev, size, decimals=4):
    return [
        (
            round(max(-90, min(90, rng.gauss(lat, stddev))), decimals),
            round(rng.gauss(lon, stddev), decimals),
        )
        for _ in range(size)
    ]


LAYOUTS = {
    "nobody": lambda rng: [],
    "alone": lambda rng: [(10, 106)],
    "antipodes": lambda rng: [(0, 0), (0, 180), (90, 0)],
    "whole globe": lambda rng: [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(400)
    ],
    "cities and islands": lambda rng: [
        *generate_cluster(rng, 21, 105.8, 0.001, 300),
        *generate_cluster(rng, 10.8, 106.7, 0.3, 200),
        *generate_cluster(rng, -30, -20, 40, 6),
    ],
    "shared points": lambda rng: [(10, 106)] * 150
    + [(10, 106.0001)] * 3
    + [(11, 106)] * 2
    + [(9, 106)],
    "ties on a grid": lambda rng: [
        (lat / 100, lon / 100) for lat in range(-6, 7) for lon in range(-6, 7)
    ],
    "closer than a metre": lambda rng: generate_cluster(
        rng, 16, 108, 0.00001, 120, decimals=8
    ),
    "crowds": lambda rng: [
        *generate_cluster(rng, 16, 108, 0.00001, 400, decimals=9),
        *((90, rng.uniform(-180, 180)) for _ in range(150)),
        *((89.99999, lon) for lon in range(0, 360, 4)),
    ],
    "date line": lambda rng: [
        (lat, (lon + 180) % 360 - 180)
        for lat, lon in generate_cluster(rng, 0, 180, 0.01, 150)
    ],
    "poles": lambda rng: [
        (rng.choice([90, 89.9999, -90, -89.99]), round(rng.uniform(-180, 360), 4))
        for _ in range(150)
    ],
}


def generate_places(layout):
    rng = random.Random(layout)
    points = LAYOUTS[layout](rng)
    names = [
        f"{rng.choice('AaĐ～😀')}{number}"
        for number in rng.sample(range(len(points)), len(points))
    ]
    return [(name, float(lat), float(lon)) for name, (lat, lon) in zip(names, points)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_nearest_locations_matches_brute_force(spark, layout):
    places = generate_places(layout)
    # Disable AQE coalescing, which would collapse these small inputs into a single partition.
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_tuples(
            nearest_locations(table(spark, LOCATION_SCHEMA, places))
        ) == brute_force_neighbours(places, 3)


@pytest.mark.parametrize("count", [1, 8])
def test_neighbour_count_is_configurable(spark, count):
    places = generate_places("cities and islands")
    assert collect_sorted_tuples(
        nearest_locations(table(spark, LOCATION_SCHEMA, places), count)
    ) == brute_force_neighbours(places, count)


def test_excludes_places_with_null_or_non_finite_coordinates(spark):
    places = [
        ("A", 0.0, 0.0),
        ("B", 0.0, 1.0),
        ("C", None, 0.0),
        ("D", 0.0, float("nan")),
        ("E", float("inf"), 0.0),
    ]
    assert collect_sorted_tuples(
        nearest_locations(table(spark, LOCATION_SCHEMA, places))
    ) == [
        ("A", 1, "B", 111.195),
        ("B", 1, "A", 111.195),
    ]
