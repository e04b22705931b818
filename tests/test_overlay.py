"""Unions, overlaps and neighbours of hand-drawn shapes, and areas against a count of small cells."""

import math
import random

import numpy as np
import pytest

from meterline.functions.location import ZoneMap
from meterline.functions.overlay import EXACT, TOUCH, Overlay
from meterline.operators import geometry

RECORDS = "record_no long, LocationID int, coordinates array<array<array<array<double>>>>"


def box(x, y, w, h, *holes, points=1, back=False):
    corners = [(x, y), (x + w, y), (x + w, y + h), (x, y + h)]
    ring = [[a[0] + (b[0] - a[0]) * k / points, a[1] + (b[1] - a[1]) * k / points] for a, b in zip(corners, corners[1:] + corners[:1]) for k in range(points)]
    ring = [[float(v) for v in p] for p in ring + ring[:1]]
    return [[ring[::-1] if back else ring, *(hole[0][0] for hole in holes)]]


def table(spark, zones):
    rows = [(i, zone, shape) for i, (zone, shape) in enumerate((z, s) for z, shapes in zones.items() for s in shapes)]
    return spark.createDataFrame(rows, RECORDS)


def test_union_report(spark):
    hole = box(1, 1, 1, 1)
    zones = {
        1: [box(0, 0, 2, 2), box(1, 1, 2, 2, back=True)],  # overlapping
        2: [box(0, 0, 2, 2), box(0, 0, 2, 2, points=3), box(0, 0, 2, 2)],  # the same ground, drawn again
        3: [box(0, 0, 2, 2), box(2, 2, 2, 2)],  # a common corner parts them
        4: [box(0, 0, 4, 4, hole), box(4, 0, 1, 4, points=2)],  # a shared edge and a hole
        5: [box(0, 0, 4, 4, hole), hole],  # the hole is filled
        6: [box(0, 0, 3, 1), box(0, 2, 3, 1), box(0, 0, 1, 3), box(2, 0, 1, 3)],  # four bars around a court
        7: [box(0, 0, 4, 4), hole],  # one within the other
        8: [box(0, 0, 1, 1), box(5, 0, 1, 1), None],
        9: [None],
    }
    found = {r.location_id: tuple(r)[1:] for r in geometry.union_report(geometry.zone_unions(table(spark, zones))).collect()}
    assert found == {
        1: (1, 0, 12, 7), 2: (1, 0, 8, 4), 3: (2, 0, 16, 8), 4: (1, 1, 22, 19), 5: (1, 0, 16, 16),
        6: (1, 1, 16, 8), 7: (1, 0, 16, 16), 8: (2, 0, 8, 2),
    }


def test_overlaps(spark):
    hole = box(10, 10, 10, 10)
    zones = {
        1: [box(0, 0, 50, 50), box(49.95, 0, 50, 50)],  # a strip
        2: [box(0, 0, 50, 50), box(50, 0, 50, 50), box(50, 50, 9, 9)],  # touching
        3: [box(0, 0, 50, 50), box(0, 0, 50, 50, points=7, back=True), box(0, 0, 50.001, 50)],  # the same ground
        4: [box(0, 0, 50, 50, hole), hole],  # fills the hole
        5: [box(0, 0, 50, 50, hole), box(5, 5, 10, 10), box(0, 0, 1, 1)],
        6: [box(0, 0, 50, 50), box(10, 10, 30, 30), box(10, 10, 30, 30)],  # within, submitted twice
        7: [box(0, 0, 50, 50), box(49.99, 0, 50, 50)],  # half a square foot
        8: [box(0, 0, 5, 5)],
        9: [None],
    }
    found = {r.location_id: (r.records, r.overlaps, round(r.overlap_area, 6)) for r in geometry.zone_overlaps(table(spark, zones)).collect()}
    assert found == {
        1: (2, True, 2.5), 2: (3, False, 0), 3: (3, False, 0), 4: (2, False, 0), 5: (3, True, 75), 6: (3, True, 900), 7: (2, False, 0), 8: (1, False, 0)
    }


@pytest.mark.parametrize("seed", range(6))
def test_areas_of_slanted_shapes(seed):
    """Union and overlaps of stars against a count of the grid points inside."""
    random.seed(seed)

    def star():
        x, y, n = random.uniform(30, 70), random.uniform(30, 70), random.randrange(3, 12)
        turns = sorted(random.uniform(0, 2 * math.pi) for _ in range(n))
        if max(b - a for a, b in zip(turns, turns[1:] + [turns[0] + 2 * math.pi])) > 3:
            return star()
        return [[x + far * math.cos(t), y + far * math.sin(t)] for t in turns for far in [random.uniform(9, 30)]]

    stars = [star() for _ in range(4)]
    within = lambda x, y, ring: sum((a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in zip(ring, ring[1:] + ring[:1])) % 2
    grid = [[within(i / 3, j / 3, s) for s in stars] for i in range(301) for j in range(301)]
    found = Overlay([[[s + s[:1]]] for s in stars], EXACT)
    assert abs(found.area(found.left.any(1), found.right.any(1)) - sum(map(any, grid)) / 9) < 15
    both = found.area(found.left[:, :2].all(1), found.right[:, :2].all(1))
    assert abs(both - sum(a and b for a, b, *_ in grid) / 9) < 8
    parts = Overlay([[[s + s[:1]]] for s in stars], TOUCH).outline()
    signed = lambda ring: sum(a[0] * b[1] - a[1] * b[0] for a, b in zip(ring, ring[1:])) / 2
    assert math.isclose(sum(signed(ring) for part in parts for ring in part), found.area(found.left.any(1), found.right.any(1)), rel_tol=1e-4)


def test_hotspots_on_a_grid(spark):
    """Nine zones in a square, one of them in two records; corners don't make neighbours."""
    zones = {3 * i + j: [box(10 * i, 10 * j, 10, 10, points=1 + i)] for i in range(3) for j in range(3)}
    zones[4] = [box(10, 10, 5, 10), box(15, 10, 5, 10), box(15, 10, 5, 10)]
    trips = [(4, 8)] * 6 + [(1, 8)] * 3 + [(0, 8)] + [(77, 8), (None, 8)] + [(i, 9) for i in range(9)]
    trips = spark.createDataFrame(trips, "pu_location_id int, pickup_hour int")
    found = {(r.location_id, r.pickup_hour): (r.trips, r.neighbours, r.gi_star) for r in geometry.zone_hotspots(trips, table(spark, zones)).collect()}
    assert len(found) == 9 * 24 and found[0, 0] == (0, 2, None) and found[5, 9] == (1, 3, None)
    mean, spread = 10 / 9, math.sqrt((36 + 9 + 1) / 9 - (10 / 9) ** 2)
    for zone, around, k in ((4, 9, 5), (0, 4, 3), (8, 0, 3), (1, 10, 4)):
        trips_there, neighbours, score = found[zone, 8]
        assert neighbours == k - 1
        assert math.isclose(score, (around - mean * k) / (spread * math.sqrt((9 * k - k * k) / 8)))


def test_only_points_near_borders_are_compared_with_edges(spark, monkeypatch):
    slanted = [[[[300.0, 20.0], [380.0, 90.0], [310.0, 160.0], [300.0, 20.0]]]]
    shapes = {7: [box(0, 0, 100, 100, box(40, 40, 20, 20))], 3: [box(90, 0, 60, 100, back=True)], 5: [box(150, 0, 50, 80, points=4)], 9: [slanted]}
    zones = ZoneMap(table(spark, shapes))
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.uniform(-20, 400, (20_000, 2)), draw.integers(-2, 40, (2_000, 2)) * 10.0, [[1e300, -1e300]]])
    expected, compared = zones.compared(points), []
    monkeypatch.setattr(zones, "compared", lambda some, plain=zones.compared: compared.append(len(some)) or plain(some))
    assert (zones.zones(points) == expected).all() and set(expected) == {0, 3, 5, 7, 9}
    assert sum(compared) < len(points) / 3
