"""Projection round trip and polygon measures against plain-Python shoelace sums."""

import math

from pyspark.sql import functions as F

from meterline.functions import projection
from meterline.functions.polygons import with_measures


def test_inverse_projection_round_trip(spark):
    points = [(-74.0, 40.7), (-73.75, 40.55), (-74.25, 40.9), (-73.9, 40.45)]
    feet = [projection.forward(lon, lat) for lon, lat in points]
    df = spark.createDataFrame(feet, "x double, y double")
    lon, lat = projection.inverse(F.col("x"), F.col("y"))
    got = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    for (want_lon, want_lat), r in zip(points, got):
        assert math.isclose(r.lon, want_lon, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(r.lat, want_lat, rel_tol=1e-12, abs_tol=1e-9)
    origin = spark.createDataFrame([(projection.FALSE_EASTING_M / projection.US_SURVEY_FOOT_M, 0.0)], "x double, y double")
    lon0, lat0 = projection.inverse(F.col("x"), F.col("y"))
    r = origin.select(lon0, lat0).first()
    assert math.isclose(r[0], -74.0, abs_tol=1e-9) and math.isclose(r[1], 40 + 10 / 60, abs_tol=1e-9)


def shoelace(geom):
    area = mx = my = 0.0
    for poly in geom:
        for j, ring in enumerate(poly):
            a = cx = cy = 0.0
            for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
                c = x0 * y1 - x1 * y0
                a += c
                cx += (x0 + x1) * c
                cy += (y0 + y1) * c
            s = (1 if a > 0 else -1) * (1 if j == 0 else -1)
            area += s * a / 2
            mx += s * cx / 6
            my += s * cy / 6
    return area, mx / area, my / area


def test_area_and_centroid_with_hole_and_island_any_orientation(spark):
    outer = [[0.0, 0.0], [4.0, 0.0], [4.0, 3.0], [0.0, 3.0], [0.0, 0.0]]
    hole_cw = [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]
    island = [[6.0, 0.0], [8.0, 0.0], [6.0, 2.0], [6.0, 0.0]]
    geoms = [
        [[outer, hole_cw], [island]],
        [[outer[::-1], hole_cw[::-1]], [island[::-1]]],
        [[[[x - 74.0, y + 40.0] for x, y in outer]]],
    ]
    df = spark.createDataFrame([(i, g) for i, g in enumerate(geoms)], "id int, geometry array<array<array<array<double>>>>")
    got = {r.id: r for r in with_measures(df).collect()}
    for i, g in enumerate(geoms):
        area, cx, cy = shoelace(g)
        assert math.isclose(got[i].geom_area, area, rel_tol=1e-9)
        assert math.isclose(got[i].centroid_lon, cx, rel_tol=1e-9)
        assert math.isclose(got[i].centroid_lat, cy, rel_tol=1e-9)
    assert math.isclose(got[0].geom_area, 13.0)


def test_overlap_flags_tell_touching_from_overlapping(spark):
    from meterline.operators.geometry import zone_overlap_flags

    def square(x0, y0, w, n=1):
        # n points per edge, so a densified outline differs from a plain one only in vertex count.
        pts = []
        corners = [(x0, y0), (x0 + w, y0), (x0 + w, y0 + w), (x0, y0 + w)]
        for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1]):
            for k in range(n):
                pts.append([ax + (bx - ax) * k / n, ay + (by - ay) * k / n])
        pts.append(pts[0])
        return [[pts]]

    rows = [
        (1, 1, square(0.0, 0.0, 100.0)),
        (2, 1, square(100.0, 0.0, 100.0)),  # shares an edge with record 1
        (3, 2, square(0.0, 0.0, 100.0)),
        (4, 2, square(50.0, 50.0, 100.0)),  # partial overlap
        (5, 3, square(0.0, 0.0, 100.0)),
        (6, 3, square(0.0, 0.0, 100.0, n=5)),  # same outline, more vertices
        (7, 4, square(0.0, 0.0, 100.0)),
        (8, 4, square(25.0, 25.0, 10.0)),  # inside the other
        (9, 5, square(0.0, 0.0, 100.0)),
        (10, 5, square(0.0, 0.0, 100.0)),  # a repeated record
        (11, 6, square(0.0, 0.0, 100.0)),
        (12, 6, square(200.0, 200.0, 10.0)),  # apart
    ]
    df = spark.createDataFrame(
        [(r, z, "Polygon", g) for r, z, g in rows],
        "record_no long, LocationID int, shape_type string, coordinates array<array<array<array<double>>>>",
    )
    got = {r.location_id: (r.records, r.overlaps) for r in zone_overlap_flags(df).collect()}
    assert got == {1: (2, False), 2: (2, True), 3: (2, True), 4: (2, True), 5: (2, False), 6: (2, False)}


def test_geojson_documents_follow_the_zone_tables(spark, small):
    import json

    from meterline.operators import geometry
    from meterline.plans.warehouse import store_for

    zones = store_for(spark, small).zones
    rows = {r.location_id: r for r in geometry.zones_with_geometry(zones.listing_with_geometry()).collect()}
    doc = json.loads(geometry.zones_feature_collection(zones.listing_with_geometry()).first().document)
    assert doc["type"] == "FeatureCollection" and len(doc["features"]) == len(rows)
    for f in doc["features"]:
        p = f["properties"]
        r = rows[p["location_id"]]
        assert (p["zone"], p["borough"], p["service_zone"]) == (r.zone, r.borough, r.service_zone)
    measures = {r.location_id: r for r in geometry.zone_measures(zones.zones).collect()}
    for r in geometry.zone_geojson_features(zones.listing_with_geometry()).collect():
        g = json.loads(r.geometry)
        assert g["type"] == "MultiPolygon"
        area, cx, cy = shoelace(g["coordinates"])
        m = measures[r.location_id]
        assert math.isclose(area, m.geom_area, rel_tol=1e-6)
        assert math.isclose(cx, m.centroid_lon, rel_tol=1e-6) and math.isclose(cy, m.centroid_lat, rel_tol=1e-6)


def test_union_drops_shared_edges(spark):
    from pyspark.sql import functions as F

    from meterline.functions.overlay import united

    def box(x0, y0, x1, y1):
        return [[x0, y0], [x0, y1], [x1, y1], [x1, y0], [x0, y0]]

    split_edge = [[1.0, 0.0], [3.0, 0.0], [3.0, 2.0], [1.0, 2.0], [1.0, 1.5], [1.0, 0.4], [1.0, 0.0]]
    cases = {
        "seam": ([[[box(0.0, 0.0, 1.0, 2.0)]], [[split_edge]]], [(1, 6.0)]),
        "apart": ([[[box(0.0, 0.0, 1.0, 1.0)]], [[box(5.0, 0.0, 6.0, 1.0)]]], [(1, 1.0), (1, 1.0)]),
        "corner": ([[[box(0.0, 0.0, 1.0, 1.0)]], [[box(1.0, 1.0, 2.0, 2.0)]]], [(1, 1.0), (1, 1.0)]),
        "filled hole": ([[[box(0.0, 0.0, 4.0, 4.0), box(1.0, 1.0, 2.0, 2.0)]], [[box(1.0, 1.0, 2.0, 2.0)]]], [(1, 16.0)]),
        "hole stays": ([[[box(0.0, 0.0, 4.0, 4.0), box(1.0, 1.0, 2.0, 2.0)]], [[box(4.0, 0.0, 5.0, 4.0)]]], [(2, 19.0)]),
        "courtyard": (
            [[[[[0.0, 0.0], [3.0, 0.0], [3.0, 1.0], [1.0, 1.0], [1.0, 2.0], [3.0, 2.0], [3.0, 3.0], [0.0, 3.0], [0.0, 0.0]]]], [[box(3.0, 0.0, 4.0, 3.0)]]],
            [(2, 10.0)],
        ),
        "none": (None, None),
    }
    rows = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "name string, shapes array<array<array<array<array<double>>>>>")
    for row in rows.select("name", united(F.col("shapes")).alias("whole")).collect():
        want = cases[row["name"]][1]
        if want is None:
            assert row.whole is None
            continue
        assert all(ring[0] == ring[-1] for part in row.whole for ring in part)
        assert sorted((len(part), shoelace([part])[0]) for part in row.whole) == want, row["name"]
