"""Report values on small made-up rows."""

from meterline.operators import analytics, approximate, audit, insights


def test_only_an_average_of_exactly_zero_is_null(spark):
    trips = spark.createDataFrame([(0.001, 0.0), (0.004, 0.0)], "fare_amount double, trip_distance double")
    assert tuple(analytics.trip_summary(trips).first()) == (2, 0.0, None)


def test_a_sample_does_not_depend_on_how_trips_are_stored(spark):
    trips = spark.range(50_000).selectExpr("id as trip_id", "id % 24 as pickup_hour", "id * 1.5 as fare_amount")
    moved = trips.repartition(7).selectExpr("trip_id + 9 as trip_id", "pickup_hour", "fare_amount")
    sample = approximate.sampled_hourly_demand(trips, 0.1).collect()
    assert sample == approximate.sampled_hourly_demand(moved, 0.1).collect()
    assert 45_000 < sum(r.estimated_trips for r in sample) < 55_000


ZONES = [(1, "Alder", "Core", "North"), (2, "Birch", "Ring", "North"), (3, "Cedar", None, "South")]


def zone_rows(spark):
    return spark.createDataFrame(ZONES, "location_id int, zone string, service_zone string, borough string")


def window_trips(spark):
    """Made-up trips: three from zone 1, one from zone 2, one from an unknown zone and one without a zone."""
    rows = [(8, 1, 10.0, 20.0), (8, 1, 20.0, None), (9, 1, 30.0, 10.0), (9, 2, 8.0, 0.0), (9, 77, 5.0, 5.0), (9, None, 7.0, 5.0)]
    return spark.createDataFrame(rows, "pickup_hour int, pu_location_id int, fare_amount double, tip_pct double")


def test_dashboard_window_holds_hours_and_known_zones(spark):
    rows = analytics.dashboard_window(window_trips(spark), zone_rows(spark)).collect()
    assert [(r.kind, r.hour_or_zone, r.zone, r.borough, r.trips, r.average_fare) for r in rows] == [
        ("hour", 9, None, None, 4, 12.5),
        ("hour", 8, None, None, 2, 15.0),
        ("zone", 1, "Alder", "North", 3, 20.0),
        ("zone", 2, "Birch", "North", 1, 8.0),
    ]


def by_zone_rows(spark):
    rows = [(1, "Alder", "North", 10, 12.0, None), (2, "Birch", "North", 4, 20.0, 5.0), (3, "Cedar", "South", 10, None, 7.5)]
    return spark.createDataFrame(
        rows, "location_id int, zone string, borough string, trips long, average_fare double, average_tip_percent double"
    )


def test_legend_runs_from_the_maximum_to_no_data(spark):
    rows = insights.legend_bins(by_zone_rows(spark)).collect()
    assert [(r.position, r.lower, r.upper, r.label) for r in rows] == [
        (1, 8.0, 10.0, "8 – 10"), (2, 6.0, 8.0, "6 – 8"), (3, 4.0, 6.0, "4 – 6"),
        (4, 2.0, 4.0, "2 – 4"), (5, 0.0, 2.0, "0 – 2"), (6, None, None, "No data"),
    ]


def test_map_values_and_lightness(spark):
    polygons = spark.createDataFrame([(1, "Alder", "North"), (2, "Birch", "North"), (9, "Fir", "West")], "location_id int, zone string, borough string")
    values = insights.choropleth_values(polygons, by_zone_rows(spark), "trips").collect()
    assert [(r.location_id, r.value) for r in values] == [(1, 10.0), (2, 4.0), (9, None)]
    scale = insights.choropleth_scale(polygons, by_zone_rows(spark), "trips").collect()
    assert [(r.location_id, r.maximum, r.ratio, r.lightness, r.no_data) for r in scale] == [
        (1, 10.0, 1.0, 70.0, False), (2, 10.0, 0.4, 43.0, False), (9, 10.0, None, None, True),
    ]


def test_json_rows_keep_nulls(spark):
    rows = spark.createDataFrame([(7, None)], "pickup_hour int, average_fare double")
    assert insights.json_rows(rows, "pickup_hour").first().json == '{"pickup_hour":7,"average_fare":null}'


def test_orphans_are_stored_and_counted_by_side(spark, tmp_path):
    trips = spark.createDataFrame([(1, 2), (0, 2), (0, 2), (1, 266), (0, 266), (None, 3)], "pu_location_id int, do_location_id int")
    orphans, counts = audit.quarantine_orphans(trips, zone_rows(spark), str(tmp_path / "orphans"))
    assert orphans.count() == 4
    assert dict(map(tuple, counts.collect())) == {"pickup": 2, "dropoff": 1, "both": 1}


def test_flows_keep_pairs_of_zones_with_a_centroid(spark):
    trips = spark.createDataFrame([(1, 2)] * 3 + [(2, 1)] * 3 + [(1, 1)] + [(1, 9)] * 5 + [(None, 1)], "pu_location_id int, do_location_id int")
    centroids = spark.createDataFrame([(1, 40.5, -74.0), (2, 40.6, -73.9)], "location_id int, centroid_lat double, centroid_lon double")
    assert [tuple(r) for r in analytics.flows(trips, centroids, 2).collect()] == [
        (1, 2, 3, 40.5, -74.0, 40.6, -73.9),
        (2, 1, 3, 40.6, -73.9, 40.5, -74.0),
    ]


def test_top_zones_by_each_metric(spark):
    top = lambda metric: [r.location_id for r in insights.top_zones_by_metric(by_zone_rows(spark), metric).collect()]
    assert top("trips") == [1, 3, 2]
    assert top("average_fare")[:2] == [2, 1]


def test_window_presets_start_at_the_first_trip(spark):
    span = spark.createDataFrame([("2026-01-01T00:00:07", "2026-02-03T10:20:30")], "start string, end string")
    assert [(r.label, r.start, r.end) for r in insights.window_presets(span).collect()] == [
        ("Full range", "2026-01-01T00:00", "2026-02-03T10:20"),
        ("First day", "2026-01-01T00:00", "2026-01-02T00:00"),
        ("First week", "2026-01-01T00:00", "2026-01-08T00:00"),
        ("Reset", None, None),
    ]


def test_list_trips_by_borough_and_payment(spark, small):
    from meterline.plans import reports

    trips = reports.ingest_trips(spark, small).select("pickup_datetime", "pu_location_id", "payment_type_id").collect()
    zones = {r.location_id: r.borough for r in reports.zone_listing(spark, small).collect()}
    borough = next(zones[t.pu_location_id] for t in trips if zones.get(t.pu_location_id))
    want = sorted(t.pickup_datetime for t in trips if zones.get(t.pu_location_id) == borough and t.payment_type_id == 2)
    page = reports.list_trips_filtered(spark, small, borough=borough, payment_type_id=2, limit=20, offset=5).collect()
    assert len(want) > 5 and [r.pickup_datetime for r in page] == want[5:25]
