"""Trips under way, duration estimates and names of codes, on small made-up trips."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meterline.operators import dimensions, durations, fleet


def at(text):
    return datetime.fromisoformat(f"2026-03-{text}")


def test_hours_count_trips_across_their_borders(spark):
    spans = [
        ("01 22:30", "02 01:15"),  # across midnight, with a whole hour in its middle
        ("02 01:15", "02 02:00"),  # starts as another ends: never at once
        ("02 05:00", "02 05:30"), ("02 05:00", "02 05:30"), ("02 05:29:59.500", "02 05:31"),
    ]
    trips = spark.createDataFrame([(at(a), at(b)) for a, b in spans], "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = [tuple(r) for r in fleet.trips_under_way(trips).collect()]
    assert [(hour, peak) for hour, peak, _ in found] == [
        (at("01 22:00"), 1), (at("01 23:00"), 1), (at("02 00:00"), 1), (at("02 01:00"), 1), (at("02 05:00"), 3)
    ]
    assert [round(mean, 9) for *_, mean in found] == [0.5, 1, 1, 1, round(1 + 60.5 / 3600, 9)]
    assert fleet.trips_under_way(trips.limit(0)).collect() == []


def trips_with_durations(spark, n=3000):
    """Made-up trips whose time follows distance and route; some lack a zone or the distance."""
    start, rows = datetime(2026, 3, 1), []
    for i in range(n):
        pickup, zone, miles = start + timedelta(minutes=17 * i), i % 5, 0.5 + i % 37 / 3
        seconds = int(200 * miles ** 0.8 * (2 if zone == 3 else 1) * (0.9 + i % 11 / 50))
        rows.append((pickup, None if i % 97 == 0 else zone, 1 + i % 3, None if i % 89 == 0 else miles, seconds))
    return spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pu_location_id int, do_location_id int, trip_distance double, trip_duration_sec long")


def test_durations_are_learned_from_the_past_alone(spark):
    trips = trips_with_durations(spark)
    past, later = (trips.filter(f"pickup_datetime {sign} '2026-03-28'") for sign in ("<", ">="))
    new = later.limit(1).select("pickup_datetime", F.lit(99).alias("pu_location_id"), F.lit(98).alias("do_location_id"), F.lit(None).cast("double").alias("trip_distance"), "trip_duration_sec")
    found = durations.estimated(later.unionByName(new), durations.fitted(past)).cache()
    assert found.count() == later.count() + 1
    assert found.filter("estimated_sec > 0 AND estimated_sec < 1e6").count() == found.count()
    mean = past.agg(F.avg("trip_duration_sec")).first()[0]
    error, plain = found.agg(F.avg(F.abs(F.col("trip_duration_sec") - F.col("estimated_sec"))), F.avg(F.abs(F.col("trip_duration_sec") - mean))).first()
    assert error < 0.3 * plain
    without = durations.estimated(later, durations.fitted(past.limit(0)))
    assert without.filter("abs(estimated_sec - 900) < 1e-6").count() == later.count()


def test_names_never_drop_or_repeat_a_trip(spark):
    trips = spark.createDataFrame(
        [(1, 99, 1, 10, 11), (1, 99, 1, 10, 11), (2, None, None, None, 77)],
        "vendor_id int, rate_code_id int, payment_type_id int, pu_location_id int, do_location_id int",
    )
    zones = spark.createDataFrame([(10, "Alder ", "Core", "North"), (11, None, None, "South")], "location_id int, zone string, service_zone string, borough string")
    named = dimensions.with_names(trips, zones, dimensions.code_dimensions(spark)).select(
        "vendor", "rate_code", "payment_type", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"
    )
    known = ("Creative Mobile Technologies", "Unknown", "Credit card", "Alder ", "North", None, "South")
    assert sorted(map(tuple, named.collect()), key=str) == sorted([known, known, ("VeriFone Inc.", *[None] * 6)], key=str)


def test_forecast_follows_zone_and_hour_of_the_past_alone(spark):
    random.seed(6)
    start, rows = datetime(2026, 1, 1), []
    for day in range(120):  # zone 1 is three times as busy as zone 2, and evenings twice as busy as mornings
        for zone, hour, usual in ((1, 18, 6), (1, 8, 3), (2, 18, 2), (2, 8, 1)):
            rows += [(start + timedelta(days=day, hours=hour, minutes=i), zone) for i in range(sum(random.random() < 0.5 for _ in range(2 * usual)))]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pu_location_id int")
    zones = spark.createDataFrame([(1,), (2,), (3,)], "location_id int")
    found = {(r.location_id, r.hour_start): r for r in fleet.demand_forecast(trips, zones, "2026-04-01").collect()}
    assert len(found) == 3 * 30 * 24 and sum(r.trips for r in found.values()) == trips.filter("pickup_datetime >= '2026-04-01'").count()
    for zone, hour, usual in ((1, 18, 6), (1, 8, 3), (2, 18, 2), (2, 8, 1), (2, 9, 0), (3, 18, 0)):
        assert abs(found[zone, datetime(2026, 4, 9, hour)].expected_trips - usual) < 0.6
    past = fleet.demand_forecast(trips.filter("pickup_datetime < '2026-04-01'"), zones, "2026-04-01")
    assert all(r.expected_trips == found[r.location_id, r.hour_start].expected_trips for r in past.collect())
    assert fleet.demand_forecast(trips, zones, "2020-01-01").filter("expected_trips = 0 AND trips = 0").count() == 3 * 31 * 24
