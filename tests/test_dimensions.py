"""Zone and borough merges: first line sets zone and borough, last line sets service_zone,
existing zones keep their names, and applying the same input twice equals once."""

import pytest

from meterline.operators import dimensions
from meterline.sources.zones import clean_zone_lookup

SHAPE = [[[[0.0, 0.0], [1000.0, 0.0], [1000.0, 1000.0], [0.0, 0.0]]]]


def shapes(spark):
    rows = [
        (1, 10, "Alpha", "North", "Polygon", SHAPE),
        (2, 10, None, "North", "Polygon", SHAPE),  # repeat of the same shape, name missing
        (3, 11, None, None, "Polygon", SHAPE),
        (4, 11, "Beta", "South ", "Polygon", SHAPE),  # first non-null values come from a later record
        (5, 12, "Gamma", "North", None, None),  # no shape
        (6, None, "Nowhere", None, "Polygon", SHAPE),
    ]
    schema = "record_no long, LocationID int, zone string, borough string, shape_type string, coordinates array<array<array<array<double>>>>"
    return spark.createDataFrame(rows, schema)


def lookup(spark):
    # Made-up lookup lines in the file's layout, with missing-value tokens and a repeated id.
    rows = [
        ("10", "North", "Alpha2", "Core", 2),
        ("13", "N/A", "NA", "Ring", 3),
        ("14", "East", "Delta", "Airfield", 4),
        ("14", "West", "Delta alt", "", 5),
        ("10", "North", "Alpha3", None, 6),
        ("14", "East", "Delta", "Airfield", 4),  # copy of line 4
    ]
    return clean_zone_lookup(spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string, line_no long"))


def run_once(spark, zones, boroughs):
    zones, boroughs = dimensions.load_zones(zones, boroughs, shapes(spark))
    return dimensions.load_lookup(zones, boroughs, lookup(spark))


def listing(zones, boroughs):
    return {r.location_id: (r.zone, r.service_zone, r.borough) for r in dimensions.zone_listing(zones, boroughs).collect()}


def test_zone_and_lookup_merge(spark):
    zones, boroughs = run_once(spark, dimensions.empty_zones(spark), dimensions.empty_boroughs(spark))
    got = listing(zones, boroughs)
    assert got == {
        10: ("Alpha", None, "North"),
        11: ("Beta", None, "South "),
        12: ("Gamma", None, "North"),
        13: (None, "Ring", None),
        14: ("Delta", None, "East"),
    }
    names = sorted(r.name for r in boroughs.collect())
    assert names == ["East", "North", "South ", "West"]
    assert len({r.borough_id for r in boroughs.collect()}) == 4
    geo = {r.location_id: r.geometry is not None for r in zones.collect()}
    assert geo == {10: True, 11: True, 12: False, 13: False, 14: False}


def test_running_twice_equals_once(spark):
    z1, b1 = run_once(spark, dimensions.empty_zones(spark), dimensions.empty_boroughs(spark))
    z1, b1 = z1.checkpoint(), b1.checkpoint()
    z2, b2 = run_once(spark, z1, b1)
    assert sorted(b1.collect()) == sorted(b2.collect())
    assert sorted(map(str, z1.collect())) == sorted(map(str, z2.collect()))


def test_full_load_reruns_keep_dimensions(spark, small, tmp_path):
    from meterline.operators import dimensions as D
    from meterline.plans import load

    store = str(tmp_path / "store")
    first = {r.table_name: r.rows for r in load.run_full_load(spark, small, store).collect()}
    zones1 = sorted(map(str, load.read_latest(spark, f"{store}/taxi_zone", D.empty_zones(spark)).collect()))
    boroughs1 = sorted(load.read_latest(spark, f"{store}/borough", D.empty_boroughs(spark)).collect())
    second = {r.table_name: r.rows for r in load.run_full_load(spark, small, store).collect()}
    zones2 = sorted(map(str, load.read_latest(spark, f"{store}/taxi_zone", D.empty_zones(spark)).collect()))
    boroughs2 = sorted(load.read_latest(spark, f"{store}/borough", D.empty_boroughs(spark)).collect())
    assert zones1 == zones2 and boroughs1 == boroughs2
    assert second["taxi_zone"] == first["taxi_zone"] and second["borough"] == first["borough"]
    assert second["trip"] == 2 * first["trip"]


def test_code_seed_inserts_only_missing_codes(spark):
    existing = {"vendor": spark.createDataFrame([(1, "Renamed vendor")], "vendor_id int, name string")}
    seeded = dimensions.seed_code_dimensions(existing, spark)
    vendors = {r.vendor_id: r.name for r in seeded["vendor"].collect()}
    assert vendors == {1: "Renamed vendor", 2: "VeriFone Inc."}
    assert seeded["rate_code"].count() == 7 and seeded["payment_type"].count() == 6
    again = dimensions.seed_code_dimensions(seeded, spark)
    assert sorted(again["vendor"].collect()) == sorted(seeded["vendor"].collect())


def test_trip_ids_stay_distinct_across_appends(spark, small, tmp_path):
    from meterline.plans import ingest, inputs

    store = str(tmp_path / "store")
    listing = inputs.zone_tables(spark, small).listing()
    first = ingest.run_trip_ingest(spark, inputs.trip_records(spark, small), listing, store)
    second = ingest.run_trip_ingest(spark, inputs.trip_records(spark, small), listing, store)
    fact = ingest.read_fact(spark, first.fact_path)
    assert fact.count() == first.rows_out + second.rows_out
    assert fact.select("trip_id").distinct().count() == fact.count()
    assert second.max_trip_id > first.max_trip_id
    assert ingest.read_summary(spark, second.summary_path).columns == ["rows_in", "rows_out", "rows_dropped", "by_reason", "fields_nulled"]


def test_stopped_ingest_leaves_no_trips_behind(spark, small, tmp_path, monkeypatch):
    from meterline.plans import ingest, inputs

    store, raw = str(tmp_path / "store"), inputs.trip_records(spark, small)
    first = ingest.run_trip_ingest(spark, raw, None, store)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "write_summary", stop)
        with pytest.raises(InterruptedError):
            ingest.run_trip_ingest(spark, raw, None, store)
    assert ingest.read_fact(spark, first.fact_path).count() == first.rows_out
    ingest.run_trip_ingest(spark, raw, None, store)
    fact = ingest.read_fact(spark, first.fact_path)
    assert fact.count() == fact.select("trip_id").distinct().count() == 2 * first.rows_out


def test_stored_codes_keep_their_description_and_count_their_trips(spark, tmp_path):
    from meterline.plans import load

    store = str(tmp_path / "store")
    load.write_next(spark.createDataFrame([(1, "Renamed vendor")], "vendor_id int, name string"), store + "/vendor")
    load.seed_code_tables(spark, store)
    tables = load.seed_code_tables(spark, store)
    raw = spark.createDataFrame([(1, 99.0, 2), (1, 1.0, 2), (7, None, 2)], "VendorID int, RatecodeID double, payment_type long")
    rows = {(r.table_name, r.code): (r.description, r.raw_rows) for r in dimensions.code_usage(tables, raw).collect()}
    assert len(rows) == 15
    assert rows["vendor", 1] == ("Renamed vendor", 2) and rows["vendor", 2] == ("VeriFone Inc.", 0)
    assert rows["rate_code", 99][1] == 1 and rows["payment_type", 2] == ("Cash", 3)
    assert load.versions(spark, store + "/taxi_zone") == load.versions(spark, store + "/borough") == [0]
