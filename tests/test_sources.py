"""Text parsing of CSV-exported trips and the validation reports over raw inputs."""

from datetime import datetime
from meterline.sources import trips as trip_sources


def test_text_fields_parse_by_the_export_rules(spark):
    # Made-up CSV text values covering each accepted and rejected form.
    rows = [
        ("2", " 2025-11-03 08:00:00", "2025-11-03T08:30:00.500000", " 12.50 ", "2.0", "N", "trips_2025-11_000.csv"),
        ("1", "11/03/2025 08:00:00 AM", "2025-11-31 10:00:00", "nan", "NA", " N", "trips_2025-11_000.csv"),
        ("2.0", "", "NULL", "", "2.5", "", "trips_2025-11_000.csv"),
        ("1", "0000-00-00 00:00:00", "not-a-date", "3", "99", "Y", "trips_2025-11_000.csv"),
    ]
    schema = "VendorID string, tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance string, RatecodeID string, store_and_fwd_flag string, source_file string"
    text = spark.createDataFrame(rows, schema)
    got = trip_sources.parse_trip_text(text).collect()
    assert got[0].VendorID == 2 and got[0].tpep_pickup_datetime == datetime(2025, 11, 3, 8, 0)
    assert got[0].tpep_dropoff_datetime == datetime(2025, 11, 3, 8, 30, 0, 500000)
    assert got[0].trip_distance == 12.5 and got[0].RatecodeID == 2.0 and got[0].store_and_fwd_flag == "N"
    assert got[1].tpep_pickup_datetime is None and got[1].tpep_dropoff_datetime is None
    assert got[1].trip_distance is None and got[1].RatecodeID is None and got[1].store_and_fwd_flag == " N"
    assert got[2].VendorID == 2 and got[2].RatecodeID == 2.5 and got[2].store_and_fwd_flag is None
    assert got[3].tpep_pickup_datetime is None and got[3].RatecodeID == 99.0
    quality = {(r.column_name): (r.null_values, r.parsed, r.unparseable) for r in trip_sources.timestamp_text_quality(text).collect()}
    assert quality == {"tpep_pickup_datetime": (1, 1, 2), "tpep_dropoff_datetime": (0, 1, 3)}


def test_csv_source_round_trip(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    text = spark.read.parquet(f"{odd}/trip_text_records.parquet")
    folder = str(tmp_path / "csv")
    (
        text.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    got = trip_sources.read_trip_source(spark, folder)
    want = trip_sources.parse_trip_text(text)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.select(F.count("*")).first()[0] == text.count()


def test_geojson_source_round_trip(spark, small, tmp_path):
    import json

    from pyspark.sql import functions as F

    from meterline.sources.zones import read_zone_geojson

    shapes = spark.read.parquet(f"{small}/zone_shapes.parquet").filter("coordinates is not null").orderBy("record_no")
    features = []
    for r in shapes.collect():
        coords = r.coordinates if r.shape_type == "MultiPolygon" else r.coordinates[0]
        features.append(
            {
                "type": "Feature",
                "properties": {"LocationID": r.LocationID, "zone": r.zone, "borough": r.borough},
                "geometry": {"type": r.shape_type, "coordinates": coords},
            }
        )
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}))
    back = read_zone_geojson(spark, str(path)).orderBy("record_no").collect()
    assert len(back) == len(features)
    for original, got in zip(shapes.collect(), back):
        assert got.LocationID == original.LocationID and got.zone == original.zone
        assert got.coordinates == original.coordinates


def test_lookup_csv_lines_follow_the_file(spark, small, tmp_path):
    from meterline.sources.zones import clean_zone_lookup, read_zone_lookup_csv

    table = spark.read.parquet(f"{small}/zone_lookup.parquet").dropDuplicates(["line_no"]).orderBy("line_no")
    rows = table.collect()
    lines = [" LocationID ,Borough,Zone,service_zone"] + [
        ",".join("" if v is None else f'"{v}"' for v in (r.LocationID, r.Borough, r.Zone, r.service_zone)) for r in rows
    ]
    path = tmp_path / "lookup.csv"
    path.write_text("\n".join(lines) + "\n")
    got = clean_zone_lookup(read_zone_lookup_csv(spark, str(path))).orderBy("line_no").collect()
    want = clean_zone_lookup(table).orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(2, len(rows) + 2))
    assert [(r.location_id, r.borough, r.zone, r.service_zone) for r in got] == [
        (r.location_id, r.borough, r.zone, r.service_zone) for r in want
    ]


def test_monthly_files_with_drifting_types_stack(spark, tmp_path):
    from datetime import datetime

    # Made-up monthly files: codes as int in one month and as double in the next.
    jan = spark.createDataFrame([(1, 1, datetime(2026, 1, 5, 8), "a.parquet")], "VendorID int, payment_type int, tpep_pickup_datetime timestamp_ntz, source_file string")
    feb = spark.createDataFrame([(2.0, 1.0, 3.5, datetime(2026, 2, 5, 8), "b.parquet")], "VendorID double, payment_type double, extra double, tpep_pickup_datetime timestamp_ntz, source_file string")
    jan.write.parquet(str(tmp_path / "jan"))
    feb.write.parquet(str(tmp_path / "feb"))
    both = trip_sources.read_trip_files_by_month(spark, [str(tmp_path / "jan"), str(tmp_path / "feb")])
    types = dict(both.dtypes)
    assert types["VendorID"] == "int" and types["payment_type"] == "bigint" and types["extra"] == "double"
    rows = sorted(both.collect(), key=lambda r: r.source_file)
    assert [(r.VendorID, r.payment_type, r.extra) for r in rows] == [(1, 1, None), (2, 1, 3.5)]


def test_schemas_of_many_files_are_read_at_once(spark, tmp_path):
    from threading import Barrier

    paths, meeting = [str(tmp_path / name) for name in "abc"], Barrier(3, timeout=60)
    for n, path in enumerate(paths):
        spark.range(n, n + 1).selectExpr("id", "'f' as source_file").write.parquet(path)

    class Reader:
        def load(self, path):
            if isinstance(path, str):
                meeting.wait()  # breaks unless all three files are asked for at the same time
            return spark.read.parquet(*([path] if isinstance(path, str) else path))

    assert sorted(r.id for r in trip_sources.stacked(Reader(), paths, lambda raw: raw).collect()) == [0, 1, 2]
