"""Approximate reports against brute force, and dashboard helpers against plain Python."""

import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from meterline.operators import analytics, approximate, insights
from meterline.plans import inputs


def test_approximations_within_bounds(spark, small):
    z = inputs.zone_tables(spark, small)
    trips = inputs.kept_trips(spark, small, z)
    exact = {
        r.pu_location_id: r.n
        for r in trips.filter("pu_location_id is not null").groupBy("pu_location_id").agg(F.countDistinct("do_location_id").alias("n")).collect()
    }
    for r in approximate.approx_distinct_destinations(trips, z.listing()).collect():
        assert abs(r.distinct_destinations - exact[r.location_id]) <= 0.05 * exact[r.location_id]
    fares = {}
    for r in trips.select("pickup_hour", "fare_amount").collect():
        if r.fare_amount is not None:
            fares.setdefault(r.pickup_hour, []).append(float(r.fare_amount))

    def exact_q(vals, q):
        vals = sorted(vals)
        return vals[max(math.ceil(q * len(vals)) - 1, 0)]

    for r in approximate.fare_quantiles_by_hour(trips).collect():
        vals = fares[r.pickup_hour]
        for q, got in ((0.5, r.fare_p50), (0.9, r.fare_p90)):
            assert exact_q(vals, max(q - 0.01, 0)) <= got <= exact_q(vals, min(q + 0.01, 1))
    full = {r.pickup_hour: r.trips for r in analytics.hourly_demand(trips).collect()}
    p = 0.2
    for r in approximate.sampled_hourly_demand(trips, p, 5).collect():
        n = full[r.pickup_hour]
        assert abs(r.estimated_trips - n) <= 4 * math.sqrt(n * (1 - p) / p) + 1 / p
    pairs = analytics.zone_pairs(trips).orderBy(F.desc("trips"), "pu_location_id", "do_location_id").limit(50).collect()
    assert approximate.approx_top_flows(trips).collect() == pairs


def test_exact_fixed_rounds_binary_value_half_up(spark):
    values = [1.005, 0.285, 2.675, 12.125, 0.125, 3.14159, 99.995, 0.0, 7.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(insights.exact_fixed(F.col("x"), 2)).collect()]
    want = [str(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


def test_csv_lines_quote_and_order(spark):
    # Made-up rows with a comma, a quote and a null to exercise CSV escaping.
    df = spark.createDataFrame([(2, 'a,"b"', 1.5), (1, None, 2.0)], "k int, name string, v double")
    lines = [r.line for r in insights.csv_lines(df, [F.asc("k")]).collect()]
    assert lines == ["k,name,v", "1,,2", '2,"a,""b""",1.5']
    empty = insights.csv_lines(df.filter("k > 5"), [F.asc("k")])
    assert empty.count() == 0


def test_flow_arcs_end_points_and_same_zone(spark):
    flows = spark.createDataFrame(
        [(1, 2, 10, 40.0, -74.0, 40.1, -73.9), (3, 3, 5, 40.5, -74.2, 40.5, -74.2)],
        "pu_location_id int, do_location_id int, trips long, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double",
    )
    pts = insights.flow_arcs(flows).collect()
    assert len(pts) == 82
    a = [p for p in pts if p.pu_location_id == 1]
    assert (a[0].latitude, a[0].longitude) == (40.0, -74.0)
    assert math.isclose(a[-1].latitude, 40.1) and math.isclose(a[-1].longitude, -73.9)
    same = [(p.latitude, p.longitude) for p in pts if p.pu_location_id == 3]
    assert all(math.isclose(a, 40.5) and math.isclose(b, -74.2) for a, b in same)
    style = insights.flow_style(flows).collect()
    assert style[0].weight == 6.0 and math.isclose(style[0].opacity, 0.85)


def test_dashboard_tables_without_data(spark):
    hourly = spark.createDataFrame([], "pickup_hour smallint, trips long, average_fare double, average_tip_percent double")
    zones = spark.createDataFrame([], "location_id int, zone string, borough string, trips long, average_fare double, average_tip_percent double")
    flows = spark.createDataFrame(
        [], "pu_location_id int, do_location_id int, trips long, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double"
    )
    cards = insights.insight_cards(hourly, zones, flows).collect()
    assert [(c.position, c.label, c.value) for c in cards] == [(1, "No data", "Apply a filter")]
    assert insights.peak_hour(hourly).count() == 0 and insights.top_zone(zones).count() == 0
    assert insights.concentration(zones).count() == 0 and insights.corridor(flows).count() == 0
    legend = insights.legend_bins(zones).collect()
    assert [r.label for r in legend] == ["1 – 1", "1 – 1", "0 – 1", "0 – 0", "0 – 0", "No data"]
    rng = spark.createDataFrame([(None, None)], "start string, end string")
    assert [(r.position, r.label, r.start, r.end) for r in insights.window_presets(rng).collect()] == [(1, "Reset", None, None)]
    assert insights.flow_style(flows).count() == 0


def test_insight_cards_with_data(spark):
    hourly = spark.createDataFrame([(7, 10, 1.0, 1.0), (8, 30, 1.0, 1.0), (9, 30, 1.0, 1.0)], "pickup_hour smallint, trips long, average_fare double, average_tip_percent double")
    zones = spark.createDataFrame(
        [(5, None, None, 1200, 10.0, 1.0), (3, "Quay", "Harbour", 1200, 12.0, 2.0), (4, "Mill", None, 600, 8.0, None)],
        "location_id int, zone string, borough string, trips long, average_fare double, average_tip_percent double",
    )
    flows = spark.createDataFrame(
        [(3, 5, 1500, 40.0, -74.0, 40.1, -73.9)],
        "pu_location_id int, do_location_id int, trips long, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double",
    )
    cards = insights.insight_cards(hourly, zones, flows).collect()
    assert [(c.label, c.value, c.caption) for c in cards] == [
        ("Peak hour", "08:00", "30 trips, 29% above the average hour in this window."),
        ("Top pickup zone", "Quay (Harbour)", "1,200 trips, 40.0% of all pickups in this window."),
        ("Busiest corridor", "Zone 3 → Zone 5", "1,500 trips on this single OD pair, drawn as the brightest arc on the map."),
    ]
    off = insights.insight_cards(hourly, zones, flows, show_flows=False).collect()
    assert off[-1].label == "Demand concentration" and off[-1].caption.startswith("account for 100% of all pickups")
    fmt = {(r.location_id, r.metric): r.text for r in insights.metric_format(zones).collect()}
    assert fmt[(3, "trips")] == "1,200" and fmt[(3, "average_fare")] == "$12.00" and fmt[(4, "average_tip_percent")] == "—"


def test_chunk_scoped_duplicates(spark, tmp_path):
    from datetime import datetime, timedelta

    from meterline.operators.approximate import chunked_audit, row_positions

    # Made-up trips of one source file, stored as two files; each repeated row has its
    # copies in different chunks of 3 rows, so only a whole-file check finds them.
    base = datetime(2026, 3, 2, 10)

    def trip(i):
        return (1, base + timedelta(minutes=i), base + timedelta(minutes=i, seconds=600), 2.0, 1.0, 1, 2, 1, 10.0, 2.0, "f.parquet")

    schema = (
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, "
        "RatecodeID double, PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, tip_amount double, source_file string"
    )
    spark.createDataFrame([trip(0), trip(1), trip(2), trip(2)], schema).coalesce(1).write.parquet(str(tmp_path / "a"))
    spark.createDataFrame([trip(3), trip(1)], schema).coalesce(1).write.parquet(str(tmp_path / "b"))
    raw = spark.read.schema(schema).parquet(str(tmp_path / "a"), str(tmp_path / "b")).select(
        "*", F.col("_metadata.file_path").alias("__row_file"), F.col("_metadata.row_index").alias("__row_index")
    )
    positions = sorted(r["__row_position"] for r in row_positions(raw).collect())
    assert positions == list(range(6))
    # The trips stay where they are, whatever Spark thinks of the size of the few offsets.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = row_positions(raw)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    chunked = {r.reason: r["count"] for r in chunked_audit(raw, chunk_rows=3).collect()}
    assert "exact_duplicate" not in chunked
    whole = {r.reason: r["count"] for r in chunked_audit(raw, chunk_rows=100).collect()}
    assert whole.get("exact_duplicate") == 2


def test_export_file_is_exact(spark, tmp_path):
    # Made-up rows with a quote and a comma to show the written text byte for byte.
    df = spark.createDataFrame([(1, 'say "hi", ok'), (2, None)], "k int, note string")
    lines = insights.csv_lines(df, [F.asc("k")])
    path = insights.write_lines(lines, str(tmp_path), "notes.csv")
    assert path.endswith("/notes.csv")
    with open(path.replace("file:", "")) as f:
        assert f.read() == 'k,note\n1,"say ""hi"", ok"\n2,'
    assert insights.write_lines(insights.csv_lines(df.filter("k > 9"), [F.asc("k")]), str(tmp_path), "none.csv") is None
    assert not (tmp_path / "none.csv").exists()
