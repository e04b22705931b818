"""Physical plan checks: pruning reaches the scan, dimensions are broadcast, listings are top-k,
and no Python runs per row."""

from meterline.operators import analytics, fares, fleet
from meterline.plans import inputs
from meterline.plans.warehouse import store_for


def plan_text(df):
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_windowed_zone_report_prunes_and_broadcasts(spark, small):
    s = store_for(spark, small)
    df = analytics.by_zone(s.trips(), s.listing(), "2026-03-01", "2026-04-01")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in text
    assert "PartitionFilters: [isnotnull(pickup_month" in text and "(pickup_month#" in text
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz,pu_location_id:int,fare_amount:decimal(10,2),tip_pct:decimal(6,2)>" in text
    assert "EvalPython" not in text


def test_listing_is_top_k(spark, small):
    s = store_for(spark, small)
    text = plan_text(analytics.list_trips(s.trips(), min_distance=1.0, limit=20, offset=5))
    assert "TakeOrderedAndProject" in text


def test_cleaning_shuffles_once_and_joins_zones_by_broadcast(spark, small):
    z = inputs.zone_tables(spark, small)
    text = plan_text(inputs.kept_trips(spark, small, z))
    trip_exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(VendorID")]
    assert len(trip_exchanges) == 1
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text


def test_sorting_a_report_does_not_work_it_out_again(spark, small):
    trips = store_for(spark, small).trips()
    for report in (fleet.trips_under_way, fares.overcharged_trips):
        text = plan_text(report(trips))
        assert "Sort" in text and "Join" not in text and "Window" not in text


def test_storing_zone_tables_twice_changes_nothing(spark, small, tmp_path):
    from meterline.plans import load

    def rows(tables):
        return [sorted(map(str, t.collect())) for t in (tables.zones, tables.boroughs)]

    for job in (load.store_zones, load.store_lookup):
        first = rows(job(spark, small, str(tmp_path)))
        assert len(first[0]) > 200 and rows(job(spark, small, str(tmp_path))) == first
