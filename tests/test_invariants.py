"""Laws that hold whatever the data: audit totals, prefixes, partitioning independence."""

from pyspark.sql import functions as F

from meterline.operators import analytics, audit, cleaning
from meterline.plans import inputs


def test_report_laws(spark, odd):
    z = inputs.zone_tables(spark, odd)
    trips = inputs.kept_trips(spark, odd, z)
    total = trips.count()
    zones = analytics.by_zone(trips, z.listing()).collect()
    assert sum(r.trips for r in zones) <= total
    top = analytics.by_zone_top(trips, z.listing(), top=7).collect()
    assert top == zones[:7]
    assert trips.filter(F.col("is_inter_borough").isNull()).count() == 0
    hours = analytics.hourly_demand(trips).collect()
    assert sum(r.trips for r in hours) == total
    window = analytics.dashboard_window(trips, z.listing(), "2026-02-01", "2026-03-01").collect()
    in_window = trips.filter((F.col("pickup_datetime") >= "2026-02-01") & (F.col("pickup_datetime") < "2026-03-01")).count()
    assert sum(r.trips for r in window if r.kind == "hour") == in_window
    assert sum(r.trips for r in window if r.kind == "zone") <= in_window


def test_audit_does_not_depend_on_partitioning(spark, odd):
    raw = inputs.trip_records(spark, odd)
    listing = inputs.zone_tables(spark, odd).listing()
    a = sorted(audit.audit_log(audit.audited_groups(raw, listing)).collect())
    b = sorted(audit.audit_log(audit.audited_groups(raw.repartition(13), listing)).collect())
    assert a == b


def test_recleaning_survivors_drops_nothing(spark, odd):
    raw = inputs.trip_records(spark, odd)
    survivors = cleaning.tag_reasons(raw).filter(F.col(cleaning.REASON).isNull()).drop(cleaning.REASON)
    again = cleaning.tag_reasons(survivors)
    assert again.filter(F.col(cleaning.REASON).isNotNull()).count() == 0


def test_file_lineage_matches_the_audit(spark, odd):
    from meterline.plans.warehouse import store_for

    s = store_for(spark, odd)
    lineage = {r.source_file: (r.rows_in, r.rows_out) for r in audit.source_file_counts(inputs.trip_records(spark, odd), s.trips()).collect()}
    by_file = audit.audit_by_file(audit.counts_by_file(audit.audited_groups(inputs.trip_records(spark, odd), s.listing()))).filter("category = 'total'")
    totals = {}
    for r in by_file.collect():
        totals.setdefault(r.source_file, {})[r.reason] = r["count"]
    assert lineage == {f: (t["rows_in"], t["rows_out"]) for f, t in totals.items()}


def test_listing_rules(spark, small):
    import pytest

    from meterline.plans.warehouse import store_for

    trips = store_for(spark, small).trips()
    with pytest.raises(ValueError):
        analytics.list_trips(trips, limit=1001)
    with pytest.raises(ValueError):
        analytics.list_trips(trips, offset=-1)
    page = analytics.list_trips(trips, min_distance=1.0, max_distance=2.0, limit=1000).collect()
    assert page and all(1.0 <= float(r.trip_distance) <= 2.0 for r in page)
    times = [r.pickup_datetime for r in page]
    assert times == sorted(times)
    # Rows equal in every listed column but the id may come in either order.
    everything = [tuple(r)[1:] for r in analytics.list_trips(trips, limit=30).collect()]
    assert [tuple(r)[1:] for r in analytics.list_trips(trips, limit=10, offset=20).collect()] == everything[20:30]


def test_broadcast_only_below_the_checked_size(spark):
    from meterline.session import bounded_broadcast

    big = spark.range(50).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    assert "broadcast" in plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
    assert "broadcast" not in plan(big.join(bounded_broadcast(spark.range(20).withColumnRenamed("id", "k"), max_rows=10), "k"))
