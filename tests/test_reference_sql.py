"""Reports compared with their reference SQL run in DuckDB over the same raw tables."""

import math
from functools import reduce

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators import audit
from meterline.operators.reference_sql import sql_for
from meterline.plans import ingest, inputs


def duck(folder):
    con = duckdb.connect()
    for t in ("trip_records", "trip_text_records", "zone_lookup", "zone_shapes"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("which", ["small", "odd"])
def test_kept_rows_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    ctes = sql_for("trip_summary").split("\nSELECT COUNT(*) AS total_trips", 1)[0]
    want = duck(folder).sql(ctes + "\nSELECT * FROM kept_trips").fetchall()
    got = [tuple(r) for r in inputs.kept_trips(spark, folder).collect()]
    key = lambda row: tuple((x is None, str(x)) for x in row)
    assert sorted(got, key=key) == sorted(want, key=key)


@pytest.mark.parametrize("dedup", ["rows", "hash"])
def test_dropped_rows_are_those_that_came(spark, odd, tmp_path, dedup):
    raw, listing = inputs.trip_records(spark, odd), inputs.zone_tables(spark, odd).listing()
    # Repeats that differ only in how a missing value is written.
    repeated = raw.filter("trip_distance > 1").limit(3)
    missing = [repeated.withColumn("trip_distance", F.lit(x).cast("double")) for x in (None, None, "NaN", "NaN", "NaN")]
    raw = reduce(DataFrame.unionAll, missing, raw).checkpoint()
    run = ingest.run_trip_ingest(spark, raw, listing, str(tmp_path), dedup=dedup)
    rejected = ingest.read_rejected(spark, run).cache()
    groups = audit.audited_groups(raw, listing)
    s = audit.audit_summary(groups).first()
    assert s.rows_in == s.rows_out + sum(s.by_reason.values()) == raw.count()
    assert {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()} == s.by_reason == run.by_reason
    assert rejected.drop("reason").exceptAll(raw).count() == 0
    # Without the dropped rows, nothing is left to drop.
    again = ingest.run_trip_ingest(spark, raw.exceptAll(rejected.drop("reason")), listing, str(tmp_path / "again"))
    assert again.rows_in == again.rows_out == run.rows_out and ingest.read_rejected(spark, again).count() == 0
    assert ingest.read_audit_by_file(spark, run).collect() == audit.audit_by_file(audit.counts_by_file(groups)).collect()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_text_ingest_matches_sql(spark, request, which):
    from meterline.operators import cleaning
    from meterline.operators.reference_sql import text_ingest_sql
    from meterline.sources.trips import parse_trip_text

    folder = request.getfixturevalue(which)
    want = duck(folder).sql(text_ingest_sql()).fetchall()
    text = spark.read.parquet(f"{folder}/trip_text_records.parquet")
    got = [tuple(r) for r in cleaning.clean_trips(parse_trip_text(text), inputs.zone_tables(spark, folder).listing()).collect()]
    key = lambda row: tuple((x is None, str(x)) for x in row)
    assert sorted(got, key=key) == sorted(want, key=key)
