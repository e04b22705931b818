"""Boundary rows for every cleaning rule, built by the test (all values made up)."""

from datetime import datetime

from pyspark.sql import types as T
from meterline.operators import cleaning
BASE = datetime(2026, 3, 2, 10, 0, 0)  # a Monday


def test_storage_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (2.675,), (-0.125,)], "x double")
    from meterline.functions.columns import to_storage

    got = [float(r[0]) for r in df.select(to_storage("x", T.DecimalType(10, 2))).collect()]
    assert got == [1.01, 0.29, 2.68, -0.13]


def test_hash_path_equals_whole_row_grouping(spark, odd):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{odd}/trip_records.parquet")
    tagged = cleaning.tag_reasons(raw)
    kept = F.col(cleaning.REASON).isNull()
    a = cleaning.group_copies(tagged)
    b = cleaning.group_copies_by_hash(tagged)
    assert a.filter(kept).exceptAll(b.filter(kept)).count() == 0 and b.filter(kept).exceptAll(a.filter(kept)).count() == 0
    sums = lambda g: sorted(g.groupBy(cleaning.REASON).agg(F.sum(cleaning.COPIES)).collect(), key=str)
    assert sums(a) == sums(b)
