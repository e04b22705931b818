"""The stored fact under new deliveries, stopped loads and compaction, and the rollup kept from it, on made-up trips."""

import os
from datetime import datetime, timedelta

import pytest
from meterline.plans import fact, rollup


def file_rows(month, n, fare=8.0):
    """Trips of one monthly file; the first is a late one from the month before."""
    name = f"trips_2026-{month:02d}_000.parquet"
    starts = [datetime(2026, month, 1) - timedelta(hours=1)] + [datetime(2026, month, 3) + timedelta(minutes=19 * i) for i in range(1, n)]
    return [
        (1, p, p + timedelta(seconds=600 + i), 1.0, 2.0, 1.0, "N", None if i % 9 == 0 else i % 4, 2, 1 + i % 2, fare, 0.0, 0.5, 1.0, 0.0, 1.0, 12.0, 2.5, 0.0, name)
        for i, p in enumerate(starts)
    ]


def same(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_half_written_version_is_not_read(spark, tmp_path):
    from meterline.plans import versions

    path, empty = str(tmp_path / "table"), spark.createDataFrame([], "a int")
    versions.write_next(spark.createDataFrame([(1,)], "a int"), path)
    os.makedirs(f"{path}/v=1")  # what a write that stopped might leave
    assert versions.read_latest(spark, path, empty).collect() == [(1,)]
    versions.write_next(spark.createDataFrame([(2,)], "a int"), path)
    assert versions.read_latest(spark, path, empty).collect() == [(2,)]
