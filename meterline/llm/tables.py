"""Intermediate tables in the folder that the cluster shares, and counting helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the shared checkpoint folder and read back: later steps don't repeat its work, and a lost
    executor costs a new read only."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, groups: list[str], spread: Column, name: str, buckets: int = 64) -> DataFrame:
    """`df` with the gapless number (from 0) of each row within its group, in no stated order.

    Rows are numbered within buckets of a group and the buckets' sizes are added up, so that a group of any size is
    spread over many tasks. `spread` tells rows apart, and must give the same values when a task is repeated.
    """
    keys = [*groups, "__bucket"]
    dealt = df.withColumn("__spread", spread).withColumn("__bucket", F.pmod(F.xxhash64("__spread"), F.lit(buckets)))
    sizes = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__before", F.coalesce(F.sum("__size").over(before), F.lit(0))).drop("__size")
    within = dealt.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy("__spread")) - 1)
    return (
        within.join(offsets, keys).withColumn(name, F.col(name) + F.col("__before")).drop("__spread", "__bucket", "__before")
    )
