"""Hourly figures per pickup zone, small enough to keep, from which every dashboard window between full hours follows.

They hold sums and counts, not averages, so that hours, zones and files can be added up without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import in_window
from meterline.session import bounded_broadcast

FIGURES = {
    "trips": T.LongType(),
    "fare_count": T.LongType(),
    "fare_sum": T.DecimalType(20, 2),
    "tip_count": T.LongType(),
    "tip_sum": T.DecimalType(16, 2),
}
ROLLUP_SCHEMA = T.StructType(
    [T.StructField("hour_start", T.TimestampNTZType()), T.StructField("pu_location_id", T.IntegerType())]
    + [T.StructField(name, kind) for name, kind in FIGURES.items()]
    + [T.StructField("source_file", T.StringType()), T.StructField("pickup_month", T.DateType())]
)


def hourly_by_zone(trips: DataFrame) -> DataFrame:
    """The figures of each hour, pickup zone and source file; a null zone is a group of its own."""
    hour = F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz")
    return trips.groupBy(hour.alias("hour_start"), "pu_location_id", "source_file", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("fare_amount").alias("fare_count"),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("tip_pct").alias("tip_count"),
        F.sum("tip_pct").alias("tip_sum"),
    )


def added_up(rollup: DataFrame, *keys: str | Column) -> DataFrame:
    """The figures summed over each value of `keys`."""
    return rollup.groupBy(*keys).agg(*(F.sum(name).cast(kind).alias(name) for name, kind in FIGURES.items()))


def averages() -> list[Column]:
    mean = lambda name: (F.col(f"{name}_sum").cast("double") / F.nullif(F.col(f"{name}_count"), F.lit(0))).cast("double")
    return [F.col("trips"), mean("fare").alias("average_fare"), mean("tip").alias("average_tip_percent")]


def hourly_demand(rollup: DataFrame, start=None, end=None) -> DataFrame:
    """Demand by hour of day of a window whose ends are full hours."""
    within = rollup.filter(in_window("hour_start", start, end))
    by_hour = added_up(within, F.hour("hour_start").cast("short").alias("pickup_hour"))
    return by_hour.select("pickup_hour", *averages()).orderBy("pickup_hour")


def by_zone(rollup: DataFrame, listing: DataFrame, start=None, end=None) -> DataFrame:
    """Demand per pickup zone of the listing in a window whose ends are full hours, busiest first."""
    figures = added_up(rollup.filter(in_window("hour_start", start, end)), F.col("pu_location_id").alias("location_id"))
    zones = bounded_broadcast(listing.select("location_id", "zone", "borough"))
    return (
        figures.join(zones, "location_id")
        .select("location_id", "zone", "borough", *averages())
        .orderBy(F.desc("trips"), "location_id")
    )
