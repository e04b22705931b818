"""Trips that cost far more than their route usually does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUTE = ["pu_location_id", "do_location_id", "_rate"]
COLUMNS = [
    "pickup_datetime", "dropoff_datetime", "vendor_id", "pu_location_id", "do_location_id", "rate_code_id", "trip_distance", "fare_amount",
]


def overcharged_trips(trips: DataFrame, times: int = 5) -> DataFrame:
    """Trips whose fare exceeds the median of their route by more than `times` the median difference from it.

    A route has one pickup zone, dropoff zone and rate code, which may be missing. Trips are counted by route and fare first:
    both medians come from these counts, so a route with a third of all trips has no more rows than different fares. Only
    fares that are too high then meet the trips.
    """
    known = trips.filter(F.col("fare_amount").isNotNull() & F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    known = known.withColumn("_rate", F.coalesce("rate_code_id", F.lit(-1)))
    fares = known.groupBy(*ROUTE, "fare_amount").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    median = lambda value: F.percentile(value.cast("double"), F.lit(0.5), F.col("n")).cast("decimal(12,3)")
    usual = fares.groupBy(*ROUTE).agg(median(F.col("fare_amount")).alias("usual_fare"), F.sum("n").alias("route_trips"))
    apart = F.abs(F.col("fare_amount") - F.col("usual_fare"))
    compared = fares.join(usual, ROUTE)
    spread = compared.groupBy(*ROUTE).agg(median(apart).alias("spread"))
    high = compared.join(spread, ROUTE).filter(F.col("fare_amount") - F.col("usual_fare") > F.col("spread") * times).drop("n")
    found = known.join(high, [*ROUTE, "fare_amount"]).select(*COLUMNS, "usual_fare", "spread", "route_trips")
    # Stored first: Spark looks at rows once before it sorts them, and would search all trips for that again.
    return found.checkpoint().orderBy(*COLUMNS)
