"""Use of the fleet: trips under way at once, cabs to place, and trips to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def trips_under_way(trips: DataFrame) -> DataFrame:
    """For each clock hour in which a trip is under way: the most at one moment, and the mean over the hour.

    A trip counts from its pickup up to its dropoff, which no longer counts. Trips shrink to one change for each moment
    at which any start or end, before anything is shuffled. Hours then hand on how many trips run across their borders,
    so each hour is worked out by itself. One task sees all hours, a number that follows the time span and not the trips.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    ends = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
    )
    changes = trips.select(F.explode(ends).alias("e")).groupBy("e.at").agg(F.sum("e.change").alias("change"))
    changes = changes.withColumn("hour_start", F.date_trunc("hour", "at").cast("timestamp_ntz")).checkpoint()

    in_time = Window.orderBy("hour_start")
    hours = changes.groupBy("hour_start").agg(F.sum("change").alias("change"))
    hours = hours.select(
        "hour_start",
        F.sum("change").over(in_time).alias("after"),
        (F.sum("change").over(in_time) - F.col("change")).alias("before"),
        F.lead("hour_start").over(in_time).alias("next_hour"),
    ).checkpoint()

    within, start = Window.partitionBy("hour_start").orderBy("at"), F.col("hour_start")
    moments = changes.join(hours, "hour_start").select(
        "hour_start",
        (F.col("before") + F.sum("change").over(within)).alias("running"),
        micros(F.col("at"), F.coalesce(F.lead("at").over(within), start + hour)).alias("lasting"),
        # What ran into the hour lasts until its first change.
        F.when(F.row_number().over(within) == 1, micros(start, F.col("at"))).alias("until_first"),
        "before",
    )
    busy = moments.groupBy("hour_start").agg(
        F.greatest(F.max("running"), F.coalesce(F.max(F.when(F.col("until_first") > 0, F.col("before"))), F.lit(0))).alias("peak_trips"),
        (F.sum(F.col("running") * F.col("lasting") + F.coalesce("until_first", F.lit(0)) * F.col("before")) / HOUR_MICROS).alias("mean_trips"),
    )
    # Hours without a change, in the middle of long trips.
    quiet = hours.filter((F.col("after") > 0) & (F.col("next_hour") > start + hour)).select(
        F.explode(F.sequence(start + hour, F.col("next_hour") - hour, hour)).alias("hour_start"),
        F.col("after").alias("peak_trips"),
        F.col("after").cast("double").alias("mean_trips"),
    )
    # Stored first: Spark looks at rows once before it sorts them, and would work out all moments for that again.
    return busy.filter(F.col("peak_trips") > 0).unionByName(quiet).checkpoint().orderBy("hour_start")


def cabs_to_place(trips: DataFrame) -> DataFrame:
    """Per date and zone: pickups, dropoffs, and the fewest cabs that must stand there at midnight so that each pickup of the
    day finds one. A dropoff leaves a free cab, also for a pickup at the same moment; no cab drives empty.

    Pickups and dropoffs shrink to one row for each zone and moment first, so the busiest zone's day stays small.
    """
    side = lambda at, zone, pickups: F.struct(
        F.col(at).alias("at"), F.col(zone).alias("location_id"), F.lit(pickups).alias("pickups"), F.lit(1 - pickups).alias("dropoffs")
    )
    sides = F.array(side("pickup_datetime", "pu_location_id", 1), side("dropoff_datetime", "do_location_id", 0))
    moments = (
        trips.select(F.explode(sides).alias("s")).select("s.*").filter(F.col("location_id").isNotNull())
        .groupBy(F.to_date("at").alias("service_date"), "location_id", "at")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    so_far = Window.partitionBy("service_date", "location_id").orderBy("at")
    missing = moments.withColumn("missing", F.sum(F.col("pickups") - F.col("dropoffs")).over(so_far))
    return (
        missing.groupBy("service_date", "location_id")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            F.greatest(F.max("missing"), F.lit(0)).alias("cabs_needed"),
        )
        .orderBy("service_date", "location_id")
    )


#: Days before a month from which its demand is forecast, and how many trips a zone's own hour must have had to count for
#: half against the hour's share in the whole city.
PAST_DAYS, HALF_TRUST = 91, 30


def demand_forecast(trips: DataFrame, zones: DataFrame, cut: str) -> DataFrame:
    """Trips to expect in each zone and clock hour of the month from `cut` on, beside those that came.

    A zone's trips per day are spread over the day as the whole city's are; where the zone's own hours have many trips,
    they count for more. Only trips of the 91 days before the cut are looked at, or of as many as there are.
    """
    start = F.lit(cut).cast("timestamp_ntz")
    end, pickup = start + F.expr("INTERVAL 1 MONTH"), F.col("pickup_datetime")
    past = trips.filter((pickup < start) & (pickup >= start - F.expr(f"INTERVAL {PAST_DAYS} DAYS")))
    seen = past.groupBy(F.col("pu_location_id").alias("location_id"), F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("seen"), F.min("pickup_datetime").alias("first")
    ).checkpoint()
    whole = seen.agg(F.sum("seen").alias("all"), F.greatest(F.ceil(F.timestamp_diff("HOUR", F.min("first"), start) / 24), F.lit(1)).alias("days"))
    by_zone = seen.groupBy("location_id").agg(F.sum("seen").alias("of_zone"))
    by_hour = seen.groupBy("hour").agg(F.sum("seen").alias("of_hour"))
    hours = F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = zones.select("location_id", F.explode(hours).alias("hour_start")).withColumn("hour", F.hour("hour_start"))
    came = trips.filter((pickup >= start) & (pickup < end)).groupBy(
        F.col("pu_location_id").alias("location_id"), F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("trips"))
    known = (
        grid.join(F.broadcast(whole)).join(by_zone, "location_id", "left").join(F.broadcast(by_hour), "hour", "left")
        .join(seen.drop("first"), ["location_id", "hour"], "left").join(came, ["location_id", "hour_start"], "left")
    )
    usual = F.col("of_zone") * F.col("of_hour") / F.col("all")  # over all days
    expected = (F.coalesce("seen", F.lit(0)) + HALF_TRUST) / (1 + HALF_TRUST / usual) / F.col("days")
    return known.select(
        "location_id", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce(expected, F.lit(0.0)).alias("expected_trips")
    ).orderBy("location_id", "hour_start")
