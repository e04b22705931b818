"""Estimates of how long a trip takes, learned from past trips.

Durations are compared as logarithms. A line through the logarithm of the distance comes first; then distance ranges,
routes and hours of the week each add the mean of what is still unexplained. Means of few trips are drawn towards 0, and
whatever was never seen adds nothing, so a new route is estimated from its distance and time. Where the distance is
missing, the usual one of the route stands in for it, or that of all trips.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.session import bounded_broadcast

#: Trips that an effect needs to count for half of what it shows.
HALF_TRUST = 20
#: Seconds to assume when there are no past trips at all.
WITHOUT_PAST = 900.0


def route() -> Column:
    """One number for both zones of a trip; a missing zone counts as one of its own."""
    return F.coalesce("pu_location_id", F.lit(-1)).cast("long") * 1_000_000 + F.coalesce("do_location_id", F.lit(-1))


def effect_keys() -> dict[str, Column]:
    """What each effect groups trips by, in the order in which they are learned."""
    hour_of_week = F.weekday("pickup_datetime") * 24 + F.hour("pickup_datetime")
    return {"range": F.floor(F.col("_distance") * 2), "route": route(), "hour": hour_of_week}


@dataclass
class DurationModel:
    usual: DataFrame  # the mean log distance of each route
    line: DataFrame  # one row: means of all trips, intercept and slope
    effects: dict[str, DataFrame]  # key and value of each effect

    def explained(self, trips: DataFrame) -> DataFrame:
        """`trips` with `_distance` and `_log_seconds`, the logarithm of the estimate so far."""
        distance = F.ln(F.greatest(F.col("trip_distance").cast("double"), F.lit(0.01)))
        usual = bounded_broadcast(self.usual.select(F.col("key").alias("_route"), F.col("value").alias("_usual")))
        known = trips.withColumn("_route", route()).join(usual, "_route", "left").join(F.broadcast(self.line))
        found = known.withColumn("_distance", F.coalesce(distance, "_usual", "_mean_distance", F.lit(0.0)))
        log_seconds = F.coalesce(F.col("_intercept") + F.col("_slope") * F.col("_distance"), "_mean_seconds", F.ln(F.lit(WITHOUT_PAST)))
        for name, key in effect_keys().items():
            if name in self.effects:
                effect = bounded_broadcast(self.effects[name].select(F.col("key").alias(f"_{name}_key"), F.col("value").alias(f"_{name}_effect")))
                found = found.withColumn(f"_{name}_key", key.cast("long")).join(effect, f"_{name}_key", "left")
                log_seconds = log_seconds + F.coalesce(f"_{name}_effect", F.lit(0.0))
        return found.select(*trips.columns, "_distance", log_seconds.alias("_log_seconds"))


def fitted(past: DataFrame) -> DurationModel:
    """Learn from past trips. Each effect takes one pass over them and leaves a small stored table."""
    taken = F.ln(F.greatest(F.col("trip_duration_sec"), F.lit(1)).cast("double"))
    distance = F.ln(F.greatest(F.col("trip_distance").cast("double"), F.lit(0.01)))
    usual = past.groupBy(route().alias("key")).agg(F.avg(distance).alias("value")).filter("value IS NOT NULL").checkpoint()
    line = past.agg(
        F.avg(distance).alias("_mean_distance"),
        F.avg(taken).alias("_mean_seconds"),
        F.regr_intercept(taken, distance).alias("_intercept"),
        F.regr_slope(taken, distance).alias("_slope"),
    ).checkpoint()
    model = DurationModel(usual, line, {})
    for name, key in effect_keys().items():
        left = model.explained(past).select(key.cast("long").alias("key"), (taken - F.col("_log_seconds")).alias("left"))
        effect = left.groupBy("key").agg((F.sum("left") / (F.count("left") + HALF_TRUST)).alias("value"))
        model.effects[name] = effect.checkpoint()
    return model


def estimated(trips: DataFrame, model: DurationModel) -> DataFrame:
    """`trips` with estimated_sec, which rests on pickup time, zones and distance only. It is never null."""
    return model.explained(trips).select(*trips.columns, F.exp("_log_seconds").alias("estimated_sec"))
