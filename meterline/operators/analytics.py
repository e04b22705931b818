"""The mobility questions over the trip fact: summary, demand by hour, zone and day,
origin-destination flows, data range, trip listings and related breakdowns.

Every function takes DataFrames (the fact, the zone listing, zone centroids) and
returns a DataFrame; nothing is collected. Aggregates run on the fact's own keys
first (map-side partial aggregation, then a shuffle of at most one row per key
and partition) and only then meet the small zone tables, so the big side never
shuffles for a join. Time windows are plain filters on pickup_datetime, which
Catalyst pushes to the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from meterline.functions.columns import in_window, iso_text, mean_of
from meterline.functions.constants import MAX_LISTING_LIMIT, TRIP_LISTING_COLUMNS
from meterline.operators.dimensions import code_dimensions
from meterline.session import bounded_broadcast


def windowed(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Trips with start <= pickup_datetime < end; each side applies only when given.

    On the stored fact, the same bounds are also put on the pickup_month
    partition column, so months outside the window are never listed or read.
    """
    if start is None and end is None:
        return trips
    cond = in_window("pickup_datetime", start, end)
    if "pickup_month" in trips.columns:
        if start is not None:
            cond = cond & (F.col("pickup_month") >= F.trunc(F.to_date(F.lit(start).cast("timestamp_ntz")), "month"))
        if end is not None:
            cond = cond & (F.col("pickup_month") <= F.to_date(F.lit(end).cast("timestamp_ntz")))
    return trips.filter(cond)


def trip_summary(trips: DataFrame) -> DataFrame:
    """total_trips, average_fare, average_distance (2 decimals; an average of exactly 0 reported as null)."""

    def rounded(c: str):
        return F.when(mean_of(c) != 0, F.round(mean_of(c), 2))

    return trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        rounded("fare_amount").alias("average_fare"),
        rounded("trip_distance").alias("average_distance"),
    )


def hourly_demand(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per pickup hour present in the window: trips, average_fare, average_tip_percent, by hour."""
    return (
        windowed(trips, start, end)
        .groupBy("pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean_of("fare_amount").alias("average_fare"),
            mean_of("tip_pct").alias("average_tip_percent"),
        )
        .orderBy("pickup_hour")
    )


def zone_aggregates(trips: DataFrame) -> DataFrame:
    """Per pickup zone id (non-null): trips and the two averages, before any zone join."""
    return (
        trips.filter(F.col("pu_location_id").isNotNull())
        .groupBy("pu_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean_of("fare_amount").alias("average_fare"),
            mean_of("tip_pct").alias("average_tip_percent"),
        )
    )


def by_zone(trips: DataFrame, listing: DataFrame, start=None, end=None) -> DataFrame:
    """Demand per pickup zone of the zone dimension (trips with unknown zones left out),
    busiest first, ties by location_id."""
    agg = zone_aggregates(windowed(trips, start, end))
    z = bounded_broadcast(listing.select("location_id", "zone", "borough"))
    return (
        agg.join(z, agg["pu_location_id"] == z["location_id"], "inner")
        .select("location_id", "zone", "borough", "trips", "average_fare", "average_tip_percent")
        .orderBy(F.desc("trips"), F.asc("location_id"))
    )


def by_zone_top(trips: DataFrame, listing: DataFrame, start=None, end=None, top: int | None = None) -> DataFrame:
    """The first `top` rows of by_zone (all rows when top is absent or not positive)."""
    rows = by_zone(trips, listing, start, end)
    return rows.limit(top) if top is not None and top > 0 else rows


def top_k(df: DataFrame, k: int, key, *ties) -> DataFrame:
    """The k rows with the largest key (null counted as 0), ties by `ties` ascending; k <= 0 gives none."""
    key = F.col(key) if isinstance(key, str) else key
    ordered = df.orderBy(F.coalesce(key, F.lit(0)).desc(), *[F.asc(t) for t in ties])
    return ordered.limit(max(int(k), 0))


def zone_pairs(trips: DataFrame) -> DataFrame:
    """Trips per (pu_location_id, do_location_id), both ids non-null, same-zone pairs included."""
    return (
        trips.filter(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy("pu_location_id", "do_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def flows(trips: DataFrame, centroids: DataFrame, top: int = 50, start=None, end=None) -> DataFrame:
    """Top origin-destination pairs by trips, with both zones' centroids.

    `centroids` (location_id, centroid_lat, centroid_lon) holds the zones of the
    dimension that have a geometry; pairs touching any other zone are left out.
    """
    pairs = zone_pairs(windowed(trips, start, end))
    c = bounded_broadcast(centroids.select("location_id", "centroid_lat", "centroid_lon"))
    pu = c.select(F.col("location_id").alias("_pu"), F.col("centroid_lat").alias("pickup_latitude"), F.col("centroid_lon").alias("pickup_longitude"))
    do = c.select(F.col("location_id").alias("_do"), F.col("centroid_lat").alias("dropoff_latitude"), F.col("centroid_lon").alias("dropoff_longitude"))
    joined = (
        pairs.join(pu, pairs["pu_location_id"] == pu["_pu"], "inner")
        .join(do, pairs["do_location_id"] == do["_do"], "inner")
        .select(
            "pu_location_id",
            "do_location_id",
            "trips",
            "pickup_latitude",
            "pickup_longitude",
            "dropoff_latitude",
            "dropoff_longitude",
        )
    )
    return top_k(joined, top, "trips", "pu_location_id", "do_location_id")


def data_range(trips: DataFrame) -> DataFrame:
    """Earliest and latest pickup as ISO text (null when there are no trips)."""
    return trips.agg(
        iso_text(F.min("pickup_datetime")).alias("start"),
        iso_text(F.max("pickup_datetime")).alias("end"),
    )


def check_paging(limit: int, offset: int) -> None:
    if limit is None or limit < 0 or limit > MAX_LISTING_LIMIT:
        raise ValueError(f"limit must be between 0 and {MAX_LISTING_LIMIT}")
    if offset is None or offset < 0:
        raise ValueError("offset must not be negative")


def list_trips(
    trips: DataFrame,
    start=None,
    end=None,
    min_distance: float | None = None,
    max_distance: float | None = None,
    limit: int = 100,
    offset: int = 0,
    after: dict | Row | None = None,
) -> DataFrame:
    """A page of trips ordered by pickup time (ties by the other listed columns, nulls first).

    `trips` must carry trip_id. Distance bounds are inclusive; a null distance
    fails either bound. Spark plans this as a top-k (TakeOrderedAndProject), so
    only offset + limit rows per task reach the final merge. To leaf through many
    pages, give the last row of a page as `after`: earlier months and row groups
    are then skipped, and every page costs what the first one does.
    """
    check_paging(limit, offset)
    rows = windowed(trips, start, end)
    order = ["pickup_datetime"] + [c for c in TRIP_LISTING_COLUMNS if c not in ("trip_id", "pickup_datetime")] + ["trip_id"]
    if after is not None:
        last = F.struct(*(F.lit(None if after[c] is None else str(after[c])).cast(trips.schema[c].dataType).alias(c) for c in order))
        rows = windowed(rows, str(after["pickup_datetime"])).filter(F.struct(*order) > last)
    if min_distance is not None:
        rows = rows.filter(F.col("trip_distance") >= F.lit(min_distance))
    if max_distance is not None:
        rows = rows.filter(F.col("trip_distance") <= F.lit(max_distance))
    return (
        rows.select(*TRIP_LISTING_COLUMNS)
        .orderBy(*[F.asc_nulls_first(c) for c in order])
        .offset(offset)
        .limit(limit)
    )


def list_trips_filtered(
    trips: DataFrame,
    listing: DataFrame,
    start=None,
    end=None,
    min_distance: float | None = None,
    max_distance: float | None = None,
    borough: str | None = None,
    payment_type_id: int | None = None,
    limit: int = 100,
    offset: int = 0,
    after: dict | Row | None = None,
) -> DataFrame:
    """list_trips with two more optional filters: the pickup zone's borough name
    (exact text) and the payment type code."""
    check_paging(limit, offset)
    rows = trips
    if borough is not None:
        names = bounded_broadcast(listing.filter(F.col("borough") == F.lit(borough)).select(F.col("location_id").alias("_zid")))
        rows = rows.join(names, rows["pu_location_id"] == names["_zid"], "left_semi")
    if payment_type_id is not None:
        rows = rows.filter(F.col("payment_type_id") == F.lit(payment_type_id))
    return list_trips(rows, start, end, min_distance, max_distance, limit, offset, after)


def daily_demand(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per pickup date: trips and average fare, distance and tip percent."""
    return (
        windowed(trips, start, end)
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean_of("fare_amount").alias("average_fare"),
            mean_of("trip_distance").alias("average_distance"),
            mean_of("tip_pct").alias("average_tip_percent"),
        )
        .orderBy("pickup_date")
    )


def pickup_month(c="pickup_datetime"):
    return F.trunc(F.to_date(F.col(c)), "month")


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Per pickup month (first day): trips, averages, inter-borough and weekend trips."""
    return (
        trips.groupBy(pickup_month().alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean_of("fare_amount").alias("average_fare"),
            mean_of("trip_distance").alias("average_distance"),
            F.count(F.when(F.col("is_inter_borough"), 1)).alias("inter_borough_trips"),
            F.count(F.when(F.col("is_weekend"), 1)).alias("weekend_trips"),
        )
        .orderBy("pickup_month")
    )


def zone_hour_demand(trips: DataFrame, listing: DataFrame, start=None, end=None) -> DataFrame:
    """Per (pickup zone of the dimension, pickup hour): trips and the two averages."""
    agg = (
        windowed(trips, start, end)
        .filter(F.col("pu_location_id").isNotNull())
        .groupBy("pu_location_id", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean_of("fare_amount").alias("average_fare"),
            mean_of("tip_pct").alias("average_tip_percent"),
        )
    )
    z = bounded_broadcast(listing.select("location_id"))
    return (
        agg.join(z, agg["pu_location_id"] == z["location_id"], "left_semi")
        .select(F.col("pu_location_id").alias("location_id"), "pickup_hour", "trips", "average_fare", "average_tip_percent")
        .orderBy("location_id", "pickup_hour")
    )


def borough_flows(trips: DataFrame, listing: DataFrame, start=None, end=None) -> DataFrame:
    """Trips, average fare and duration between pickup and dropoff boroughs.

    Trips are first reduced to zone pairs (at most zones squared rows), then the
    pairs are mapped to boroughs: the join never sees the raw trips.
    """
    pairs = (
        windowed(trips, start, end)
        .filter(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy("pu_location_id", "do_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare_sum"),
            F.count("fare_amount").alias("fare_n"),
            F.sum("trip_duration_sec").alias("dur_sum"),
            F.count("trip_duration_sec").alias("dur_n"),
        )
    )
    z = bounded_broadcast(listing.select("location_id", "borough"))
    pu = z.select(F.col("location_id").alias("_pu"), F.col("borough").alias("pickup_borough"))
    do = z.select(F.col("location_id").alias("_do"), F.col("borough").alias("dropoff_borough"))
    return (
        pairs.join(pu, pairs["pu_location_id"] == pu["_pu"], "inner")
        .join(do, pairs["do_location_id"] == do["_do"], "inner")
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("fare_sum").cast("double") / F.sum("fare_n")).alias("average_fare"),
            (F.sum("dur_sum").cast("double") / F.sum("dur_n")).alias("average_duration_sec"),
        )
        .orderBy(F.asc_nulls_first("pickup_borough"), F.asc_nulls_first("dropoff_borough"))
    )


def inter_borough_share_by_hour(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per pickup hour: trips, trips crossing borough lines, and their share."""
    return (
        windowed(trips, start, end)
        .groupBy("pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("is_inter_borough"), 1)).alias("inter_borough_trips"))
        .withColumn("share", F.col("inter_borough_trips").cast("double") / F.col("trips"))
        .orderBy("pickup_hour")
    )


def payment_type_mix(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per payment type code (null its own row): description, trips, fares and tipping."""
    agg = (
        windowed(trips, start, end)
        .groupBy("payment_type_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean_of("fare_amount").alias("average_fare"),
            mean_of("tip_amount").alias("average_tip_amount"),
            mean_of("tip_pct").alias("average_tip_percent"),
        )
    )
    codes = F.broadcast(code_dimensions(trips.sparkSession)["payment_type"])
    return (
        agg.join(codes, "payment_type_id", "left")
        .select("payment_type_id", "description", "trips", "average_fare", "average_tip_amount", "average_tip_percent")
        .orderBy(F.asc_nulls_last("payment_type_id"))
    )


def rate_code_fares(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per rate code (null its own row): description, trips, average fare, distance, fare per mile."""
    agg = (
        windowed(trips, start, end)
        .groupBy("rate_code_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean_of("fare_amount").alias("average_fare"),
            mean_of("trip_distance").alias("average_distance"),
            mean_of("fare_per_mile").alias("average_fare_per_mile"),
        )
    )
    codes = F.broadcast(code_dimensions(trips.sparkSession)["rate_code"])
    return (
        agg.join(codes, "rate_code_id", "left")
        .select("rate_code_id", "description", "trips", "average_fare", "average_distance", "average_fare_per_mile")
        .orderBy(F.asc_nulls_last("rate_code_id"))
    )


def weekday_weekend_hourly(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per (is_weekend, pickup hour): trips, distinct pickup dates, trips per day, average fare.

    Distinct dates come from a first aggregate per (group, date), which has at
    most one row per day and hour, so no distinct set is built per group.
    """
    per_day = (
        windowed(trips, start, end)
        .groupBy("is_weekend", "pickup_hour", F.to_date("pickup_datetime").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fs"), F.count("fare_amount").alias("fn"))
    )
    return (
        per_day.groupBy("is_weekend", "pickup_hour")
        .agg(
            F.sum("n").alias("trips"),
            F.count(F.lit(1)).alias("days"),
            (F.sum("fs").cast("double") / F.sum("fn")).alias("average_fare"),
        )
        .select("is_weekend", "pickup_hour", "trips", "days", (F.col("trips") / F.col("days")).alias("trips_per_day"), "average_fare")
        .orderBy("is_weekend", "pickup_hour")
    )


def speed_by_hour(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per pickup hour: trips, average speed, duration and distance."""
    return (
        windowed(trips, start, end)
        .groupBy("pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean_of("avg_speed_mph").alias("average_speed_mph"),
            mean_of("trip_duration_sec").alias("average_duration_sec"),
            mean_of("trip_distance").alias("average_distance"),
        )
        .orderBy("pickup_hour")
    )


def dashboard_window(trips: DataFrame, listing: DataFrame, start=None, end=None) -> DataFrame:
    """Hourly demand and by-zone demand of one window from one scan and one shuffle.

    Grouping sets aggregate the windowed trips by hour and by pickup zone in the
    same pass; zone rows then meet the zone dimension.
    """
    rows = windowed(trips, start, end).select("pickup_hour", "pu_location_id", "fare_amount", "tip_pct")
    both = rows.groupingSets([["pickup_hour"], ["pu_location_id"]], "pickup_hour", "pu_location_id").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("trips"),
        mean_of("fare_amount").alias("average_fare"),
        mean_of("tip_pct").alias("average_tip_percent"),
    )
    z = bounded_broadcast(listing.select("location_id", "zone", "borough"))
    hour = F.col("_g") == 1
    return (
        both.join(z, both["pu_location_id"] == z["location_id"], "left")
        .filter(hour | F.col("location_id").isNotNull())
        .select(
            F.when(hour, "hour").otherwise("zone").alias("kind"),
            F.when(hour, F.col("pickup_hour").cast("int")).otherwise(F.col("location_id").cast("int")).alias("hour_or_zone"),
            "zone",
            "borough",
            "trips",
            "average_fare",
            "average_tip_percent",
        )
        .orderBy("kind", F.desc("trips"), "hour_or_zone")
    )


def hourly_demand_by_borough(trips: DataFrame, listing: DataFrame, start=None, end=None) -> DataFrame:
    """Per pickup borough (null for zones without one) and pickup hour: trips, average fare and
    tip percent. Trips are reduced per (zone, hour) first; only those rows meet the zone map."""
    per_zone = (
        windowed(trips, start, end)
        .filter(F.col("pu_location_id").isNotNull())
        .groupBy("pu_location_id", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("fare_amount").alias("fs"),
            F.count("fare_amount").alias("fn"),
            F.sum("tip_pct").alias("ts"),
            F.count("tip_pct").alias("tn"),
        )
    )
    z = bounded_broadcast(listing.select("location_id", "borough"))
    return (
        per_zone.join(z, per_zone["pu_location_id"] == z["location_id"], "inner")
        .groupBy("borough", "pickup_hour")
        .agg(
            F.sum("n").alias("trips"),
            (F.sum("fs").cast("double") / F.sum("fn")).alias("average_fare"),
            (F.sum("ts").cast("double") / F.sum("tn")).alias("average_tip_percent"),
        )
        .orderBy(F.asc_nulls_first("borough"), "pickup_hour")
    )


FARE_COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge")


def fare_components_by_month(trips: DataFrame) -> DataFrame:
    """Per pickup month: trips, the sum of each fare component and of total_amount, and the trips
    whose components (all present) do not add up to their total to the cent."""
    parts = sum((F.col(c) for c in FARE_COMPONENTS[1:]), F.col(FARE_COMPONENTS[0]))
    complete = F.col("total_amount").isNotNull()
    for c in FARE_COMPONENTS:
        complete = complete & F.col(c).isNotNull()
    mismatch = complete & (parts != F.col("total_amount"))
    return (
        trips.groupBy(pickup_month().alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            *[F.sum(c).alias(f"sum_{c}") for c in FARE_COMPONENTS],
            F.sum("total_amount").alias("sum_total_amount"),
            F.count(F.when(mismatch, 1)).alias("unbalanced_trips"),
        )
        .orderBy("pickup_month")
    )


def vendor_share_by_month(trips: DataFrame) -> DataFrame:
    """Per pickup month and vendor code (null its own row): vendor name, trips, revenue
    (total_amount) and the vendor's share of the month's trips."""
    per_vendor = trips.groupBy(pickup_month().alias("pickup_month"), "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    month_trips = F.sum("trips").over(Window.partitionBy("pickup_month"))
    names = F.broadcast(code_dimensions(trips.sparkSession)["vendor"])
    return (
        per_vendor.withColumn("_month_trips", month_trips)
        .join(names, "vendor_id", "left")
        .select(
            "pickup_month",
            "vendor_id",
            F.col("name").alias("vendor_name"),
            "trips",
            "revenue",
            (F.col("trips") / F.col("_month_trips")).alias("trip_share"),
        )
        .orderBy("pickup_month", F.asc_nulls_last("vendor_id"))
    )
