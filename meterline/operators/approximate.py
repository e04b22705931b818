"""Approximate and sampled reports for very large trip sets, and the chunk-scoped audit.

Approximate aggregates are mergeable sketches (quantile summaries, HyperLogLog++)
that Spark combines map-side, so each group's work is bounded no matter how
many trips it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators import analytics, audit, cleaning
from meterline.session import bounded_broadcast

# Rank accuracy of the quantile summaries: relative rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def fare_quantiles_by_hour(trips: DataFrame, start=None, end=None, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup hour: trips (exact) and approximate median and 90th percentile fare."""
    q = F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.9], accuracy)
    return (
        analytics.windowed(trips, start, end)
        .groupBy("pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select("pickup_hour", "trips", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"))
        .orderBy("pickup_hour")
    )


def approx_distinct_destinations(trips: DataFrame, listing: DataFrame, method: str = "pairs", rsd: float = 0.01) -> DataFrame:
    """Per pickup zone of the dimension: trips and the number of distinct dropoff zones.

    method "pairs" (default) first reduces trips to distinct (pickup, dropoff)
    pairs, a key space bounded by zones squared and combined map-side, then
    counts pairs per pickup zone: exact, at the cost of a sketch. Method
    "sketch" uses HyperLogLog++ with relative error `rsd`, for keys without
    such a bound; it can be off by one on very small counts.
    """
    known = trips.filter(F.col("pu_location_id").isNotNull())
    if method == "sketch":
        agg = known.groupBy("pu_location_id").agg(
            F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("do_location_id", rsd).alias("distinct_destinations")
        )
    else:
        pairs = known.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("n"))
        agg = pairs.groupBy("pu_location_id").agg(
            F.sum("n").cast("long").alias("trips"), F.count("do_location_id").cast("long").alias("distinct_destinations")
        )
    ids = bounded_broadcast(listing.select(F.col("location_id").alias("_id")))
    return (
        agg.join(ids, agg["pu_location_id"] == ids["_id"], "left_semi")
        .select(F.col("pu_location_id").alias("location_id"), "trips", "distinct_destinations")
        .orderBy("location_id")
    )


def approx_top_flows(trips: DataFrame, top: int = 50) -> DataFrame:
    """Top origin-destination pairs by trips.

    The pair key space is bounded by zones squared, so the per-pair counts are
    combined map-side into at most that many rows per task and the answer is
    exact, which meets any stated count error; no sketch is needed.
    """
    pairs = analytics.zone_pairs(trips)
    return analytics.top_k(pairs, top, "trips", "pu_location_id", "do_location_id")


def sampled_hourly_demand(trips: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Hourly demand estimated from a Bernoulli sample: each trip kept with probability `fraction`.

    A hash of the seed and the trip's own values decides, so the same trips give the same sample however they are stored.
    A few columns tell trips apart well enough, and only these are read.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    telling = ("pickup_datetime", "dropoff_datetime", "fare_amount", "total_amount", "source_file")
    values = [F.col(c) for c in telling if c in trips.columns]
    sample = trips.filter(F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(1 << 30)) < int(fraction * (1 << 30)))
    return (
        sample.groupBy("pickup_hour")
        .agg((F.count(F.lit(1)) / F.lit(fraction)).alias("estimated_trips"), analytics.mean_of("fare_amount").alias("average_fare"))
        .orderBy("pickup_hour")
    )


def row_positions(raw_with_ids: DataFrame) -> DataFrame:
    """Each raw row's position within its source file (0-based, in stored order).

    A source file's rows are stored contiguously, possibly across several stored
    files taken in path order. One small aggregate gives, per (source file,
    stored file), the first row index and row count; a running sum over those
    few rows gives each stored file's offset. Only that table (one row per
    stored file) is joined back, as a broadcast unless it is large, so the trips
    stay where they are and no file's rows are gathered in one task.
    """
    from pyspark.sql import Window

    from meterline.session import bounded_broadcast, checkpoint_folder

    spans = raw_with_ids.groupBy("source_file", "__row_file").agg(
        F.min("__row_index").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy("source_file").orderBy("__row_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("source_file", "__row_file", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    checkpoint_folder(raw_with_ids.sparkSession)
    joined = raw_with_ids.join(bounded_broadcast(offsets.checkpoint()), ["source_file", "__row_file"])
    return joined.withColumn("__row_position", F.col("_offset") + F.col("__row_index") - F.col("_first")).drop("_first", "_offset")


def chunked_audit(raw_with_ids: DataFrame, chunk_rows: int = 50_000, borough_map: DataFrame | None = None) -> DataFrame:
    """Audit of an ingest that removes duplicates only within fixed-size row chunks of each file.

    A row's chunk is its position within its source file divided by
    `chunk_rows`; the chunk joins the duplicate key, so copies in different
    chunks both survive, as when each chunk is cleaned on its own.
    """
    with_chunk = row_positions(raw_with_ids).withColumn("__row_chunk", F.floor(F.col("__row_position") / F.lit(chunk_rows)))
    tagged = cleaning.tag_reasons(with_chunk)
    keys = cleaning.input_columns(tagged)
    groups = tagged.groupBy(*keys, "__row_chunk", cleaning.REASON).agg(F.count(F.lit(1)).alias(cleaning.COPIES)).drop("__row_chunk")
    return audit.audit_log(cleaning.derive_features(groups, borough_map))
