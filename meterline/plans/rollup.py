"""Upkeep of the hourly rollup: each trip file is counted once, from the trips it left in the fact."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.rollup import ROLLUP_SCHEMA, added_up, hourly_by_zone
from meterline.plans import fact


def counted_files(spark: SparkSession, rollup_path: str) -> set[str]:
    return {name for part in fact.parts(spark, rollup_path) for name in set(part.source_files) - set(part.replaced)}


def trips_of_files(spark: SparkSession, fact_path: str, skipped: set[str]) -> DataFrame | None:
    """The stored trips of all files but the skipped ones, from the folders that hold any; None when there are none."""
    holding = {part: set(part.source_files) - set(part.replaced) - skipped for part in fact.parts(spark, fact_path)}
    files = sorted(set().union(*holding.values()))
    if not files:
        return None
    trips = fact.read_parts(spark, fact_path, [part for part, new in holding.items() if new])
    return trips.where(F.coalesce("source_file", F.lit("")).isin(files)) if skipped else trips


def update_rollup(spark: SparkSession, fact_path: str, rollup_path: str, replaced: Iterable[str] = ()) -> bool:
    """Count the trips of files that the rollup lacks, and those of `replaced` files anew; tell whether there were any.

    Trips of files counted before aren't read. New figures appear in one step, so a run that stops changes nothing.
    Name files in `replaced` when their trips in the fact were replaced by a new delivery.
    """
    fact.create_fact_if_absent(spark, rollup_path)
    trips = trips_of_files(spark, fact_path, counted_files(spark, rollup_path) - set(replaced))
    if trips is None:
        return False
    run = fact.new_run()
    figures = hourly_by_zone(trips).select(*ROLLUP_SCHEMA.fieldNames())
    # Few rows are left, so each month's go into one file.
    figures.repartition("pickup_month").write.partitionBy("pickup_month").parquet(os.path.join(rollup_path, f"run={run}"))
    fact.add_run(spark, rollup_path, run, replaced, ROLLUP_SCHEMA)
    return True


def read_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """One row for each hour and pickup zone with trips: trips, and count and sum of fares and tip percentages."""
    stored = fact.read_parts(spark, rollup_path, fact.parts(spark, rollup_path), ROLLUP_SCHEMA)
    return added_up(stored, "hour_start", "pu_location_id")
