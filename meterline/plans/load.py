"""The whole load run: zones job, lookup job, then the trip ingest, into one store folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import dimensions
from meterline.plans import fact, ingest, inputs
from meterline.plans.versions import read_latest, versions, write_next
from meterline.session import bounded_broadcast


def seed_code_tables(spark: SparkSession, store_folder: str) -> dict[str, DataFrame]:
    """Create the tables of a store where they are absent, and store the codes that its code tables lack.

    A code that is stored keeps its description. Returns the code tables by name.
    """
    fact.create_fact_if_absent(spark, os.path.join(store_folder, ingest.FACT_TABLE))
    for name, empty in (("taxi_zone", dimensions.empty_zones(spark)), ("borough", dimensions.empty_boroughs(spark))):
        path = os.path.join(store_folder, name)
        if not versions(spark, path):
            write_next(empty, path)
    paths = {name: os.path.join(store_folder, name) for name in dimensions.code_dimensions(spark)}
    seeds = dimensions.code_dimensions(spark)
    existing = {name: read_latest(spark, path, seeds[name].limit(0)) for name, path in paths.items()}
    seeded = dimensions.seed_code_dimensions(existing, spark)
    return {name: write_next(table, paths[name]) for name, table in seeded.items()}


def _stored_tables(spark: SparkSession, store_folder: str) -> inputs.ZoneTables:
    """The newest stored zone and borough tables, empty where there are none."""
    return inputs.ZoneTables(
        read_latest(spark, os.path.join(store_folder, "taxi_zone"), dimensions.empty_zones(spark)),
        read_latest(spark, os.path.join(store_folder, "borough"), dimensions.empty_boroughs(spark)),
    )


def _store(zones: DataFrame, boroughs: DataFrame, store_folder: str) -> inputs.ZoneTables:
    boroughs = write_next(boroughs, os.path.join(store_folder, "borough"))
    zones = write_next(zones.select(*dimensions.ZONE_SCHEMA.fieldNames()), os.path.join(store_folder, "taxi_zone"))
    return inputs.ZoneTables(zones, boroughs)


def store_zones(spark: SparkSession, folder: str, store_folder: str) -> inputs.ZoneTables:
    """Zones job: merge the polygon records of `folder` into the stored zone and borough tables."""
    old = _stored_tables(spark, store_folder)
    return _store(*dimensions.load_zones(old.zones, old.boroughs, inputs.zone_shapes(spark, folder)), store_folder)


def store_lookup(spark: SparkSession, folder: str, store_folder: str) -> inputs.ZoneTables:
    """Lookup job: merge the zone lookup of `folder` into the stored zone and borough tables."""
    old = _stored_tables(spark, store_folder)
    return _store(*dimensions.load_lookup(old.zones, old.boroughs, inputs.zone_lookup(spark, folder)), store_folder)


def run_full_load(spark: SparkSession, folder: str, store_folder: str) -> DataFrame:
    """Zones, then lookup, then trips; returns (table_name, rows) of the stored tables.

    Each dimension step merges into the newest stored version of its tables and
    writes the next version, so re-running a step leaves the tables as they were.
    The trips step appends the kept rows to the fact and writes the audit.
    """
    store_zones(spark, folder, store_folder)
    tables = store_lookup(spark, folder, store_folder)
    listing = bounded_broadcast(tables.listing())
    run = ingest.run_trip_ingest(spark, inputs.trip_records(spark, folder), listing, store_folder)
    trips = fact.read_fact(spark, run.fact_path)
    counts = (
        tables.boroughs.select(F.lit("borough").alias("table_name"))
        .unionByName(tables.zones.select(F.lit("taxi_zone").alias("table_name")))
        .unionByName(trips.select(F.lit("trip").alias("table_name")))
    )
    return counts.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")).orderBy("table_name")
