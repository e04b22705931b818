"""Inputs of the reports: the raw tables of a source folder and what Spark derives from them.

A source folder holds the raw tables as parquet: trip_records, trip_text_records,
zone_lookup and zone_shapes. The reports read them, build the zone dimension
(zones job, then lookup job) and the cleaned trip fact, and work on those.
Nothing here is collected to the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import cleaning, dimensions
from meterline.sources import trips as trip_sources
from meterline.sources import zones as zone_sources


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    return trip_sources.read_trip_files(spark, table_path(folder, "trip_records"))


def trip_records_with_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip rows plus a stable identity (file and row position) that survives retries."""
    df = trip_sources.read_trip_files(spark, table_path(folder, "trip_records"))
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("__row_file"),
        F.col("_metadata.row_index").alias("__row_index"),
    )


def trip_text_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "trip_text_records"))


def zone_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return zone_sources.read_zone_shapes(spark, table_path(folder, "zone_shapes"))


def zone_shape_drafts(spark: SparkSession, folder: str) -> DataFrame:
    return zone_sources.read_zone_shapes(spark, table_path(folder, "zone_shape_drafts"))


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup lines, cleaned: location_id, borough, zone, service_zone, line_no."""
    return zone_sources.clean_zone_lookup(zone_sources.read_zone_lookup(spark, table_path(folder, "zone_lookup")))


@dataclass
class ZoneTables:
    zones: DataFrame
    boroughs: DataFrame

    def listing(self) -> DataFrame:
        """location_id, zone, service_zone, borough (name)."""
        return dimensions.zone_listing(self.zones, self.boroughs)

    def listing_with_geometry(self) -> DataFrame:
        """The listing plus each zone's lon/lat geometry (null when it has none), and its
        stored area and centroid when the zone table carries them."""
        measures = [c for c in ("geom_area", "centroid_lon", "centroid_lat") if c in self.zones.columns]
        return self.zones.join(F.broadcast(self.boroughs), "borough_id", "left").select(
            "location_id", "zone", "service_zone", F.col("name").alias("borough"), "geometry", *measures
        )


def zones_after_zone_job(spark: SparkSession, folder: str) -> ZoneTables:
    zones, boroughs = dimensions.load_zones(
        dimensions.empty_zones(spark), dimensions.empty_boroughs(spark), zone_shapes(spark, folder)
    )
    return ZoneTables(zones, boroughs)


def zone_tables(spark: SparkSession, folder: str, after_zone_job: ZoneTables | None = None) -> ZoneTables:
    """The zone dimension as a fresh load run leaves it: zones job, then lookup job."""
    first = after_zone_job or zones_after_zone_job(spark, folder)
    zones, boroughs = dimensions.load_lookup(first.zones, first.boroughs, zone_lookup(spark, folder))
    return ZoneTables(zones, boroughs)


def kept_trips(spark: SparkSession, folder: str, zones: ZoneTables | None = None) -> DataFrame:
    """The trip fact: rows kept by the ingest rules over trip_records, as stored (26 columns)."""
    zones = zones or zone_tables(spark, folder)
    return cleaning.clean_trips(trip_records(spark, folder), zones.listing())
