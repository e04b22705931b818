"""Zone sources: the lookup file (text) and the polygon records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.constants import NA_TOKENS


def na_to_null(c: Column) -> Column:
    """The zone files' missing-value tokens become null; any other text is kept exactly."""
    return F.when(~c.isin(*NA_TOKENS), c)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup table as stored (parquet with the file's header names)."""
    return spark.read.parquet(path)


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup CSV (one small file) as text with its header; line_no counts file lines,
    the header being line 1. The file's splits are read in order into one partition, so row
    numbers follow the file."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path).coalesce(1)
    return raw.withColumn("line_no", F.monotonically_increasing_id() + F.lit(2))


def clean_zone_lookup(raw: DataFrame) -> DataFrame:
    """Header names trimmed and lower-cased, missing-value tokens to null, ids as integers.

    Output: location_id, borough, zone, service_zone, line_no; repeated copies of a
    line (same line_no) collapse to one.
    """
    renamed = raw.toDF(*[c.strip().lower() for c in raw.columns])
    return renamed.select(
        F.trim(F.col("locationid")).try_cast("int").alias("location_id"),
        na_to_null(F.col("borough")).alias("borough"),
        na_to_null(F.col("zone")).alias("zone"),
        na_to_null(F.col("service_zone")).alias("service_zone"),
        F.col("line_no").cast("long").alias("line_no"),
    ).dropDuplicates(["line_no"])


def read_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Polygon records: record_no, LocationID, zone, borough, shape_type and nested coordinates
    (polygons, rings, points [x, y]) in the state-plane projection."""
    return spark.read.parquet(path)


GEOJSON_SCHEMA = (
    "features array<struct<type: string, "
    "properties: struct<LocationID: long, zone: string, borough: string>, "
    "geometry: struct<type: string, coordinates: string>>>"
)


def read_zone_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Polygon records from GeoJSON FeatureCollection files, shaped like the parquet records.

    Coordinates are read as raw JSON text (their nesting depth differs between
    Polygon and MultiPolygon) and parsed per geometry type; a Polygon becomes a
    one-part list of polygons. record_no is the feature's position in its file.
    """
    doc = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", True).json(path)
    feats = doc.select(F.posexplode("features").alias("record_no", "f"))
    kind = F.col("f.geometry.type")
    text = F.col("f.geometry.coordinates")
    coords = F.when(kind == "Polygon", F.array(F.from_json(text, "array<array<array<double>>>"))).when(
        kind == "MultiPolygon", F.from_json(text, "array<array<array<array<double>>>>")
    )
    return feats.select(
        F.col("record_no").cast("long"),
        F.col("f.properties.LocationID").cast("int").alias("LocationID"),
        F.col("f.properties.zone").alias("zone"),
        F.col("f.properties.borough").alias("borough"),
        kind.alias("shape_type"),
        coords.alias("coordinates"),
    )
