"""Zone, borough and code dimensions: building them and merging new input into them.

Every merge is keyed and idempotent: applying the same input twice leaves the
tables as applying it once. Dimensions are small (one row per zone or name),
so the few global orderings here (numbering new borough names) run over a
bounded set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.constants import PAYMENT_TYPES, RATE_CODES, VENDORS
from meterline.functions.polygons import reproject_geometry
from meterline.functions.overlay import united
from meterline.session import bounded_broadcast

GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

BOROUGH_SCHEMA = T.StructType([T.StructField("borough_id", T.IntegerType()), T.StructField("name", T.StringType())])

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("borough_id", T.IntegerType()),
        T.StructField("geometry", GEOMETRY_TYPE),
    ]
)


# Stored measures of a zone's geometry, carried through merges when the zone table has them.
MEASURE_COLUMNS = ("geom_area", "centroid_lon", "centroid_lat")


def empty_boroughs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], BOROUGH_SCHEMA)


def empty_zones(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ZONE_SCHEMA)


def first_non_null(value: str, order: str):
    """Value of the first row (by `order`) where `value` is not null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def dissolve_zone_records(shapes: DataFrame) -> DataFrame:
    """One row per zone id of the polygon records: first non-null zone and borough
    (by record number), and the union of the reprojected shapes.

    Records that overlap or share an edge become one part without a seam, and
    repeated ones collapse. Ids with no shape get a null geometry.
    """
    recs = shapes.filter(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("record_no"),
        F.col("zone"),
        F.col("borough"),
        F.when(F.size("coordinates") > 0, F.col("coordinates")).alias("shape"),
    )
    grouped = recs.groupBy("location_id").agg(
        first_non_null("zone", "record_no").alias("zone"),
        first_non_null("borough", "record_no").alias("borough"),
        F.array_sort(F.collect_set("shape")).alias("shapes"),
    )
    several = F.when(F.size("shapes") > 1, F.col("shapes"))
    one = F.when(F.size("shapes") == 1, F.col("shapes")[0])
    whole = grouped.select("location_id", "zone", "borough", F.coalesce(united(several), one).alias("whole"))
    return whole.select(
        "location_id", "zone", "borough", F.when(F.col("whole").isNotNull(), reproject_geometry(F.col("whole"))).alias("geometry")
    )


def upsert_boroughs(boroughs: DataFrame, names: DataFrame, order_col: str | None = None) -> DataFrame:
    """Insert borough names that are absent; existing rows keep their ids.

    New names get ids after the current greatest id, numbered by `order_col`
    (first appearance) or by name. The borough table is a handful of rows, so
    the numbering window over it is small.
    """
    new = (
        names.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg((F.min(order_col) if order_col else F.lit(0)).cast("long").alias("_ord"))
        .join(boroughs.select("name"), "name", "left_anti")
    )
    both = boroughs.select("borough_id", "name", F.lit(0).alias("_new"), F.lit(None).cast("long").alias("_ord")).unionByName(
        new.select(F.lit(None).cast("int").alias("borough_id"), "name", F.lit(1).alias("_new"), "_ord")
    )
    top = F.coalesce(F.max("borough_id").over(Window.partitionBy()), F.lit(0))
    rank = F.row_number().over(Window.partitionBy("_new").orderBy("_ord", "name"))
    return both.select(F.coalesce(F.col("borough_id"), top + rank).cast("int").alias("borough_id"), "name")


def load_zones(zones: DataFrame, boroughs: DataFrame, shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zone job: reproject and dissolve the polygon records, upsert their borough names,
    and merge the zones into the zone table (shape-derived columns replaced, service_zone kept).

    Returns (zones, boroughs) after the merge.
    """
    dissolved = dissolve_zone_records(shapes)
    names = shapes.filter(F.col("LocationID").isNotNull()).select(F.col("borough").alias("name"))
    boroughs2 = upsert_boroughs(boroughs, names)
    with_ids = dissolved.join(
        F.broadcast(boroughs2.withColumnRenamed("name", "borough")), "borough", "left"
    ).select("location_id", "zone", "borough_id", "geometry")
    kept = zones.join(with_ids.select("location_id"), "location_id", "left_anti")
    replaced = with_ids.join(zones.select("location_id", "service_zone"), "location_id", "left")
    merged = kept.unionByName(replaced.select(*ZONE_SCHEMA.fieldNames()))
    return merged, boroughs2


def reduce_lookup(lookup: DataFrame) -> DataFrame:
    """Lookup lines reduced to one row per location id, as applying them in line order would:
    the first line sets zone and borough, the last line sets service_zone."""
    return lookup.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.min_by("zone", "line_no").alias("zone"),
        F.min_by("borough", "line_no").alias("borough"),
        F.max_by("service_zone", "line_no").alias("service_zone"),
        F.min("line_no").alias("first_line"),
    )


def load_lookup(zones: DataFrame, boroughs: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lookup job: insert missing boroughs, insert new zones, overwrite service_zone of existing ones.

    `lookup` is the cleaned lookup (location_id, borough, zone, service_zone, line_no).
    An existing zone keeps its zone name, borough and geometry; its service_zone
    becomes the last line's value, even when that is null.
    """
    boroughs2 = upsert_boroughs(
        boroughs, lookup.select(F.col("borough").alias("name"), F.col("line_no")), order_col="line_no"
    )
    per_id = reduce_lookup(lookup)
    names = F.broadcast(boroughs2.select(F.col("name").alias("_bname"), F.col("borough_id").alias("_bid")))
    z = zones.alias("z")
    merged = (
        z.join(per_id.alias("l"), F.col("z.location_id") == F.col("l.location_id"), "full_outer")
        .join(names, F.col("l.borough") == F.col("_bname"), "left")
        .select(
            F.coalesce(F.col("z.location_id"), F.col("l.location_id")).alias("location_id"),
            F.when(F.col("z.location_id").isNotNull(), F.col("z.zone")).otherwise(F.col("l.zone")).alias("zone"),
            F.when(F.col("l.location_id").isNotNull(), F.col("l.service_zone"))
            .otherwise(F.col("z.service_zone"))
            .alias("service_zone"),
            F.when(F.col("z.location_id").isNotNull(), F.col("z.borough_id")).otherwise(F.col("_bid")).alias("borough_id"),
            F.col("z.geometry").alias("geometry"),
            *[F.col(f"z.{c}").alias(c) for c in MEASURE_COLUMNS if c in zones.columns],
        )
    )
    return merged, boroughs2


def zone_listing(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Every zone with its name, service zone and borough name: the zone to borough map of the jobs."""
    return (
        zones.join(F.broadcast(boroughs), "borough_id", "left")
        .select("location_id", "zone", "service_zone", F.col("name").alias("borough"))
    )


def code_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """The three static code tables (vendor, rate code, payment type)."""

    def table(items: dict, id_col: str, text_col: str) -> DataFrame:
        return spark.createDataFrame(
            [(k, v) for k, v in items.items()], T.StructType([T.StructField(id_col, T.IntegerType()), T.StructField(text_col, T.StringType())])
        )

    return {
        "vendor": table(VENDORS, "vendor_id", "name"),
        "rate_code": table(RATE_CODES, "rate_code_id", "description"),
        "payment_type": table(PAYMENT_TYPES, "payment_type_id", "description"),
    }


def seed_code_dimensions(existing: dict[str, DataFrame], spark: SparkSession) -> dict[str, DataFrame]:
    """Insert codes that are absent; existing rows are left untouched."""
    seeds = code_dimensions(spark)
    out = {}
    for name, seed in seeds.items():
        key = seed.columns[0]
        have = existing.get(name)
        if have is None:
            out[name] = seed
        else:
            out[name] = have.unionByName(seed.join(have.select(key), key, "left_anti"))
    return out


def with_names(trips: DataFrame, listing: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Trips with the names of their codes and zones: vendor, rate_code and payment_type, and zone, service_zone and borough
    of the pickup and dropoff. A code or zone id that is null or unknown has null names; no trip is lost or repeated."""
    for name, table in codes.items():
        key, text = table.columns
        named = bounded_broadcast(table.select(F.col(key).alias(f"_{name}"), F.col(text).alias(name)))
        trips = trips.join(named, trips[key] == named[f"_{name}"], "left")
    for side, key in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        names = [F.col(c).alias(f"{side}_{c}") for c in ("zone", "service_zone", "borough")]
        zones = bounded_broadcast(listing.select(F.col("location_id").alias(f"_{side}"), *names))
        trips = trips.join(zones, trips[key] == zones[f"_{side}"], "left")
    return trips


def code_usage(tables: dict[str, DataFrame], raw: DataFrame) -> DataFrame:
    """Each code of the code tables with its description and the number of raw trip rows that carry it."""
    columns = {"vendor": "VendorID", "rate_code": "RatecodeID", "payment_type": "payment_type"}
    # One pass over the trips: few combinations of codes are left to count apart.
    combined = raw.groupBy(*columns.values()).agg(F.count(F.lit(1)).alias("n"))
    carried = F.array(*(F.struct(F.lit(name).alias("table_name"), F.col(c).cast("double").alias("value")) for name, c in columns.items()))
    used = combined.select("n", F.explode(carried).alias("c")).groupBy("c.table_name", "c.value").agg(F.sum("n").alias("n"))
    codes = reduce(
        DataFrame.unionByName,
        (t.select(F.lit(name).alias("table_name"), F.col(t.columns[0]).alias("code"), F.col(t.columns[1]).alias("description")) for name, t in tables.items()),
    )
    counted = codes.withColumn("value", F.col("code").cast("double")).join(used, ["table_name", "value"], "left")
    return counted.select("table_name", "code", "description", F.coalesce("n", F.lit(0)).cast("long").alias("raw_rows"))
