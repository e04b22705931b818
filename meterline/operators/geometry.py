"""Zone geometry work: vertex reprojection, areas and centroids, GeoJSON, borough outlines, unions,
overlaps and neighbours of zones, and where pickups cluster.

Geometries are nested arrays handled with higher-order functions, one zone per
row; grouping happens only by zone id or borough, whose groups are bounded by
the size of the zone files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.overlay import greatest_overlap, shared_border, united
from meterline.functions.polygons import geojson_multipolygon, geometry_stats, round_geometry, with_measures
from meterline.functions.projection import inverse

#: Square feet from which two shapes overlap at all; less is rounding.
LEAST_OVERLAP = 0.01


def reproject_vertices(shapes: DataFrame) -> DataFrame:
    """One row per polygon vertex: record_no, part, ring, idx and its longitude/latitude."""
    parts = shapes.select("record_no", F.posexplode("coordinates").alias("part", "poly"))
    rings = parts.select("record_no", "part", F.posexplode("poly").alias("ring", "pts"))
    points = rings.select("record_no", "part", "ring", F.posexplode("pts").alias("idx", "p"))
    lon, lat = inverse(F.col("p").getItem(0), F.col("p").getItem(1))
    return points.select(
        "record_no",
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.col("idx").cast("int"),
        lon.alias("lon"),
        lat.alias("lat"),
    )


def zone_measures(zones: DataFrame) -> DataFrame:
    """zones plus geom_area, centroid_lon, centroid_lat of their lon/lat geometry
    (kept when the zone table already carries them)."""
    if {"geom_area", "centroid_lon", "centroid_lat"} <= set(zones.columns):
        return zones
    return with_measures(zones, "geometry")


def zone_report(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """The zone table as the zones job reports it: attributes, borough id and geometry measures."""
    return (
        zone_measures(zones)
        .join(F.broadcast(boroughs.withColumnRenamed("name", "borough")), "borough_id", "left")
        .select("location_id", "zone", "borough", "borough_id", "geom_area", "centroid_lon", "centroid_lat")
        .orderBy("location_id")
    )


def zone_centroids(zones: DataFrame) -> DataFrame:
    """Centroid latitude and longitude of every zone that has a geometry."""
    return (
        zone_measures(zones.filter(F.col("geometry").isNotNull()))
        .select("location_id", "centroid_lat", "centroid_lon")
    )


def zones_with_geometry(listing_with_geometry: DataFrame) -> DataFrame:
    """Zones that have a polygon, with zone, borough and service_zone."""
    return (
        listing_with_geometry.filter(F.col("geometry").isNotNull())
        .select("location_id", "zone", "borough", "service_zone")
        .orderBy("location_id")
    )


def zone_geojson_features(listing_with_geometry: DataFrame) -> DataFrame:
    """location_id and GeoJSON MultiPolygon text of every zone with a geometry."""
    return (
        listing_with_geometry.filter(F.col("geometry").isNotNull())
        .select("location_id", geojson_multipolygon(F.col("geometry")).alias("geometry"))
        .orderBy("location_id")
    )


def zones_feature_collection(listing_with_geometry: DataFrame) -> DataFrame:
    """One GeoJSON FeatureCollection document of all zones with a geometry (features [] when none).

    The document is one value by definition; it gathers one feature per zone of
    the dimension, a set bounded by the zone files and not by the trip data.
    """
    feats = listing_with_geometry.filter(F.col("geometry").isNotNull()).select(
        F.col("location_id"),
        F.to_json(
            F.struct(
                F.lit("Feature").alias("type"),
                F.struct(
                    F.lit("MultiPolygon").alias("type"),
                    round_geometry(F.col("geometry")).alias("coordinates"),
                ).alias("geometry"),
                F.struct("location_id", "zone", "borough", "service_zone").alias("properties"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("feature"),
    )
    return feats.agg(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.coalesce(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("location_id", "feature"))), lambda s: s["feature"]), ","), F.lit("")),
            F.lit("]}"),
        ).alias("document")
    )


def borough_outlines(zone_rows: DataFrame) -> DataFrame:
    """Per borough name: zones with geometry, area and centroid of their union.

    Zones never overlap, so the union's area and first moments are the sums over
    its zones; `zone_rows` has borough (name) and geometry per zone, and may
    already carry each zone's stored area and centroid.
    """
    measured = zone_measures(zone_rows.filter(F.col("geometry").isNotNull() & F.col("borough").isNotNull()))
    return (
        measured.groupBy("borough")
        .agg(
            F.count(F.lit(1)).alias("zones"),
            F.sum("geom_area").alias("geom_area"),
            F.sum(F.col("geom_area") * F.col("centroid_lon")).alias("_mx"),
            F.sum(F.col("geom_area") * F.col("centroid_lat")).alias("_my"),
        )
        .select(
            "borough",
            "zones",
            "geom_area",
            (F.col("_mx") / F.col("geom_area")).alias("centroid_lon"),
            (F.col("_my") / F.col("geom_area")).alias("centroid_lat"),
        )
        .orderBy("borough")
    )


def shapes_by_zone(records: DataFrame) -> DataFrame:
    """location_id, its number of records with a shape, and their different shapes. Groups are as small as the drawings of
    one zone; equal shapes are combined before they meet."""
    shaped = records.filter(F.col("LocationID").isNotNull() & (F.size("coordinates") > 0))
    return shaped.groupBy(F.col("LocationID").cast("int").alias("location_id")).agg(
        F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("coordinates")).alias("shapes")
    )


def zone_overlap_flags(records: DataFrame) -> DataFrame:
    """Per zone id with shaped records: record count, and whether two different shapes overlap in positive area.
    Touching along edges or at points does not count, nor does a repeated record."""
    overlap = greatest_overlap(F.col("shapes"), 0.0) > LEAST_OVERLAP
    return shapes_by_zone(records).select("location_id", "records", overlap.alias("overlaps")).orderBy("location_id")


def zone_overlaps(records: DataFrame) -> DataFrame:
    """Per zone id with shaped records: record count, and the greatest area in square feet that two records both cover.

    Areas below a square foot count as none. Records that draw the same ground, each less than a square foot beyond the
    other, don't overlap: one of them is superfluous, not wrong.
    """
    area = F.col("area")
    found = shapes_by_zone(records).withColumn("area", greatest_overlap(F.col("shapes"), 1.0))
    return found.select(
        "location_id", "records", (area >= 1).alias("overlaps"), F.when(area >= 1, area).otherwise(0.0).alias("overlap_area")
    )


def zone_unions(records: DataFrame) -> DataFrame:
    """location_id and the union of its records as one MultiPolygon, in the records' own coordinates."""
    # Few rows with much work each, so they are dealt to all cores.
    dealt = shapes_by_zone(records).repartition(4 * records.sparkSession.sparkContext.defaultParallelism, "location_id")
    return dealt.select("location_id", united(F.col("shapes")).alias("shape"))


def union_report(unions: DataFrame) -> DataFrame:
    """Per united shape: separate parts, holes, length of the whole border, and area."""
    ring_length = lambda ring: F.aggregate(
        F.sequence(F.lit(1), F.size(ring) - 1),
        F.lit(0.0),
        lambda had, i: had + F.hypot(ring[i][0] - ring[i - 1][0], ring[i][1] - ring[i - 1][1]),
    )
    add = lambda had, x: had + x
    return unions.select(
        "location_id",
        F.size("shape").alias("parts"),
        F.aggregate("shape", F.lit(0), lambda had, part: had + F.size(part) - 1).alias("holes"),
        F.aggregate(F.transform(F.flatten("shape"), ring_length), F.lit(0.0), add).alias("border_feet"),
        geometry_stats(F.col("shape"))["area"].alias("area_sqft"),
    )


def zone_neighbours(records: DataFrame, least_border: float = 1.0) -> DataFrame:
    """Pairs of zone ids, each both ways, whose shapes share at least `least_border` of border; a common point is not enough.

    Only zones whose boxes meet are compared. Their number follows the map, not the trips.
    """
    points = F.flatten(F.flatten(F.flatten("shapes")))
    values = lambda axis: F.transform(points, lambda point: point[axis])
    ends = [f(values(axis)).alias(f"{name}{axis}") for axis in (0, 1) for f, name in ((F.array_min, "low"), (F.array_max, "high"))]
    zones = shapes_by_zone(records).select("location_id", "shapes", *ends).checkpoint()
    a, b = zones.alias("a"), zones.alias("b")
    meet = [F.col(f"a.low{i}") <= F.col(f"b.high{i}") + least_border for i in (0, 1)]
    meet += [F.col(f"b.low{i}") <= F.col(f"a.high{i}") + least_border for i in (0, 1)]
    close = a.join(b, (F.col("a.location_id") < F.col("b.location_id")) & meet[0] & meet[1] & meet[2] & meet[3])
    border = shared_border(F.col("a_shapes"), F.col("b_shapes"))
    close = close.select(*(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("location_id", "shapes")))
    # The comparisons take long for so few rows, so they are dealt to all cores. Stored first, or Spark would compare before
    # it deals, and once for each use.
    dealt = close.repartition(4 * records.sparkSession.sparkContext.defaultParallelism, "a_location_id", "b_location_id").checkpoint()
    pairs = dealt.filter(border >= least_border).select(F.col("a_location_id").alias("location_id"), F.col("b_location_id").alias("neighbour_id")).checkpoint()
    return pairs.union(pairs.select("neighbour_id", "location_id"))


def zone_hotspots(trips: DataFrame, records: DataFrame) -> DataFrame:
    """For each zone with a shape and each hour of day: its trips, and how far pickups there and in the neighbouring zones
    exceed what chance would give (Getis-Ord Gi*), null where the figure has no meaning."""
    zones = records.filter(F.col("LocationID").isNotNull() & (F.size("coordinates") > 0)).select(F.col("LocationID").cast("int").alias("location_id")).distinct()
    counts = trips.groupBy(F.col("pu_location_id").alias("location_id"), "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    grid = zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(23)).cast("array<short>")).alias("pickup_hour"))
    grid = grid.join(counts, ["location_id", "pickup_hour"], "left").select("location_id", "pickup_hour", F.coalesce("n", F.lit(0)).alias("trips")).checkpoint()
    near = zone_neighbours(records).union(zones.select("location_id", F.col("location_id").alias("neighbour_id")))
    around = near.join(grid.withColumnRenamed("location_id", "neighbour_id"), "neighbour_id").groupBy("location_id", "pickup_hour").agg(
        F.sum("trips").alias("a"), F.count(F.lit(1)).alias("k")
    )
    hours = grid.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("n"), F.avg("trips").alias("m"), F.avg(F.col("trips") * F.col("trips")).alias("squares")
    )
    n, k, m = F.col("n"), F.col("k"), F.col("m")
    spread = F.sqrt(F.greatest(F.col("squares") - m * m, F.lit(0.0))) * F.sqrt((n * k - k * k) / F.nullif(n - 1, F.lit(0)))
    return (
        grid.join(around, ["location_id", "pickup_hour"]).join(F.broadcast(hours), "pickup_hour")
        .select(
            "location_id", "pickup_hour", "trips", (k - 1).cast("int").alias("neighbours"),
            ((F.col("a") - m * k) / F.nullif(spread, F.lit(0.0))).alias("gi_star"),
        )
        .orderBy("location_id", "pickup_hour")
    )
