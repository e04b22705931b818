"""Planar polygon measures over nested coordinate arrays, as higher-order column functions.

A geometry is a list of polygons, each a list of rings (ring 0 the outer
boundary, others holes), each a list of [x, y] points. Rings may run either
way: each ring's area is taken with the orientation of its role (outer adds,
hole subtracts). Coordinates are shifted to the ring's first point before the
shoelace sum, so nearby large coordinates (longitudes near -74) do not cancel.
Work stays inside one row: a geometry is bounded by the size of one zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.projection import inverse_point


def _ring_stats(ring: Column, is_outer: Column) -> Column:
    """struct(area, mx, my): oriented area and first moments of one ring."""
    n = F.size(ring)
    ox = ring.getItem(0).getItem(0)
    oy = ring.getItem(0).getItem(1)

    def step(acc, i):
        a = ring[i]
        b = ring[F.pmod(i + 1, n)]
        ax, ay = a.getItem(0) - ox, a.getItem(1) - oy
        bx, by = b.getItem(0) - ox, b.getItem(1) - oy
        cross = ax * by - bx * ay
        return F.struct(
            (acc["a2"] + cross).alias("a2"),
            (acc["mx6"] + (ax + bx) * cross).alias("mx6"),
            (acc["my6"] + (ay + by) * cross).alias("my6"),
        )

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx6"), F.lit(0.0).alias("my6"))
    sums = F.aggregate(F.sequence(F.lit(0), n - 1), zero, step)
    sign = F.signum(sums["a2"]) * F.when(is_outer, F.lit(1.0)).otherwise(F.lit(-1.0))
    area = sign * sums["a2"] / F.lit(2.0)
    return F.struct(
        area.alias("area"),
        (sign * sums["mx6"] / F.lit(6.0) + area * ox).alias("mx"),
        (sign * sums["my6"] / F.lit(6.0) + area * oy).alias("my"),
    )


def geometry_stats(coords: Column) -> Column:
    """struct(area, mx, my) summed over every ring of every polygon of a geometry."""
    per_ring = F.flatten(
        F.transform(coords, lambda poly: F.transform(poly, lambda ring, j: _ring_stats(ring, j == 0)))
    )
    zero = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(
        per_ring,
        zero,
        lambda acc, s: F.struct(
            (acc["area"] + s["area"]).alias("area"),
            (acc["mx"] + s["mx"]).alias("mx"),
            (acc["my"] + s["my"]).alias("my"),
        ),
    )


def with_measures(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """`df` plus geom_area, centroid_lon and centroid_lat of its geometry column
    (all null without a geometry or area).

    The ring sums run once per row in their own projection; the measures are
    read from that struct, so the optimizer does not repeat the sums per output.
    """
    g = F.col(geometry)
    staged = df.select("*", F.when(g.isNotNull(), geometry_stats(g)).alias("_gs"))
    area = F.col("_gs.area")
    has_area = area.isNotNull() & (area != 0)
    return staged.select(
        *[F.col(c) for c in df.columns],
        area.alias("geom_area"),
        F.when(has_area, F.col("_gs.mx") / area).alias("centroid_lon"),
        F.when(has_area, F.col("_gs.my") / area).alias("centroid_lat"),
    )


def reproject_geometry(coords: Column) -> Column:
    """Every point of a state-plane geometry converted to [lon, lat] degrees."""
    return F.transform(
        coords, lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda p: inverse_point(p)))
    )


def round_geometry(coords: Column, digits: int = 9) -> Column:
    """Coordinates rounded to `digits` decimals (GeoJSON text output)."""
    return F.transform(
        coords,
        lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, lambda p: F.transform(p, lambda v: F.round(v, digits)))
        ),
    )


def geojson_multipolygon(coords: Column, digits: int = 9) -> Column:
    """GeoJSON MultiPolygon text of a lon/lat geometry, longitude first."""
    return F.when(
        coords.isNotNull(),
        F.to_json(
            F.struct(F.lit("MultiPolygon").alias("type"), round_geometry(coords, digits).alias("coordinates"))
        ),
    )
