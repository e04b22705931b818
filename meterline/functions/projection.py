"""Inverse Lambert conformal conic (two standard parallels) as Spark column math.

Converts New York Long Island state-plane coordinates (EPSG:2263, US survey
feet, NAD83) to longitude/latitude degrees; the NAD83 to WGS84 datum shift
is ignored. The latitude comes from the usual fixed-point iteration, unrolled
so that each step refers to the previous latitude once (through atanh), which
keeps the expression tree linear in the number of steps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:2263 parameters: GRS80 ellipsoid, standard parallels 41°02' and 40°40' N,
# origin 40°10' N 74° W, false easting 300 000 m, false northing 0, US survey foot.
SEMI_MAJOR_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLEL_1 = 41 + 2 / 60
STANDARD_PARALLEL_2 = 40 + 40 / 60
ORIGIN_LATITUDE = 40 + 10 / 60
ORIGIN_LONGITUDE = -74.0
FALSE_EASTING_M = 300000.0
FALSE_NORTHING_M = 0.0
US_SURVEY_FOOT_M = 1200 / 3937

LATITUDE_STEPS = 7

_f = 1 / INVERSE_FLATTENING
_E = math.sqrt(2 * _f - _f * _f)


def _m(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - (_E * math.sin(phi)) ** 2)


def _t(phi: float) -> float:
    es = _E * math.sin(phi)
    return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (_E / 2)


_p1 = math.radians(STANDARD_PARALLEL_1)
_p2 = math.radians(STANDARD_PARALLEL_2)
_p0 = math.radians(ORIGIN_LATITUDE)
_N = (math.log(_m(_p1)) - math.log(_m(_p2))) / (math.log(_t(_p1)) - math.log(_t(_p2)))
_F = _m(_p1) / (_N * _t(_p1) ** _N)
_R0 = SEMI_MAJOR_M * _F * _t(_p0) ** _N


def forward(lon_deg: float, lat_deg: float) -> tuple[float, float]:
    """Longitude/latitude to state-plane feet, in plain Python (for checks and tests)."""
    phi = math.radians(lat_deg)
    r = SEMI_MAJOR_M * _F * _t(phi) ** _N
    theta = _N * (math.radians(lon_deg) - math.radians(ORIGIN_LONGITUDE))
    e = FALSE_EASTING_M + r * math.sin(theta)
    n = FALSE_NORTHING_M + _R0 - r * math.cos(theta)
    return e / US_SURVEY_FOOT_M, n / US_SURVEY_FOOT_M


def inverse(x_ft: Column, y_ft: Column) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees of a state-plane point given in US survey feet."""
    dx = x_ft * F.lit(US_SURVEY_FOOT_M) - F.lit(FALSE_EASTING_M)
    dy = F.lit(_R0) - (y_ft * F.lit(US_SURVEY_FOOT_M) - F.lit(FALSE_NORTHING_M))
    r = F.sqrt(dx * dx + dy * dy)
    t = F.pow(r / F.lit(SEMI_MAJOR_M * _F), F.lit(1 / _N))
    theta = F.atan2(dx, dy)
    lon = theta / F.lit(_N) + F.lit(math.radians(ORIGIN_LONGITUDE))
    phi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
    for _ in range(LATITUDE_STEPS):
        phi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t * F.exp(-F.lit(_E) * F.atanh(F.lit(_E) * F.sin(phi))))
    return F.degrees(lon), F.degrees(phi)


def inverse_point(point: Column) -> Column:
    """[x, y] in feet to [lon, lat] in degrees."""
    lon, lat = inverse(point.getItem(0), point.getItem(1))
    return F.array(lon, lat)
