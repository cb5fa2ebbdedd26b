"""Swiss grid (EPSG:2056, LV95) to WGS84 longitude and latitude as column expressions.

The conversion is the rigorous one the viewer's projection definition names:
the inverse Swiss oblique Mercator projection on the Bessel 1841 ellipsoid,
then a three-parameter geocentric datum shift to WGS84 (heights taken as 0).
Each stage is a separate ``transform`` over the vertex array, so no
subexpression is repeated and everything stays inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Projection parameters of EPSG:2056 (Bessel 1841 ellipsoid) and the datum shift to WGS84.
BESSEL_A = 6377397.155
BESSEL_INV_F = 299.1528128
LAT0_DEG = 46.95240555555556
LON0_DEG = 7.439583333333333
FALSE_EASTING = 2600000.0
FALSE_NORTHING = 1200000.0
TOWGS84 = (674.374, 15.056, 405.346)
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563

_E2 = (2 - 1 / BESSEL_INV_F) / BESSEL_INV_F
_E = math.sqrt(_E2)
_PHI0 = math.radians(LAT0_DEG)
_R = BESSEL_A * math.sqrt(1 - _E2) / (1 - _E2 * math.sin(_PHI0) ** 2)
_ALPHA = math.sqrt(1 + _E2 / (1 - _E2) * math.cos(_PHI0) ** 4)
_B0 = math.asin(math.sin(_PHI0) / _ALPHA)
_K = (math.log(math.tan(math.pi / 4 + _B0 / 2))
      - _ALPHA * math.log(math.tan(math.pi / 4 + _PHI0 / 2))
      + _ALPHA * _E / 2 * math.log((1 + _E * math.sin(_PHI0)) / (1 - _E * math.sin(_PHI0))))
_W_E2 = (2 - 1 / WGS84_INV_F) / WGS84_INV_F
_W_B = WGS84_A * (1 - 1 / WGS84_INV_F)
_W_EP2 = _W_E2 / (1 - _W_E2)

_LAT_ITERATIONS = 6


def _sphere(v: Column) -> Column:
    """Projected (E, N) -> latitude/longitude on the projection sphere relative to the origin."""
    y = (v["x"] - FALSE_EASTING) / _R
    x = (v["y"] - FALSE_NORTHING) / _R
    return F.struct(y.alias("l_bar"), (2 * (F.atan(F.exp(x)) - math.pi / 4)).alias("b_bar"))


def _rotate(s: Column) -> Column:
    lb, bb = s["l_bar"], s["b_bar"]
    b = F.asin(math.cos(_B0) * F.sin(bb) + math.sin(_B0) * F.cos(bb) * F.cos(lb))
    l = F.atan2(F.sin(lb), math.cos(_B0) * F.cos(lb) - math.sin(_B0) * F.tan(bb))
    return F.struct(b.alias("b"), (F.lit(math.radians(LON0_DEG)) + l / _ALPHA).alias("lam"))


def _latitude(s: Column) -> Column:
    """Bessel latitude from the sphere latitude by fixed-point iteration."""
    b = s["b"]
    base = (F.log(F.tan(math.pi / 4 + b / 2)) - _K) / _ALPHA
    phi = b
    for _ in range(_LAT_ITERATIONS):
        sv = base + _E * F.log(F.tan(math.pi / 4 + F.asin(_E * F.sin(phi)) / 2))
        phi = 2 * F.atan(F.exp(sv)) - math.pi / 2
    return F.struct(phi.alias("phi"), s["lam"].alias("lam"))


def _geocentric(s: Column) -> Column:
    phi, lam = s["phi"], s["lam"]
    n = BESSEL_A / F.sqrt(1 - _E2 * F.sin(phi) * F.sin(phi))
    return F.struct(
        (n * F.cos(phi) * F.cos(lam) + TOWGS84[0]).alias("X"),
        (n * F.cos(phi) * F.sin(lam) + TOWGS84[1]).alias("Y"),
        (n * (1 - _E2) * F.sin(phi) + TOWGS84[2]).alias("Z"))


def _geodetic(c: Column) -> Column:
    """Geocentric -> WGS84 longitude/latitude in degrees (Bowring's closed form)."""
    p = F.sqrt(c["X"] * c["X"] + c["Y"] * c["Y"])
    theta = F.atan2(c["Z"] * WGS84_A, p * _W_B)
    lat = F.atan2(c["Z"] + _W_EP2 * _W_B * F.pow(F.sin(theta), 3),
                  p - _W_E2 * WGS84_A * F.pow(F.cos(theta), 3))
    return F.struct(F.degrees(F.atan2(c["Y"], c["X"])).alias("lon"), F.degrees(lat).alias("lat"))


def lv95_to_wgs84(vertices: Column) -> Column:
    """Map an array of ``struct<x, y>`` in EPSG:2056 to an array of ``struct<lon, lat>`` in degrees."""
    a = F.transform(vertices, _sphere)
    a = F.transform(a, _rotate)
    a = F.transform(a, _latitude)
    a = F.transform(a, _geocentric)
    return F.transform(a, _geodetic)
