"""Distances on the sphere and on the WGS84 ellipsoid, as JVM column expressions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackcraft._shipping import ship_by_value

ship_by_value(__name__)

#: Mean Earth radius of the haversine distance, metres.
EARTH_RADIUS_M = 6_371_000.0
#: WGS84 semi-major axis (metres) and flattening.
WGS84_A = 6_378_137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

#: Most iterations of Vincenty's inverse formula.  Consecutive fixes settle
#: in two or three rounds, long lines well within this; only nearly antipodal
#: pairs exhaust it.
VINCENTY_ITERATIONS = 200


def semicircles_to_degrees(c: Column) -> Column:
    """FIT positions are stored as semicircles: degrees = c * 180 / 2^31."""
    return c.cast("double") * F.lit(180.0 / 2**31)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle metres, ``2R * atan2(sqrt(a), sqrt(1 - a))``.

    ``a`` is clamped to [0, 1] against rounding; ``least``/``greatest`` would
    skip nulls, so the clamp uses ``when``.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def vincenty_np(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray, iterations: int = VINCENTY_ITERATIONS) -> np.ndarray:
    """Vectorised Vincenty inverse distance in metres on WGS84 (NaN where an input is NaN).

    Each element iterates until its longitude on the auxiliary sphere moves
    by less than 1e-12 rad.  Coincident points give 0.  Nearly antipodal
    pairs, where the iteration does not settle, are measured by
    :func:`_antipodal_m`.
    """
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lmb = big_l.copy()
    settled = np.zeros(lmb.shape, dtype=bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(iterations):
            sl, cl = np.sin(lmb), np.cos(lmb)
            sin_s = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
            cos_s = su1 * su2 + cu1 * cu2 * cl
            sigma = np.arctan2(sin_s, cos_s)
            sin_a = np.where(sin_s == 0, 0.0, cu1 * cu2 * sl / sin_s)
            cos2_a = 1 - sin_a**2
            cos_2sm = np.where(cos2_a == 0, 0.0, cos_s - 2 * su1 * su2 / cos2_a)
            c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
            nxt = big_l + (1 - c) * f * sin_a * (sigma + c * sin_s * (cos_2sm + c * cos_s * (-1 + 2 * cos_2sm**2)))
            settled = np.abs(nxt - lmb) < 1e-12
            lmb = np.where(settled, lmb, nxt)
            if settled.all():
                break
        sl, cl = np.sin(lmb), np.cos(lmb)
        sin_s = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        cos_s = su1 * su2 + cu1 * cu2 * cl
        sigma = np.arctan2(sin_s, cos_s)
        sin_a = np.where(sin_s == 0, 0.0, cu1 * cu2 * sl / sin_s)
        cos2_a = 1 - sin_a**2
        cos_2sm = np.where(cos2_a == 0, 0.0, cos_s - 2 * su1 * su2 / cos2_a)
        u_sq = cos2_a * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * sin_s * (
            cos_2sm + big_b / 4 * (cos_s * (-1 + 2 * cos_2sm**2) - big_b / 6 * cos_2sm * (-3 + 4 * sin_s**2) * (-3 + 4 * cos_2sm**2))
        )
        dist = b * big_a * (sigma - d_sigma)
    for k in np.flatnonzero(~settled & np.isfinite(lat1 + lon1 + lat2 + lon2)):
        dist[k] = _antipodal_m(lat1[k], lon1[k], lat2[k], lon2[k])
    return np.where(sin_s == 0, 0.0, dist)


def _antipodal_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Geodesic metres between two nearly antipodal points.

    The way crosses the circle a quarter turn from the first point, so it is
    the shortest way by any point of that circle; both halves are far from
    antipodal.  The best crossing is narrowed down from all directions.
    """
    centre, reach = np.pi, np.pi
    lat, lon = np.radians(lat1), np.radians(lon1)
    best = np.inf
    while reach > 1e-7:
        turn = centre + np.linspace(-reach, reach, 181)
        by_lat = np.degrees(np.arcsin(np.clip(np.cos(lat) * np.cos(turn), -1, 1)))
        by_lon = np.degrees(lon + np.arctan2(np.sin(turn) * np.cos(lat), -np.sin(lat) * np.cos(lat) * np.cos(turn)))
        same = np.ones_like(turn)
        way = vincenty_np(lat1 * same, lon1 * same, by_lat, by_lon) + vincenty_np(by_lat, by_lon, lat2 * same, lon2 * same)
        best, centre, reach = min(best, way.min()), turn[way.argmin()], reach / 30
    return float(best)


@F.pandas_udf(T.DoubleType())
def _geodesic_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    arrs = [s.to_numpy(dtype="float64", na_value=np.nan) for s in (lat1, lon1, lat2, lon2)]
    out = vincenty_np(*arrs)
    missing = np.isnan(arrs[0]) | np.isnan(arrs[1]) | np.isnan(arrs[2]) | np.isnan(arrs[3])
    return pd.Series(np.where(missing, np.nan, out)).where(~missing, None)


def geodesic_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Geodesic metres on the WGS84 ellipsoid; null when any input is null.

    Vincenty's iteration needs a loop per value.  Spark's expression engine
    has no loop that stays compiled, so the formula runs vectorised with
    NumPy over Arrow batches; the optimizer also keeps filters on the result
    above it instead of inlining the iteration into them.
    """
    return _geodesic_udf(lat1, lon1, lat2, lon2)


def with_geodesic_m(df: DataFrame, lat1: Column, lon1: Column, lat2: Column, lon2: Column, out: str) -> DataFrame:
    """Add ``out``: :func:`geodesic_m` of the two positions."""
    return df.withColumn(out, geodesic_m(lat1, lon1, lat2, lon2))


def vincenty_pair_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Plain-Python Vincenty distance, used to check the column form on small inputs."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    big_l = math.radians(lon2 - lon1)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lmb = big_l
    for _ in range(200):
        sl, cl = math.sin(lmb), math.cos(lmb)
        sin_s = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if sin_s == 0:
            return 0.0
        cos_s = su1 * su2 + cu1 * cu2 * cl
        sigma = math.atan2(sin_s, cos_s)
        sin_a = cu1 * cu2 * sl / sin_s
        cos2_a = 1 - sin_a**2
        cos_2sm = cos_s - 2 * su1 * su2 / cos2_a if cos2_a else 0.0
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        prev, lmb = lmb, big_l + (1 - c) * f * sin_a * (sigma + c * sin_s * (cos_2sm + c * cos_s * (-1 + 2 * cos_2sm**2)))
        if abs(lmb - prev) < 1e-12:
            break
    u_sq = cos2_a * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sigma = big_b * sin_s * (
        cos_2sm + big_b / 4 * (cos_s * (-1 + 2 * cos_2sm**2) - big_b / 6 * cos_2sm * (-3 + 4 * sin_s**2) * (-3 + 4 * cos_2sm**2))
    )
    return b * big_a * (sigma - d_sigma)
