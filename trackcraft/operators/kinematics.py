"""Per-track deltas: time, distance, speed and slope from the preceding fix.

All of them read the preceding row of the track through the bucketed scan of
:mod:`trackcraft.operators.sequence`, so a track of any length is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackcraft.functions.geo import haversine_m, with_geodesic_m
from trackcraft.functions.timefmt import seconds_between
from trackcraft.operators.sequence import DAY_SECONDS, ScanSpec, scan, time_bucket
from trackcraft.schema import TRACK_ORDER


def track_bucket(bucket_s: int = DAY_SECONDS) -> Column:
    return time_bucket(F.col("time"), bucket_s, F.col("point_id"))


def with_previous(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ("track_uid",),
    order: Sequence[str] = TRACK_ORDER,
    bucket_s: int = DAY_SECONDS,
    reuse: bool = False,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the preceding row of the sequence."""
    bucket = None if reuse else time_bucket(F.col("time"), bucket_s, F.col("point_id"))
    return scan(df, keys, order, bucket, ScanSpec(lag=list(cols)), keep_bucket=keep_bucket)


def add_distance(df: DataFrame, method: str, out: str) -> DataFrame:
    """Metres from ``prev_lat``/``prev_lon`` to ``lat``/``lon``: ``haversine`` or ``spheroid``."""
    if method == "haversine":
        return df.withColumn(out, haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")))
    if method == "spheroid":
        return with_geodesic_m(df, F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"), out)
    raise ValueError(f"unknown distance method {method!r}")


def with_track_deltas(
    df: DataFrame,
    distance: str | None = None,
    keys: Sequence[str] = ("track_uid",),
    bucket_s: int = DAY_SECONDS,
    drop_repeated: bool = False,
    ele: bool = False,
    keep_bucket: bool = False,
) -> DataFrame:
    """``time_delta`` (seconds) and optionally ``distance_m`` from the preceding row.

    With ``drop_repeated`` a row whose time equals the preceding row's is
    removed first, and deltas are taken from the preceding *kept* row, in
    the same single scan.  Null on a track's first row.  With
    ``keep_bucket`` the output keeps the scan's bucket column and
    partitioning for a following scan over the same tracks.
    """
    lag_cols = ["time"] + (["lat", "lon"] if distance else []) + (["ele"] if ele else [])
    if drop_repeated:
        bucket = time_bucket(F.col("time"), bucket_s, F.col("point_id"))
        out = scan(df, keys, TRACK_ORDER, bucket, ScanSpec(lag=lag_cols, first_of_ties="time"), keep_bucket=keep_bucket)
    else:
        out = with_previous(df, lag_cols, keys, bucket_s=bucket_s, keep_bucket=keep_bucket)
    out = out.withColumn("time_delta", seconds_between(F.col("prev_time"), F.col("time")))
    if distance:
        out = add_distance(out, distance, "distance_m")
    return out.drop(*[f"prev_{c}" for c in lag_cols if c != "ele"])


def drop_repeated_times(df: DataFrame, keys: Sequence[str] = ("track_uid",), bucket_s: int = DAY_SECONDS) -> DataFrame:
    """Keep a track's first row and every row later than the preceding one.

    Rows are ordered by time then ``point_id``, so of several fixes with one
    time the smallest ``point_id`` stays and identical repeats collapse.
    """
    bucket = time_bucket(F.col("time"), bucket_s, F.col("point_id"))
    return scan(df, keys, TRACK_ORDER, bucket, ScanSpec(lag=["time"], first_of_ties="time")).drop("prev_time")


def speed_from(distance: Column, time_delta: Column, unit: str = "kmh") -> Column:
    """Distance over time, 0 when no time passed, null when either is null."""
    factor = 3.6 if unit == "kmh" else 1.0
    if unit not in ("kmh", "ms"):
        raise ValueError(f"unknown speed unit {unit!r}")
    return F.when(time_delta == 0, F.lit(0.0)).otherwise(F.try_divide(distance, time_delta) * F.lit(factor))


def with_slope(df: DataFrame) -> DataFrame:
    """``slope`` = ele minus the preceding ele; ``slope2`` = slope per metre (null at 0 m).

    Needs ``prev_ele`` (NaN counts as missing) and ``distance_m``.
    """
    ele = F.when(~F.isnan("ele"), F.col("ele"))
    prev = F.when(~F.isnan("prev_ele"), F.col("prev_ele"))
    slope = ele - prev
    return df.withColumn("slope", slope).withColumn(
        "slope2", F.when(F.col("distance_m") != 0, F.try_divide(F.col("slope"), F.col("distance_m")))
    )
