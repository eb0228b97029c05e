"""Jobs built on geodesic distances, checked against a single-machine pandas version.

The pandas version sorts everything globally and shifts rows, the naive form
of the ordered logic; distances use the same Vincenty formula, which
test_cases checks against published values.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_bag
from trackcraft import tables
from trackcraft.functions.geo import vincenty_np

FOLDERS = ("sf0.01", "odd")


def _points(folder: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(folder, "gps_points.parquet")).drop(columns=["geometry"])
    df["time"] = pd.to_datetime(df["time"], utc=True).dt.tz_localize(None)
    return df


def _timeline(df: pd.DataFrame, reset_s: float) -> pd.DataFrame:
    t = df[df.time.notna() & df.lat.notna() & df.lon.notna()].sort_values(["time", "source_file", "point_id"], kind="stable").reset_index(drop=True)
    prev = t.shift(1)
    dt = (t.time - prev.time).dt.total_seconds()
    d = vincenty_np(prev.lat.to_numpy(float), prev.lon.to_numpy(float), t.lat.to_numpy(float), t.lon.to_numpy(float))
    t["time_delta"] = dt.fillna(0.0)
    dist = np.where(prev.time.isna(), 0.0, np.where(dt > reset_s, 0.0, np.nan_to_num(d, nan=0.0)))
    t["distance_delta"] = dist
    t["_first"] = prev.time.isna()
    return t


def _speed(t: pd.DataFrame) -> pd.Series:
    with np.errstate(divide="ignore", invalid="ignore"):
        return pd.Series(np.where(t.time_delta == 0, 0.0, t.distance_delta / t.time_delta * 3.6), index=t.index)


def _running_tracks(t: pd.DataFrame) -> pd.Series:
    flags = t.groupby("time", sort=True)["new_track"].sum().cumsum()
    return t.time.map(flags).astype("int64")


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_timeline_deltas(spark, folder):
    t = _timeline(_points(folder), 28800.0)
    assert_same_bag(tables.timeline_deltas(spark, folder), t[["point_id", "source_file", "time", "time_delta", "distance_delta"]], rel=1e-9, abs_tol=1e-6)


def test_drop_speed_outliers(spark, folder):
    t = _timeline(_points(folder), 28800.0)
    t["speed_kmh"] = _speed(t)
    exp = t[t.speed_kmh <= 120][["point_id", "source_file", "time", "time_delta", "distance_delta", "speed_kmh"]]
    assert_same_bag(tables.drop_speed_outliers(spark, folder), exp, rel=1e-9, abs_tol=1e-6)


def test_drop_stationary_points(spark, folder):
    t = _timeline(_points(folder), 28800.0)
    t["new_track"] = t._first | (t.distance_delta > 1000) | (t.time_delta > 28800)
    exp = t[t.new_track | (t.distance_delta > 0)][["point_id", "source_file", "time", "time_delta", "distance_delta", "new_track"]]
    assert_same_bag(tables.drop_stationary_points(spark, folder), exp, rel=1e-9, abs_tol=1e-6)


def test_sessionize_timeline(spark, folder):
    t = _timeline(_points(folder), 28800.0)
    t["new_track"] = t._first | (t.distance_delta > 1000) | (t.time_delta > 28800)
    t["track_id"] = _running_tracks(t)
    assert_same_bag(tables.sessionize_timeline(spark, folder), t[["point_id", "source_file", "time", "new_track", "track_id"]])


def _round(x: pd.Series, n: int) -> pd.Series:
    s = 10.0**n
    return np.sign(x) * np.floor(np.abs(x) * s + 0.5) / s


def test_timeline_tracks_fine(spark, folder):
    t = _timeline(_points(folder), 10800.0)
    t["speed_kmh"] = _speed(t)
    t["new_track"] = t._first | (t.distance_delta > 100) | (t.time_delta > 300)
    k = t[t.speed_kmh <= 120].copy()
    k["track_id"] = _running_tracks(k)
    k["speed_kmh"] = _round(k.speed_kmh, 2)
    exp = k[["track_id", "time", "lat", "lon", "ele", "distance_delta", "time_delta", "speed_kmh"]]
    assert_same_bag(tables.timeline_tracks_fine(spark, folder), exp, rel=1e-9, abs_tol=1e-6)


def test_timeline_tracks_coarse(spark, folder):
    p = _points(folder)
    p = p[p.time.notna()].copy()
    p["ele_r"] = np.where(p.ele.notna() & ~np.isnan(p.ele.astype(float)), _round(p.ele.astype(float), 0), np.nan)
    m = p.groupby("time").agg(lat=("lat", "mean"), lon=("lon", "mean"), ele=("ele_r", "mean")).reset_index()
    m["source_file"], m["point_id"] = "", 0
    t = _timeline(m, 28800.0)
    t["speed_kmh"] = _speed(t)
    t["new_track"] = t._first | (t.distance_delta > 1000) | (t.time_delta > 28800)
    k = t[(t.speed_kmh <= 120) & (t.new_track | (t.distance_delta > 0))].copy()
    k["track_id"] = _running_tracks(k)
    k["speed_kmh"] = _round(k.speed_kmh, 2)
    exp = k[["track_id", "time", "lat", "lon", "ele", "distance_delta", "time_delta", "speed_kmh"]]
    assert_same_bag(tables.timeline_tracks_coarse(spark, folder), exp, rel=1e-9, abs_tol=1e-6)


def _md5_tracks(folder: str) -> pd.DataFrame:
    import hashlib
    import uuid

    p = _points(folder)
    p = p[p.time.notna()].copy()
    key = p.source + "::" + p.source_file + "::" + p.track_name.fillna("") + "::" + p.track_fid.astype("Int64").astype(str).replace("<NA>", "0")
    p["track_uid"] = [str(uuid.UUID(hashlib.md5(k.encode()).hexdigest())) for k in key]
    return p.sort_values(["track_uid", "time", "point_id"], kind="stable").reset_index(drop=True)


def test_point_speeds_and_slopes(spark, folder):
    p = _md5_tracks(folder)
    prev = p.groupby("track_uid").shift(1)
    d = vincenty_np(prev.lat.to_numpy(float), prev.lon.to_numpy(float), p.lat.to_numpy(float), p.lon.to_numpy(float))
    p["distance_m"] = np.where(prev.time.isna(), np.nan, d)
    dt = (p.time - prev.time).dt.total_seconds()
    with np.errstate(divide="ignore", invalid="ignore"):
        p["speed"] = np.where(prev.time.isna(), np.nan, np.where(dt == 0, 0.0, p.distance_m / dt * 3.6))
        ele = p.ele.astype(float)
        pele = prev.ele.astype(float)
        p["slope"] = ele - pele
        p["slope2"] = np.where(p.distance_m == 0, np.nan, p.slope / p.distance_m)
    assert_same_bag(tables.point_distances_spheroid(spark, folder), p[["track_uid", "point_id", "time", "distance_m"]], abs_tol=1e-6)
    assert_same_bag(tables.point_speeds(spark, folder), p[["track_uid", "point_id", "time", "speed"]], abs_tol=1e-6)
    assert_same_bag(tables.point_slopes(spark, folder), p[["track_uid", "point_id", "time", "slope", "slope2"]], rel=1e-7, abs_tol=1e-6)


def test_gap_or_jump_breaks(spark, folder):
    p = _md5_tracks(folder)
    first = p.groupby(["track_uid", "time"]).cumcount() == 0
    k = p[first].copy()
    prev = k.groupby("track_uid").shift(1)
    d = vincenty_np(prev.lat.to_numpy(float), prev.lon.to_numpy(float), k.lat.to_numpy(float), k.lon.to_numpy(float))
    k["distance_m"] = np.where(prev.time.isna(), np.nan, d)
    k["time_delta"] = (k.time - prev.time).dt.total_seconds()
    k["is_break"] = (k.time_delta > 3600).fillna(False) | (k.distance_m > 5000)
    exp = k[["track_uid", "point_id", "time", "time_delta", "distance_m", "is_break"]]
    assert_same_bag(tables.gap_or_jump_breaks(spark, folder), exp, abs_tol=1e-6)
