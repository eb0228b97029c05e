"""The one-day slope analysis and its descriptive statistics, against pandas."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd

from tests.compare import assert_same_bag
from trackcraft import tables
from trackcraft.functions.geo import vincenty_np

DAY = (dt.datetime(2015, 5, 17), dt.datetime(2015, 5, 18))


def _expected(points: pd.DataFrame) -> pd.DataFrame:
    p = points[(points.time >= DAY[0]) & (points.time < DAY[1])].copy()
    p["_tk"] = p.track_fid.fillna(-1)
    p = p.sort_values(["path", "_tk", "time", "point_id"], kind="stable").reset_index(drop=True)
    g = p.groupby(["path", "_tk"])
    prev, nxt = g.shift(1), g.shift(-1)
    d_prev = vincenty_np(prev.lat.to_numpy(float), prev.lon.to_numpy(float), p.lat.to_numpy(float), p.lon.to_numpy(float))
    d_next = vincenty_np(p.lat.to_numpy(float), p.lon.to_numpy(float), nxt.lat.to_numpy(float), nxt.lon.to_numpy(float))
    first = prev.time.isna()
    dt_prev = (p.time - prev.time).dt.total_seconds()
    dt_next = (nxt.time - p.time).dt.total_seconds()
    with np.errstate(divide="ignore", invalid="ignore"):
        sp_prev = np.where(dt_prev == 0, np.nan, d_prev / dt_prev)
        sp_next = np.where(dt_next == 0, np.nan, d_next / dt_next)
    p["distance"] = np.where(first, 0.0, d_prev)
    p["speed"] = np.where(first, sp_next, sp_prev)
    p["slope"] = p.ele - prev.ele
    with np.errstate(divide="ignore", invalid="ignore"):
        p["slope2"] = np.where(p.distance == 0, np.nan, p.slope / p.distance)
    return p[["path", "track_fid", "point_id", "time", "lat", "lon", "ele", "distance", "speed", "slope", "slope2"]]


def test_slope_analysis_and_describe(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    pts = tables.read_gpx_points(spark, folder).toPandas()
    exp = _expected(pts)
    assert len(exp) > 0
    got = tables.slope_analysis(spark, folder, *DAY)
    assert_same_bag(got, exp, rel=1e-9, abs_tol=1e-6)
    stats = tables.describe_column(spark, folder, *DAY).first()
    v = exp.slope2.dropna().to_numpy(float)
    assert stats["count"] == len(v)
    assert np.isclose(stats["mean"], v.mean()) and np.isclose(stats["std"], v.std(ddof=1))
    for name, q in (("p25", 25), ("p50", 50), ("p75", 75)):
        assert np.isclose(stats[name], np.percentile(v, q))


def test_segment_elevation_gain_against_pandas(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = tables.clean_and_repair_tracks(spark, folder).toPandas().sort_values(["track_uid", "time", "point_id"])
    step = rows.groupby("track_uid")["ele"].diff()
    rows["up"], rows["down"] = step.clip(lower=0), (-step).clip(lower=0)
    exp = rows.groupby("track_uid").agg(
        points=("point_id", "size"), start_time=("time", "min"), end_time=("time", "max"), distance_m=("distance_meters", "sum"),
        ascent_m=("up", "sum"), descent_m=("down", "sum"), min_ele=("ele", "min"), max_ele=("ele", "max"),
    ).reset_index()
    assert_same_bag(tables.segment_elevation_gain(spark, folder), exp, rel=1e-9, abs_tol=1e-6)
