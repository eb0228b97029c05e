"""Hand-made cases for thresholds, ties and edges."""

from __future__ import annotations

import math
import random
import struct
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.points import point, points
from trackcraft.functions.geo import haversine_m, vincenty_np
from trackcraft.functions.ids import md5_uuid, uuid5
from trackcraft.operators import containment, elevation, kinematics, segments
from trackcraft.operators.elevation import is_valid_ele
from trackcraft.operators.identity import TRACK_NAMESPACE
from trackcraft.operators.sequence import ScanSpec, scan, time_bucket
from trackcraft.schema import TRACK_ORDER


def _by_pid(df, col="ele"):
    return {r.point_id: r[col] for r in df.collect()}


def test_mask_closed_range_and_nan(spark):
    df = points(spark, [point(i, i, ele=e) for i, e in enumerate([-0.1, 0.0, 4000.0, 4000.1, float("nan")])])
    assert _by_pid(elevation.mask_elevation(df)) == {0: None, 1: 0.0, 2: 4000.0, 3: None, 4: None}
    no_top = _by_pid(elevation.mask_elevation(df, 0.0, None))
    assert no_top == {0: None, 1: 0.0, 2: 4000.0, 3: 4000.1, 4: None}


def _track(spark, times, eles):
    rows = [point(i, t, ele=e) for i, (t, e) in enumerate(zip(times, eles))]
    return points(spark, rows).withColumn("track_uid", F.lit("u"))


@pytest.mark.parametrize(
    "method,scale,expected",
    [("time", 2, {1: 110.0, 2: 120.0}), ("position", 2, {1: 133.33, 2: 166.67}), ("midpoint", 3, {1: 150.0, 2: 150.0})],
)
def test_interpolation_examples(spark, method, scale, expected):
    df = _track(spark, [0, 10, 20, 100], [100.0, -1.0, -1.0, 200.0])
    out = elevation.interpolate(df, ["track_uid"], TRACK_ORDER, ~is_valid_ele(), is_valid_ele(), method=method, scale=scale,
                                leading="keep", trailing="keep", none="keep")
    got = _by_pid(out)
    assert got[0] == 100.0 and got[3] == 200.0
    assert {k: got[k] for k in (1, 2)} == expected


def test_position_interpolation_then_nearest_edges(spark):
    df = _track(spark, [0, 1, 2, 3, 4], [None, 10.0, None, 30.0, None])
    out = elevation.interpolate(df, ["track_uid"], TRACK_ORDER, F.col("ele").isNull(), F.col("ele").isNotNull(),
                                method="position", scale=None, leading="nearest", trailing="nearest")
    assert [v for _, v in sorted(_by_pid(out).items())] == [10.0, 10.0, 20.0, 30.0, 30.0]


def test_gap_break_is_strict(spark):
    df = _track(spark, [0, 3600, 7200.5], [1.0, 1.0, 1.0])
    kept = kinematics.with_track_deltas(df, drop_repeated=True)
    got = {r.point_id: r.is_break for r in segments.mark_gap_breaks(kept, 3600.0).collect()}
    assert got == {0: False, 1: False, 2: True}


def test_repeated_times_keep_smallest_point(spark):
    df = _track(spark, [0, 0, 5, 5, 5], [1.0] * 5)
    dup = df.unionByName(df.filter(F.col("point_id") == 3))
    kept = kinematics.drop_repeated_times(dup)
    assert sorted(r.point_id for r in kept.collect()) == [0, 2]
    assert sorted(r.point_id for r in kinematics.drop_repeated_times(kept).collect()) == [0, 2]


def test_distances_known_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    r = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("h")).first()
    assert round(r.h, 2) == 111194.93
    import numpy as np

    v = vincenty_np(np.array([0.0, -37.95103341666667]), np.array([0.0, 144.42486788888888]),
                    np.array([0.0, -37.65282113888889]), np.array([1.0, 143.92649552777777]))
    assert round(v[0], 2) == 111319.49
    assert abs(v[1] - 54972.271) < 1e-3  # Vincenty's published Flinders Peak to Buninyong line


def test_geodesic_column_handles_nulls_and_antimeridian(spark):
    from trackcraft.functions.geo import geodesic_m

    df = spark.createDataFrame([(0.0, 179.9999, 0.0, -179.9999), (None, 1.0, 2.0, 3.0), (10.0, 10.0, 10.0, 10.0)], "a double, b double, c double, d double")
    got = [r.g for r in df.select(geodesic_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("g")).collect()]
    assert abs(got[0] - 22.2639) < 1e-3 and got[1] is None and got[2] == 0.0


def test_nearest_donor_wins(spark):
    north = 1 / 111_320.0
    rows = [point(0, 0, lat=40.0, lon=-3.0, ele=None)]
    rows += [point(i, i, lat=40.0 + m * north, lon=-3.0, ele=e) for i, (m, e) in enumerate([(1, 10.0), (4, 20.0), (6, 90.0)], start=1)]
    out = elevation.impute_nearest(points(spark, rows))
    assert _by_pid(out)[0] == 10.0


def test_radius_mean_within_five_metres(spark):
    north = 1 / 111_320.0
    rows = [point(0, 0, lat=40.0, lon=-3.0, ele=None)]
    rows += [point(i, i, lat=40.0 + m * north, lon=-3.0, ele=e) for i, (m, e) in enumerate([(1, 10.0), (4, 20.0), (6, 90.0)], start=1)]
    rows.append(point(9, None, lat=40.0, lon=-3.0, ele=None))
    got = _by_pid(elevation.impute_radius(points(spark, rows)))
    assert got[0] == 15.0 and got[9] is None


def test_ids_match_python(spark):
    df = spark.createDataFrame([("GPX::Current.gpx::0",), ("FIT::año.fit::0",)], "s string")
    for r in df.select("s", uuid5(TRACK_NAMESPACE, F.col("s")).alias("u"), md5_uuid(F.col("s")).alias("m")).collect():
        assert r.u == str(uuid.uuid5(uuid.UUID(TRACK_NAMESPACE), r.s))
        import hashlib

        assert r.m == str(uuid.UUID(hashlib.md5(r.s.encode()).hexdigest()))


def _random_points(spark, n, keys=("a", "b"), seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = None if rnd.random() < 0.05 else rnd.randint(0, 30) * 900
        e = None if rnd.random() < 0.3 else float(rnd.randint(-3, 9))
        rows.append(point(i, t, ele=e, name=rnd.choice(keys)))
    df = points(spark, rows)
    return df.unionByName(df.filter(F.col("point_id") % 7 == 0))


def test_scan_equals_plain_windows(spark):
    df = _random_points(spark, 600).withColumn("flag", F.col("point_id") % 3 == 0)
    spec = ScanSpec(lag=["point_id", "ele"], valid=is_valid_ele(), carry=["ele", "point_id"], position=True,
                    running_sum=(F.col("flag"), "time"))
    out = scan(df, ["track_name"], TRACK_ORDER, time_bucket(F.col("time"), 3600, F.col("point_id")), spec)
    w = Window.partitionBy("track_name").orderBy(F.col("time").asc_nulls_last(), "point_id")
    ok = is_valid_ele()
    ref = df.select(
        "track_name", "point_id", "time",
        F.lag("point_id").over(w).alias("prev_point_id"),
        F.row_number().over(w).alias("seq_pos"),
        F.last(F.when(ok, F.struct("ele", "point_id")), True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_valid"),
        F.sum(F.col("flag").cast("long")).over(Window.partitionBy("track_name").orderBy(F.col("time").asc_nulls_last())
                                               .rangeBetween(Window.unboundedPreceding, 0)).alias("run_sum"),
    )
    cols = ["track_name", "point_id", "prev_point_id", "seq_pos", "prev_valid"]
    assert sorted(map(tuple, out.select(*cols).collect())) == sorted(map(tuple, ref.select(*cols).collect()))
    timed = ["track_name", "point_id", "run_sum"]
    assert sorted(map(tuple, out.filter(F.col("time").isNotNull()).select(*timed).collect())) == sorted(
        map(tuple, ref.filter(F.col("time").isNotNull()).select(*timed).collect()))


def _pairwise(bounds, ties):
    out = set()
    for c in bounds:
        for p in bounds:
            if c[0] == p[0] or not (p[1] <= c[1] and c[2] <= p[2]):
                continue
            same = p[1] == c[1] and p[2] == c[2]
            if ties == "drop" or not same or p[3] > c[3] or (ties == "uid" and p[3] == c[3] and p[0] > c[0]):
                out.add((c[0], p[0]))
    return out


@pytest.mark.parametrize("ties", ["keep", "uid", "drop"])
def test_sweep_and_pairs_equal_pairwise(spark, ties):
    import datetime as dt

    rnd = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    bounds = []
    for i in range(150):
        s = rnd.randint(0, 40) * 3600
        e = s + rnd.choice([0, 3600, 7200, 86400, 3 * 86400])
        bounds.append((f"t{i:03d}", base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=e), rnd.randint(1, 3)))
    df = spark.createDataFrame(bounds, "track_uid string, start_time timestamp, end_time timestamp, points long")
    expected = _pairwise(bounds, ties)
    pairs = {(r.subtrack_uid, r.parent_track_uid) for r in containment.subtrack_pairs(df, ties, bucket_s=86400).collect()}
    assert pairs == expected
    gone = {r.track_uid for r in containment.contained_tracks(df, ties, bucket_s=86400).collect()}
    assert gone == {c for c, _ in expected}


def test_nan_elevation_is_not_valid(spark):
    df = _track(spark, [0, 1, 2], [100.0, float("nan"), 200.0])
    out = elevation.interpolate(df, ["track_uid"], TRACK_ORDER, ~is_valid_ele(), is_valid_ele(), method="position", scale=2)
    assert _by_pid(out)[1] == 150.0
    assert not math.isnan(_by_pid(out)[1])


def test_column_profile_against_pandas(spark, data_dir):
    import os

    import pandas as pd

    from trackcraft import tables

    folder = os.path.join(data_dir, "odd")
    got = {r.column_name: r for r in tables.column_profile(spark, folder).collect()}
    pdf = pd.read_parquet(os.path.join(folder, "gps_points.parquet")).drop(columns=["geometry"])
    for name in pdf.columns:
        col = pdf[name]
        if name == "time":
            col = pd.to_datetime(col, utc=True)
        r = got[name]
        assert r.rows == len(pdf)
        assert r.nulls == int(col.isna().sum()), name
        assert r.distinct_values == col.dropna().nunique(), name
        if name in ("lat", "lon", "ele", "point_id", "track_fid"):
            v = col.dropna().astype(float)
            assert math.isclose(r.mean, v.mean(), rel_tol=1e-9) and math.isclose(r.std, v.std(ddof=1), rel_tol=1e-7)


def test_checked_load_rejects_and_passes_through(spark):
    from trackcraft.sources.points import load_points_checked

    df = points(spark, [point(0, 0, ele=float("nan")), point(1, 1, ele=5.0)]).withColumn("extra", F.lit("x"))
    out = load_points_checked(df)
    assert out.columns[-1] == "extra" and out.columns[0] == "point_id"
    assert {r.point_id: r.ele for r in out.collect()} == {0: None, 1: 5.0}
    with pytest.raises(ValueError, match="missing column lat"):
        load_points_checked(df.drop("lat"))
    with pytest.raises(ValueError, match="column track_fid is string"):
        load_points_checked(df.withColumn("track_fid", F.col("track_fid").cast("string")))
