"""Properties: results ignore bucket width and partitioning; cleanup steps are idempotent;
fills never change a recorded value or the row count."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.points import point, points
from trackcraft.operators import containment, dedup, elevation, kinematics
from trackcraft.operators.elevation import is_valid_ele
from trackcraft.schema import TRACK_ORDER


def _rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = None if rnd.random() < 0.05 else rnd.randint(0, 5 * 24) * 1800 + rnd.choice([0, 0, 1])
        e = rnd.choice([None, float("nan"), -5.0, 0.0, 12.5, 100.0, 4500.0, float(rnd.randint(0, 900))])
        rows.append(point(i, t, lat=40 + rnd.randint(0, 30) * 1e-5, lon=-3 + rnd.randint(0, 30) * 1e-5, ele=e,
                          name=rnd.choice(["a", "b", "c"]), source_file=rnd.choice(["x.gpx", "y.gpx"])))
    return rows


def _bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(0, 10_000), width=st.sampled_from([900, 7200, 86_400]))
def test_deltas_ignore_bucket_width_and_partitioning(spark, seed, width):
    df = points(spark, _rows(seed)).withColumn("track_uid", F.col("track_name"))
    cols = ["track_uid", "point_id", "time_delta", "distance_m"]
    base = kinematics.with_track_deltas(df.filter(F.col("time").isNotNull()), distance="haversine", drop_repeated=True)
    other = kinematics.with_track_deltas(df.filter(F.col("time").isNotNull()).repartition(5), distance="haversine",
                                         drop_repeated=True, bucket_s=width)
    assert _bag(base, cols) == _bag(other, cols)


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(0, 10_000), width=st.sampled_from([3600, 86_400]))
def test_interpolation_ignores_bucket_width(spark, seed, width):
    df = points(spark, _rows(seed)).withColumn("track_uid", F.col("track_name"))
    def run(w):
        return elevation.interpolate(df, ["track_uid"], TRACK_ORDER, ~is_valid_ele(), is_valid_ele(),
                                     method="position", scale=2, leading="nearest", trailing="nearest", bucket_s=w)
    cols = ["point_id", "ele"]
    assert _bag(run(width), cols) == _bag(run(86_400), cols)


def test_cleanup_steps_are_idempotent(spark):
    df = points(spark, _rows(5)).withColumn("track_uid", F.col("track_name"))
    df = df.unionByName(df.withColumn("track_uid", F.lit("copy"))).filter(F.col("time").isNotNull())
    once = dedup.dedup_by_content(df)
    assert _bag(dedup.dedup_by_content(once), ["track_uid", "point_id"]) == _bag(once, ["track_uid", "point_id"])
    for ties in ("keep", "uid", "drop"):
        gone = containment.drop_subtracks(df, ties)
        assert _bag(containment.drop_subtracks(gone, ties), ["track_uid", "point_id"]) == _bag(gone, ["track_uid", "point_id"])


@pytest.mark.parametrize("method", ["grid", "radius", "nearest"])
def test_fills_keep_recorded_values_and_rows(spark, method):
    df = points(spark, _rows(11))
    fill = {"grid": elevation.impute_grid, "radius": elevation.impute_radius, "nearest": elevation.impute_nearest}[method]
    out = {r.point_id: r.ele for r in fill(df).collect()}
    src = {r.point_id: r.ele for r in df.collect()}
    assert len(out) == len(src) == df.count() == fill(df).count()
    for pid, e in src.items():
        if e is not None and e == e:
            assert out[pid] == e


def test_one_long_track_is_spread_over_tasks(spark):
    # One track over 40 days; its rows must not all land in one partition.
    rows = [point(i, (i // 50) * 86_400 + (i % 50) * 60, name="hot") for i in range(2000)]
    df = points(spark, rows).withColumn("track_uid", F.lit("hot"))
    prev = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = kinematics.with_track_deltas(df, drop_repeated=True).select(F.spark_partition_id().alias("p"), "time_delta")
        parts = {r.p for r in out.collect()}
        assert len(parts) > 4
        assert out.filter(F.col("time_delta").isNull()).count() == 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", prev)
