"""Plan checks: no cartesian or nested-loop joins, and filters that reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from trackcraft import tables

JOBS = [
    "build_tracks", "clean_points", "track_summary_with_stats", "repair_elevation", "repair_negative_elevation",
    "impute_grid", "impute_radius", "impute_nearest", "subtrack_pairs_uid", "drop_subtracks_uid",
    "timeline_tracks_fine", "timeline_tracks_coarse", "sessionize_timeline", "column_profile", "constraint_checks",
    "compare_imputation_methods", "interpolate_position", "timeline_interp_all_bad",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_nested_loop(spark, data_dir, name):
    plan = _plan(getattr(tables, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, plan


def test_time_slice_pushed_to_scan(spark, data_dir):
    plan = _plan(tables.time_slice(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(time" in scan and "LessThan(time" in scan
    assert "geometry" not in scan.split("ReadSchema")[1]


def test_grid_scan_prunes_columns(spark, data_dir):
    plan = _plan(tables.elevation_grid(spark, os.path.join(data_dir, "sf0.001")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0].split("ReadSchema:")[1]
    assert "lat" in schema and "ele" in schema and "track_name" not in schema and "geometry" not in schema


def test_nearest_donors_are_reduced_in_their_cell(spark):
    """Distances of all pairs in a dense place must not be shuffled: each cell first finds its smallest."""
    from trackcraft.operators.elevation import nearest_means

    # Made-up fixes: 40 donors within a metre, two of them equally near on both sides of the target.
    rows = [(50.0 + i * 1e-7, 5.0, float(i)) for i in range(-20, 21) if i]
    donors = spark.createDataFrame(rows, "lat double, lon double, ele double")
    found = nearest_means(spark.createDataFrame([(50.0, 5.0)], "lat double, lon double"), donors)
    lines = found._jdf.queryExecution().executedPlan().toString().splitlines()
    pairs = [i for i, line in enumerate(lines) if "Aggregate(keys=[ci#" in line and "min(" in line]
    assert pairs and not any("Exchange" in line for line in lines[pairs[0] : pairs[-1]])
    assert found.first()["_mean"] in (-1.0, 0.0, 1.0)
