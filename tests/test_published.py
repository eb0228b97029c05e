"""Published tables as they lie in their folders: headers, order, metadata and checks."""

from __future__ import annotations

import csv
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trackcraft import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_timeline_csv_is_one_sorted_file_with_a_header(spark, folder, tmp_path):
    rows = tables.export_timeline_unicsv(spark, folder, out=f"file://{tmp_path}/csv")
    (path,) = glob.glob(f"{tmp_path}/csv/*.csv")
    with open(path, newline="") as f:
        found = list(csv.reader(f))
    assert found[0] == ["track", "trackseg", "latitude", "longitude", "altitude", "time"]
    assert len(found) - 1 == rows.count() == tables.timeline_tracks_coarse(spark, folder).count()
    keys = [(int(r[0]), r[5]) for r in found[1:]]
    assert keys == sorted(keys)


def test_fine_timeline_files_follow_time(spark, folder, tmp_path):
    tables.timeline_tracks_fine(spark, folder, f"{tmp_path}/fine")
    times = [t for f in sorted(glob.glob(f"{tmp_path}/fine/part-*")) for t in pq.read_table(f, columns=["time"])["time"].to_pylist()]
    assert times == sorted(times) and times


def test_tracks_are_written_with_a_line(spark, folder, tmp_path):
    found = tables.build_tracks(spark, folder, f"{tmp_path}/tracks").count()
    stored = spark.read.parquet(f"{tmp_path}/tracks")
    assert stored.count() == found == stored.where(F.col("geometry").startswith("LINESTRING")).count()


def test_repaired_points_have_checks_beside_them(spark, folder, tmp_path):
    found = tables.repair_negative_elevation(spark, folder, f"{tmp_path}/repaired")
    checks = spark.read.parquet(f"{tmp_path}/repaired/checks").collect()
    assert found.where("ele < 0").count() in [v for r in checks for v in r.asDict().values()]
