"""Ordered scans of a day that holds everything: even tasks, and the same results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trackcraft.operators import sequence
from trackcraft.operators.kinematics import with_track_deltas
from trackcraft.operators.sequence import BUCKET, ScanSpec, scan, time_bucket
from trackcraft.schema import TRACK_ORDER


@pytest.fixture(scope="module")
def busy_day(spark):
    """Six thousand made-up fixes of one day, most of them in one hour, with repeated and missing times."""
    start = dt.datetime(2020, 5, 1)
    rows = []
    for i in range(6000):
        second = i // 2 if i % 5 else 10_000 + 13 * i
        time = None if i % 211 == 0 else start + dt.timedelta(seconds=second)
        rows.append((i, "a" if i % 3 else "b", "f", time, 40 + i / 1e5, 3.0, None if i % 7 else float(i % 100)))
    schema = "point_id long, track_uid string, source_file string, time timestamp, lat double, lon double, ele double"
    return spark.createDataFrame(rows, schema).repartition(5)


def even(monkeypatch):
    monkeypatch.setattr(sequence, "SMALL_BYTES", -1)
    monkeypatch.setattr(sequence, "BUCKET_ROWS", 60)


def test_no_task_holds_more_than_twice_its_share(spark, busy_day, monkeypatch):
    even(monkeypatch)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # six thousand rows would be put into one task
    try:
        _check_shares(busy_day)
    finally:
        spark.conf.unset(setting)


def _check_shares(busy_day):
    timed = busy_day.where("time is not null")
    found = scan(timed, [], ["time", "point_id"], time_bucket(F.col("time")), ScanSpec(lag=["time"]), keep_bucket=True)
    buckets = [r["count"] for r in found.groupBy(BUCKET).count().collect()]
    assert max(buckets) <= 2 * 60 and len(buckets) > 60
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert max(tasks) <= 2 * sum(tasks) / 8


def test_tasks_of_a_large_table_are_not_joined(busy_day, monkeypatch):
    monkeypatch.setattr(sequence, "SMALL_BYTES", -1)
    monkeypatch.setattr(sequence, "BUCKET_ROWS", 1000)
    found = scan(busy_day, ["track_uid"], TRACK_ORDER, time_bucket(F.col("time")), ScanSpec(position=True))
    assert found.rdd.getNumPartitions() >= 2 * 6000 // 1000


def test_tasks_grow_with_the_rows(busy_day, monkeypatch):
    even(monkeypatch)
    found = scan(busy_day, ["track_uid"], TRACK_ORDER, time_bucket(F.col("time")), ScanSpec(position=True))
    assert found.rdd.getNumPartitions() >= 6000 // 60
