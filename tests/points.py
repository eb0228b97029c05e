"""Building small point tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trackcraft.schema import POINT_SCHEMA

EPOCH = dt.datetime(2020, 1, 1)


def point(pid, seconds=None, lat=40.0, lon=-3.0, ele=None, source_file="a.gpx", source="GPX", name="t", fid=0, seg=0):
    time = None if seconds is None else EPOCH + dt.timedelta(seconds=seconds)
    return (pid, source, name, None, fid, seg, pid, time, lat, lon, ele, source_file)


def points(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, POINT_SCHEMA)
