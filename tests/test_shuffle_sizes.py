"""Shuffles of large tables: the number of parts follows the size of the table."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from trackcraft import session, tables
from trackcraft.operators import sequence
from trackcraft.schema import POINT_COLUMNS

SETTINGS = ["spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize", "spark.sql.files.maxPartitionBytes"]


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """Twenty thousand made-up fixes; a table of this size counts as large."""
    n = F.col("id")
    given = {"point_id": n, "source": F.lit("GPX"), "source_file": F.lit("f"), "time": F.timestamp_seconds(n + 1_500_000_000), "lat": 40 + n / 1e4, "lon": n / 1e4, "ele": F.when(n % 3 > 0, n % 90)}
    kinds = {"track_name": "string", "track_type": "string", "lat": "double", "lon": "double", "ele": "double", "point_id": "long", "source": "string", "source_file": "string", "time": "timestamp"}
    columns = [given.get(c, F.lit(None)).cast(kinds.get(c, "int")).alias(c) for c in POINT_COLUMNS]
    spark.range(20_000).select(*columns, F.lit(b"").alias("geometry")).write.parquet(f"{tmp_path}/gps_points.parquet")
    monkeypatch.setattr(session, "LARGE_BYTES", 1000)
    monkeypatch.setattr(session, "PART_BYTES", 4000)
    monkeypatch.setattr(session, "JOINED_PARTS", "2k")
    monkeypatch.setattr(session, "READ_PARTS", "4k")
    monkeypatch.setattr(sequence, "SMALL_BYTES", 1000)
    monkeypatch.setattr(sequence, "BUCKET_ROWS", 1000)
    spark.conf.set(SETTINGS[2], "1k")
    yield str(tmp_path)
    for name in SETTINGS:
        spark.conf.unset(name)


@pytest.mark.parametrize("query", ["impute_nearest", "dedup_timestamps", "timeline_interp_position_negatives"])
def test_parts_grow_with_the_table(spark, folder, query):
    assert getattr(tables, query)(spark, folder).rdd.getNumPartitions() > 24


def test_tasks_read_small_parts_of_a_large_table(spark, folder):
    points = session.size_shuffles(spark.read.parquet(f"{folder}/gps_points.parquet"))
    size = sum(f.stat().st_size for f in Path(folder).glob("gps_points.parquet/*.parquet"))
    assert points.rdd.getNumPartitions() >= size // 4096


def test_settings_made_before_are_kept(spark, folder):
    spark.conf.set(SETTINGS[0], "5000")
    spark.conf.set(SETTINGS[1], "3k")
    tables.dedup_timestamps(spark, folder)
    assert [spark.conf.get(name) for name in SETTINGS[:2]] == ["5000", "3k"]
