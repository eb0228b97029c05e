"""Rebuild every published table from the point table, replacing earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackcraft.plans.elevation_jobs import repair_negative_elevation
from trackcraft.plans.tracks import build_tracks, tracks_with_geometry
from trackcraft.sources.sinks import materialize

PUBLISHED = ("tracks", "points_clean")


def refresh_all_models(spark: SparkSession, points: DataFrame, database: str | None = None) -> DataFrame:
    """Write ``tracks`` (with a WKT LineString) and ``points_clean`` as catalog tables.

    Each table is replaced as a whole, so running again on unchanged input
    gives the same tables, and a run that stopped part way is completed by
    running it again.  Returns (table_name, rows) read back from the tables.
    """
    prefix = f"{database}." if database else ""
    materialize(tracks_with_geometry(build_tracks(points)), f"{prefix}tracks", "table")
    materialize(repair_negative_elevation(points), f"{prefix}points_clean", "table")
    counts = [
        spark.table(f"{prefix}{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in PUBLISHED
    ]
    return counts[0].unionByName(counts[1])
