"""Point-table scans: load with checks, the staging view and time slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackcraft.functions.numeric import nan_to_null
from trackcraft.functions.timefmt import utc_time
from trackcraft.schema import POINT_COLUMNS, REQUIRED_FIELDS


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_points(spark: SparkSession, path: str, geometry: bool = False) -> DataFrame:
    """Parquet scan of a point table, without the stored geometry unless asked."""
    df = spark.read.parquet(path)
    if not geometry and "geometry" in df.columns:
        df = df.drop("geometry")
    return df


def check_point_columns(df: DataFrame) -> None:
    """Fail when a required column is missing or has another type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in REQUIRED_FIELDS.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise ValueError("point table rejected: " + "; ".join(problems))


def load_points_checked(df: DataFrame) -> DataFrame:
    """Validated point rows: NaN positions and elevations become null.

    The declared columns come first in their usual order; any extra column
    passes through after them.  The stored geometry is not carried.
    """
    check_point_columns(df)
    extras = [c for c in df.columns if c not in POINT_COLUMNS and c != "geometry"]
    cols: list[Column] = []
    for name in POINT_COLUMNS:
        if name in ("lat", "lon", "ele"):
            cols.append(nan_to_null(F.col(name)).alias(name))
        elif name in df.columns:
            cols.append(F.col(name))
    return df.select(*cols, *[F.col(c) for c in extras])


def stage_points(df: DataFrame) -> DataFrame:
    """Staging view: the point columns with declared types, untimed rows removed."""
    cols = [
        F.col("source").cast("string").alias("source"),
        F.col("track_name").cast("string").alias("track_name"),
        F.col("track_type").cast("string").alias("track_type"),
        F.col("track_fid").cast("int").alias("track_fid"),
        F.col("track_seg_id").cast("int").alias("track_seg_id"),
        F.col("track_seg_point_id").cast("int").alias("track_seg_point_id"),
        F.col("time").cast("timestamp").alias("time"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        nan_to_null(F.col("ele").cast("double")).alias("ele"),
        F.col("source_file").cast("string").alias("source_file"),
    ]
    if "geometry" in df.columns:
        cols.append(F.col("geometry"))
    return df.filter(F.col("time").isNotNull()).select(*cols)


def drop_incomplete(df: DataFrame, cols: tuple[str, ...] = ("time",)) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def time_slice(df: DataFrame, start: dt.datetime | str, end: dt.datetime | str, closed: str = "left") -> DataFrame:
    """Points with ``start <= time < end`` (``closed='left'``) or ``start < time < end``.

    A plain range filter on ``time``, so Parquet row groups outside the range
    are skipped by the scan.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    if closed == "left":
        cond = (F.col("time") >= lo) & (F.col("time") < hi)
    elif closed == "neither":
        cond = (F.col("time") > lo) & (F.col("time") < hi)
    else:
        raise ValueError(f"closed must be 'left' or 'neither', not {closed!r}")
    return df.filter(cond)


def year_slice(df: DataFrame, year: int) -> DataFrame:
    return time_slice(df, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))


def normalize_time(df: DataFrame, col: str = "time") -> DataFrame:
    """``col`` as a UTC timestamp: text with Z or an offset is converted, text without a
    zone is read as UTC (the session zone), unparseable text becomes null."""
    from pyspark.sql import types as T

    if isinstance(df.schema[col].dataType, T.StringType):
        return df.withColumn(col, utc_time(F.col(col)))
    return df.withColumn(col, F.col(col).cast("timestamp"))


def union_points(*frames: DataFrame) -> DataFrame:
    """Bag union of point tables from different sources; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def sort_points(df: DataFrame, by: str = "track") -> DataFrame:
    """Order for sinks: by track then time, or the whole timeline by time (a range sort)."""
    if by == "track":
        return df.orderBy("track_uid", "time", "point_id")
    if by == "time":
        return df.orderBy("time", "source_file", "point_id")
    raise ValueError(f"by must be 'track' or 'time', not {by!r}")
