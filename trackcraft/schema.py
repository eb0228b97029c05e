"""The point table: one row per GPS fix, as loaded from GPX and FIT recordings."""

from __future__ import annotations

from pyspark.sql import types as T

#: Declared point columns, in output order.  ``point_id`` is the load ordinal
#: that breaks ties between fixes with one time, since Spark has no row order.
POINT_FIELDS: list[tuple[str, T.DataType]] = [
    ("point_id", T.LongType()),
    ("source", T.StringType()),
    ("track_name", T.StringType()),
    ("track_type", T.StringType()),
    ("track_fid", T.IntegerType()),
    ("track_seg_id", T.IntegerType()),
    ("track_seg_point_id", T.IntegerType()),
    ("time", T.TimestampType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("ele", T.DoubleType()),
    ("source_file", T.StringType()),
]
POINT_COLUMNS = [name for name, _ in POINT_FIELDS]
POINT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POINT_FIELDS])

#: Columns a point table must carry, with their types, for the load to succeed.
REQUIRED_FIELDS = {name: dtype for name, dtype in POINT_FIELDS if name != "point_id"}

#: Order of fixes inside a track, and along the whole timeline across files.
TRACK_ORDER = ("time", "point_id")
TIMELINE_ORDER = ("time", "source_file", "point_id")
