"""Track ids.

A track is the set of points sharing a ``track_uid``.  Two id schemes exist:
the MD5 one used by the track-table models (source, file, name and index) and
the UUIDv5 one used by the cleaning job (source, file and index only).  Both
use the file's base name, so files of one name in different folders merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackcraft.functions.ids import md5_uuid, uuid5

#: Namespace of the cleaning job's UUIDv5 ids (itself a UUIDv5 of a fixed word
#: under the DNS namespace).
TRACK_NAMESPACE = "ad776e31-cdf9-549c-b4ef-ae58a7eda654"


def _fid_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("0"))


def md5_track_uid() -> Column:
    """MD5 of ``source::source_file::track_name::track_fid`` as a UUID; null name is ''."""
    source, source_file, track_name, track_fid = (F.col(c) for c in ("source", "source_file", "track_name", "track_fid"))
    text = F.concat_ws("::", F.coalesce(source, F.lit("")), F.coalesce(source_file, F.lit("")),
                       F.coalesce(track_name, F.lit("")), _fid_text(track_fid))
    return md5_uuid(text)


def uuid5_track_uid(namespace: str = TRACK_NAMESPACE) -> Column:
    """UUIDv5 of ``source::source_file::track_fid``; the name plays no part."""
    source, source_file, track_fid = (F.col(c) for c in ("source", "source_file", "track_fid"))
    text = F.concat_ws("::", F.coalesce(source, F.lit("")), F.coalesce(source_file, F.lit("")), _fid_text(track_fid))
    return uuid5(namespace, text)


def with_track_uid(df: DataFrame, scheme: str = "md5", col: str = "track_uid") -> DataFrame:
    if scheme == "md5":
        return df.withColumn(col, md5_track_uid())
    if scheme == "uuid5":
        return df.withColumn(col, uuid5_track_uid())
    raise ValueError(f"unknown track id scheme {scheme!r}")


def track_ids(df: DataFrame, scheme: str = "md5") -> DataFrame:
    """One row per distinct id key (nulls equal) with its id and row count.

    The id is computed once per group after a partial aggregation, not per row.
    """
    keys = ["source", "source_file", "track_name", "track_fid"] if scheme == "md5" else ["source", "source_file", "track_fid"]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    uid = md5_track_uid() if scheme == "md5" else uuid5_track_uid()
    return counted.select(*keys, uid.alias("track_uid"), "rows")
