"""Removing duplicate recordings: the same track stored under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackcraft.functions.numeric import round_half_away
from trackcraft.operators.digests import FINGERPRINT_COLS, multiset_fingerprint
from trackcraft.operators.sequence import DAY_SECONDS, ScanSpec, scan, time_bucket
from trackcraft.schema import TRACK_ORDER


def _keep_smallest(df: DataFrame, groups: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Keep the rows of the smallest id of every group of equal ``cols``."""
    keepers = groups.groupBy(*cols).agg(F.min(key).alias(key)).select(key)
    return df.join(keepers, key, "left_semi")


def dedup_by_content(df: DataFrame, key: str = "track_uid") -> DataFrame:
    """Tracks with equal sorted time lists (repeats counted) keep the smallest id."""
    fp = multiset_fingerprint(df, key, F.unix_micros("time"))
    return _keep_smallest(df, fp, key, FINGERPRINT_COLS)


def dedup_by_summary(df: DataFrame, key: str = "track_uid") -> DataFrame:
    """Tracks with equal (start, end, points) keep the smallest id."""
    bounds = df.groupBy(key).agg(F.min("time").alias("s"), F.max("time").alias("e"), F.count(F.lit(1)).alias("n"))
    return _keep_smallest(df, bounds, key, ["s", "e", "n"])


def dedup_by_geometry(df: DataFrame, key: str = "track_uid", places: int = 5, bucket_s: int = DAY_SECONDS) -> DataFrame:
    """Tracks with equal ordered coordinate lists at ``places`` decimals keep the smallest id.

    Each row's position in its track is numbered by the bucketed scan; the
    fingerprint then hashes (position, lat, lon), so order counts.
    """
    numbered = scan(df.select(key, "time", "point_id", "lat", "lon"), [key], TRACK_ORDER,
                    time_bucket(F.col("time"), bucket_s, F.col("point_id")), ScanSpec(position=True))
    item = F.struct(F.col("seq_pos"), round_half_away(F.col("lat"), places) + F.lit(0.0), round_half_away(F.col("lon"), places) + F.lit(0.0))
    fp = multiset_fingerprint(numbered, key, item.cast("string"))
    return _keep_smallest(df, fp, key, FINGERPRINT_COLS)
