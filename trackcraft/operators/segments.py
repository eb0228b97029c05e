"""Breaking tracks at gaps and numbering the pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackcraft.operators.sequence import DAY_SECONDS, ScanSpec, scan, time_bucket
from trackcraft.operators.summary import largest_gap, sampling_stats, split_candidates
from trackcraft.schema import TRACK_ORDER


def mark_gap_breaks(df: DataFrame, gap_s: float = 3600.0, jump_m: float | None = None, distance_col: str = "distance_m") -> DataFrame:
    """``is_break`` where the gap is strictly above ``gap_s`` or the jump above ``jump_m``.

    Needs ``time_delta`` (and ``distance_col`` for jumps); false on a first row.
    """
    brk = F.coalesce(F.col("time_delta") > F.lit(gap_s), F.lit(False))
    if jump_m is not None:
        brk = brk | F.coalesce(F.col(distance_col) > F.lit(jump_m), F.lit(False))
    return df.withColumn("is_break", brk)


def mark_adaptive_break(df: DataFrame, factor: float = 1000.0, key: str = "track_uid", gap_s: float = 3600.0) -> DataFrame:
    """Fixed breaks above ``gap_s`` plus one break at the largest gap of each split candidate.

    A candidate is a track whose largest positive gap exceeds ``factor`` times
    its median positive gap.  Needs kept rows with ``time_delta`` and
    ``distance_m``; the per-track table joined back has one row per track.
    """
    stats = sampling_stats(df, key)
    cands = split_candidates(stats, factor, key).select(key)
    gaps = largest_gap(df, key).join(cands, key, "left_semi").select(key, F.col("point_id").alias("_gap_pid"), F.col("time").alias("_gap_time"))
    out = mark_gap_breaks(df, gap_s).join(gaps, key, "left")
    adaptive = F.coalesce((F.col("time") == F.col("_gap_time")) & (F.col("point_id") == F.col("_gap_pid")), F.lit(False))
    return out.withColumn("is_break", F.col("is_break") | adaptive).drop("_gap_pid", "_gap_time")


def number_segments(df: DataFrame, key: str = "track_uid", bucket_s: int = DAY_SECONDS, reuse: bool = False) -> DataFrame:
    """``segment_id``: breaks at or before the row in track order; a break opens a segment.

    Rows must have distinct times within a track (repeated times dropped).
    With ``reuse`` the rows keep the bucket column and partitioning of an
    earlier scan over the same tracks, and are not shuffled again.
    """
    bucket = None if reuse else time_bucket(F.col("time"), bucket_s, F.col("point_id"))
    out = scan(df, [key], TRACK_ORDER, bucket, ScanSpec(running_sum=(F.col("is_break"), "time")))
    return out.withColumnRenamed("run_sum", "segment_id")


def split_ids(df: DataFrame, naming: str = "always0", key: str = "track_uid", out: str = "new_track_uid") -> DataFrame:
    """Segment ids as text.

    ``always0``: every row gets ``uid_seg<segment_id>``.  ``split1``: tracks with
    a break get ``uid_seg<segment_id + 1>``, others keep the uid; the break
    count per track comes from an aggregate joined back, not a track window.
    """
    if naming == "always0":
        return df.withColumn(out, F.concat(F.col(key), F.lit("_seg"), F.col("segment_id").cast("string")))
    if naming == "split1":
        split = df.groupBy(key).agg(F.max("segment_id").alias("_nseg")).filter(F.col("_nseg") > 0).select(key, F.lit(True).alias("_split"))
        return (
            df.join(split, key, "left")
            .withColumn(
                out,
                F.when(F.col("_split"), F.concat(F.col(key), F.lit("_seg"), (F.col("segment_id") + 1).cast("string"))).otherwise(F.col(key)),
            )
            .drop("_split")
        )
    raise ValueError(f"unknown naming {naming!r}")


def reset_segment_starts(df: DataFrame) -> DataFrame:
    """The first row of each segment gets a null time delta and a zero distance."""
    start = F.col("time_delta").isNull() | F.col("is_break")
    out = df.withColumn("time_delta", F.when(~start, F.col("time_delta")))
    if "distance_m" in df.columns:
        out = out.withColumn("distance_m", F.when(start, F.lit(0.0)).otherwise(F.col("distance_m")))
    return out
