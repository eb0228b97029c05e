"""Per-track aggregates: bounds, summary, sampling statistics, lines and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackcraft.functions.timefmt import DIGEST_TIME_FORMAT
from trackcraft.operators.digests import ordered_md5, time_text
from trackcraft.operators.kinematics import with_track_deltas
from trackcraft.operators.ranks import with_percentiles


def track_bounds(df: DataFrame, key: str = "track_uid") -> DataFrame:
    """Closed interval and row count of each track (rows with a time only)."""
    return (
        df.filter(F.col("time").isNotNull())
        .groupBy(key)
        .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("points"))
    )


def summary_digest(start, end, points):
    """MD5 of ``start::end::points`` with times as UTC text with microseconds."""
    return F.md5(F.concat_ws("::", F.date_format(start, DIGEST_TIME_FORMAT), F.date_format(end, DIGEST_TIME_FORMAT), points.cast("string")))


def summarise_kept(kept: DataFrame, key: str = "track_uid") -> DataFrame:
    """Summary of tracks whose rows are already kept points with ``distance_m``.

    Duration in minutes, distance in metres (0 for one point), mean speed in
    km/h (null when no time passed) and the two digests of the cleaning job.
    """
    agg = kept.groupBy(key).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.coalesce(F.sum("distance_m"), F.lit(0.0)).alias("distance_m"),
    )
    dur_s = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)
    agg = (
        agg.withColumn("duration_m", dur_s / F.lit(60.0))
        .withColumn("speed_kmh", F.when(dur_s > 0, F.col("distance_m") / dur_s * F.lit(3.6)))
        .withColumn("summary_digest", summary_digest(F.col("start_time"), F.col("end_time"), F.col("points")))
    )
    digests = ordered_md5(kept, key, time_text(), ["time", "point_id"], ",", "content_digest")
    return agg.join(digests, key, "left").select(
        key, "points", "start_time", "end_time", "duration_m", "distance_m", "speed_kmh", "summary_digest", "content_digest"
    )


def track_summary(df: DataFrame, key: str = "track_uid") -> DataFrame:
    """Cleaning-job summary: repeated times dropped, haversine distances summed."""
    kept = with_track_deltas(df.filter(F.col("time").isNotNull()), distance="haversine", keys=[key], drop_repeated=True)
    return summarise_kept(kept, key)


def sampling_stats(kept: DataFrame, key: str = "track_uid") -> DataFrame:
    """Statistics of ``time_delta`` and ``distance_m`` over rows with a positive delta.

    Percentiles are exact and interpolating, not approximate.
    The sample deviation of a single value is 0.
    """
    pos = kept.filter(F.col("time_delta") > 0)
    others = [
        F.count(F.lit(1)).alias("total_points"),
        F.avg("time_delta").alias("time_mean_sec"),
        F.max("time_delta").alias("time_max_sec"),
        F.coalesce(F.stddev_samp("time_delta"), F.lit(0.0)).alias("time_std_sec"),
        F.avg("distance_m").alias("dist_mean_m"),
        F.max("distance_m").alias("dist_max_m"),
    ]
    wanted = {
        "time_median_sec": ("time_delta", 0.5), "time_p95_sec": ("time_delta", 0.95),
        "dist_median_m": ("distance_m", 0.5), "dist_p95_m": ("distance_m", 0.95),
    }
    return with_percentiles(pos, [key], others, wanted).select(
        key, "total_points", "time_mean_sec", "time_median_sec", "time_max_sec", "time_std_sec", "time_p95_sec",
        "dist_mean_m", "dist_median_m", "dist_max_m", "dist_p95_m",
    )


def largest_gap(kept: DataFrame, key: str = "track_uid") -> DataFrame:
    """The point after each track's longest gap; the earliest one on a tie."""
    rank = F.struct(F.col("time_delta"), (-F.unix_micros("time")).alias("t"))
    pick = F.struct("point_id", "time", "time_delta")
    return (
        kept.filter(F.col("time_delta").isNotNull())
        .groupBy(key)
        .agg(F.max_by(pick, rank).alias("g"))
        .select(key, "g.point_id", "g.time", "g.time_delta")
    )


def split_candidates(stats: DataFrame, factor: float = 1000.0, key: str = "track_uid") -> DataFrame:
    """Tracks whose largest gap exceeds ``factor`` times their median gap."""
    return stats.filter(F.col("time_max_sec") > F.lit(factor) * F.col("time_median_sec")).select(
        key, "time_max_sec", "time_median_sec"
    )


def track_lines(df: DataFrame, key: str = "track_uid", min_points: int = 2) -> DataFrame:
    """Time-ordered ``path`` of (lon, lat) for tracks with at least ``min_points`` rows."""
    pts = F.sort_array(F.collect_list(F.struct("time", "point_id", "lon", "lat")))
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("points"), pts.alias("_p"))
        .filter(F.col("points") >= min_points)
        .select(key, "points", F.transform("_p", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("path"))
    )


def line_wkt(path_col: str = "path"):
    """WKT LineString text of a path of (lon, lat) structs."""
    coords = F.transform(F.col(path_col), lambda p: F.concat_ws(" ", p["lon"].cast("string"), p["lat"].cast("string")))
    return F.concat(F.lit("LINESTRING ("), F.array_join(coords, ", "), F.lit(")"))


def drop_short_tracks(summary: DataFrame, min_points: int = 2) -> DataFrame:
    """Summary rows of tracks with at least ``min_points`` points."""
    return summary.filter(F.col("points") >= min_points)


def distinct_tracks(df: DataFrame, cols: tuple[str, ...] = ("track_uid",)) -> DataFrame:
    """Distinct track ids (or id pairs)."""
    return df.select(*cols).distinct()
