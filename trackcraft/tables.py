"""Entry points over a folder of tables: each reads the tables it needs and runs one job.

Every function takes ``(spark, folder)`` where ``folder`` holds
``gps_points.parquet``, ``gpx_files.parquet`` and ``fit_records.parquet``,
and returns a lazy DataFrame.  The session is pinned to UTC first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackcraft.functions.numeric import nan_to_null
from trackcraft.operators import containment, dedup, digests, elevation, identity, kinematics, quality, segments, summary, timeline
from trackcraft.operators.elevation import is_valid_ele
from trackcraft.operators.sequence import ScanSpec, scan
from trackcraft.plans import activity, analysis, audit, cleaning, elevation_jobs, people, sharing, timeline_jobs, tracks
from trackcraft.schema import POINT_COLUMNS, TIMELINE_ORDER, TRACK_ORDER
from trackcraft.session import new_folder, prepare_session, size_shuffles
from trackcraft.sources import points as src
from trackcraft.sources.files import discover_files
from trackcraft.sources.fit import decode_fit_files as decode_fit
from trackcraft.sources.fit import fit_records_to_points as fit_to_points
from trackcraft.sources.gpx import gpx_points, malformed_gpx
from trackcraft.streaming.live_trips import current_trips, follow_trips, stream_points

SUMMARY_COLUMNS = ["track_uid", "points", "start_time", "end_time", "duration_m", "distance_m", "speed_kmh", "summary_digest", "content_digest"]
TRACK_POINT_COLUMNS = ["track_uid"] + POINT_COLUMNS


def _points(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return size_shuffles(src.read_points(spark, src.table_path(folder, "gps_points")))


def _timed_md5(spark: SparkSession, folder: str) -> DataFrame:
    return identity.with_track_uid(_points(spark, folder).filter(F.col("time").isNotNull()), "md5")


def _timed_uuid5(spark: SparkSession, folder: str) -> DataFrame:
    return identity.with_track_uid(_points(spark, folder).filter(F.col("time").isNotNull()), "uuid5")


def _gpx_files(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return src.read_table(spark, folder, "gpx_files")


def _owners(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_table(spark, folder, "file_owners")


# ------------------------------------------------------------------ ids and bounds


def track_uid_md5(spark: SparkSession, folder: str) -> DataFrame:
    return identity.track_ids(_points(spark, folder), "md5")


def track_uid_uuid5(spark: SparkSession, folder: str) -> DataFrame:
    return identity.track_ids(_points(spark, folder), "uuid5")


def track_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return summary.track_bounds(_timed_md5(spark, folder))


def content_digests(spark: SparkSession, folder: str) -> DataFrame:
    rows = _timed_md5(spark, folder)
    counts = rows.groupBy("track_uid").agg(F.count(F.lit(1)).alias("points"))
    d = digests.ordered_md5(rows, "track_uid", digests.time_text(), ["time"], ";", "content_digest")
    return counts.join(d, "track_uid").select("track_uid", "points", "content_digest")


def geometry_digests(spark: SparkSession, folder: str) -> DataFrame:
    rows = _timed_md5(spark, folder)
    counts = rows.groupBy("track_uid").agg(F.count(F.lit(1)).alias("points"))
    d = digests.ordered_md5(rows, "track_uid", digests.coordinate_text(5), list(TRACK_ORDER), ";", "geometry_digest")
    return counts.join(d, "track_uid").select("track_uid", "points", "geometry_digest")


def track_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.track_summary(_timed_uuid5(spark, folder)).select(*SUMMARY_COLUMNS)


def _kept_uuid5(spark: SparkSession, folder: str) -> DataFrame:
    return kinematics.with_track_deltas(_timed_uuid5(spark, folder), distance="haversine", drop_repeated=True)


def sampling_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summary.sampling_stats(_kept_uuid5(spark, folder))


def split_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return summary.split_candidates(summary.sampling_stats(_kept_uuid5(spark, folder)))


def largest_gap(spark: SparkSession, folder: str) -> DataFrame:
    return summary.largest_gap(_kept_uuid5(spark, folder))


def track_lines(spark: SparkSession, folder: str) -> DataFrame:
    return summary.track_lines(_timed_md5(spark, folder))


# ------------------------------------------------------------------ per-track deltas


def point_time_deltas(spark: SparkSession, folder: str) -> DataFrame:
    out = kinematics.with_track_deltas(_timed_md5(spark, folder))
    return out.select("track_uid", "point_id", "time", "time_delta")


def point_distances_haversine(spark: SparkSession, folder: str) -> DataFrame:
    out = kinematics.with_track_deltas(_timed_md5(spark, folder), distance="haversine")
    return out.select("track_uid", "point_id", "time", "distance_m")


def point_distances_spheroid(spark: SparkSession, folder: str) -> DataFrame:
    out = kinematics.with_track_deltas(_timed_md5(spark, folder), distance="spheroid")
    return out.select("track_uid", "point_id", "time", "distance_m")


def point_speeds(spark: SparkSession, folder: str, unit: str = "kmh") -> DataFrame:
    out = kinematics.with_track_deltas(_timed_md5(spark, folder), distance="spheroid")
    return out.select("track_uid", "point_id", "time", kinematics.speed_from(F.col("distance_m"), F.col("time_delta"), unit).alias("speed"))


def point_slopes(spark: SparkSession, folder: str) -> DataFrame:
    out = kinematics.with_slope(kinematics.with_track_deltas(_timed_md5(spark, folder), distance="spheroid", ele=True))
    return out.select("track_uid", "point_id", "time", "slope", "slope2")


def drop_repeated_times(spark: SparkSession, folder: str) -> DataFrame:
    return kinematics.drop_repeated_times(_timed_md5(spark, folder)).select(*TRACK_POINT_COLUMNS)


def gap_breaks(spark: SparkSession, folder: str, gap_s: float = 3600.0) -> DataFrame:
    kept = kinematics.with_track_deltas(_timed_md5(spark, folder), drop_repeated=True)
    return segments.mark_gap_breaks(kept, gap_s).select("track_uid", "point_id", "time", "time_delta", "is_break")


def gap_or_jump_breaks(spark: SparkSession, folder: str, gap_s: float = 3600.0, jump_m: float = 5000.0) -> DataFrame:
    kept = kinematics.with_track_deltas(_timed_md5(spark, folder), distance="spheroid", drop_repeated=True)
    return segments.mark_gap_breaks(kept, gap_s, jump_m).select("track_uid", "point_id", "time", "time_delta", "distance_m", "is_break")


def adaptive_breaks(spark: SparkSession, folder: str) -> DataFrame:
    marked = segments.mark_adaptive_break(_kept_uuid5(spark, folder))
    return marked.select("track_uid", "point_id", "time", "time_delta", "is_break")


def split_tracks_always0(spark: SparkSession, folder: str) -> DataFrame:
    seg = segments.number_segments(segments.mark_adaptive_break(_kept_uuid5(spark, folder)))
    named = segments.split_ids(seg, "always0")
    first = F.col("time_delta").isNull() | F.col("is_break")
    return named.select("track_uid", "point_id", "time", "segment_id", "new_track_uid", F.when(~first, F.col("time_delta")).alias("seg_time_delta"))


def split_tracks_split1(spark: SparkSession, folder: str) -> DataFrame:
    kept = kinematics.with_track_deltas(_timed_md5(spark, folder), drop_repeated=True)
    seg = segments.number_segments(segments.mark_gap_breaks(kept))
    return segments.split_ids(seg, "split1").select("track_uid", "point_id", "time", "segment_id", "new_track_uid")


# ------------------------------------------------------------------ duplicates and subtracks


def dedup_tracks_content(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_by_content(_timed_md5(spark, folder)).select(*TRACK_POINT_COLUMNS)


def dedup_tracks_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_by_summary(_timed_md5(spark, folder)).select(*TRACK_POINT_COLUMNS)


def dedup_tracks_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_by_geometry(_timed_md5(spark, folder)).select(*TRACK_POINT_COLUMNS)


def _pairs(spark: SparkSession, folder: str, ties: str) -> DataFrame:
    return containment.subtrack_pairs(summary.track_bounds(_timed_md5(spark, folder)), ties)


def subtrack_pairs_keep(spark: SparkSession, folder: str) -> DataFrame:
    return _pairs(spark, folder, "keep")


def subtrack_pairs_uid(spark: SparkSession, folder: str) -> DataFrame:
    return _pairs(spark, folder, "uid")


def subtrack_pairs_drop(spark: SparkSession, folder: str) -> DataFrame:
    return _pairs(spark, folder, "drop")


def drop_subtracks_keep(spark: SparkSession, folder: str) -> DataFrame:
    return containment.drop_subtracks(_timed_md5(spark, folder), "keep").select(*TRACK_POINT_COLUMNS)


def drop_subtracks_uid(spark: SparkSession, folder: str) -> DataFrame:
    return containment.drop_subtracks(_timed_md5(spark, folder), "uid").select(*TRACK_POINT_COLUMNS)


def drop_subtracks_drop(spark: SparkSession, folder: str) -> DataFrame:
    return containment.drop_subtracks(_timed_md5(spark, folder), "drop").select(*TRACK_POINT_COLUMNS)


# ------------------------------------------------------------------ elevation

IMPUTE_COLUMNS = ["point_id", "source_file", "time", "lat", "lon", "ele"]


def mask_elevation(spark: SparkSession, folder: str, lo: float = 0.0, hi: float | None = 4000.0) -> DataFrame:
    return elevation.mask_elevation(_points(spark, folder), lo, hi).select(*IMPUTE_COLUMNS)


def elevation_grid(spark: SparkSession, folder: str) -> DataFrame:
    return elevation.elevation_grid(_points(spark, folder))


def impute_grid(spark: SparkSession, folder: str) -> DataFrame:
    rows = _points(spark, folder).select(*IMPUTE_COLUMNS)
    return elevation_jobs.imputed(rows, "grid").select(*IMPUTE_COLUMNS)


def impute_grid_unrounded(spark: SparkSession, folder: str) -> DataFrame:
    rows = elevation.mask_elevation(_points(spark, folder).select(*IMPUTE_COLUMNS), 0.0, 4000.0)
    return elevation.impute_grid(rows, scale=None).select(*IMPUTE_COLUMNS)


def impute_radius(spark: SparkSession, folder: str, metres: float = 5.0) -> DataFrame:
    rows = _points(spark, folder).select(*IMPUTE_COLUMNS)
    return elevation.impute_radius(rows, metres).withColumn("ele", nan_to_null(F.col("ele"))).select(*IMPUTE_COLUMNS)


def impute_nearest(spark: SparkSession, folder: str, max_degrees: float = 0.00005) -> DataFrame:
    rows = _points(spark, folder).select(*IMPUTE_COLUMNS)
    return elevation.impute_nearest(rows, max_degrees).withColumn("ele", nan_to_null(F.col("ele"))).select(*IMPUTE_COLUMNS)


def valid_elevation_neighbours(spark: SparkSession, folder: str, scope: str = "track") -> DataFrame:
    rows = _timed_md5(spark, folder)
    keys, order = (["track_uid"], list(TRACK_ORDER)) if scope == "track" else ([], list(TIMELINE_ORDER))
    bucket = kinematics.track_bucket()
    out = scan(rows, keys, order, bucket, ScanSpec(valid=is_valid_ele(), carry=["ele", "time"]))
    return out.select(
        "track_uid", "point_id", "time", "ele",
        F.col("prev_valid.ele").alias("prev_ele"), F.col("prev_valid.time").alias("prev_time"),
        F.col("next_valid.ele").alias("next_ele"), F.col("next_valid.time").alias("next_time"),
    )


def _track_interp(spark: SparkSession, folder: str, method: str, scale: int | None, leading="keep", trailing="keep", none="keep") -> DataFrame:
    rows = _timed_md5(spark, folder)
    out = elevation.interpolate(rows, ["track_uid"], TRACK_ORDER, target=~is_valid_ele(), valid=is_valid_ele(),
                                method=method, scale=scale, leading=leading, trailing=trailing, none=none)
    return out.select("track_uid", "point_id", "time", "ele")


def interpolate_time(spark: SparkSession, folder: str) -> DataFrame:
    return _track_interp(spark, folder, "time", 2)


def interpolate_position(spark: SparkSession, folder: str) -> DataFrame:
    return _track_interp(spark, folder, "position", 2)


def interpolate_midpoint(spark: SparkSession, folder: str) -> DataFrame:
    return _track_interp(spark, folder, "midpoint", 3)


def fill_elevation_edges(spark: SparkSession, folder: str) -> DataFrame:
    rows = _timed_md5(spark, folder)
    work = elevation.with_valid_neighbours(rows, ["track_uid"], TRACK_ORDER, is_valid_ele())
    lead = F.col("prev_ele").isNull() & F.col("next_ele").isNotNull()
    trail = F.col("next_ele").isNull() & F.col("prev_ele").isNotNull()
    ele = F.when(~is_valid_ele() & lead, F.col("next_ele")).when(~is_valid_ele() & trail, F.col("prev_ele")).otherwise(F.col("ele"))
    return work.select("track_uid", "point_id", "time", ele.alias("ele"))


def _dedup_ts(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.dedup_timestamps(_points(spark, folder).select(*POINT_COLUMNS))


def timeline_interp_time_negatives(spark: SparkSession, folder: str) -> DataFrame:
    rows = _dedup_ts(spark, folder).withColumn("ele", nan_to_null(F.col("ele")))
    out = elevation.interpolate(rows, [], TIMELINE_ORDER, target=F.col("ele") < 0, valid=F.col("ele") >= 0,
                                method="time", scale=2, leading="null", trailing="nearest")
    return out.select("time", "point_id", "source_file", "lat", "lon", "ele")


def timeline_interp_position_negatives(spark: SparkSession, folder: str) -> DataFrame:
    rows = _dedup_ts(spark, folder).withColumn("ele", nan_to_null(F.col("ele")))
    out = elevation.interpolate(rows, [], TIMELINE_ORDER, target=F.col("ele") < 0, valid=F.col("ele") >= 0,
                                method="position", scale=2, leading="null", trailing="null")
    return out.select("time", "point_id", "source_file", "lat", "lon", "ele")


def segment_elevation_fix(spark: SparkSession, folder: str) -> DataFrame:
    rows = _timed_md5(spark, folder).withColumn("_seg", F.coalesce(F.col("track_seg_id").cast("bigint"), F.lit(-1)))
    out = elevation.interpolate(rows, ["track_uid", "_seg"], TRACK_ORDER, target=F.col("ele") < 0, valid=is_valid_ele(),
                                method="position", scale=2, leading="nearest", trailing="nearest")
    return out.select("track_uid", "track_seg_id", "point_id", "time", "ele")


def timeline_interp_all_bad(spark: SparkSession, folder: str) -> DataFrame:
    rows = _points(spark, folder).filter(F.col("time").isNotNull())
    out = elevation.interpolate(rows, [], TIMELINE_ORDER, target=~is_valid_ele(), valid=is_valid_ele(),
                                method="time", scale=2, leading="null", trailing="null")
    return out.select("point_id", "source_file", "time", "lat", "lon", "ele")


def track_interp_midpoint_after_grid(spark: SparkSession, folder: str) -> DataFrame:
    rows = _timed_md5(spark, folder)
    filled = elevation.impute_grid(rows, scale=3)
    out = elevation.interpolate(filled, ["track_uid"], TRACK_ORDER, target=~is_valid_ele(), valid=is_valid_ele(),
                                method="midpoint", scale=3, leading="nearest", trailing="nearest", edge_round=False)
    return out.select("track_uid", "point_id", "time", "lat", "lon", "ele")


def elevation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.elevation_coverage(_points(spark, folder))


def compare_imputation_methods(spark: SparkSession, folder: str) -> DataFrame:
    return elevation_jobs.compare_imputation_methods(_points(spark, folder))


def repair_elevation(spark: SparkSession, folder: str) -> DataFrame:
    return elevation_jobs.repair_elevation(_points(spark, folder))


def repair_negative_elevation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repaired points, written with their data tests to the new folder ``out`` (default: one for this session)."""
    return elevation_jobs.publish_negative_repair(_points(spark, folder), out or new_folder(spark))


# ------------------------------------------------------------------ cleaning and tracks


def clean_points(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_points(_points(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.stage_counts(_points(spark, folder))


def explain_removed_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether cleaning kept each recording, and if not, why."""
    return audit.explain_removed_tracks(_points(spark, folder))


def track_summary_with_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.track_summary_with_stats(_points(spark, folder))


def clean_and_repair_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_and_repair(_points(spark, folder))


def _published_tracks(found: DataFrame, out: str | None) -> DataFrame:
    out = out or new_folder(found.sparkSession)
    tracks.tracks_with_geometry(found).write.parquet(out)
    return found.sparkSession.read.parquet(out).select(*found.columns)


def build_tracks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The track table, written with its geometry to the new folder ``out`` (default: one for this session)."""
    return _published_tracks(tracks.build_tracks(_points(spark, folder)), out)


def build_tracks_by_person(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every person's track table, written with its geometry to the new folder ``out`` (default: one for this session)."""
    return _published_tracks(people.build_tracks_by_person(_points(spark, folder), _owners(spark, folder)), out)


def clean_points_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned points of several people, each compared with their own recordings only."""
    return people.clean_points_by_person(_points(spark, folder), _owners(spark, folder))


def timeline_tracks_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Everybody's coarse trips, from their own timeline."""
    return people.timeline_tracks_by_person(_points(spark, folder), _owners(spark, folder))


def trips_from_live_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Everybody's trips, kept up to date in ``out`` while the point table is read as a stream.

    Running it again with the same ``out`` takes only the files that came since
    (default: a new folder for this session).
    """
    prepare_session(spark)
    out = out or new_folder(spark)
    follow_trips(stream_points(spark, src.table_path(folder, "gps_points")), _owners(spark, folder), out).awaitTermination()
    return current_trips(spark, out)


def extrapolate_elevation_edges(spark: SparkSession, folder: str) -> DataFrame:
    return elevation_jobs.extrapolate_edges(_points(spark, folder)).select("point_id", "source_file", "time", "lat", "lon", "ele")


def track_speed_stats(spark: SparkSession, folder: str) -> DataFrame:
    return activity.track_speeds(cleaning.cleaning_stages(_points(spark, folder), split=False).no_subtracks)


def visit_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return activity.visit_heatmap(clean_points(spark, folder))


def compare_route_repeats(spark: SparkSession, folder: str, min_similarity: float = 0.5) -> DataFrame:
    return activity.route_repeats(tracks.build_tracks(_points(spark, folder)), min_similarity)


# ------------------------------------------------------------------ timeline


def daily_activity_summary(spark: SparkSession, folder: str, pause_s: float = 300.0) -> DataFrame:
    return activity.daily_activity(timeline_tracks_coarse(spark, folder), pause_s)


def timeline_deltas(spark: SparkSession, folder: str, reset_s: float = 28_800.0) -> DataFrame:
    out = timeline.timeline_deltas(_points(spark, folder), reset_s)
    return out.select("point_id", "source_file", "time", "time_delta", "distance_delta")


def drop_speed_outliers(spark: SparkSession, folder: str, max_kmh: float = 120.0) -> DataFrame:
    out = timeline.drop_speed_outliers(timeline.with_timeline_speed(timeline.timeline_deltas(_points(spark, folder))), max_kmh)
    return out.select("point_id", "source_file", "time", "time_delta", "distance_delta", "speed_kmh")


def drop_stationary_points(spark: SparkSession, folder: str, jump_m: float = 1000.0, gap_s: float = 28_800.0) -> DataFrame:
    out = timeline.mark_new_tracks(timeline.timeline_deltas(_points(spark, folder)), jump_m, gap_s)
    return timeline.drop_stationary(out).select("point_id", "source_file", "time", "time_delta", "distance_delta", "new_track")


def sessionize_timeline(spark: SparkSession, folder: str, preset: str = "coarse") -> DataFrame:
    reset_s, jump_m, gap_s = timeline.COARSE if preset == "coarse" else timeline.FINE
    out = timeline.sessionize(_points(spark, folder), reset_s, jump_m, gap_s)
    return out.select("point_id", "source_file", "time", "new_track", "track_id")


def merge_simultaneous_points(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.merge_simultaneous(_points(spark, folder)).select("time", "lat", "lon", "ele", "points")


def dedup_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return _dedup_ts(spark, folder)


def timeline_tracks_fine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fine trips, written in time order to the new folder ``out`` (default: one for this session)."""
    out = out or new_folder(spark)
    timeline_jobs.write_timeline(timeline_jobs.timeline_tracks(_points(spark, folder), "fine"), out)
    return spark.read.parquet(out)


def timeline_tracks_coarse(spark: SparkSession, folder: str) -> DataFrame:
    return timeline_jobs.timeline_tracks(_points(spark, folder), "coarse")


def export_timeline_unicsv(spark: SparkSession, folder: str, year: int | None = None, out: str | None = None) -> DataFrame:
    """Coarse trips as one converter CSV in the new folder ``out`` (default: one for this session), and its rows."""
    from trackcraft.sources.sinks import unicsv_rows, write_unicsv

    rows = unicsv_rows(timeline_jobs.timeline_tracks(_points(spark, folder), "coarse"), year)
    out = out or new_folder(spark)
    write_unicsv(rows, out)
    return spark.read.schema(rows.drop("_t").schema).option("header", True).csv(out)


def export_day_gpx(spark: SparkSession, folder: str) -> DataFrame:
    from trackcraft.sources.sinks import day_gpx_documents

    return day_gpx_documents(timeline_jobs.timeline_tracks(_points(spark, folder), "coarse"))


# ------------------------------------------------------------------ sources and checks


def load_points_checked(spark: SparkSession, folder: str) -> DataFrame:
    return src.load_points_checked(_points(spark, folder))


def stage_points(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return src.stage_points(src.read_points(spark, src.table_path(folder, "gps_points"), geometry=True))


def time_slice(spark: SparkSession, folder: str, start=analysis.DEFAULT_START, end=analysis.DEFAULT_END, closed: str = "left") -> DataFrame:
    return src.time_slice(_points(spark, folder), start, end, closed).select(*POINT_COLUMNS)


def points_with_geometry(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Points with a WKB geometry, written as GeoParquet to the new folder ``out`` (default: one for this session)."""
    from trackcraft.functions.geometry import wkb_point
    from trackcraft.sources.sinks import write_geoparquet

    rows = _points(spark, folder).select(*POINT_COLUMNS, wkb_point().alias("geometry"))
    out = out or new_folder(spark)
    write_geoparquet(rows, out)
    return spark.read.schema(rows.schema).parquet(out)


def publish_shareable_points(spark: SparkSession, folder: str, radius_m: float = 200.0, out: str | None = None) -> DataFrame:
    """Cleaned points away from where their owners' tracks begin and end, as GeoParquet in the new folder ``out`` (default: one for this session)."""
    from trackcraft.functions.geometry import wkb_point
    from trackcraft.sources.sinks import write_geoparquet

    rows = sharing.shareable_points(_points(spark, folder), _owners(spark, folder), radius_m).withColumn("geometry", wkb_point())
    out = out or new_folder(spark)
    write_geoparquet(rows, out)
    return spark.read.schema(rows.schema).parquet(out).drop("geometry")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(_points(spark, folder).select(*POINT_COLUMNS))


def constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_checks(_points(spark, folder))


def discover_recording_files(spark: SparkSession, folder: str) -> DataFrame:
    return discover_files(_gpx_files(spark, folder))


def read_gpx_points(spark: SparkSession, folder: str) -> DataFrame:
    return gpx_points(_gpx_files(spark, folder), on_error="skip")


def gpx_malformed_files(spark: SparkSession, folder: str) -> DataFrame:
    return malformed_gpx(_gpx_files(spark, folder))


def decode_fit_files(spark: SparkSession, folder: str) -> DataFrame:
    """``record`` messages of every FIT file, and a row with ``error`` for each damaged one."""
    return decode_fit(src.read_table(spark, folder, "fit_files"))


def fit_records_to_points(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return fit_to_points(src.read_table(spark, folder, "fit_records"))


def slope_analysis(spark: SparkSession, folder: str, start=analysis.DEFAULT_START, end=analysis.DEFAULT_END) -> DataFrame:
    return analysis.slope_analysis(read_gpx_points(spark, folder), start, end)


def describe_column(spark: SparkSession, folder: str, start=analysis.DEFAULT_START, end=analysis.DEFAULT_END, column: str = "slope2") -> DataFrame:
    return quality.describe_column(slope_analysis(spark, folder, start, end), column)


def ingest_recordings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Points of all GPX files and FIT records, written with the list of damaged files to the new folder ``out`` (default: one for this session)."""
    from trackcraft.plans.ingest import ingest_recordings as ingest

    prepare_session(spark)
    return ingest(src.read_table(spark, folder, "gpx_files"), src.read_table(spark, folder, "fit_records"), out or new_folder(spark))


def ingest_recording_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Points of all GPX and FIT files, written with the list of damaged files to the new folder ``out`` (default: one for this session)."""
    from trackcraft.plans.ingest import ingest_folder

    prepare_session(spark)
    files = [src.read_table(spark, folder, name).select("path", "length", "content") for name in ("gpx_files", "fit_files")]
    return ingest_folder(files[0].unionByName(files[1]), out or new_folder(spark))


def refresh_all_models(spark: SparkSession, folder: str) -> DataFrame:
    from trackcraft.plans.refresh import refresh_all_models as refresh

    return refresh(spark, _points(spark, folder))


def segment_elevation_gain(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.segment_elevation_gain(cleaning.clean_and_repair(_points(spark, folder)))
