"""What cleaned recordings tell about a person's activity: days, places, speeds and repeated routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackcraft.functions.numeric import grid_cell, round_half_away
from trackcraft.functions.timefmt import seconds_between
from trackcraft.operators.elevation import GRID_PLACES
from trackcraft.operators.timeline import COARSE
from trackcraft.session import cut_lineage


def daily_activity(timeline: DataFrame, pause_s: float = 300.0) -> DataFrame:
    """``day, trips, distance_m, moving_s`` of every UTC day of the coarse timeline.

    The fix that opens a trip is reached by a jump or after a gap; its deltas
    lead from the trip before and do not count.  Gaps above ``pause_s`` are pauses.
    """
    _, jump_m, gap_s = COARSE
    within = (F.col("distance_delta") <= jump_m) & (F.col("time_delta") <= gap_s)
    moving = within & (F.col("time_delta") <= pause_s)
    return timeline.groupBy(F.to_date("time").alias("day")).agg(
        F.count_distinct("track_id").alias("trips"),
        F.coalesce(F.sum(F.when(within, F.col("distance_delta"))), F.lit(0.0)).alias("distance_m"),
        F.coalesce(F.sum(F.when(moving, F.col("time_delta"))), F.lit(0.0)).alias("moving_s"),
    )


def visit_heatmap(clean: DataFrame) -> DataFrame:
    """Points, visits, days and time bounds of every cell of ``GRID_PLACES`` decimal degrees.

    ``clean`` holds cleaned points; each segment that touches a cell is one
    visit.  Points are first summed by cell, segment and day, so a home with
    very many fixes reaches the second step as few rows.
    """
    cell = [grid_cell(F.col(c), GRID_PLACES).alias(f"{c}_cell") for c in ("lat", "lon")]
    each = clean.groupBy(*cell, "track_uid", F.to_date("time").alias("day")).agg(
        F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last")
    )
    return each.groupBy("lat_cell", "lon_cell").agg(
        F.sum("n").alias("points"), F.count_distinct("track_uid").alias("visits"), F.count_distinct("day").alias("days"),
        F.min("first").alias("first_time"), F.max("last").alias("last_time"),
    )


def track_speeds(kept: DataFrame, share: float = 0.95, key: str = "track_uid") -> DataFrame:
    """Highest and 95th-percentile speed (km/h) of every track with two points or more.

    ``kept`` has ``time_delta`` and ``distance_m`` from the preceding point.
    The percentile is exact and interpolates between ranks; speeds are ranked
    by a sort that can spill, so a long track needs no memory of its own.
    """
    speed = kept.where("time_delta > 0").select(key, (F.col("distance_m") / F.col("time_delta") * 3.6).alias("speed"))
    speed = cut_lineage(speed)
    sizes = speed.groupBy(key).agg(F.count("*").alias("n"), F.max("speed").alias("speed_max_kmh"))
    ranked = speed.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("speed")) - 1)
    at = (F.col("n") - 1) * F.lit(share)
    near = ranked.join(sizes, key).where((F.col("rank") == F.floor(at)) | (F.col("rank") == F.ceil(at)))
    low, high = F.min("speed"), F.max("speed")
    p95 = low + (high - low) * F.first(at - F.floor(at))
    return near.groupBy(key).agg(F.max("speed_max_kmh").alias("speed_max_kmh"), p95.alias("speed_p95_kmh"))


def route_repeats(tracks: DataFrame, min_similarity: float = 0.5, places: int = 3) -> DataFrame:
    """The last earlier recording of each track's route, and how much longer this one took.

    Routes are sets of cells of ``places`` decimal degrees.  Two sets that
    share ``min_similarity`` of their union also share one of the rarest cells
    of each, so tracks meet only there and not at every home or car park.
    """
    cells = F.transform("path", lambda p: F.struct(*[(round_half_away(p[c], places) + 0.0).alias(c) for c in ("lat", "lon")]))
    duration = seconds_between(F.col("start_time"), F.col("end_time"))
    sets = cut_lineage(tracks.select("track_uid", "start_time", "end_time", duration.alias("duration_s"), F.array_distinct(cells).alias("cells")))
    single = sets.select("track_uid", F.size("cells").alias("n"), F.explode("cells").alias("cell"))
    seen = single.groupBy("cell").agg(F.count("*").alias("tracks")).where("tracks > 1")
    # Cells of one track only are the rarest of all and lead to no other track: they take up ranks.
    shared = single.join(seen, "cell")
    alone = F.col("n") - F.count("*").over(Window.partitionBy("track_uid"))
    rank = alone + F.row_number().over(Window.partitionBy("track_uid").orderBy("tracks", "cell"))
    rare = shared.withColumn("rank", rank).where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * F.lit(min_similarity) - 1e-9) + 1)
    rare = cut_lineage(rare.join(sets.select("track_uid", "start_time", "end_time"), "track_uid").select("cell", "track_uid", "start_time", "end_time"))

    before = rare.select("cell", F.col("track_uid").alias("previous_uid"), F.col("end_time").alias("ended"))
    pairs = rare.join(before, "cell").where("ended <= start_time and previous_uid <> track_uid").select("track_uid", "previous_uid").distinct()
    earlier = sets.select(F.col("track_uid").alias("previous_uid"), F.col("start_time").alias("began"), F.col("duration_s").alias("took"), F.col("cells").alias("others"))
    both = F.size(F.array_intersect("cells", "others"))
    like = pairs.join(sets, "track_uid").join(earlier, "previous_uid").withColumn("similarity", both / (F.size("cells") + F.size("others") - both))
    pick = F.struct((-F.unix_micros("began")).alias("latest"), "previous_uid", "similarity", "duration_s", (F.col("duration_s") - F.col("took")).alias("change_s"))
    best = like.where(F.col("similarity") >= min_similarity).groupBy("track_uid").agg(F.min(pick).alias("p"))
    return best.select("track_uid", "p.previous_uid", "p.similarity", "p.duration_s", "p.change_s")
