"""What the cleaning job did: the fate of every recording, and how much each step left over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackcraft.operators.containment import subtrack_pairs, track_profile
from trackcraft.plans.cleaning import cleaning_stages
from trackcraft.session import cut_lineage

SAME_TIMES = ["points", "start_time", "end_time", "fp_h1", "fp_h2"]


def track_fates(points: DataFrame) -> DataFrame:
    """One row per recording: its rows after each step, and what became of it.

    ``fate`` is ``untimed``, ``copy``, ``contained`` or ``kept``; ``survivor``
    is the recording that stands for all with the same times.  Points are
    summed by recording as they come, so the joins see one row for each.
    """
    stages = cleaning_stages(points)
    loaded = stages.loaded.groupBy("track_uid").agg(
        F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("rows"), F.count("time").alias("timed_rows")
    )
    profile = cut_lineage(track_profile(stages.distinct_times))
    survivors = profile.groupBy(*SAME_TIMES).agg(F.min("track_uid").alias("survivor"))
    timed = profile.join(survivors, SAME_TIMES).select("track_uid", "survivor", "start_time", "end_time", F.col("points").alias("distinct_times"))
    ends = stages.split.groupBy(F.substring_index("track_uid", "_seg", 1).alias("track_uid")).agg(
        F.count(F.lit(1)).alias("kept_points"), F.count_distinct("segment_id").alias("segments"), F.count_if("is_break").alias("breaks")
    )
    fate = (
        F.when(F.col("survivor").isNull(), "untimed").when(F.col("survivor") != F.col("track_uid"), "copy")
        .when(F.col("kept_points").isNull(), "contained").otherwise("kept")
    )
    found = loaded.join(timed, "track_uid", "left").join(ends, "track_uid", "left").withColumn("fate", fate)
    return found.fillna(0, ["distinct_times", "kept_points", "segments", "breaks"])


def explain_removed_tracks(points: DataFrame) -> DataFrame:
    """Whether cleaning kept each recording, and if not, why and which other one covers it.

    A copy is covered by the recording that stands for it, a contained one by
    the smallest id among the kept recordings that contain it.
    """
    fates = cut_lineage(track_fates(points))
    bounds = fates.filter(F.col("fate").isin("kept", "contained")).select("track_uid", "start_time", "end_time", F.col("distinct_times").alias("points"))
    kept = fates.filter("fate = 'kept'").select(F.col("track_uid").alias("parent_track_uid"))
    around = subtrack_pairs(bounds, "uid").join(kept, "parent_track_uid", "left_semi")
    around = around.groupBy(F.col("subtrack_uid").alias("track_uid")).agg(F.min("parent_track_uid").alias("parent"))
    covered_by = F.when(F.col("fate") == "copy", F.col("survivor")).when(F.col("fate") == "contained", F.col("parent"))
    return fates.join(around, "track_uid", "left").select(
        "track_uid", "source_file", "rows", "fate", covered_by.alias("covered_by"), "kept_points", "segments"
    )


def stage_counts(points: DataFrame) -> DataFrame:
    """Points, tracks, removed rows and breaks after each step of the cleaning job, from one pass over the fates."""
    fate = F.col("fate")
    kept = fate == "kept"
    steps = [
        ("loaded", F.col("rows"), F.lit(1)),
        ("timed", F.col("timed_rows"), (fate != "untimed").cast("int")),
        ("distinct_times", F.col("distinct_times"), (fate != "untimed").cast("int")),
        ("deduplicated", F.when(fate.isin("kept", "contained"), F.col("distinct_times")), fate.isin("kept", "contained").cast("int")),
        ("no_subtracks", F.when(kept, F.col("distinct_times")), kept.cast("int")),
        ("split", F.col("kept_points"), F.col("segments")),
    ]

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    sums = [total(c).alias(f"{kind}_{name}") for name, rows, tracks in steps for kind, c in (("points", rows), ("tracks", tracks))]
    rows = []
    for i, (name, _, _) in enumerate(steps):
        left = F.col(f"points_{name}")
        removed = F.col(f"points_{steps[i - 1][0]}") - left if i else F.lit(0).cast("bigint")
        breaks = F.col("breaks") if name == "split" else F.lit(None).cast("bigint")
        rows.append(F.struct(
            F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), left.alias("points"), F.col(f"tracks_{name}").alias("tracks"),
            removed.alias("removed"), breaks.alias("breaks"),
        ))
    return track_fates(points).agg(*sums, total(F.col("breaks")).alias("breaks")).select(F.inline(F.array(*rows)))
