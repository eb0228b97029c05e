"""Tracks whose time interval lies inside another track's.

A second device's recording made during a longer one, or a cut of a longer
log, is a *subtrack*.  Only time matters.  ``ties`` decides what happens to
tracks with identical start and end:

* ``keep``: the one with more points contains the others; equal counts all stay;
* ``uid``: as ``keep``, and among equal counts only the greatest id stays;
* ``drop``: identical bounds contain each other, so all of them go.

:func:`subtrack_pairs` lists (child, parent) pairs with an equi-join on time
ranges that halve from level to level: a parent is stored under the few largest
ranges that its interval fills, a child looks in every range that holds its
start, and the interval test runs on the matches.  Catalyst would plan the
plain theta join as a nested loop.

:func:`drop_subtracks` needs no pairs: over distinct bounds sorted by start
ascending and end descending, a track is strictly contained exactly when the
largest end among earlier bounds reaches its own end.  That prefix maximum is
a bucketed scan, so no task sorts all tracks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackcraft.operators.sequence import DAY_SECONDS, ScanSpec, scan, time_bucket
from trackcraft.operators.summary import track_bounds

TIES = ("keep", "uid", "drop")


def _bucket_of(t, bucket_s: int):
    return F.floor(F.unix_micros(t) / F.lit(bucket_s * 1e6)).cast("bigint") + F.lit(1 << (LEVELS - 1))


#: Levels of ranges: the widest spans 2^LEVELS buckets, and times are counted from half of that before 1970.
LEVELS = 24


def _filled_ranges(first, last):
    """The largest ranges, as (level, number), that together hold the buckets ``first`` to ``last``: two of each level at most."""
    found = []
    for level in range(LEVELS + 1):
        width = F.lit(1 << level)
        low, high = F.ceil(first / width), F.floor((last + 1) / width)
        here = low < high
        found.append(F.when(here & (low % 2 == 1), F.struct(F.lit(level).alias("level"), low.alias("number"))))
        found.append(F.when(here & (high % 2 == 1), F.struct(F.lit(level).alias("level"), (high - 1).alias("number"))))
    return F.array_compact(F.array(*found))


def _ranges_around(bucket):
    """The range of every level that holds ``bucket``."""
    return F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda level: F.struct(level.alias("level"), F.floor(bucket / F.pow(F.lit(2.0), level)).alias("number")))


def subtrack_pairs(
    bounds: DataFrame,
    ties: str = "uid",
    key: str = "track_uid",
    entity_cols: Sequence[str] = (),
    bucket_s: int = DAY_SECONDS,
) -> DataFrame:
    """Distinct (subtrack_uid, parent_track_uid) pairs from per-track bounds.

    ``bounds`` has ``key``, ``start_time``, ``end_time``, ``points`` and the
    ``entity_cols``; tracks of different entities never contain each other.
    """
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}")
    ent = list(entity_cols)
    parents = bounds.select(
        *ent,
        F.col(key).alias("parent_track_uid"),
        F.col("start_time").alias("p_start"),
        F.col("end_time").alias("p_end"),
        F.col("points").alias("p_points"),
        F.explode(_filled_ranges(_bucket_of(F.col("start_time"), bucket_s), _bucket_of(F.col("end_time"), bucket_s))).alias("_b"),
    )
    children = bounds.select(
        *ent,
        F.col(key).alias("subtrack_uid"),
        F.col("start_time").alias("c_start"),
        F.col("end_time").alias("c_end"),
        F.col("points").alias("c_points"),
        F.explode(_ranges_around(_bucket_of(F.col("start_time"), bucket_s))).alias("_b"),
    )
    m = children.join(parents, [*ent, "_b"], "inner").filter(
        (F.col("subtrack_uid") != F.col("parent_track_uid"))
        & (F.col("p_start") <= F.col("c_start"))
        & (F.col("c_end") <= F.col("p_end"))
    )
    same = (F.col("p_start") == F.col("c_start")) & (F.col("p_end") == F.col("c_end"))
    if ties == "drop":
        rule = F.lit(True)
    else:
        rule = ~same | (F.col("p_points") > F.col("c_points"))
        if ties == "uid":
            rule = rule | (same & (F.col("p_points") == F.col("c_points")) & (F.col("parent_track_uid") > F.col("subtrack_uid")))
    return m.filter(rule).select("subtrack_uid", "parent_track_uid").distinct()


def contained_tracks(
    bounds: DataFrame,
    ties: str = "uid",
    key: str = "track_uid",
    entity_cols: Sequence[str] = (),
    bucket_s: int = DAY_SECONDS,
) -> DataFrame:
    """Ids of the tracks :func:`subtrack_pairs` would list as children, without the pairs."""
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}")
    ent = list(entity_cols)
    distinct_bounds = bounds.select(*ent, "start_time", "end_time").distinct()
    swept = scan(
        distinct_bounds.withColumn("_s", F.unix_micros("start_time")).withColumn("_e", F.unix_micros("end_time")),
        keys=ent,
        order=["_s", "_e"],
        descending=["_e"],
        bucket=time_bucket(F.col("start_time"), bucket_s),
        spec=ScanSpec(earlier_max="_e"),
    )
    strictly = swept.filter(F.col("prev_max") >= F.col("_e")).select(*ent, "start_time", "end_time").withColumn("_strict", F.lit(True))

    group = [*ent, "start_time", "end_time"]
    ties_info = bounds.groupBy(*group).agg(
        F.max("points").alias("_max_points"),
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct("points", key)).alias("_top"),
    )
    flagged = bounds.join(ties_info, group, "inner").join(strictly, group, "left")
    strict = F.coalesce(F.col("_strict"), F.lit(False))
    if ties == "drop":
        gone = strict | (F.col("_n") > 1)
    else:
        gone = strict | (F.col("points") < F.col("_max_points"))
        if ties == "uid":
            gone = gone | ((F.col("points") == F.col("_max_points")) & (F.col(key) < F.col("_top")[key]))
    return flagged.filter(gone).select(key)


def drop_subtracks(
    df: DataFrame,
    ties: str = "uid",
    key: str = "track_uid",
    entity_cols: Sequence[str] = (),
    bucket_s: int = DAY_SECONDS,
) -> DataFrame:
    """Remove the rows of every contained track; bounds are taken from ``df`` itself."""
    bounds = track_bounds(df.select(key, "time", *entity_cols), key) if not entity_cols else (
        df.filter(F.col("time").isNotNull()).groupBy(key, *entity_cols)
        .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("points"))
    )
    gone = contained_tracks(bounds, ties, key, entity_cols, bucket_s)
    return df.join(gone, key, "left_anti")


def track_profile(df: DataFrame, key: str = "track_uid", entity_cols: Sequence[str] = ()) -> DataFrame:
    """One pass over the rows: each track's bounds, point count and time-list fingerprint.

    Everything the duplicate and containment rules look at, so both decide on
    this small table and the rows are joined only once at the end.
    """
    from trackcraft.operators.digests import _hash_sum

    t = F.unix_micros("time")
    return df.filter(F.col("time").isNotNull()).groupBy(key, *entity_cols).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("points"),
        _hash_sum(F.xxhash64(t)).alias("fp_h1"),
        _hash_sum(F.xxhash64(t, F.lit("second seed"))).alias("fp_h2"),
    )


def surviving_tracks(
    profile: DataFrame, ties: str, key: str = "track_uid", bucket_s: int = DAY_SECONDS, entity_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Ids left after removing duplicate time lists (smallest id kept), and then contained tracks.

    Duplicates share count, bounds and both hash sums.  Containment is judged
    among the remaining tracks, whose bounds are unchanged by the removal.
    With ``entity_cols`` (never null) only tracks of one entity are compared.
    Returns (ids after deduplication, ids after both steps).
    """
    from trackcraft.session import cut_lineage

    fp = [*entity_cols, "points", "start_time", "end_time", "fp_h1", "fp_h2"]
    firsts = profile.groupBy(*fp).agg(F.min(key).alias(key))
    # One row per track, read by several branches below: stored once.
    remaining = cut_lineage(profile.join(firsts.select(key), key, "left_semi").select(key, *entity_cols, "start_time", "end_time", "points"))
    gone = contained_tracks(remaining, ties, key, entity_cols, bucket_s)
    return remaining.select(key), remaining.join(gone, key, "left_anti").select(key)


def dedup_and_drop_subtracks(
    df: DataFrame, ties: str, key: str = "track_uid", bucket_s: int = DAY_SECONDS, entity_cols: Sequence[str] = ()
) -> DataFrame:
    """Rows of the tracks that are neither a later copy of another nor contained in one."""
    from trackcraft.session import cut_lineage

    _, keep = surviving_tracks(track_profile(df, key, entity_cols), ties, key, bucket_s, entity_cols)
    # The surviving ids (one row per track) are stored, so every later read
    # of the rows joins a small stored table instead of re-deciding.
    return df.join(cut_lineage(keep), key, "left_semi")
