"""Points that can be shown to others without telling where their owners live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackcraft.functions.geo import EARTH_RADIUS_M, haversine_m
from trackcraft.plans.cleaning import cleaning_stages
from trackcraft.plans.people import with_person
from trackcraft.session import cut_lineage

AXES = ("cx", "cy", "cz")


def _on_sphere(lat: Column, lon: Column) -> list[Column]:
    """Earth-centred metres of a position on the sphere, in the order of ``AXES``."""
    phi, lmb, r = F.radians(lat), F.radians(lon), F.lit(EARTH_RADIUS_M)
    return [r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)]


def outside_ends(rows: DataFrame, radius_m: float = 200.0, owner: str = "_person", track: str = "track_uid") -> DataFrame:
    """``rows`` farther than ``radius_m`` from every place where a track of the same ``owner`` begins or ends.

    Rows need an owner, a track, a time and a position, and are read twice.
    The earth is divided into cubes twice as wide as the radius: an end is
    stored under the eight cubes that its surroundings can touch, a row looks
    in its own one and stops at the first end that is near.  Ends at one exact
    position count once.
    """
    edge = F.lit(2.0 * radius_m + 0.01)
    place = F.struct("lat", "lon")
    ends = rows.groupBy(owner, track).agg(F.min_by(place, "time").alias("first"), F.max_by(place, "time").alias("last"))
    ends = ends.select(F.col(owner).alias("_owner"), F.explode(F.array("first", "last")).alias("end")).distinct()
    for axis, metres in zip(AXES, _on_sphere(F.col("end.lat"), F.col("end.lon"))):
        corner = F.round(metres / edge).cast("bigint")
        ends = ends.withColumn(axis, F.explode(F.array(corner - 1, corner)))
    same = F.col(owner) == F.col("_owner")
    for axis, metres in zip(AXES, _on_sphere(rows["lat"], rows["lon"])):
        same &= F.floor(metres / edge) == ends[axis]
    near = haversine_m(rows["lat"], rows["lon"], F.col("end.lat"), F.col("end.lon")) <= F.lit(radius_m)
    return rows.join(ends, same & near, "left_anti")


def shareable_points(points: DataFrame, owners: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Everybody's cleaned points without the surroundings of their own tracks' ends, and without names.

    Points whose file has no owner count together as one person's.
    """
    clean = cleaning_stages(with_person(points, owners), entity_cols=["_person"]).split
    clean = cut_lineage(clean.select("_person", "track_uid", "time", "lat", "lon", "ele"))
    return outside_ends(clean, radius_m).drop("_person")
