"""Column expressions evaluated in the JVM: geodesy, ids, rounding and time text."""

from trackcraft.functions.geo import (
    EARTH_RADIUS_M,
    haversine_m,
    semicircles_to_degrees,
    geodesic_m,
    with_geodesic_m,
)
from trackcraft.functions.ids import md5_uuid, uuid5
from trackcraft.functions.numeric import grid_cell, nan_to_null, round_half_away
from trackcraft.functions.timefmt import epoch_seconds, seconds_between, time_text

__all__ = [
    "EARTH_RADIUS_M",
    "epoch_seconds",
    "grid_cell",
    "haversine_m",
    "md5_uuid",
    "nan_to_null",
    "round_half_away",
    "seconds_between",
    "semicircles_to_degrees",
    "time_text",
    "uuid5",
    "geodesic_m",
    "with_geodesic_m",
]
