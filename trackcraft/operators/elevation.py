"""Repairing elevations: masks, grid means, spatial joins and interpolation.

Spatial lookups are equi-joins on integer cells, never theta joins.  Donor
rows are first reduced to one row per exact coordinate (sum and count), since
homes and trailheads hold very many fixes at few positions; only rows that
need a value take part in the join, and the rest is passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackcraft.functions.geo import WGS84_A, WGS84_F
from trackcraft.functions.numeric import grid_cell, nan_to_null, round_half_away, round_half_away_stable
from trackcraft.functions.timefmt import epoch_seconds
from trackcraft.operators.sequence import DAY_SECONDS, ScanSpec, scan, time_bucket

GRID_PLACES = 4


def mask_elevation(df: DataFrame, lo: float = 0.0, hi: float | None = 4000.0, col: str = "ele") -> DataFrame:
    """Null ``col`` outside the closed range ``[lo, hi]`` (no upper bound when ``hi`` is None); NaN becomes null."""
    v = nan_to_null(F.col(col))
    ok = v >= F.lit(lo) if hi is None else v.between(F.lit(lo), F.lit(hi))
    return df.withColumn(col, F.when(ok, v))


def has_value(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def is_valid_ele(c: Column | None = None) -> Column:
    """Usable elevation: present, not NaN and not negative."""
    c = F.col("ele") if c is None else c
    return has_value(c) & (c >= 0)


def elevation_grid(df: DataFrame, places: int = GRID_PLACES) -> DataFrame:
    """Mean non-null, non-NaN ``ele`` per cell of ``10^-places`` degrees, with row counts."""
    scale = float(10**places)
    return (
        df.filter(has_value(F.col("ele")))
        .groupBy(grid_cell(F.col("lat"), places).alias("lat_cell"), grid_cell(F.col("lon"), places).alias("lon_cell"))
        .agg(F.avg("ele").alias("ele_mean"), F.count(F.lit(1)).alias("points"))
        .select("lat_cell", "lon_cell", (F.col("lat_cell") / scale).alias("lat_grid"), (F.col("lon_cell") / scale).alias("lon_grid"), "ele_mean", "points")
    )


def _fill(df: DataFrame, need: Column, lookup: DataFrame, on: list[str], value: Column, keys: list[Column]) -> DataFrame:
    """Fill ``ele`` of rows meeting ``need`` from ``lookup`` joined on ``on``.

    Rows that need nothing skip the join entirely.
    """
    cols = df.columns
    needs = df.filter(need).select("*", *[k.alias(n) for k, n in zip(keys, on)])
    filled = needs.join(lookup, on, "left").withColumn("ele", value).select(*cols)
    return df.filter(~need).unionByName(filled)


def impute_grid(df: DataFrame, places: int = GRID_PLACES, scale: int | None = 2, donors: DataFrame | None = None) -> DataFrame:
    """Null or NaN ``ele`` takes the mean of its cell, rounded to ``scale`` decimals (None: unrounded).

    The grid comes from ``donors`` (default: ``df`` itself).  The join is a
    plain equi-join on the two cell indexes; adaptive execution splits a cell
    holding very many rows.
    """
    grid = elevation_grid(donors if donors is not None else df, places).select("lat_cell", "lon_cell", "ele_mean")
    mean = F.col("ele_mean") if scale is None else round_half_away_stable(F.col("ele_mean"), scale)
    need = ~has_value(F.col("ele"))
    return _fill(df, need, grid, ["lat_cell", "lon_cell"], mean, [grid_cell(F.col("lat"), places), grid_cell(F.col("lon"), places)])


def _ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates (metres) of a point on the WGS84 ellipsoid."""
    e2 = WGS84_F * (2 - WGS84_F)
    phi, lmb = F.radians(lat), F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(e2) * F.pow(F.sin(phi), 2))
    return n * F.cos(phi) * F.cos(lmb), n * F.cos(phi) * F.sin(lmb), n * F.lit(1 - e2) * F.sin(phi)


def _donor_positions(df: DataFrame) -> DataFrame:
    """One row per exact donor coordinate: sum and count of its elevations."""
    return df.filter(has_value(F.col("ele"))).groupBy("lat", "lon").agg(F.sum("ele").alias("_sum"), F.count(F.lit(1)).alias("_cnt"))


def radius_means(targets: DataFrame, donors: DataFrame, metres: float = 5.0) -> DataFrame:
    """Mean donor elevation within ``metres`` of each distinct target (lat, lon).

    Points are placed in Earth-centred cubes with an edge just over twice the
    radius.  Everything within the radius of a target lies in the 8 cubes
    around its nearest cube corner, so each target is exploded to those and joined on
    the cube; the exact test then uses the chord, equal to the geodesic at
    this range to far below a millimetre.  Works at the poles and across the
    antimeridian.
    """
    # A centimetre of slack keeps donors on the radius inside the searched
    # cubes despite rounding in the Earth-centred coordinates.
    edge = 2.0 * metres + 0.01
    d = _donor_positions(donors)
    dx, dy, dz = _ecef(F.col("lat"), F.col("lon"))
    d = d.select(F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"), dx.alias("dx"), dy.alias("dy"), dz.alias("dz"), "_sum", "_cnt")
    d = d.select("*", *[F.floor(F.col(a) / edge).cast("bigint").alias(f"c{a[1]}") for a in ("dx", "dy", "dz")])
    t = targets.select("lat", "lon").distinct()
    tx, ty, tz = _ecef(F.col("lat"), F.col("lon"))
    t = t.select("lat", "lon", tx.alias("tx"), ty.alias("ty"), tz.alias("tz"))
    for a in ("x", "y", "z"):
        # [t - r, t + r] is shorter than one edge, so it touches the cube
        # boundary nearest to t and the two cubes on either side of it.
        near = F.round(F.col(f"t{a}") / edge).cast("bigint")
        t = t.withColumn(f"c{a}", F.explode(F.array(near - 1, near)))
    m = t.join(d, ["cx", "cy", "cz"], "inner")
    dist2 = F.pow(F.col("tx") - F.col("dx"), 2) + F.pow(F.col("ty") - F.col("dy"), 2) + F.pow(F.col("tz") - F.col("dz"), 2)
    m = m.filter(dist2 <= F.lit(metres * metres))
    return m.groupBy("lat", "lon").agg((F.sum("_sum") / F.sum("_cnt")).alias("_mean"))


def impute_radius(df: DataFrame, metres: float = 5.0, scale: int = 2, donors: DataFrame | None = None) -> DataFrame:
    """Null or NaN ``ele`` of timed rows takes the mean elevation of all donors within ``metres``."""
    need = ~has_value(F.col("ele")) & F.col("time").isNotNull()
    means = radius_means(df.filter(need), donors if donors is not None else df, metres)
    return _fill_on_position(df, need, means, scale)


def _fill_on_position(df: DataFrame, need: Column, means: DataFrame, scale: int | None) -> DataFrame:
    cols = df.columns
    val = F.col("_mean") if scale is None else round_half_away_stable(F.col("_mean"), scale)
    filled = df.filter(need).join(means, ["lat", "lon"], "left").withColumn("ele", val).select(*cols)
    return df.filter(~need).unionByName(filled)


def nearest_means(targets: DataFrame, donors: DataFrame, max_degrees: float = 0.00005) -> DataFrame:
    """Mean elevation of the nearest donors (planar degrees) within ``max_degrees`` of each target.

    Cells slightly wider than ``max_degrees``; each target looks in its 3x3
    neighbourhood.  Equally near donors are averaged, repeats counted.
    """
    size = max_degrees * (1 + 1e-6)
    d = _donor_positions(donors).select(
        F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"), "_sum", "_cnt",
        F.floor(F.col("lat") / size).cast("bigint").alias("ci"), F.floor(F.col("lon") / size).cast("bigint").alias("cj"),
    )
    t = targets.select("lat", "lon").distinct()
    off = F.array(F.lit(-1), F.lit(0), F.lit(1))
    t = t.withColumn("ci", F.explode(F.transform(off, lambda o: F.floor(F.col("lat") / size).cast("bigint") + o)))
    t = t.withColumn("cj", F.explode(F.transform(off, lambda o: F.floor(F.col("lon") / size).cast("bigint") + o)))
    dlat, dlon = F.col("d_lat") - F.col("lat"), F.col("d_lon") - F.col("lon")
    away = F.sqrt(dlat * dlat + dlon * dlon)
    # A cell's rows are together after the join, so its smallest distance to each target is
    # found, and the donors that lie there are looked up, before anything else is shuffled.
    near = t.join(d, ["ci", "cj"]).where(away <= F.lit(max_degrees)).groupBy("ci", "cj", "lat", "lon").agg(F.min(away).alias("_d"))
    ties = near.join(d, ["ci", "cj"]).where(away == F.col("_d"))
    # Donors at one distance are summed first, so the smallest distance brings its sums along.
    ring = ties.groupBy("lat", "lon", "_d").agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    best = ring.groupBy("lat", "lon").agg(F.min(F.struct("_d", "_sum", "_cnt")).alias("_best"))
    return best.select("lat", "lon", (F.col("_best._sum") / F.col("_best._cnt")).alias("_mean"))


def impute_nearest(df: DataFrame, max_degrees: float = 0.00005, scale: int = 2, donors: DataFrame | None = None) -> DataFrame:
    """Null or NaN ``ele`` takes the mean of the nearest donors within ``max_degrees``."""
    need = ~has_value(F.col("ele"))
    means = nearest_means(df.filter(need), donors if donors is not None else df, max_degrees)
    return _fill_on_position(df, need, means, scale)


# ---------------------------------------------------------------- interpolation


def with_valid_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    valid: Column,
    bucket_s: int = DAY_SECONDS,
    position: bool = False,
) -> DataFrame:
    """Add ``prev_ele``/``prev_t``/``next_ele``/``next_t`` (and ``prev_i``/``next_i``/``seq_pos``).

    From the nearest row before and after (the row itself excluded) where
    ``valid`` holds, in ``order`` within ``keys``.  ``*_t`` are epoch seconds.
    """
    bucket = time_bucket(F.col("time"), bucket_s, F.col("point_id"))
    work = df.withColumn("_t", epoch_seconds(F.col("time"))).withColumn("_valid", valid)
    carry = ["ele", "_t"]
    if position:
        work = scan(work, keys, order, bucket, ScanSpec(position=True), keep_bucket=True)
        carry.append("seq_pos")
        bucket, order = None, ["seq_pos"]  # tells identical repeats apart
    out = scan(work, keys, order, bucket, ScanSpec(valid=F.col("_valid"), carry=carry))
    sel = [
        F.col("prev_valid.ele").alias("prev_ele"), F.col("prev_valid._t").alias("prev_t"),
        F.col("next_valid.ele").alias("next_ele"), F.col("next_valid._t").alias("next_t"),
    ]
    if position:
        sel += [F.col("prev_valid.seq_pos").alias("prev_i"), F.col("next_valid.seq_pos").alias("next_i")]
    return out.select("*", *sel).drop("prev_valid", "next_valid", "_valid")


def interpolated(method: str, scale: int | None) -> Column:
    """Interpolated value between the neighbours, or null without both.

    ``time``: weighted by epoch seconds (the earlier value when both
    neighbours share a time); ``position``: weighted by row number;
    ``midpoint``: plain mean.
    """
    p, n = F.col("prev_ele"), F.col("next_ele")
    if method == "time":
        span = F.col("next_t") - F.col("prev_t")
        # Evaluated in the written order, multiplication before division, so
        # that values near a half round the way the formula reads.
        v = F.when(span == 0, p).otherwise(p + F.try_divide((n - p) * (F.col("_t") - F.col("prev_t")), span))
    elif method == "position":
        span = (F.col("next_i") - F.col("prev_i")).cast("double")
        v = p + F.try_divide((n - p) * (F.col("seq_pos") - F.col("prev_i")).cast("double"), span)
    elif method == "midpoint":
        v = (p + n) / F.lit(2.0)
    else:
        raise ValueError(f"unknown interpolation {method!r}")
    v = F.when(p.isNotNull() & n.isNotNull(), v)
    return v if scale is None else round_half_away(v, scale)


def edge_value(leading: str, trailing: str, scale: int | None = None) -> Column:
    """Value for rows with a valid neighbour on one side only.

    ``nearest`` takes that neighbour's value, ``null`` gives null and ``keep``
    the row's own value.
    """
    p, n = F.col("prev_ele"), F.col("next_ele")
    choice = {"nearest": None, "null": F.lit(None).cast("double"), "keep": F.col("ele")}
    lead = n if leading == "nearest" else choice[leading]
    trail = p if trailing == "nearest" else choice[trailing]
    if scale is not None:
        lead = round_half_away(lead, scale) if leading == "nearest" else lead
        trail = round_half_away(trail, scale) if trailing == "nearest" else trail
    return F.when(p.isNull() & n.isNotNull(), lead).when(p.isNotNull() & n.isNull(), trail).otherwise(F.lit(None).cast("double"))


def interpolate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    target: Column,
    valid: Column,
    method: str = "time",
    scale: int | None = 2,
    leading: str = "null",
    trailing: str = "null",
    none: str = "null",
    bucket_s: int = DAY_SECONDS,
    edge_round: bool = True,
    keep_position: bool = False,
) -> DataFrame:
    """Replace ``ele`` on rows meeting ``target`` from their ``valid`` neighbours.

    Inner rows are interpolated by ``method``; rows with a neighbour on one
    side follow ``leading``/``trailing``; rows with none follow ``none``
    (``null`` or ``keep``).  Other rows keep ``ele``.  Replacements are
    rounded to ``scale`` decimals; with ``edge_round=False`` a value taken
    from a one-sided neighbour is copied unrounded.  ``keep_position`` keeps
    the row number ``seq_pos`` that the method ``position`` works with.
    """
    work = with_valid_neighbours(df, keys, order, valid, bucket_s, position=(method == "position"))
    both = F.col("prev_ele").isNotNull() & F.col("next_ele").isNotNull()
    neither = F.col("prev_ele").isNull() & F.col("next_ele").isNull()
    repl = (
        F.when(both, interpolated(method, scale))
        .when(neither, F.col("ele") if none == "keep" else F.lit(None).cast("double"))
        .otherwise(edge_value(leading, trailing, scale if edge_round else None))
    )
    out = work.withColumn("ele", F.when(target, repl).otherwise(F.col("ele")))
    return out.drop("prev_ele", "prev_t", "next_ele", "next_t", "prev_i", "next_i", "_t", *([] if keep_position else ["seq_pos"]))
