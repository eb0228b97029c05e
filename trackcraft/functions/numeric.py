"""Rounding and missing-value helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    Scales first and rounds to a whole number, so that a coordinate such as
    ``41.123455`` lands in the same cell as in SQL engines that scale the same
    way; ``round(c, places)`` on a double rounds the decimal expansion instead
    and moves some points between cells.
    """
    if places == 0:
        return F.round(c)
    scale = float(10**places)
    return F.round(c * F.lit(scale)) / F.lit(scale)


#: Relative distance from a half within which a computed mean counts as the half.
HALF_TOLERANCE = 1e-12


def round_half_away_stable(c: Column, places: int) -> Column:
    """Like :func:`round_half_away`, for values computed by summation (means).

    A mean of recorded values that is exactly a half may come out a few ulps
    below or above it depending on summation order.  Values within
    ``HALF_TOLERANCE`` (relative) of a half are rounded away from zero, so the
    result does not depend on how partial sums were combined.
    """
    scale = float(10**places)
    x = c * F.lit(scale)
    nudged = x + F.signum(x) * F.greatest(F.abs(x), F.lit(1.0)) * F.lit(HALF_TOLERANCE)
    return F.round(nudged) / F.lit(scale)


def grid_cell(c: Column, places: int) -> Column:
    """Integer cell index of a coordinate on a grid of ``10^-places`` degrees."""
    return F.round(c * F.lit(float(10**places))).cast("bigint")


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; in Spark ``NaN >= 0`` is true, so it must not survive."""
    return F.when(~F.isnan(c), c)


def has_no_nan(c: Column) -> Column:
    """Present and not NaN."""
    return c.isNotNull() & ~F.isnan(c)
