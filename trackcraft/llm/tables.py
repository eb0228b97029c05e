"""Helpers for stored tables: size-checked broadcasts and removal of superseded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that a broadcast may hold: some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as ``df`` needs to have no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def sized(small: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small``, marked for broadcast if it has at most ``rows`` rows; a larger one is joined by shuffle.

    Pass a stored table, for which the count is read from its footers.
    """
    return F.broadcast(small) if small.count() <= rows else small
