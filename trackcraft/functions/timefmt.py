"""Epoch arithmetic and fixed-format time text (the session zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text form used inside digests: UTC with microseconds.
DIGEST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: Text form of exported times.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_seconds(t: Column) -> Column:
    """Seconds since the epoch as a double, keeping microseconds."""
    return F.unix_micros(t) / F.lit(1e6)


def seconds_between(earlier: Column, later: Column) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def time_text(t: Column, fmt: str = DIGEST_TIME_FORMAT) -> Column:
    return F.date_format(t, fmt)


def utc_time(text: Column) -> Column:
    """Timestamp of text that begins with a whole date, or null; a time of day alone names no instant."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(trimmed))
