"""Deterministic track ids: MD5 shown as a UUID, and RFC 4122 name-based UUIDv5."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_uuid_text(hex32: Column) -> Column:
    """32 lower-case hex digits in 8-4-4-4-12 groups."""
    parts = [F.substring(hex32, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def md5_uuid(text: Column) -> Column:
    """MD5 of the UTF-8 text, shown as a UUID."""
    return _as_uuid_text(F.md5(F.encode(text, "UTF-8")))


def uuid5(namespace: str | uuid.UUID, name: Column) -> Column:
    """Version 5 UUID of ``name`` under ``namespace``, lower-case canonical text.

    SHA-1 of the namespace bytes followed by the UTF-8 name; the first 16 bytes
    are kept, the version nibble is set to 5 and the variant bits to ``10``.
    """
    ns_hex = uuid.UUID(str(namespace)).hex
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(name, "UTF-8")))
    variant_digit = F.lower(
        F.hex((F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(F.lit(3))).bitwiseOR(F.lit(8)))
    )
    hex32 = F.concat(
        F.substring(digest, 1, 12),
        F.lit("5"),
        F.substring(digest, 14, 3),
        variant_digit,
        F.substring(digest, 18, 15),
    )
    return _as_uuid_text(hex32)
