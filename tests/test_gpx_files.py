"""GPX reading over the recording table, against Python's own XML parser."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from tests.compare import assert_same_bag
from trackcraft import tables


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def _children(node, name):
    return [c for c in node if _local(c.tag) == name]


def _text(node, name):
    found = _children(node, name)
    return None if not found else (found[0].text or "")


def _time(text):
    if text is None:
        return None
    try:
        ts = pd.Timestamp(text.strip())
    except ValueError:
        return None
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts


def _float(text):
    try:
        return None if text is None else float(text)
    except ValueError:
        return None


def _parse(path: str, content: bytes):
    text = content.decode("utf-8").lstrip("﻿")
    root = ET.fromstring(text)
    if _local(root.tag) != "gpx":
        raise ValueError("root")
    rows, pid = [], 0
    for ti, trk in enumerate(_children(root, "trk")):
        name, kind = _text(trk, "name"), _text(trk, "type")
        for si, seg in enumerate(_children(trk, "trkseg")):
            for pi, pt in enumerate(_children(seg, "trkpt")):
                rows.append((path, path.rsplit("/", 1)[-1], name, kind, ti, si, pi, pid, _time(_text(pt, "time")),
                             float(pt.get("lat")), float(pt.get("lon")), _float(_text(pt, "ele"))))
                pid += 1
    return rows


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_gpx_points_match_python_parser(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    files = pd.read_parquet(os.path.join(path, "gpx_files.parquet"))
    rows, bad = [], set()
    for p, content in zip(files.path, files.content):
        if not p.lower().endswith(".gpx"):
            continue
        try:
            rows += _parse(p, bytes(content))
        except (ET.ParseError, ValueError, UnicodeDecodeError):
            bad.add(p)
    cols = ["path", "source_file", "track_name", "track_type", "track_fid", "track_seg_id", "track_seg_point_id", "point_id", "time", "lat", "lon", "ele"]
    assert_same_bag(tables.read_gpx_points(spark, path), pd.DataFrame(rows, columns=cols))
    assert {r.path for r in tables.gpx_malformed_files(spark, path).collect()} == bad
