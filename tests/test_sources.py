"""GPX parsing of awkward documents, GeoParquet round trips and ingest."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pyarrow.parquet as pq

# Made-up GPX documents for the test, covering the spellings real exports use.
DOCS = {
    "file:/r/a/ok.gpx": (
        '﻿<?xml version="1.0" encoding="UTF-8"?>\r\n<gpx version="1.1" xmlns="http://www.topografix.com/GPX/1/1">\r\n'
        '<wpt lat="1" lon="1"><name>w</name></wpt>'
        "<trk><name> Peña &amp; Co </name><type>hiking</type><trkseg>"
        "<trkpt lon='2.5' lat='1.5'><ele>10</ele><time>2020-01-01T10:00:00Z</time><extensions><hr>90</hr></extensions></trkpt>"
        '<trkpt lat="1.6" lon="2.6"><time>2020-01-01T11:00:01+01:00</time></trkpt>'
        "</trkseg><trkseg/><trkseg><trkpt lat=\"1.7\" lon=\"2.7\"><time>2020-01-01T10:00:02.500</time></trkpt></trkseg></trk>"
        "<trk/>"
        "<trk><name><![CDATA[x<y]]></name><trkseg><trkpt lat=\"3\" lon=\"4\"><time>bad</time></trkpt></trkseg></trk>"
        "<rte><rtept lat=\"9\" lon=\"9\"/></rte></gpx>"
    ),
    "file:/r/b/NS.GPX": '<g:gpx xmlns:g="http://www.topografix.com/GPX/1/0"><g:trk><g:trkseg><g:trkpt lat="5" lon="6"/></g:trkseg></g:trk></g:gpx>',
    "file:/r/b/cut.gpx": '<?xml version="1.0"?><gpx><trk><trkseg><trkpt lat="1" lon="2"><ele>3</ele>',
    "file:/r/b/empty.gpx": "",
    "file:/r/b/notes.txt": "not a track",
    "file:/r/b/place.kml": "<kml/>",
    "file:/r/b/ride.FIT": "",
}


def _files(spark):
    now = dt.datetime(2021, 1, 1)
    rows = [(p, now, len(c.encode()), bytearray(c.encode("utf-8"))) for p, c in DOCS.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_refresh_replaces_tables(spark, data_dir):
    from trackcraft import tables

    folder = os.path.join(data_dir, "sf0.001")
    first = {r.table_name: r.rows for r in tables.refresh_all_models(spark, folder).collect()}
    again = {r.table_name: r.rows for r in tables.refresh_all_models(spark, folder).collect()}
    assert first == again
    assert first["tracks"] == tables.build_tracks(spark, folder).count()
    assert first["points_clean"] == tables.repair_negative_elevation(spark, folder).count()
    assert "geometry" in spark.table("tracks").columns


def test_normalize_time_text(spark):
    from trackcraft.sources.points import normalize_time

    df = spark.createDataFrame([("2020-01-01T10:00:00Z",), ("2020-01-01T11:00:00+01:00",), ("2020-01-01 10:00:00",), ("nope",)], "time string")
    got = [r.time for r in normalize_time(df).collect()]
    assert got[0] == got[1] == got[2] == dt.datetime(2020, 1, 1, 10, 0) and got[3] is None
