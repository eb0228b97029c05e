"""Damaged and odd recordings cost only what is damaged; far distances settle on the ellipsoid."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from trackcraft.functions.geo import vincenty_np
from trackcraft.operators.elevation import with_valid_neighbours
from trackcraft.sources.points import normalize_time
from pyspark.sql import functions as F

POINT = "<gpx><trk><name>%s</name><trkseg><trkpt lat='1' lon='2'><ele>%s</ele><time>%s</time></trkpt></trkseg></trk></gpx>"


def test_a_time_without_a_date_is_null(spark):
    df = spark.createDataFrame([("10:15",), ("2020-01-01T10:15:00Z",)], "time string")
    assert [r.time for r in normalize_time(df).collect()][0] is None


@pytest.mark.parametrize("pair, metres", [((0, 0, 0.5, 179.7), 19_944_127.42), ((40, -3, -40, 177), 20_003_931.46)])
def test_nearly_antipodal_distances(pair, metres):
    assert vincenty_np(*[np.array([float(x)]) for x in pair])[0] == pytest.approx(metres, abs=0.01)


def test_repeated_rows_across_days_keep_their_positions(spark):
    day = dt.datetime(2020, 1, 1)
    rows = [("t", 1, day, 0.0), ("t", 2, day + dt.timedelta(hours=1), None), ("t", 3, day + dt.timedelta(days=1), 30.0), ("t", 3, day + dt.timedelta(days=1), 30.0)]
    df = spark.createDataFrame(rows, "track string, point_id long, time timestamp, ele double")
    found = with_valid_neighbours(df, ["track"], ["time", "point_id"], F.col("ele").isNotNull(), position=True).where("point_id = 2").first()
    assert (found.prev_i, found.next_i) == (1, 3)
