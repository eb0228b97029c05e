"""No published point lies near an end of its owner's tracks, and no other point is missing."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from trackcraft import tables
from trackcraft.plans.sharing import outside_ends


def _metres(a, b):
    p, q = np.radians(a), np.radians(b)
    h = np.sin((q[:, 0] - p[0]) / 2) ** 2 + np.cos(p[0]) * np.cos(q[:, 0]) * np.sin((q[:, 1] - p[1]) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def test_equals_a_comparison_with_every_end(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    clean = tables.clean_points_by_person(spark, folder).select("person_id", "track_uid", "time", "lat", "lon").toPandas()
    clean["person_id"] = clean["person_id"].fillna(-1)
    left = set()
    for _, rows in clean.sort_values("time").groupby("person_id"):
        by_track = rows.groupby("track_uid")
        ends = np.concatenate([by_track.head(1)[["lat", "lon"]], by_track.tail(1)[["lat", "lon"]]])
        left |= {(r.track_uid, r.time) for r in rows.itertuples() if _metres((r.lat, r.lon), ends).min() > 200}
    found = tables.publish_shareable_points(spark, folder, out=f"file://{tmp_path}/out").toPandas()
    assert list(found) == ["track_uid", "time", "lat", "lon", "ele"]
    assert 0 < len(found) == len(left) < len(clean)
    assert set(zip(found.track_uid, found.time)) == left
    geo = json.loads(pq.read_schema(next(Path(tmp_path, "out").glob("*.parquet"))).metadata[b"geo"])
    assert geo["primary_column"] == "geometry"


def test_ends_hide_their_owner_only_on_both_sides_of_the_date_line(spark):
    def track(owner, name, lons):
        return [(owner, name, i, 0.0, lon) for i, lon in enumerate(lons)]

    rows = track("a", "x", [179.9995, 179.99, 179.98, 179.97]) + track("a", "y", [-179.98, -179.9995, -179.99, -179.97])
    rows += track("b", "z", [10.0, 179.9995, 10.0]) + track("c", "one", [5.0])
    table = spark.createDataFrame(rows, "_person string, track_uid string, time int, lat double, lon double")
    seen = {(r.track_uid, r.time) for r in outside_ends(table).collect()}
    assert seen == {("x", 1), ("x", 2), ("y", 2), ("z", 1)}
    assert {(r.track_uid, r.time) for r in outside_ends(table, 1500.0).collect()} == {("z", 1)}
    assert outside_ends(table.limit(0)).count() == 0
