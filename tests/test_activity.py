"""Activity jobs against plain Python over the same rows, and small cases for people, edges and folders."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.points import points
from trackcraft import tables
from trackcraft.functions.numeric import grid_cell
from trackcraft.plans import activity


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_days_add_up_to_the_distance_within_trips(spark, folder):
    trips, days = defaultdict(list), defaultdict(lambda: [set(), 0.0, 0.0])
    for r in tables.timeline_tracks_coarse(spark, folder).collect():
        trips[r.track_id].append(r)
        days[r.time.date()][0].add(r.track_id)
    for rows in trips.values():
        for r in sorted(rows, key=lambda r: r.time)[1:]:
            days[r.time.date()][1] += r.distance_delta
            days[r.time.date()][2] += r.time_delta if r.time_delta <= 300 else 0
    found = {r.day: r for r in tables.daily_activity_summary(spark, folder).collect()}
    assert found.keys() == days.keys()
    for day, (ids, distance, moving) in days.items():
        assert (found[day].trips, found[day].distance_m, found[day].moving_s) == (len(ids), pytest.approx(distance), pytest.approx(moving))


def test_speeds_equal_numpy_percentiles(spark):
    rng = np.random.default_rng(1)
    rows = [(f"t{i}", float(rng.integers(1, 9)), float(rng.integers(0, 50))) for i in range(4) for _ in range(1 + 7 * i)]
    kept = spark.createDataFrame([*rows, ("one", None, None)], "track_uid string, time_delta double, distance_m double")
    found = {r.track_uid: (r.speed_max_kmh, r.speed_p95_kmh) for r in activity.track_speeds(kept).collect()}
    for uid in {r[0] for r in rows}:
        speeds = [d / t * 3.6 for u, t, d in rows if u == uid]
        assert found.pop(uid) == pytest.approx((max(speeds), np.percentile(speeds, 95)))
    assert not found


def test_heat_map_counts_points_visits_and_days(spark, folder):
    clean = tables.clean_points(spark, folder)
    want = defaultdict(lambda: [0, set(), set()])
    for r in clean.select(grid_cell(clean.lat, 4).alias("a"), grid_cell(clean.lon, 4).alias("b"), "track_uid", "time").collect():
        cell = want[r.a, r.b]
        cell[0] += 1
        cell[1].add(r.track_uid)
        cell[2].add(r.time.date())
    found = {(r.lat_cell, r.lon_cell): (r.points, r.visits, r.days) for r in activity.visit_heatmap(clean).collect()}
    assert found == {k: (n, len(u), len(d)) for k, (n, u, d) in want.items()}


def test_route_repeats_equal_all_pairs(spark, folder):
    built = tables.build_tracks(spark, folder)
    rows = [(r, {(np.floor(abs(p.lat) * 1000 + 0.5) * np.sign(p.lat), np.floor(abs(p.lon) * 1000 + 0.5) * np.sign(p.lon)) for p in r.path}) for r in built.collect()]
    for least in (0.2, 0.5):
        want = {}
        for r, own in rows:
            before = [(-p.start_time.timestamp(), p.track_uid) for p, other in rows if p.track_uid != r.track_uid and p.end_time <= r.start_time and len(own & other) >= least * len(own | other)]
            if before:
                want[r.track_uid] = min(before)[1]
        assert {r.track_uid: r.previous_uid for r in activity.route_repeats(built, least).collect()} == want


def test_routes_share_half_of_their_cells(spark):
    path = lambda *lats: [(0.0, lat / 1000) for lat in lats]
    rows = [("a", 0, 10, path(1, 2, 3)), ("b", 20, 35, path(2, 3, 4)), ("c", 40, 50, path(3, 8, 9)), ("d", 34, 60, path(2, 3, 4))]
    made = spark.createDataFrame(rows, "track_uid string, s long, e long, path array<struct<lon:double,lat:double>>")
    made = made.selectExpr("track_uid", "timestamp_seconds(s) start_time", "timestamp_seconds(e) end_time", "path")
    assert {tuple(r) for r in activity.route_repeats(made).collect()} == {("b", "a", 0.5, 15.0, 5.0), ("d", "a", 0.5, 26.0, 16.0)}


def test_folder_ingest_sets_damaged_files_aside(spark, folder, tmp_path):
    out = f"file://{tmp_path}/new"
    rows = tables.ingest_recording_folder(spark, folder, out)
    assert {r.source for r in rows.select("source").distinct().collect()} == {"GPX", "FIT"}
    assert rows.count() == rows.select("path", "point_id").distinct().count()
    aside = spark.read.parquet(f"{out}/quarantine")
    assert not aside.isEmpty() and aside.join(rows, "path").isEmpty()
