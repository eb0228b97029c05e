"""The fate of every recording equals what comparing all of them pair by pair gives."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.points import point, points
from trackcraft import tables
from trackcraft.operators.identity import with_track_uid
from trackcraft.plans import audit


def _by_pairs(rows):
    """track_uid -> (rows, fate, covered_by), from the times of every track."""
    times, size = defaultdict(set), defaultdict(int)
    for uid, time in with_track_uid(rows, "uuid5").select("track_uid", "time").collect():
        size[uid] += 1
        times[uid] |= {time} - {None}
    stands = {}
    for uid in sorted(times):
        stands.setdefault(frozenset(times[uid]), uid)
    alone = {uid: (min(t), max(t), len(t)) for t, uid in stands.items() if t}

    def holds(parent, child):
        (a, b, n), (c, d, m) = alone[parent], alone[child]
        return a <= c and d <= b and ((a, b) != (c, d) or (n, parent) > (m, child))

    kept = {c for c in alone if not any(holds(p, c) for p in alone)}
    found = {}
    for uid, t in times.items():
        if not t:
            found[uid] = (size[uid], "untimed", None)
        elif stands[frozenset(t)] != uid:
            found[uid] = (size[uid], "copy", stands[frozenset(t)])
        elif uid in kept:
            found[uid] = (size[uid], "kept", None)
        else:
            found[uid] = (size[uid], "contained", min(p for p in kept if holds(p, uid)))
    return found


def _check(rows):
    found = audit.explain_removed_tracks(rows).collect()
    assert {r.track_uid: (r["rows"], r.fate, r.covered_by) for r in found} == _by_pairs(rows)
    assert all((r.kept_points > 0) == (r.segments > 0) == (r.fate == "kept") for r in found)
    return found


def test_every_fate(spark):
    def walk(name, seconds):
        return [point(i, s, source_file=name) for i, s in enumerate(seconds)]

    rows = walk("long", [*range(0, 600, 10), 9000, 9010]) + walk("copy", [*range(0, 600, 10), 9000, 9010]) + walk("part", range(100, 200, 10))
    rows += walk("part of a copy", range(110, 190, 10)) + walk("no times", [None] * 3) + walk("later", [20_000, 20_000, 20_010])
    found = _check(points(spark, rows))
    assert sorted(r.fate for r in found) == ["contained", "contained", "copy", "kept", "kept", "untimed"]
    assert {(r["rows"], r.kept_points, r.segments) for r in found if r.fate == "kept"} == {(62, 62, 2), (3, 2, 1)}


def test_empty_table(spark):
    assert audit.explain_removed_tracks(points(spark, [])).count() == 0
    assert [(r.step, r.points, r.tracks, r.removed) for r in audit.stage_counts(points(spark, [])).collect()] == [(i, 0, 0, 0) for i in range(1, 7)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_given_tables(spark, data_dir, size):
    rows = spark.read.parquet(f"{data_dir}/{size}/gps_points.parquet").drop("geometry")
    found = _check(rows)
    assert sum(r["rows"] for r in found) == rows.count()
    clean = tables.clean_points(spark, f"{data_dir}/{size}")
    assert sum(r.kept_points for r in found) == clean.count()
    assert sum(r.segments for r in found) == clean.select("track_uid").distinct().count()
