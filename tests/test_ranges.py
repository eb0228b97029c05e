"""The ranges under which long tracks are stored to find those inside them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trackcraft.operators.containment import LEVELS, _bucket_of, _filled_ranges, _ranges_around, subtrack_pairs


def test_ranges_hold_each_bucket_once(spark):
    spans = [(0, 0), (5, 5), (0, 7), (1, 6), (3, 4), (7, 40), (1023, 1025), (12_000, 17_478), ((1 << LEVELS) - 3, (1 << LEVELS) - 1)]
    rows = spark.createDataFrame(spans, "a long, b long").select("a", "b", _filled_ranges(F.col("a"), F.col("b")).alias("r")).collect()
    for r in rows:
        held = sorted(n for x in r.r for n in range(x.number << x.level, (x.number + 1) << x.level))
        assert held == list(range(r.a, r.b + 1))
    around = spark.range(12_345, 12_346).select(_ranges_around(F.col("id")).alias("r")).first().r
    assert [(x.level, x.number) for x in around] == [(k, 12_345 >> k) for k in range(LEVELS + 1)]


def test_a_track_of_fifteen_years_is_stored_few_times(spark):
    day = dt.timedelta(days=1)
    start = dt.datetime(1965, 1, 1)
    bounds = [("long", start, start + 5500 * day, 9)] + [(f"t{i}", start + i * 55 * day, start + i * 55 * day + day / 2, 3) for i in range(100)]
    bounds = spark.createDataFrame(bounds, "track_uid string, start_time timestamp, end_time timestamp, points long")
    stored = bounds.where("track_uid = 'long'").select(F.size(_filled_ranges(_bucket_of(F.col("start_time"), 86_400), _bucket_of(F.col("end_time"), 86_400)))).first()[0]
    assert stored < 60
    pairs = subtrack_pairs(bounds).collect()
    assert sorted(p.subtrack_uid for p in pairs) == sorted(f"t{i}" for i in range(100)) and {p.parent_track_uid for p in pairs} == {"long"}
