"""Nearest neighbours against a comparison with all rows, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackcraft.llm import nearest
from trackcraft.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def exact(rows, count):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i, q in zip(ids, x):
        if i % 20 == 0:
            score = (x * q).sum(axis=1)
            order = [k for k in np.lexsort((ids, -score)) if ids[k] != i][:count]
            out[int(i)] = [(int(ids[k]), float(score[k])) for k in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("kind", ["groups", "even", "lengths"])
def test_most_neighbours_are_found(spark, kind):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(4000, 16))
    if kind == "groups":
        x = draw.normal(size=(40, 16))[draw.integers(0, 40, 4000)] + 0.1 * x
        x[:1300] = x[0] + 0.001 * x[:1300]  # a third of all rows close together
    if kind != "lengths":
        x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v.astype(np.float32).tolist(), "clash") for i, v in enumerate(x)]
    got, true = found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 20 == 0)), exact(rows, 20)
    assert got.keys() == true.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in true[q]}) for q in true)
    assert hits >= 0.93 * 20 * len(true)
    value = {r[0]: np.array(r[1]) for r in rows}
    assert all(abs(s - value[q] @ value[i]) < 1e-9 for q, v in got.items() for i, s in v)


def test_ties_copies_and_unusable_vectors(spark):
    # Whole numbers, so that ties are exact; more copies than anybody can have as neighbours.
    rows = [(i, [1.0, 2.0], "a") for i in range(60)] + [(i, [2.0, 1.0], "a") for i in range(60, 90)] + [(100, [-1.0, 0.0], "a"), (101, [3.0, 3.0], "a")]
    odd = [(200, None, "a"), (220, [0.0, 0.0], "a"), (240, [1.0, None], "a"), (260, [1.0, float("nan")], "a"), (280, [1.0, 2.0, 3.0], "a"), (300, [float("inf"), 1.0], "a")]
    assert found(nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 20 == 0)) == exact(rows, 20)


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [0.5, 0.5], "a")]
    assert found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)) == {0: [(1, 0.5)]}
    assert nearest_neighbours(spark.createDataFrame(rows[1:], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_few_even_pieces_however_many_buckets(spark, monkeypatch):
    # Evenly spread made-up vectors fall into many small buckets; each vector is stored once and meets a query in few pieces.
    sent, deal = [], nearest._dealt
    monkeypatch.setattr(nearest, "_dealt", lambda *a: sent.append(a) or deal(*a))
    x = np.random.default_rng(9).normal(size=(20_000, 16))
    rows = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(x)], SCHEMA).repartition(4)
    assert nearest_neighbours(rows, F.col("vec_id") % 400 == 0).count() == 50 * 20
    size = sent[0][4]
    nodes = rows.select(F.col("vec_id").alias("node"), F.array("vec_id").alias("ids"), (F.col("vec_id") % 400 == 0).alias("asks"), F.col("embedding").alias("vector"))
    dealt = nodes.mapInArrow(deal(*sent[0]), "piece long, held boolean, node long, ids array<long>, vector array<float>")
    pieces = dealt.groupBy("piece").agg(F.count_if("held").alias("held"), F.count_if(~F.col("held")).alias("asked")).collect()
    assert sum(r.held for r in pieces) == len(x) and len(pieces) <= -(-len(x) // size)
    assert max(r.held for r in pieces) < 1.3 * size and max(r.asked for r in pieces) <= 50
