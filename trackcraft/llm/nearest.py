"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

One more coordinate gives all vectors the same length, so that the largest
inner product is the smallest distance.  Random projections cut the space into
buckets.  A query visits them in the order of their estimated success, as far as
sampled queries had to go for their neighbours among all rows.

The buckets, neighbours next to each other, are laid end to end and cut into
pieces of even size, so no task holds more than one piece, and the queries
stream past it.  Every vector is in one piece, so a query's lists from the
pieces that it visits have nothing in common and are merged by sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackcraft._shipping import ship_by_value
from trackcraft.llm.tables import sized
from trackcraft.session import cut_lineage

#: Vectors of a piece for each unit of the root of their number, and the most that one holds.
PIECE, PIECE_MOST = 20, 32_768
#: Sampled vectors that set the width of the hash functions, and sampled queries that set how far a search goes.
SAMPLE, AUDITED = 4096, 200
#: Share of the sampled queries' neighbours whose buckets a search must reach.
REACHED = 0.97
#: Queries compared with a piece, or dealt, in one step, and the numbers that a step of dealing may hold for each array.
STEP, CELLS = 512, 1 << 22

NEAR = "array<struct<away:double,vec_id:long>>"


class _Hashes(NamedTuple):
    """Projections (a column each), offsets and width of the functions, and the length that vectors are brought to."""

    lines: np.ndarray
    shift: np.ndarray
    width: float
    length: float

    def places(self, x: np.ndarray, asks: bool = False) -> np.ndarray:
        """Where vectors lie along each function; a unit is one bucket."""
        norm = np.linalg.norm(x, axis=1)
        x = x / (norm[:, None] if asks else self.length)
        rest = np.zeros(len(x)) if asks else np.sqrt(np.maximum(0, 1 - (norm / self.length) ** 2))
        return (x @ self.lines[:-1] + rest[:, None] * self.lines[-1]) / self.width + self.shift


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _hashes(sample: np.ndarray, length: float, buckets: float) -> _Hashes:
    """Functions that cut the ``sample`` into about ``buckets`` buckets of usual size."""
    draw = np.random.default_rng(7)
    each = max(1, round(np.log2(max(2.0, buckets)) / 1.2))
    found = _Hashes(draw.normal(size=(sample.shape[1] + 1, each)), draw.random(each), 1.0, length)
    return found._replace(width=2 * float(np.median(found.places(sample).std(axis=0))) or 1.0)


def _ahead(places: np.ndarray, buckets: np.ndarray, held: np.ndarray, spread: float, most: int) -> np.ndarray:
    """For each query and bucket, the estimated chance that a neighbour lies in a bucket that is visited before.

    A neighbour is ``spread`` away on each function.  Buckets without which a
    query would meet fewer than ``most`` vectors have none ahead.
    """
    total = np.zeros((len(places), len(buckets)))
    for k in range(places.shape[1]):
        low = (buckets[:, k] - places[:, k, None]) * (1.702 / spread)  # a logistic curve stands for the normal one
        below, above = 1 / (1 + np.exp(-np.clip(low, -500, 500))), 1 / (1 + np.exp(-np.clip(low + 1.702 / spread, -500, 500)))
        total += np.log(np.maximum(above - below, 1e-300))
    order = np.argsort(-total, axis=1, kind="stable")
    chance = np.exp(np.take_along_axis(total, order, 1) - total.max(axis=1, keepdims=True))
    before = (np.cumsum(chance, axis=1) - chance) / chance.sum(axis=1, keepdims=True)
    before[np.cumsum(held[order], axis=1) - held[order] < most] = 0
    out = np.empty_like(before)
    np.put_along_axis(out, order, before, 1)
    return out


def _best(asked: np.ndarray, x: np.ndarray, ids: np.ndarray, first: np.ndarray, most: int) -> pa.Array:
    """For each of ``asked`` the ``most`` nearest of ``x``; equal vectors share a row, whose ``ids`` begin at ``first``."""
    if len(x) > most:
        # In single precision first; what rounding could have put behind stays until the scores are computed one by one.
        size, longest = np.linalg.norm(asked, axis=1), np.linalg.norm(x, axis=1).max()
        like = (asked / size[:, None]).astype(np.float32) @ (x / longest).astype(np.float32).T
        # The best of each of many groups: at least ``most`` values reach the last of the ``most`` best of these.
        wide = max(1, len(x) // (4 * most))
        best = np.maximum.reduceat(like, np.arange(0, len(x), wide), axis=1)
        slack = 1e-6 * (x.shape[1] + 8)
        row, one = np.divmod(np.flatnonzero(like >= np.partition(best, -most, axis=1)[:, -most, None] - np.float32(slack)), len(x))
    else:
        row, one = (i.ravel() for i in np.indices((len(asked), len(x))))
    away = -(asked[row] * x[one]).sum(axis=1)
    count = np.diff(first)[one]
    at = np.repeat(first[one] - np.cumsum(count) + count, count) + np.arange(count.sum())
    row, away, found = np.repeat(row, count), np.repeat(away, count), ids[at]
    order = np.lexsort((found, away, row))
    row, away, found = row[order], away[order], found[order]
    starts = np.searchsorted(row, np.arange(len(asked) + 1))
    keep = np.arange(len(row)) - starts[row] < most
    ends = np.concatenate([[0], np.cumsum(np.minimum(np.diff(starts), most))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(away[keep]), pa.array(found[keep])], ["away", "vec_id"]))


def _held(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = rows["ids"].combine_chunks()
    return _vectors(rows["vector"]).astype(float), ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])


def _all_rows(asked: np.ndarray, most: int):
    """The nearest of ``asked``, a bounded sample, among the rows of each few batches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while held := list(islice(batches, 16)):
            rows = pa.Table.from_batches(held)
            if len(rows):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(asked))), _best(asked, *_held(rows), most)], ["node", "near"])

    return compare


def _merged(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest of each node's lists, which have nothing in common."""
    return found.groupBy("node").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, most).alias("near"))


def _numbers(places: np.ndarray) -> np.ndarray:
    """One number for each bucket."""
    weights = np.random.default_rng(11).integers(1, 1 << 62, places.shape[-1], dtype=np.int64) | 1
    return (np.floor(places).astype(np.int64) * weights).sum(axis=-1)


def _counted(hashes: _Hashes):
    """Buckets and how many vectors each holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                places = np.floor(hashes.places(_vectors(batch.column("vector")).astype(float)))
                number, one, held = np.unique(_numbers(places), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(list(places[one])), pa.array(held)], ["bucket", "places", "held"])

    return count


def _dealt(hashes: _Hashes, number: np.ndarray, places: np.ndarray, held: np.ndarray, size: int, spread: float, reach: float, most: int):
    """Every vector once, in its piece, and every query once for each piece that it visits.

    ``number`` holds the sorted bucket numbers, ``places`` and ``held`` where
    they are and how many vectors they hold; a piece has about ``size``.
    """
    order = np.lexsort(places.T[::-1])
    start = np.empty_like(held)
    start[order] = np.cumsum(held[order]) - held[order]
    first, last = start // size, (start + held - 1) // size
    step = max(1, min(STEP, CELLS // len(number)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _vectors(batch.column("vector")).astype(float)
            k = np.searchsorted(number, _numbers(hashes.places(x)))
            mixed = batch.column("node").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)
            yield _rows(batch, (start[k] + (mixed % held[k].astype(np.uint64)).astype(np.int64)) // size, np.arange(len(batch)), True)
            asks = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False))
            for at in range(0, len(asks), step):
                some = asks[at : at + step]
                row, seen = np.nonzero(_ahead(hashes.places(x[some], asks=True), places, held, spread, most) <= reach)
                count = last[seen] - first[seen] + 1
                piece = np.repeat(first[seen] - np.cumsum(count) + count, count) + np.arange(count.sum())
                visit = np.unique(np.stack([np.repeat(row, count), piece]), axis=1)
                for a in range(0, visit.shape[1], 16 * STEP):
                    yield _rows(batch, visit[1, a : a + 16 * STEP], some[visit[0, a : a + 16 * STEP]], False)

    return deal


def _rows(batch: pa.RecordBatch, piece: np.ndarray, row: np.ndarray, held: bool) -> pa.RecordBatch:
    rows = batch.select(["node", "ids", "vector"]).take(pa.array(row))
    ids = rows.column("ids") if held else pa.nulls(len(row), rows.column("ids").type)
    return pa.RecordBatch.from_arrays([pa.array(piece), pa.array(np.full(len(row), held)), rows.column("node"), ids, rows.column("vector")], ["piece", "held", "node", "ids", "vector"])


def _compared(most: int):
    """Each query's nearest in each piece, from rows sorted by piece with the vectors that it holds first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, held = None, [], None
        for batch in batches:
            piece, home = batch.column("piece").to_numpy(), batch.column("held").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (home[1:] != home[:-1]), [True]])) if len(batch) else []
            for a, b in zip(edges[:-1], edges[1:]):
                rows = batch.slice(a, b - a)
                if piece[a] != number:
                    number, waiting, held = piece[a], [], None
                if home[a]:
                    waiting.append(rows)
                elif waiting:
                    held = held or _held(pa.Table.from_batches(waiting))
                    for at in range(0, len(rows), STEP):
                        some = rows.slice(at, STEP)
                        yield pa.RecordBatch.from_arrays([some.column("node"), _best(_vectors(some.column("vector")).astype(float), *held, most)], ["node", "near"])

    return compare


def _distinct(vectors: DataFrame, asks: Column, most: int) -> DataFrame:
    """``node, ids, asks, vector`` for every distinct vector that can be compared.

    ``node`` is its smallest id and ``ids`` its ``most`` smallest: further
    copies can be among nobody's nearest.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = rows.where(fine & F.col("vec_id").isNotNull()).withColumn("same", F.xxhash64("vector"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))
    # Spark keeps the first rows of every task's part before it shuffles them, so no task meets all copies.
    place = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    ids = rows.select("same", "vec_id").withColumn("place", place).where(F.col("place") <= most).groupBy("same").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    nodes = cut_lineage(ids.join(rows.groupBy("same").agg(F.max("asks").alias("asks")), "same").withColumn("node", F.col("ids")[0]))
    held = rows.select("vec_id", "vector").join(sized(nodes.select(F.col("node").alias("vec_id"), "ids", "asks", "same")), "vec_id")
    return held.where(F.xxhash64("vector") == F.col("same")).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("node"), "ids", "asks", "vector")


def nearest_neighbours(vectors: DataFrame, asks: Column, count: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row of ``vectors`` (``vec_id``, ``embedding``) where ``asks`` holds, the ``count`` others of largest inner product.

    ``rank`` begins at one and ties go to the smaller ``vec_id``.  Scores are
    exact; about ``REACHED`` of the true neighbours are found.  Vectors that are
    null, zero or hold null or non-finite numbers take no part, nor do those of
    another length than most; ids are expected to be unique.
    """
    most = count + 1  # a query is its own neighbour until the end
    nodes = cut_lineage(_distinct(vectors, asks, most))
    total = nodes.count()
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = nodes.select("vector").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow()
    audited = nodes.where("asks").select("vector").orderBy(F.xxhash64("node", F.lit("audit"))).limit(AUDITED).toArrow()
    if not len(audited):
        return none
    asked = _vectors(audited["vector"]).astype(float)
    longest = nodes.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)))).first()[0]

    size = min(PIECE_MOST, PIECE * max(1, int(total**0.5)))
    hashes = _hashes(_vectors(sample["vector"]).astype(float), longest, total / size)
    found = nodes.mapInArrow(_counted(hashes), "bucket long, places array<double>, held long")
    found = found.groupBy("bucket").agg(F.first("places").alias("places"), F.sum("held").alias("held")).orderBy("bucket").toArrow()
    number, places, held = found["bucket"].to_numpy(), _vectors(found["places"]), found["held"].to_numpy()

    # How far the sampled queries must go to reach their neighbours in all rows.
    near = _merged(nodes.mapInArrow(_all_rows(asked, most), f"node long, near {NEAR}"), most).select("node", F.explode("near.vec_id").alias("vec_id"))
    near = near.join(nodes.select(F.explode("ids").alias("vec_id"), "vector"), "vec_id").select(F.col("node").alias("query"), "vector").toArrow()
    query, towards, theirs = near["query"].to_numpy(), hashes.places(asked, asks=True), hashes.places(_vectors(near["vector"]).astype(float))
    spread = max(float(np.sqrt(((towards[query] - theirs) ** 2).mean())), 1e-6)
    ahead = _ahead(towards, places, held, spread, most)[query, np.searchsorted(number, _numbers(theirs))]
    reach = float(np.quantile(ahead, REACHED, method="higher"))

    deal = _dealt(hashes, number, places, held, size, spread, reach, most)
    dealt = nodes.mapInArrow(deal, f"piece long, held boolean, node long, ids array<long>, vector {nodes.schema['vector'].dataType.simpleString()}")
    dealt = dealt.repartition(-(-total // size), "piece").sortWithinPartitions("piece", F.desc("held"))
    best = cut_lineage(_merged(dealt.mapInArrow(_compared(most), f"node long, near {NEAR}"), most))

    # Back from distinct vectors to all rows that ask.
    rows = vectors.where(asks).select(F.col("vec_id").cast("long").alias("query_id"), F.xxhash64("embedding").alias("same"))
    known = nodes.where("asks").select("node", F.xxhash64("vector").alias("same")).join(best, "node").select("same", "near")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    out = rows.join(known, "same").select("query_id", F.posexplode(others).alias("at", "found"))
    return out.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("found.vec_id").alias("vec_id"), (-F.col("found.away")).alias("score"))


ship_by_value(__name__)
