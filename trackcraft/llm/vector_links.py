"""Near-duplicate vectors by full comparison of all blocks that links can reach.

Vectors are dealt to the cells of their nearest centres and a cell is split
into blocks of even size.  A vector also visits the blocks of every other cell
that a vector linked with it could lie in, so no link is lost between blocks.
Within a block all pairs are compared in double precision.  At the end the
links of a fixed set of vectors are counted again over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackcraft._shipping import ship_by_value
from trackcraft.llm.components import connected_components
from trackcraft.llm.tables import sized
from trackcraft.llm.words import mix
from trackcraft.session import cut_lineage

#: Vectors of a block for each unit of the root of their number: a task's work and the blocks that a vector visits both grow with the root.
BLOCK = 20
#: Centres at most (a bounded sample), and rows that are compared with a block, or dealt, in one step.
CENTRES, TILE, STEP = 4096, 256, 10_000
#: Vectors whose links are counted again over all rows.
QUERIES = 200
#: Room for rounding in cosines.
ROUNDING = 1e-9


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: finite numbers only, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(centres: np.ndarray):
    """The nearest centre of every vector."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array((_units(batch.column("vector")) @ centres.T).argmax(axis=1))], ["cell"])

    return nearest


def _dealt(centres: np.ndarray, parts: np.ndarray, threshold: float):
    """Every vector once in its own block (``home``) and once in each block that it visits.

    A vector linked with one of another cell is at most the threshold's angle
    away from the plane halfway between the two centres.  Of two blocks only
    one is visited from the other, in turn, so that visits are even.
    """
    cell, first, count = np.repeat(np.arange(len(parts)), parts), np.cumsum(parts) - parts, int(parts.sum())
    reach = np.sqrt(1 - threshold**2) if 0 < threshold < 1 else 0.0 if threshold >= 1 else np.inf

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            like = _units(batch.column("vector")) @ centres.T
            near = like.argmax(axis=1)
            apart = np.sqrt(np.maximum(0, 2 - 2 * centres[near] @ centres.T))
            open_ = like.max(axis=1, keepdims=True) - like <= reach * apart + ROUNDING if reach < np.inf else np.ones_like(like, bool)
            own = first[near] + (mix(batch.column("node").to_numpy().view(np.uint64)) % parts[near].astype(np.uint64)).astype(np.int64)
            ahead = (np.arange(count) - own[:, None]) % count
            turn = (2 * ahead < count) | ((2 * ahead == count) & (own[:, None] < np.arange(count)))
            row, block = np.nonzero((ahead == 0) | (turn & open_[:, cell]))
            for at in range(0, len(row), STEP):
                r, b = row[at : at + STEP], block[at : at + STEP]
                yield pa.RecordBatch.from_arrays([pa.array(b), pa.array(b == own[r]), *batch.take(pa.array(r)).columns], ["block", "home", "node", "copies", "vector"])

    return deal


class _Block:
    """The vectors at home in one block, their links so far, and which of them are connected."""

    def __init__(self, rows: pa.Table, threshold: float):
        self.x, self.node, self.copies = _units(rows["vector"]), rows["node"].to_numpy(), rows["copies"].to_numpy().astype(np.float64)
        self.threshold, self.links, self.label = threshold, -self.copies, np.arange(len(rows))
        self.meet(self.x, self.copies, home=True)

    def meet(self, x: np.ndarray, copies: np.ndarray, home: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Compare ``x`` with the block: the links of each vector, and one that it is linked with."""
        links, one = np.zeros(len(x)), np.zeros(len(x), np.int64)
        for at in range(0, len(x), TILE):
            near = x[at : at + TILE] @ self.x.T >= self.threshold
            if home:
                near[np.arange(len(near)), at + np.arange(len(near))] = True
            r, c = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if len(r):
                near = near[np.ix_(r, c)]
                each = near.astype(np.float64)
                links[at + r], one[at + r] = each @ self.copies[c], c[near.argmax(axis=1)]
                self.links[c] += copies[at + r] @ each
                self._connect(near, c)
        return links, one

    def _connect(self, near: np.ndarray, c: np.ndarray) -> None:
        """Give one label to all that a row of ``near`` links."""
        while True:
            label = self.label[c]
            low = np.where(near, label, len(self.x)).min(axis=1, keepdims=True)
            new = np.where(near, low, len(self.x)).min(axis=0)
            if (new == label).all():
                return
            to = np.arange(len(self.x))
            np.minimum.at(to, label, new)
            self.label = to[self.label]


def _found(node: np.ndarray, links: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links.astype(np.int64)), pa.array(low)], ["node", "links", "low"])


def _compared(threshold: float):
    """Links of the vectors of each block, from rows sorted by block with those at home first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, held = None, [], None
        for batch in batches:
            block, home = batch.column("block").to_numpy(), batch.column("home").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (home[1:] != home[:-1]), [True]])) if len(batch) else []
            for a, b in zip(edges[:-1], edges[1:]):
                rows = batch.slice(a, b - a)
                if block[a] != number:
                    held = held or (_Block(pa.Table.from_batches(waiting), threshold) if waiting else None)
                    if held:
                        yield _found(held.node, held.links, held.node[held.label])
                    number, waiting, held = block[a], [], None
                if home[a]:
                    waiting.append(rows)
                elif waiting:
                    held = held or _Block(pa.Table.from_batches(waiting), threshold)
                    links, one = held.meet(_units(rows.column("vector")), rows.column("copies").to_numpy())
                    some = links > 0
                    yield _found(rows.column("node").to_numpy()[some], links[some], held.node[one[some]])
        held = held or (_Block(pa.Table.from_batches(waiting), threshold) if waiting else None)
        if held:
            yield _found(held.node, held.links, held.node[held.label])

    return compare


def link_recall(nodes: DataFrame, found: DataFrame, threshold: float, queries: int = QUERIES) -> float:
    """The share of true links that ``found`` (``node``, ``links``) counts, for a fixed set of ``queries`` vectors.

    The true links are counted over all rows of ``nodes`` (``node``,
    ``copies``, ``vector``), whatever block they were dealt to.
    """
    asked = nodes.select("node", "vector").orderBy(F.xxhash64("node", F.lit("query")), "node").limit(queries).toArrow()
    if not len(asked):
        return 1.0
    x, ids = _units(asked["vector"]), asked["node"].to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids))
        for batch in batches:
            if len(batch):
                near = (x @ _units(batch.column("vector")).T >= threshold + ROUNDING) & (ids[:, None] != batch.column("node").to_numpy())
                total += near @ batch.column("copies").to_numpy().astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total.astype(np.int64))], ["node", "true"])

    true = nodes.mapInArrow(count, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    both = F.broadcast(true).join(found, "node").agg(F.sum("true"), F.sum(F.least("true", "links"))).first()
    return both[1] / both[0] if both[0] else 1.0


def linked_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors of cosine ``threshold`` or more are linked; ``n_links`` counts the
    others that a vector is linked with, ``component_id`` is the smallest
    ``vec_id`` reachable.  Null and zero vectors, and those with null or
    non-finite numbers, are linked with nothing.  Equal vectors are compared
    once.  All vectors must have the same length.  Raises ``RuntimeError`` if
    the count over all rows finds links that the blocks lack.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumn("same", F.when(_usable("vector"), F.xxhash64("vector")))
    classes = rows.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).where("node is not null")
    classes = cut_lineage(classes)
    nodes = cut_lineage(rows.join(sized(classes), (rows.same == classes.same) & (rows.vec_id == classes.node)).select("node", "copies", "vector").dropDuplicates(["node"]))
    total = nodes.count()
    size = BLOCK * max(1, int(total**0.5))
    sample = nodes.select("vector").orderBy(F.xxhash64("node")).limit(min(CENTRES, -(-total // size))).toArrow()
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    centres = _units(sample["vector"])
    parts = np.ones(len(centres), np.int64)
    for cell, count in nodes.mapInArrow(_cells(centres), "cell long").groupBy("cell").count().collect():
        parts[cell] = -(-count // size)
    dealt = nodes.mapInArrow(_dealt(centres, parts, threshold), "block long, home boolean, node long, copies long, vector array<double>")
    dealt = dealt.repartition(2 * int(parts.sum()), "block").sortWithinPartitions("block", F.desc("home"))
    found = cut_lineage(dealt.mapInArrow(_compared(threshold), "node long, links long, low long"))
    total = cut_lineage(found.groupBy("node").agg(F.sum("links").alias("links")))
    recall = link_recall(nodes, total, threshold)
    if recall < 1:
        raise RuntimeError(f"only {recall:.4f} of the links of the queried vectors were found")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    known = classes.join(total, "node").join(sized(groups), "node", "left").select("same", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    out = rows.select("vec_id", "same").join(sized(cut_lineage(known)), "same", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


ship_by_value(__name__)
