"""Near-duplicate documents by min-max hashing and exact confirmation.

A document is the set of its five-word shingles.  Under each of ``FUNCTIONS``
hash functions both the smallest and the largest hash of the set are kept, so
half as many evaluations give a signature of the same length.  Bands of
``WIDTH`` signature values bring likely pairs together; a pair counts only if
the full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackcraft._shipping import ship_by_value
from trackcraft.llm.components import connected_components
from trackcraft.llm.tables import sized
from trackcraft.llm.words import lean, mix, shingle_sets, steps
from trackcraft.session import cut_lineage

#: 256 functions give 512 values, of which 51 bands take 5 each.  Two documents of similarity 0.75 miss
#: each other in all bands in one of a million cases.
FUNCTIONS, BANDS, WIDTH = 256, 51, 5
#: Equal signature values below which a pair of one band is not compared in full: 0.75 less five standard deviations.
LIKELY = 0.654 * 2 * FUNCTIONS
#: Rows of one band that are compared with each other in one step; more are split into blocks.
BLOCK = 1000
#: Shingles of sets that are also paired by the shingles themselves: with few of them, signatures vary most.
SMALL = 6


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    draw = np.random.default_rng(1)
    factors = draw.integers(0, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in steps(batches):
        ids, sizes, prints, bands, marks = batch.column("doc_id"), [], [], [], []
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            if not len(found):
                for out in (prints, bands, marks):
                    out.append(None)
                continue
            prints.append(np.array([mix(found).sum() ^ np.uint64(len(found)), mix(found ^ factors[1]).sum()]).tobytes())
            low, high = np.full(FUNCTIONS, 2**64 - 1, np.uint64), np.zeros(FUNCTIONS, np.uint64)
            for at in range(0, len(found), 512):
                each = factors[:, None] * found[at : at + 512]
                np.minimum(low, each.min(axis=1), out=low)
                np.maximum(high, each.max(axis=1), out=high)
            key = band.copy()
            values = np.stack([low, high], axis=1).ravel()
            marks.append(values.astype(np.uint8).tobytes())
            for column in values[: len(band) * WIDTH].reshape(-1, WIDTH).T:
                key = mix(key * factors[0] + column)
            if len(found) <= SMALL:
                # Sets this alike share one of their smallest shingles, whatever the functions say.
                least = found[: len(found) // 4 + 1]
                key[(least % np.uint64(BANDS)).astype(np.int64)] = least
            bands.append(key.view(np.int64))
        yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())], ["doc_id", "n_shingles", "set_id", "bands", "marks"])


def _confirm(threshold: int):
    """Keep the pairs whose full sets overlap by ``threshold`` percent of their union at least."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.concat_arrays([batch.column("text_a"), batch.column("text_b")]).dictionary_encode()
            sets, number = shingle_sets(texts.dictionary), texts.indices.to_numpy()
            keep = []
            for one, two in zip(number[: len(batch)], number[len(batch) :]):
                common = len(np.intersect1d(sets[one], sets[two], assume_unique=True))
                keep.append(100 * common >= threshold * (len(sets[one]) + len(sets[two]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _linked(texts: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """Those of the stored ``pairs`` that the full texts confirm."""
    needed = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    held = cut_lineage(texts.join(sized(needed), "doc_id", "left_semi"))
    both = pairs.join(held.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(held.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return cut_lineage(both.select("a", "b", "text_a", "text_b").mapInArrow(lean(_confirm(threshold)), "a long, b long"))


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different components with ``LIKELY`` equal signature values, from rows sorted by block."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        band, i, j = (rows[c].to_numpy() for c in ("band", "i", "j"))
        edge = np.flatnonzero(np.concatenate([[True], (np.diff(band) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0), [True]]))
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(len(rows), -1)
        keys = np.array(pc.list_flatten(rows["bands"])).reshape(len(rows), BANDS)
        node, of = rows["node"].to_numpy(), rows["of"].to_numpy()
        number = rows["number"].to_numpy()
        found = [np.zeros((0, 2), np.int64)]
        for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
            for k in range(a, b - 1):
                near = k + 1 + np.flatnonzero(of[k + 1 : b] != of[k])
                near = near[(marks[near] == marks[k]).sum(axis=1) >= LIKELY]
                near = near[(keys[near] == keys[k]).argmax(axis=1) == number[k]]  # once, in the first band that they share
                found.append(np.stack([np.minimum(node[near], node[k]), np.maximum(node[near], node[k])], axis=1))
        out = np.unique(np.concatenate(found), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        last = [rows[c][-1].as_py() for c in ("band", "i", "j")]
        same = (rows["band"].to_numpy() == last[0]) & (rows["i"].to_numpy() == last[1]) & (rows["j"].to_numpy() == last[2])
        cut = len(rows) - int(same.sum())
        if cut:
            yield pairs(rows.slice(0, cut))
        rest = rows.slice(cut)
    if rest:
        yield pairs(rest)


def _across(members: DataFrame, found: DataFrame, sketches: DataFrame) -> DataFrame:
    """Likely pairs of one band that lie in different components."""
    own = members.join(sized(found), "node", "left").select("number", "band", "node", F.coalesce("component", "node").alias("of"))
    split = own.groupBy("band").agg(F.min("of").alias("low"), F.max("of").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")).where("low < high").select("band", "blocks")
    own = own.join(sized(cut_lineage(split)), "band")
    own = own.join(sketches.select(F.col("doc_id").alias("node"), "marks", "bands"), "node")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = own.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "number", "node", "of", "marks", "bands")
    dealt = dealt.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    return cut_lineage(dealt.mapInArrow(lean(_alike), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their shingle sets share ``threshold`` percent of
    their union or more.  ``component_id`` is the smallest document reachable
    over links, ``kept`` marks that document.  Documents with equal sets are
    one node throughout, so thousands of copies cost no more than one.
    Documents without words are linked with nothing.  Rows that share a
    ``doc_id`` have the same component; rows without one have none and are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = cut_lineage(texts.mapInArrow(lean(_sketches), "doc_id long, n_shingles long, set_id binary, bands array<long>, marks binary"))
    nodes = cut_lineage(sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node")).where("node is not null"))
    keys = sketches.join(sized(nodes.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi").select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("number", "band"))
    shared = cut_lineage(keys.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z").select("band", "a"))
    members = cut_lineage(keys.join(sized(shared), "band"))

    links = _linked(texts, cut_lineage(members.where("a < node").select("a", F.col("node").alias("b")).distinct()), threshold)
    more = _linked(texts, _across(members, connected_components(links), sketches), threshold)
    found = connected_components(links.unionByName(more))
    groups = nodes.join(sized(found), "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    out = sketches.drop("bands", "marks").join(groups, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


ship_by_value(__name__)
