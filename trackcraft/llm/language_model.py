"""Stupid-backoff language-model scores of documents, from n-gram counts of a whole corpus.

Texts are held in blocks.  The distinct words and word pairs of a block are
dealt to buckets by hash; a bucket holds one part of the count table, adds up
what all blocks found, and answers each block.  So a word in every sentence
costs a block no more than a rare one, and no bucket grows with it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackcraft._shipping import ship_by_value
from trackcraft.llm.chunks import gathered
from trackcraft.llm.words import mix, steps, words
from trackcraft.session import cut_lineage

#: The factor for each step back to a shorter context.
BACKOFF = 0.4
#: Words of the corpus for each bucket of the count table.
BUCKET_WORDS = 2**19
#: Bytes of text in a block.  Larger blocks repeat fewer n-grams but take more memory.
BLOCK_BYTES = 12_000_000


class Grams(NamedTuple):
    """Distinct words and then distinct pairs of a block, how often it has each, and which pair ends at which word."""

    keys: np.ndarray
    times: np.ndarray
    order: np.ndarray
    paired: np.ndarray
    pair: np.ndarray
    context: np.ndarray


def _packed(values: np.ndarray) -> bytes:
    """Numbers by byte plane, highest last, so that unused bytes take no room."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(held: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(held), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _steps(keys: np.ndarray) -> bytes:
    """Ascending hashes as steps from one to the next."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _keys(held: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(held, np.uint64), dtype=np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of the block's distinct words; texts without words are left out."""
    for batch in gathered(batches, most=BLOCK_BYTES):
        sizes, hashes = [], []
        for step in steps(iter([batch])):
            found = words(step.column("text"))
            sizes.append(np.diff(found.first))
            hashes.append(found.hash)
        sizes = np.concatenate(sizes)
        vocabulary, number = np.unique(np.concatenate(hashes), return_inverse=True)
        if len(number):
            ids = batch.column("doc_id").filter(pa.array(sizes > 0)).to_pylist()
            row = {"block": uuid.uuid4().int >> 65, "ids": ids, "n_words": len(number), "sizes": _packed(sizes[sizes > 0]), "vocabulary": _steps(vocabulary), "words": _packed(number.astype(np.int32))}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("n_words", pa.int64()), ("sizes", pa.binary()), ("vocabulary", pa.binary()), ("words", pa.binary())]))


def _grams(vocabulary: np.ndarray, word: np.ndarray, sizes: np.ndarray) -> Grams:
    paired = np.ones(len(word), bool)
    paired[np.cumsum(sizes) - sizes] = False
    last = np.flatnonzero(paired)
    pairs, pair, times = np.unique(word[last - 1].astype(np.int64) * len(vocabulary) + word[last], return_inverse=True, return_counts=True)
    context, after = np.divmod(pairs, len(vocabulary))
    keys = np.concatenate([vocabulary, mix(vocabulary[context] * np.uint64(3) + vocabulary[after])])
    return Grams(keys, np.concatenate([np.bincount(word, minlength=len(vocabulary)), times]), np.argsort(keys), paired, pair, context)


def _of_block(row: dict) -> tuple[np.ndarray, np.ndarray, Grams]:
    word, sizes = _unpacked(row["words"], np.int32), _unpacked(row["sizes"], np.int64)
    return word, sizes, _grams(_keys(row["vocabulary"]), word, sizes)


def _dealt(buckets: int, counts: bool, asks: bool):
    """Each block's n-grams by bucket: with their ``counts``, or zeros; ``block`` is null unless it ``asks`` for the totals."""
    span = np.uint64(2**64 // buckets + 1) if buckets > 1 else np.uint64(2**64 - 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                (row,) = batch.slice(k, 1).to_pylist()
                grams = _of_block(row)[2]
                keys, times = grams.keys[grams.order], grams.times[grams.order] * counts
                bucket = np.minimum(keys // span, np.uint64(buckets - 1)).astype(np.int64)
                edge = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(keys))
                parts = list(zip(edge[:-1].tolist(), edge[1:].tolist()))
                columns = [pa.array(bucket[edge[:-1]]), pa.array([row["block"] if asks else None] * len(parts), pa.int64())]
                columns += [pa.array([_steps(keys[a:b]) for a, b in parts], pa.binary()), pa.array([_packed(times[a:b]) for a, b in parts], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "grams", "times"])

    return deal


def _counted(rows: pa.Table) -> pa.Table:
    """Add up one bucket of the count table and answer every block that asks."""
    grams = [_keys(g) for g in rows["grams"].to_pylist()]
    number = np.unique(np.concatenate(grams), return_inverse=True)[1]
    total = np.bincount(number, np.concatenate([_unpacked(t, np.int64) for t in rows["times"].to_pylist()])).astype(np.int64)
    ends = np.cumsum([len(g) for g in grams])
    answers = [_packed(total[number[end - len(g) : end]]) if block is not None else None for g, end, block in zip(grams, ends, rows["block"].to_pylist())]
    return pa.table([rows["bucket"], rows["block"], pa.array(answers, pa.binary())], ["bucket", "block", "totals"]).filter(rows["block"].is_valid())


def _scored(total: int):
    """Join the counts to the words of one block and add up each document."""

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = block.to_pylist()
        word, sizes, grams = _of_block(row)
        n = np.empty(len(grams.keys))
        n[grams.order] = np.concatenate([_unpacked(t, np.int64) for t in answers.sort_by("bucket")["totals"].to_pylist()])
        alone, pairs = n[: len(n) - len(grams.context)], n[len(n) - len(grams.context) :]
        each = np.log(np.maximum(1, alone) * BACKOFF / total)[word]
        follows = np.log(np.maximum(1, pairs) / np.maximum(1, alone[grams.context]))
        each[grams.paired] = np.where((pairs > 1)[grams.pair], follows[grams.pair], each[grams.paired])
        return pa.table([pa.array(row["ids"], pa.int64()), pa.array(sizes), pa.array(np.add.reduceat(each, np.cumsum(sizes) - sizes))], ["doc_id", "n_words", "score"])

    return score


def backoff_scores(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``doc_id, n_words, log_score`` for every ``doc_id`` of ``docs`` with words; ``log_score`` is the mean per word.

    A word scores its share among the words that follow the one before it in
    ``corpus`` (``docs`` themselves, if none is given).  A pair that the corpus
    holds once or never, whose only witness may be the text itself, falls back
    to ``BACKOFF`` times the word's own share; a word the corpus lacks counts
    as seen once.  Both tables have ``doc_id`` and ``text``; null texts have no
    words, and rows that share a ``doc_id`` are scored as one document.
    """

    def held(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        return cut_lineage(rows.mapInArrow(_blocks, "block long, ids array<long>, n_words long, sizes binary, vocabulary binary, words binary"))

    def dealt(blocks: DataFrame, counts: bool, asks: bool) -> DataFrame:
        return blocks.mapInArrow(_dealt(buckets, counts, asks), "bucket long, block long, grams binary, times binary")

    asking = held(docs)
    counting = asking if corpus is None else held(corpus)
    total = counting.agg(F.sum("n_words")).first()[0] or 1
    buckets = -(-total // BUCKET_WORDS)
    grams = dealt(asking, True, True) if corpus is None else dealt(asking, False, True).unionByName(dealt(counting, True, False))
    answers = grams.groupBy("bucket").applyInArrow(_counted, "bucket long, block long, totals binary")
    scores = asking.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scored(total), "doc_id long, n_words long, score double")
    scores = scores.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("score"))
    return scores.select("doc_id", "n_words", (F.col("score") / F.col("n_words")).alias("log_score"))


ship_by_value(__name__)
