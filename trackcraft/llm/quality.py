"""Quality scores of documents, learnt from labelled ones.

Random indexing gives every word the sum of fixed sparse vectors of the words
around it.  A document is the mean of its words' vectors, which a two-layer
network turns into a probability; a temperature fitted on labelled documents
that the network has not seen calibrates it.  Words and runs of punctuation
both count as words, so layout debris leaves its mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackcraft._shipping import ship_by_value
from trackcraft.llm.words import lean, steps, words
from trackcraft.session import cut_lineage

#: Vectors are kept for this many word hashes, with so many numbers each.
WORDS, WIDTH = 2**15, 64
#: Words on either side that count as context, and words whose vectors are added up at once.
REACH, TOGETHER = 2, 50_000


class Model(NamedTuple):
    """Word vectors, the scale of pooled vectors, the network's weights and its temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float


def held_out(doc_id: str) -> Column:
    """Whether a document never serves for learning: a fifth, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partial sum of context vectors for each task."""
    draw = np.random.default_rng(7)
    fixed = draw.choice(np.array([-1, 1, *[0] * 14], np.float32), (WORDS, WIDTH))
    total = np.zeros((WORDS, WIDTH), np.float32)
    for batch in steps(batches):
        found = words(batch.column("text"), marks=True)
        word = (found.hash % np.uint64(WORDS)).astype(np.int64)
        for shift in range(REACH + 1):
            one, two = word[: len(word) - shift], word[shift:]
            same = found.row[: len(word) - shift] == found.row[shift:]
            for own, other in ((one, two), (two, one))[: 1 + (shift > 0)]:
                pair, times = np.unique(own[same] * WORDS + other[same], return_counts=True)
                for at in range(0, len(pair), TOGETHER):
                    rows, near = np.divmod(pair[at : at + TOGETHER], WORDS)
                    edge = np.flatnonzero(np.diff(rows, prepend=-1))
                    total[rows[edge]] += np.add.reduceat(fixed[near] * times[at : at + TOGETHER, None].astype(np.float32), edge, axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])


def _pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words; zeros for a text without words."""
    found = words(texts, marks=True)
    word = (found.hash % np.uint64(WORDS)).astype(np.int64)
    out = np.zeros((len(texts), vectors.shape[1]))
    for at in range(0, len(word), TOGETHER):
        rows = found.row[at : at + TOGETHER]
        edge = np.flatnonzero(np.diff(rows, prepend=-1))
        out[rows[edge]] += np.add.reduceat(vectors[word[at : at + TOGETHER]], edge, axis=0)
    return out / np.maximum(1, np.diff(found.first))[:, None]


def _logits(x: np.ndarray, m: Model) -> np.ndarray:
    return np.tanh((x - m.mean) / m.spread @ m.w1 + m.b1) @ m.w2 + m.b2


def _fit(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, hidden: int = 24, rounds: int = 400) -> Model:
    """Train by Adam on four fifths of the rows and fit the temperature on the rest."""
    draw = np.random.default_rng(3)
    last = np.arange(len(x)) % 5 == 4
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    z, t = ((x - mean) / spread)[~last], y[~last]
    p = [draw.normal(0, z.shape[1] ** -0.5, (z.shape[1], hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    m, v = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for k in range(1, rounds + 1):
        h = np.tanh(z @ p[0] + p[1])
        off = (1 / (1 + np.exp(-(h @ p[2] + p[3]))) - t) / len(t)
        back = off[:, None] * p[2] * (1 - h * h)
        for i, g in enumerate((z.T @ back + 1e-4 * p[0], back.sum(axis=0), h.T @ off + 1e-4 * p[2], off.sum(keepdims=True))):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            p[i] = p[i] - 0.02 * (m[i] / (1 - 0.9**k)) / (np.sqrt(v[i] / (1 - 0.999**k)) + 1e-8)
    model = Model(vectors, mean, spread, p[0], p[1], p[2], float(p[3][0]), 1.0)
    rest, truth = _logits(x[last], model), y[last]
    heats = np.geomspace(0.25, 8, 61)
    loss = [np.logaddexp(0, np.where(truth > 0, -rest, rest) / heat).sum() for heat in heats]
    return model._replace(temperature=float(heats[int(np.argmin(loss))]) if len(rest) else 1.0)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> Model:
    """Learn from at most ``rows`` labelled documents, drawn by a hash of their id, that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null
    in either are left aside.  Without any labelled document every score is 0.5.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(rows)
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    total = np.zeros((WORDS, WIDTH), np.float32)
    for part in sample.select("text").coalesce(4).mapInArrow(lean(_context), "total binary").toLocalIterator():
        total += np.frombuffer(part[0], np.float32).reshape(WORDS, WIDTH)
    vectors = total / np.maximum(1e-6, np.linalg.norm(total, axis=1, keepdims=True))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(list(_pool(batch.column("text"), vectors)), pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    found = sample.select(F.col("doc_id").cast("long"), F.col("quality").cast("double"), "text").mapInArrow(lean(pooled), "doc_id long, quality double, x array<double>").orderBy(F.xxhash64("doc_id")).toPandas()
    if not len(found):
        zero = np.zeros(WIDTH)
        return Model(vectors, zero, zero + 1, np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)
    return _fit(np.stack(found["x"].to_numpy()), found["quality"].to_numpy(), vectors)


def score_quality(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good in ``column``.

    Only the text counts.  Null and empty texts get the score of a text
    without words.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*held.value)
        for batch in steps(batches):
            chance = 1 / (1 + np.exp(-_logits(_pool(batch.column("text"), own.vectors), own) / own.temperature))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*names, column])

    docs = docs.drop(column)
    names = docs.columns
    schema = T.StructType([*docs.schema, T.StructField(column, T.DoubleType())])
    return docs.mapInArrow(lean(score), schema)


ship_by_value(__name__)
