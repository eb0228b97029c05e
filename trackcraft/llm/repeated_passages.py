"""Passages that occur more than once in a corpus, by a sparse suffix array.

Only suffixes that begin at content-selected positions are kept: where the hash
of a few words is the smallest of ``WINDOW`` neighbours.  Every passage has one
such position that stands for it, the same in equal passages, with
``passage - WINDOW + 1`` words of the passage to its right.  Suffixes are
sorted by those words and by the passages they stand for, and neighbours that
agree are paired.  Where only the first words agree, suffixes are paired by
each whole passage.  The pairs are laid over each other and their matches
extended left and right on the full texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackcraft._shipping import ship_by_value
from trackcraft.llm.tables import sized, unused
from trackcraft.llm.words import lean, runs, steps, words
from trackcraft.session import cut_lineage

#: Neighbours among which a position is selected, and the words whose hash decides.
WINDOW, SEED = 16, 5


def _anchors(seed: np.ndarray, passage: int, n: int) -> np.ndarray:
    """For every run of ``passage`` words among ``n`` the selected position that stands for it."""
    near = np.lib.stride_tricks.sliding_window_view(seed[: n - SEED + 1], WINDOW)[: n - passage + 1]
    return near.argmin(axis=1) + np.arange(len(near))


def _selected(passage: int):
    """Suffixes at selected positions: a hash of their first words, one of all passages that the position stands for, the document and the word they begin at."""
    head = passage - WINDOW + 1

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = words(batch.column("text"))
            seed, suffix, whole = runs(found.hash, SEED), runs(found.hash, head), runs(found.hash, passage)
            row, at, around = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for k, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
                if b - a >= passage:
                    here, first = np.unique(_anchors(seed[a:b], passage, b - a), return_index=True)
                    at.append(here)
                    row.append(np.full(len(here), k))
                    around.append(np.add.reduceat(whole[a : b - passage + 1], first))
            row, at, around = np.concatenate(row), np.concatenate(at), np.concatenate(around)
            yield pa.RecordBatch.from_arrays([pa.array(suffix[found.first[row] + at].view(np.int64)), pa.array(around.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(at)], ["suffix", "around", "doc_id", "at"])

    return select


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair every sorted suffix with the one before it if both stand for the same passages.

    Where suffixes begin alike but stand for different passages, the first of
    each kind is listed without a partner.  So are those at the edges of a
    partition, whose neighbours are not known here.
    """
    last, waiting = None, None
    for batch in batches:
        if not len(batch):
            continue
        suffix, around, doc, at = (batch.column(c).to_numpy() for c in ("suffix", "around", "doc_id", "at"))
        edge = last is None
        if edge:
            last = suffix[0], around[0], doc[0], at[0]
        before = [np.append(x, y[:-1]) for x, y in zip(last, (suffix, around, doc, at))]
        new = suffix != before[0]
        kind = new | (around != before[1])
        same = np.flatnonzero(~kind)
        if edge:
            kind[0], same = True, same[1:]
        group = np.cumsum(new)
        several = np.bincount(group[kind & ~new], minlength=group[-1] + 1) > 0
        alone = np.flatnonzero(kind & (~new | several[group]))
        if waiting and several[0]:
            yield _pairs(*([x] for x in waiting), [None], [None])
            waiting = None
        if new.any():
            # The last group may go on in the next batch.
            k = int(np.flatnonzero(new)[-1])
            waiting = None if several[-1] else (suffix[k], doc[k], at[k])
        yield _pairs(suffix[same], doc[same], at[same], before[2][same], before[3][same])
        none = np.full(len(alone), None)
        yield _pairs(suffix[alone], doc[alone], at[alone], none, none)
        last = suffix[-1], around[-1], doc[-1], at[-1]
    if waiting:
        yield _pairs(*([x] for x in waiting), [None], [None])


def _passages(passage: int):
    """A hash of every passage that the listed positions of a text stand for, and the word it begins at."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = words(batch.column("text"))
            seed, whole = runs(found.hash, SEED), runs(found.hash, passage)
            row, at, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for k, (a, b, places) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist(), batch.column("places").to_pylist())):
                if b - a >= passage:
                    here = np.flatnonzero(np.isin(_anchors(seed[a:b], passage, b - a), places))
                    at.append(here)
                    row.append(np.full(len(here), k))
                    held.append(whole[a + here])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(held).view(np.int64)), batch.column("doc_id").take(pa.array(np.concatenate(row))), pa.array(np.concatenate(at))], ["suffix", "doc_id", "at"])

    return cut


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair every sorted suffix with the one before it if both begin alike; the ends of each partition are marked."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        suffix, doc, at = (batch.column(c).to_numpy() for c in ("suffix", "doc_id", "at"))
        if last is None:
            yield _pairs([suffix[0]], [doc[0]], [at[0]], [None], [None])
        else:
            suffix, doc, at = np.append(last[0], suffix), np.append(last[1], doc), np.append(last[2], at)
        same = np.flatnonzero(suffix[1:] == suffix[:-1])
        yield _pairs(suffix[same + 1], doc[same + 1], at[same + 1], doc[same], at[same])
        last = suffix[-1], doc[-1], at[-1]
    if last is not None:
        yield _pairs([last[0]], [last[1]], [last[2]], [None], [None])


def _pairs(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["suffix", "doc_id", "at", "other_id", "other_at"])


def _extended(passage: int):
    """Extend each pair's matches to both sides and keep those of ``passage`` words or more."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.concat_arrays([batch.column("text"), batch.column("other_text")]).dictionary_encode()
            found, number = words(texts.dictionary), texts.indices.to_numpy()
            out = []
            for k, row in enumerate(batch.select(["doc_id", "other_id", "places"]).to_pylist()):
                a, b = (found.first[number[i]] for i in (k, k + len(batch)))
                one, two = found.hash[a : found.first[number[k] + 1]], found.hash[b : found.first[number[k + len(batch)] + 1]]
                done: dict[int, int] = {}
                for place in sorted(row["places"], key=lambda p: (p["at"], p["other_at"])):
                    at, to = place["at"], place["other_at"]
                    if at < done.get(at - to, 0):
                        continue  # inside the match just found
                    n = min(at, to)
                    left = int(np.append(one[at - n : at][::-1] != two[to - n : to][::-1], True).argmax())
                    n = min(len(one) - at, len(two) - to)
                    right = int(np.append(one[at : at + n] != two[to : to + n], True).argmax())
                    done[at - to] = at + right
                    if left + right >= passage:
                        begin, end = a + at - left, a + at + right - 1
                        base = found.start[a]
                        out.append((row["doc_id"], row["other_id"], at - left, left + right, int(found.start[begin] - base), int(found.end[end] - base)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(6)], ["doc_id", "other_id", "word", "words", "begin", "end"])

    return extend


def repeated_passages(docs: DataFrame, passage: int = 50) -> DataFrame:
    """``doc_id, other_id, word, words, begin, end`` of every passage of ``passage`` words or more that an earlier place also holds.

    The earlier place is in the document ``other_id``, which has a smaller id,
    or further up in the same one, so the first occurrence of a passage is
    never listed as ``doc_id``.  ``word`` is the passage's first word and
    ``begin`` and ``end`` its bytes, counted from the text's first word.
    Matches can overlap.  Letters A-Z count as a-z and all white space is
    alike.  Rows without a ``doc_id``, and null or shorter texts, hold none.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    suffixes = cut_lineage(texts.mapInArrow(lean(_selected(passage)), "suffix long, around long, doc_id long, at long"))
    order = ["suffix", "around", "doc_id", "at"]
    alike = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lean(_alike), "suffix long, doc_id long, at long, other_id long, other_at long")
    alike = cut_lineage(alike)
    # Suffixes that begin alike in different surroundings meet once more by each whole passage.
    places = cut_lineage(alike.where("other_id is null").groupBy("doc_id").agg(F.collect_set("at").alias("places")))
    whole = cut_lineage(texts.join(sized(places), "doc_id").mapInArrow(lean(_passages(passage)), "suffix long, doc_id long, at long"))
    ordered = whole.repartitionByRange("suffix", "doc_id", "at").sortWithinPartitions("suffix", "doc_id", "at")
    near = cut_lineage(ordered.mapInArrow(lean(_neighbours), "suffix long, doc_id long, at long, other_id long, other_at long"))
    # Two suffixes for each partition: neighbours across its edges.
    ends = sorted(tuple(r)[:3] for r in near.where("other_id is null").collect())
    seams = [(*b, *a[1:]) for a, b in zip(ends, ends[1:]) if a[0] == b[0] and a != b]
    near = near.where("other_id is not null")
    if seams:
        near = near.unionByName(docs.sparkSession.createDataFrame(seams, near.schema))
    near = near.unionByName(alike.where("other_id is not null"))
    pairs = cut_lineage(near.groupBy("doc_id", "other_id").agg(F.collect_set(F.struct("at", "other_at")).alias("places")))

    needed = cut_lineage(pairs.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id")).distinct())
    held = cut_lineage(texts.join(sized(needed), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    both = pairs.join(held, "doc_id").join(held.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text")), "other_id")
    return both.select("doc_id", "other_id", "places", "text", "other_text").mapInArrow(lean(_extended(passage)), "doc_id long, other_id long, word long, words long, begin long, end long")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the listed ``passages`` cut out of ``text``; other rows and columns stay as they are."""
    spans_of = unused(docs, "spans")
    spans = cut_lineage(passages.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias(spans_of)))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for k, spans in enumerate(batch.column(spans_of).to_pylist()):
                raw = texts[k].encode()
                base = len(raw) - len(raw.lstrip(b" \t\n\x0b\x0c\r"))
                kept, at = [], 0
                for span in sorted(spans, key=lambda s: s["begin"]):
                    kept.append(raw[at : max(at, base + span["begin"])])
                    at = max(at, base + span["end"])
                texts[k] = b"".join([*kept, raw[at:]]).decode()
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names], names)

    marked = docs.join(sized(spans), "doc_id", "left")
    changed = marked.where(F.col(spans_of).isNotNull() & F.col("text").isNotNull()).mapInArrow(lean(cut), T.StructType(docs.schema.fields))
    return marked.where(F.col(spans_of).isNull() | F.col("text").isNull()).select(*names).unionByName(changed)


ship_by_value(__name__)
