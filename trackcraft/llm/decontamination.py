"""Test passages in training documents, found with spaced seeds and confirmed word by word.

A seed is the hash of five words at fixed distances, so a replaced word between
them does not matter.  Where a document and a test item share a seed, the two
are laid over each other and equal words are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackcraft.llm.tables import BROADCAST_ROWS, sized
from trackcraft.session import cut_lineage

#: Places of the words that count, for each seed.
MASKS = ((0, 1, 2, 4, 6), (0, 1, 4, 5, 7), (0, 2, 3, 5, 8))


def _words(text: str) -> Column:
    """Hashes of a text's words, letters lower-cased."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    return F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))


def _seeds(df: DataFrame, key: str, words: str) -> DataFrame:
    """``key``, the place ``at`` of each of its words, and the ``seed`` of each mask that begins there."""
    last = max(mask[-1] for mask in MASKS)
    near = F.arrays_zip(*[F.slice(words, k + 1, F.greatest(F.size(words) - k, F.lit(0))).alias(f"w{k}") for k in range(last + 1)])
    places = df.select(key, F.posexplode(near).alias("at", "near"))
    one = [F.when(F.col(f"near.w{mask[-1]}").isNotNull(), F.xxhash64(F.lit(k), *[F.col(f"near.w{step}") for step in mask])) for k, mask in enumerate(MASKS)]
    return places.select(key, "at", F.explode(F.array(*one)).alias("seed")).where("seed is not null")


def passage_overlaps(docs: DataFrame, tests: DataFrame, window: int = 13, percent: int = 75) -> DataFrame:
    """``doc_id, item_id, equal_words`` for every document that holds a passage of a test item.

    A passage is ``window`` consecutive places (the whole item, if shorter) at
    which ``percent`` of the words at least are equal; ``equal_words`` is the
    best count over the whole item.  ``docs`` has ``doc_id`` and ``text``,
    ``tests`` has ``item_id`` and ``text``.  Items of fewer than seven words
    are too short for a seed and match nothing, and so do null texts.

    The tests are the smaller side: their seeds are broadcast, in blocks of
    bounded size.  Only documents that share a seed are looked at again.  Rows
    without a ``doc_id`` are left out.
    """
    items = cut_lineage(tests.select("item_id", _words("text").alias("item_words")))
    seeds = cut_lineage(_seeds(items, "item_id", "item_words"))
    blocks = max(1, -(-seeds.count() // BROADCAST_ROWS))
    rows = docs.select(F.col("doc_id"), _words("text").alias("words"))
    found = None
    for block in range(blocks):
        held = seeds.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("seed", "item_id", F.col("at").alias("item_at"))
        hits = _seeds(rows, "doc_id", "words").join(F.broadcast(held), "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        found = hits if found is None else found.unionByName(hits)
    found = cut_lineage(found.distinct())

    near = rows.join(sized(cut_lineage(found.select("doc_id").distinct())), "doc_id", "left_semi")
    both = found.join(items, "item_id").join(near, "doc_id")
    span = F.least(F.lit(window), F.size("item_words"))
    equal = F.transform("item_words", lambda w, k: F.when(F.get("words", F.col("shift") + k) == w, 1).otherwise(0))
    both = both.select("doc_id", "item_id", equal.alias("equal"), span.alias("span"))
    best = F.transform(F.sequence(F.lit(1), F.size("equal") - F.col("span") + 1), lambda k: F.aggregate(F.slice("equal", k, F.col("span")), F.lit(0), lambda a, b: a + b))
    hits = both.withColumn("best", F.array_max(best)).where(F.col("best") * 100 >= F.col("span") * percent)
    return hits.groupBy("doc_id", "item_id").agg(F.max(F.aggregate("equal", F.lit(0), lambda a, b: a + b)).alias("equal_words"))
