"""Spelling variants: words of a corpus that differ by one letter, and the frequent form that each stands for.

The vocabulary is held as bits: for each position and letter, which words have
that letter there.  A word is compared with 64 others in one operation, letter
by letter, while four sets are carried along: words without a difference so
far, and words with one other, one more or one missing letter, whose positions
are shifted from there on.

Two words that differ in one place agree in their first or in their second
half, so each word only meets words that share a half of it.  Halves are dealt
to bins of a fixed size, which keeps the work in proportion to the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackcraft._shipping import ship_by_value
from trackcraft.session import cut_lineage

#: Words that a bin holds on average, and at most in one task.
BIN, MOST = 2048, 8192


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in ``text``, with A-Z as a-z; null texts have none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = F.regexp_extract_all(F.translate(F.col("text").cast("string"), upper, lower), F.lit("([A-Za-zÀ-ÿ]+)"))
    return docs.select("doc_id", F.explode(found).alias("word"))


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words, the first flag in the lowest bit."""
    held = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    held[:, : flags.shape[1]] = flags
    return np.packbits(held, axis=1, bitorder="little").view("<u8")


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of ``words``, a row for each, filled up with zeros."""
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)


def _near(asked: np.ndarray, size: int, sets: np.ndarray, ended: np.ndarray, short: int, first_half: bool) -> np.ndarray:
    """Bits of the words one letter away from each of ``asked``, which all have ``size`` letters.

    ``sets[p][letter]`` are the words with that letter at ``p``, ``ended[k]``
    those of ``k`` letters.  Only pairs whose shorter word has ``short``
    letters count, and with ``first_half`` only those that agree in the first
    half of it, else only the others.
    """
    same = np.full((len(asked), sets.shape[2]), ~np.uint64(0))
    other, more, fewer, start = np.zeros_like(same), np.zeros_like(same), np.zeros_like(same), same
    for i in range(size):
        if i == short // 2:
            start = same.copy()
        letter = asked[:, i]
        here = sets[i][letter]
        more = (more | same) & sets[i + 1][letter]
        fewer = (fewer & sets[i - 1][letter]) | same if i else same.copy()
        other = (other & here) | (same & ~here)
        same = same & here
    near = (other & ended[size]) | ((more | same) & ended[size + 1]) if size == short else fewer & ended[size - 1]
    return near & (start if first_half else ~start)


def _compared(table: pa.Table) -> pa.Table:
    """For the asked words of a bin: how many of its words are near, and the most frequent of those."""
    short, first_half = table["short"][0].as_py(), table["first_half"][0].as_py()
    rows = table.sort_by([("n", "descending"), ("word", "ascending")])  # the first bit set is the form
    side, words, n = rows["side"].to_numpy(), np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
    codes = _letters(list(words), short + 3)
    alphabet, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(len(words), -1)
    held, asked = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    sets = np.stack([_bits(codes[held, p] == np.arange(len(alphabet))[:, None]) for p in range(short + 3)])
    sizes = np.char.str_len(words.astype(str))
    ended = _bits(sizes[held] == np.arange(short + 3)[:, None])
    out = []
    for size in (short, short + 1) if len(held) else ():
        who = asked[sizes[asked] == size]
        for at in range(0, len(who), BIN):
            some = who[at : at + BIN]
            near = _near(codes[some], size, sets, ended, short, first_half)
            hit = np.flatnonzero(near.any(axis=1))
            near, some = near[hit], some[hit]
            part = (near != 0).argmax(axis=1)
            bits = near[np.arange(len(near)), part]
            best = held[64 * part + np.bitwise_count((bits & -bits) - np.uint64(1))]
            out.append((words[some], np.bitwise_count(near).sum(axis=1, dtype=np.int64), words[best], n[best]))
    word, count, form, form_n = (np.concatenate(c) for c in zip(*out)) if out else ([], [], [], [])
    return pa.table({"word": pa.array(word, pa.string()), "n_near": pa.array(count, pa.int64()), "form": pa.array(form, pa.string()), "form_n": pa.array(form_n, pa.int64())})


def _pairs(counts: DataFrame, letters: int) -> DataFrame:
    """``word, n_near, form, form_n`` for the words of ``counts`` (``word``, ``n``) that have a near word."""
    size = F.length("word")
    halves = F.array(*[
        F.struct(
            m.alias("short"),
            F.lit(first).alias("first_half"),
            (F.substring("word", F.lit(1), F.floor(m / 2).cast("int")) if first else F.substring("word", size - m + F.floor(m / 2).cast("int") + 1, m)).alias("half"),
        )
        for m in (size - 1, size)
        for first in (True, False)
    ])
    rows = counts.withColumn("half", F.explode(F.filter(halves, lambda h: h["short"] >= letters))).select("word", "n", "half.*")
    bins = max(1, 4 * counts.count() // BIN)
    rows = rows.withColumn("bin", F.pmod(F.xxhash64("half"), F.lit(bins)))
    key = ["short", "first_half", "bin"]
    # A bin is cut into slices where a common half overfills it; every slice then meets every other.
    cuts = rows.groupBy(*key).agg(F.ceil(F.count("*") / MOST).cast("int").alias("slices"))
    rows = rows.join(cuts, key).withColumn("own", F.pmod(F.xxhash64("word", F.lit("slice")), "slices").cast("int"))
    own = F.col("own")
    meets = F.flatten(F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda t: F.when(
        t == own, F.array(F.struct(own.alias("held"), own.alias("asked"), F.lit(2).alias("side")))
    ).otherwise(F.array(F.struct(own.alias("held"), t.alias("asked"), F.lit(0).alias("side")), F.struct(t.alias("held"), own.alias("asked"), F.lit(1).alias("side"))))))
    dealt = rows.withColumn("meet", F.explode(meets)).select("word", "n", *key, "meet.*")
    found = dealt.groupBy(*key, "held", "asked").applyInArrow(_compared, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word``, ``form``), the root being the last form on the way."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        # Every round follows twice as many steps as the one before.
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = cut_lineage(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def spelling_groups(words: DataFrame, letters: int = 7, uses: int = 2, ratio: int = 10) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each distinct ``word`` of ``words``.

    Words with fewer than ``letters`` code points or ``uses`` occurrences are
    left out.  ``n_near`` counts the words that differ in exactly one
    inserted, deleted or replaced code point.  ``form`` is the most frequent of
    them, the first in code-point order among equals, if it is at least
    ``ratio`` times as frequent (``ratio`` must exceed one); else it is null,
    as is ``form_n``, its count.  ``root`` follows forms to the last, and is
    the word itself where there is none.  Null words are ignored.
    """
    if ratio <= 1 or letters < 1:
        raise ValueError("ratio must exceed 1 and letters be positive")
    counts = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= uses)
    counts = cut_lineage(counts)
    found = counts.join(_pairs(counts, letters), "word", "left")
    good = F.col("form_n") >= ratio * F.col("n")
    found = cut_lineage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(good, F.col("form")).alias("form"), F.when(good, F.col("form_n")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


ship_by_value(__name__)
