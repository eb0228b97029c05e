"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from trackcraft.llm import spelling
from trackcraft.llm.spelling import letter_runs, spelling_groups


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words: list[str], letters: int, uses: int, ratio: int) -> dict:
    n = {w: words.count(w) for w in set(words)}
    n = {w: k for w, k in n.items() if len(w) >= letters and k >= uses}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if n[f] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


@pytest.mark.parametrize("letters, most", [(7, spelling.MOST), (1, spelling.MOST), (2, 5)])
def test_spelling_groups_match_all_pairs(spark, monkeypatch, letters, most):
    monkeypatch.setattr(spelling, "MOST", most)  # small slices: a bin is compared in several tasks
    draw = np.random.default_rng(3)
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "señores", "senores", "señorés"] * 2 + ["", "a", "b"] * 3
    for size in (6, 7, 8, 9):
        words += ["".join(draw.choice(list("abñ"), size)) for _ in range(60)] * 2
    chain = ["kilometre", "kilometr", "kilometrs", "kilomtrs"]
    words += [w for k, w in enumerate(chain) for _ in range(4 * 3 ** (3 - k))]
    rows = spark.createDataFrame([(w,) for w in [*words, None]], "word string").repartition(3)
    found = {r.word: (r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_groups(rows, letters, 2, 3).collect()}
    assert found == expected(words, letters, 2, 3)
    assert found["kilomtrs"][5] == "kilometre"


def test_letter_runs_of_odd_texts(spark):
    texts = [None, "", "  ", "Don't STOP", "ÀÉ-à9Ωx", "x" * 100_000, "día día"]
    rows = letter_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(map(tuple, rows)) == sorted([(3, "don"), (3, "t"), (3, "stop"), (4, "ÀÉ"), (4, "à"), (4, "x"), (5, "x" * 100_000), (6, "día"), (6, "día")])


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        spelling_groups(spark.createDataFrame([], "word string"), ratio=1)
