"""Text operators against brute force, exact round trips and the tokenizer libraries, on small made-up tables."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from trackcraft.llm import language_model, pieces, token_ids
from trackcraft.llm.chunks import remembered
from trackcraft.llm.decontamination import passage_overlaps
from trackcraft.llm.language_model import backoff_scores
from trackcraft.llm.near_duplicates import BANDS, FUNCTIONS, _alike, near_duplicate_groups
from trackcraft.llm.pieces import decode_pieces, encode_pieces
from trackcraft.llm.quality import learn_quality, score_quality
from trackcraft.llm.repeated_passages import repeated_passages, without_passages
from trackcraft.llm.sharding import assign_shards
from trackcraft.llm.token_ids import encode_in_order, pack, read_ids, unpack, write_ids
from trackcraft.session import new_folder

# Texts made up for the tests: white space of all kinds, markers and special strings in plain text.
ODD = ["", " ", "  a", "a▁b ▁ c", "x  y  \n z \n\n", "<|endoftext|> a <s> b</s>", "é  é\té 's don't", "日本 語。　x", "🙂 🙂", None, "a\r\n b", "trailing  ", "é a"]


def prose(seed: int, n: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return ["w" + str(k) for k in draw.integers(0, 5000, n)]


def table(spark, texts, extra=""):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 200)
    texts = [" ".join(base), " ".join(base).upper().lower(), " ".join([*base[:190], *prose(2, 10)]), " ".join(prose(3, 200)), "one two", "One  two", "", None]
    texts += [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(0, 200, 20)] + [" ".join([*prose(4 + k, 30), *base[30:]]) for k in range(6)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicate_groups(table(spark, texts).limit(0)).count() == 0


def test_repeated_passages_are_found_and_cut(spark):
    shared = prose(5, 60)
    texts = [" ".join([*prose(6, 40), *shared, *prose(7, 40)]), " ".join(prose(8, 300)), "  " + " ".join([*prose(9, 90), *shared]), " ".join(shared[:40]), None, ""]
    docs = table(spark, texts)
    found = repeated_passages(docs).collect()
    assert [(r.doc_id, r.other_id, r.word, r.words) for r in found] == [(2, 0, 90, 60)]
    kept = {r.doc_id: r.text for r in without_passages(docs, repeated_passages(docs)).collect()}
    assert kept[2] == "  " + " ".join(prose(9, 90)) + " "
    assert all(kept[i] == texts[i] for i in (0, 1, 3, 4, 5))


def test_repeats_among_many_variants_are_all_found(spark):
    base, draw, texts = prose(20, 600), np.random.default_rng(21), []
    for k in range(40):
        new = prose(100 + k, 600)
        texts.append([n if change else w for w, n, change in zip(base, new, draw.random(600) < 0.02)])
    seen, repeated = set(), set()
    for k, t in enumerate(texts):
        for i in range(551):
            if tuple(t[i : i + 50]) in seen:
                repeated |= {(k, j) for j in range(i, i + 50)}
        seen |= {tuple(t[i : i + 50]) for i in range(551)}
    found = repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, j) for r in found for j in range(r.word, r.word + r.words)} == repeated


def test_passages_of_tests_are_found_despite_changed_words(spark):
    item = prose(10, 40)
    changed = [w if k % 6 else "other" for k, w in enumerate(item)]
    docs = table(spark, [" ".join([*prose(11, 50), *item, *prose(12, 9)]), " ".join([*prose(13, 50), *changed]), " ".join(prose(14, 200)), None, " ".join(item[:5]), " ".join(item[10:30])])
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in passage_overlaps(docs, tests).collect()) == [(0, 7), (1, 7), (5, 7)]


def test_shards_are_even_and_slots_gapless(spark):
    texts = ["same text " * 20] * 400 + [" ".join(prose(k, 40)) for k in range(800)] + [None, ""]
    rows = assign_shards(table(spark, texts), 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = [sum(r["size"] for r in rows if r.shard == k) for k in range(4)]
    assert max(sizes) < 1.05 * min(sizes)
    for k in range(4):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))


def test_ranks_survive_packing():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 3], np.uint32)
    assert (unpack(*pack(ranks), len(ranks)) == ranks).all()


def test_token_ids_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR is not set")
    library, folder, start = tokenizers.Tokenizer.from_file(path), new_folder(spark), 0
    write_ids(encode_in_order(table(spark, ODD), path), folder)
    for row in sorted(read_ids(spark, folder).collect()):
        ids = [*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_the_tokenizer_gets_few_texts_at_once(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    library, sizes = tokenizers.Tokenizer.from_file(path), []

    class Counted:
        from_file = staticmethod(lambda path: Counted())
        get_vocab, get_vocab_size = library.get_vocab, library.get_vocab_size

        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counted)
    chunks = [f" w{i}" for i in range(12_000)] + [f"w{i}" for i in range(70)]
    ids, count = token_ids._encoder(path)(pa.array([x.encode() for x in chunks]))
    assert max(sizes) <= token_ids.CALL_TEXTS and sum(sizes) == 130
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == [library.encode(x, add_special_tokens=False).ids for x in chunks]


def test_pieces_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR is not set")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in decode_pieces(encode_pieces(table(spark, ODD), path), path).collect():
        ids = library.encode(ODD[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.text) == (ids, library.decode(ids))


def test_pieces_equal_the_library_when_few_words_are_remembered(spark, monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 4)
    monkeypatch.setattr(pieces, "CALL_WORDS", 3)
    monkeypatch.setattr(pieces, "STEP_BYTES", 4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        test_pieces_equal_the_library(spark)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_rare_chunks_are_forgotten_and_frequent_ones_stay():
    asked = []

    def encode(chunks):
        asked.extend(chunks.to_pylist())
        return np.array([int(x) for x in chunks.to_pylist()], np.int32), np.ones(len(chunks), np.int64)

    look_up = remembered(encode, 10)
    for step in [*range(1, 9), 1]:
        ids, count = look_up(pa.array([b"7", *(b"%d" % (100 * step + k) for k in range(4))]))
        assert ids.tolist() == [7, *range(100 * step, 100 * step + 4)] and count.tolist() == [1] * 5
    assert asked.count(b"7") == 1 and asked.count(b"100") == 2


def test_the_last_stage_returns_decoded_texts(spark):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")):
        pytest.skip("TOKENIZER_DIR is not set")
    found = {r.doc_id: r.text for r in corpus_pipeline.encode(spark, table(spark, ["one two", "three"]), "").collect()}
    assert found == {0: "one two", 1: "three"}


def test_quality_is_learnt_and_holds_for_unseen_texts(spark):
    texts = [" ".join(prose(k, 60)) + (" &&& $$$" * 20 if k % 2 else "") for k in range(400)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(0, 300)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 2 == 0) for k in range(300, 400)]) > 0.95
    assert scores[400] == scores[401] and 0 <= scores[400] <= 1


@pytest.mark.parametrize("apart", [True, False])
def test_backoff_scores_match_plain_counting(spark, apart, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_WORDS", 3)
    texts = ["a b a b c", "a b d", "C a", None, "", "e"]
    found = {r.doc_id: r for r in backoff_scores(table(spark, texts), table(spark, texts) if apart else None).collect()}
    words = [(t or "").lower().split() for t in texts]
    one = [w for t in words for w in t]
    two = [p for t in words for p in zip(t, t[1:])]
    for k, t in enumerate(words):
        if t:
            share = [two.count(p) / one.count(p[0]) if p in two and two.count(p) > 1 else 0.4 * one.count(p[1]) / len(one) for p in zip([None, *t], t)]
            assert found[k].log_score == pytest.approx(np.log(share).mean())
    assert set(found) == {0, 1, 2, 5}


def test_backoff_scores_of_words_that_the_corpus_lacks(spark):
    found = {r.doc_id: r.log_score for r in backoff_scores(table(spark, ["x y", "a"]), table(spark, ["a a b", "b"])).collect()}
    assert found == {0: pytest.approx(np.log(0.4 / 4)), 1: pytest.approx(np.log(0.4 * 2 / 4))}
    assert backoff_scores(table(spark, ["a"]), table(spark, [])).first().log_score == pytest.approx(np.log(0.4))
    assert backoff_scores(table(spark, [None, " "])).count() == 0


def test_likely_pairs_survive_marks_that_agree_by_chance():
    # Signatures made up for the test: the marks of band 0 agree, its full keys do not; band 1 is the first that is shared.
    draw = np.random.default_rng(6)
    one = draw.integers(0, 256, 2 * FUNCTIONS).astype(np.uint8)
    two = one.copy()
    two[-170:] += 1
    bands = [np.arange(BANDS), np.where(np.arange(BANDS) == 1, 1, np.arange(BANDS) + 1000)]
    rows = {"band": [1, 1], "i": [0, 0], "j": [0, 0], "number": [1, 1], "node": [5, 6], "of": [5, 6], "marks": [one.tobytes(), two.tobytes()], "bands": [b.tolist() for b in bands]}
    assert [b.to_pylist() for b in _alike(iter([pa.RecordBatch.from_pydict(rows)]))] == [[{"a": 5, "b": 6}]]


def test_columns_named_like_temporary_ones_survive(spark):
    names = ["_key", "_range", "_piece", "row", "spans", "_spans", "_score"]
    docs = spark.createDataFrame([(k, " ".join(prose(k % 2, 80)), *names) for k in range(4)], ["doc_id", "text", *names])
    assert assign_shards(docs, 2).select(*names).distinct().count() == 1
    cut = without_passages(docs, repeated_passages(docs))
    assert cut.columns == docs.columns and sorted(r.doc_id for r in cut.where("text = ''").collect()) == [2, 3]


def test_small_sets_meet_by_their_shingles(spark):
    # Three of four shingles shared: too few for signatures alone to be sure.
    texts = [t for k in range(300) for t in (f"a{k} b c d e{k} f{k} g{k}", f"a{k} b c d e{k} f{k} g{k} h{k}")]
    found = near_duplicate_groups(table(spark, texts)).where("not kept").count()
    assert found == 300
