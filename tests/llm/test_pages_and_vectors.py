"""WARC round trips and vector links against brute force, on small made-up tables."""

from __future__ import annotations

import hashlib

import numpy as np

from trackcraft.llm.vector_links import link_recall, linked_vectors
from trackcraft.llm.warc import read_warc, write_warc
from trackcraft.session import new_folder


def test_archives_give_back_every_page(spark):
    # A payload made up for the test that itself holds whole records.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "http://a/ b\r\nX: y", "x" * 1500), (2, None, None), (3, "u", "x" * 1500), (4, "u", inner * 2 + "WARC/1.0\r\n"), (5, "u", "é" * 2000), (6, "u", "")]
    folder = new_folder(spark)
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.record_id: r for r in read_warc(spark, folder).collect()}
    assert len(found) == len(pages)
    for number, _, html in pages:
        row, raw = found[f"<urn:page:{number}>"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (row.type, row.refers_to) == (("revisit", "<urn:page:3>") if number == 1 else ("response", None))
        assert number == 1 or bytes(row.payload) == raw


def test_reading_goes_on_after_a_wrong_length(spark):
    # Archives made up for the test: version 1.1, with a length that is too large in the second of five records.
    def record(k, length):
        body = f"HTTP/1.1 200 OK\r\n\r\npage {k}"
        return f"WARC/1.{k % 2}\r\nWARC-Type: response\r\nWARC-Record-ID: <{k}>\r\nContent-Length: {length or len(body)}\r\n\r\n{body}\r\n\r\n"

    folder = new_folder(spark)
    text = "".join(record(k, 40 if k == 1 else None) for k in range(5))
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", " ").text(folder)
    found = {r.record_id: r for r in read_warc(spark, folder).collect()}
    assert {k: r.sound for k, r in found.items()} == {f"<{k}>": k != 1 for k in range(4)} | {"<4>": found["<4>"].sound}
    assert all(bytes(found[f"<{k}>"].payload).strip() == f"page {k}".encode() for k in (0, 2, 3, 4))


def test_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 16))
    x[100:160] = x[0] + 0.15 * draw.normal(size=(60, 16))
    x[200:210] = x[5] * 3
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [found[k].n_links for k in range(304)] == [*(near.sum(axis=1) - 1), 0, 0, 0, 0]
    group = np.arange(300)
    for _ in range(20):
        group = np.array([group[row].min() for row in near])
    assert [found[k].component_id for k in range(304)] == [*group, 300, 301, 302, 303]


def test_large_groups_keep_their_links_across_blocks(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(14000, 16))
    x[:12000] = x[0] + 0.15 * draw.normal(size=(12000, 16))
    x[13000:] = x[12000:13000] + 0.15 * draw.normal(size=(1000, 16))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in linked_vectors(rows).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert [found[k] for k in range(len(x))] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


def test_recall_tells_of_missing_links(spark):
    nodes = spark.createDataFrame([(1, 1, [1.0, 0.0]), (2, 3, [1.0, 0.1]), (3, 1, [0.0, 1.0])], "node long, copies long, vector array<double>")
    assert link_recall(nodes, spark.createDataFrame([(1, 3), (2, 1), (3, 0)], "node long, links long"), 0.95) == 1
    assert link_recall(nodes, spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "node long, links long"), 0.95) == 0.5


def test_two_tight_groups_in_range_are_linked_both_ways(spark):
    draw = np.random.default_rng(4)
    one, two = np.zeros(64), np.zeros(64)
    one[0], two[:2] = 1, (0.965, (1 - 0.965**2) ** 0.5)
    x = np.repeat([one, two], 60, axis=0) + 0.002 * draw.normal(size=(120, 64))
    found = linked_vectors(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(119, 0)}
