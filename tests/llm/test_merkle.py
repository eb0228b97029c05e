"""Merkle trees against a plain recursive build, on small made-up tables."""

from __future__ import annotations

from hashlib import sha256

import pytest

from trackcraft.llm.merkle import folded, proof_digest, record_digest, with_proofs


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str], width: int, steps: list[list]) -> str:
    """The root over ``nodes``; ``steps[i]`` collects what is beside the path of node ``i``."""
    spans = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at, below in enumerate(spans):
            first = at - at % width
            for i in below:
                steps[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + width])))
        spans = [sum(spans[i : i + width], []) for i in range(0, len(nodes), width)]
        nodes = [h("".join(nodes[i : i + width])) for i in range(0, len(nodes), width)]
    return nodes[0]


@pytest.mark.parametrize("width", [2, 8])
def test_proofs_match_a_recursive_build(spark, width):
    texts = [None, "", "a", "é" * 3, "x" * 50_000]
    rows = [(i, ["en", "en", "de", None, "", "en"][i % 6], texts[i % 5], "clash") for i in range(75)]
    rows += [(1000, "solo", "alone", "clash"), (7, "en", "a repeated id", "clash"), (None, "en", "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, path string").repartition(4)
    leaves = docs.withColumn("leaf", record_digest("doc_id", "lang", "text"))
    found = with_proofs(leaves, "lang", "doc_id", width).withColumn("up", folded("leaf")).withColumn("proof", proof_digest()).withColumn("bad", folded(record_digest("text"))).collect()
    assert len(found) == len(rows)

    def leaf(r):
        return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]))

    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, p))
    held, tops, subroots = {}, [[] for _ in parts], []
    for p in parts:
        own = sorted((r for r in rows if r[1] == p), key=lambda r: (r[0] is not None, r[0], leaf(r)))
        steps = [[] for _ in own]
        subroots.append(tree([leaf(r) for r in own], width, steps))
        held[p] = dict(zip(map(leaf, own), steps))
    root = tree(subroots, width, tops)
    for r in found:
        k = parts.index(r.lang)
        path = held[r.lang][r.leaf] + tops[k]
        assert (r.subroot, r.root, r.up) == (subroots[k], root, root)
        assert [tuple(s) for s in r.path] == path
        assert r.proof == h("".join(a + b for a, b in path)) and r.bad != root


def test_one_record_and_none(spark):
    one = spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, leaf string")
    row = with_proofs(one, "lang", "doc_id").first()
    assert (row.subroot, row.root, row.path) == ("x", "x", [])
    assert with_proofs(one.limit(0), "lang", "doc_id").count() == 0
