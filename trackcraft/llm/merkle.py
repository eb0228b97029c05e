"""A Merkle tree over the records of a dataset, with a proof for every record.

The records of each part of the dataset form a tree of digests, and the roots
of the parts form one more.  Whoever holds the root can check any record with
the few digests beside its path, and a changed, missing or added record shows.

Every level groups the nodes below each parent into one row.  On the way back
down such a row takes the path of its parent along, so that the long paths of
single records are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackcraft.llm.tables import sized
from trackcraft.session import cut_lineage

#: Nodes that one parent covers.
WIDTH = 8
#: A row's place in its partition, in the lower bits of Spark's increasing ids.
_PLACE = (1 << 33) - 1


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 (lower-case hex) of the fields' values, each preceded by its length in bytes; ``-`` stands for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, *order: str, name: str = "number") -> DataFrame:
    """``rows``, stored, with their position in ``order`` from 0; no task holds more than its range of the rows."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    placed = cut_lineage(placed)
    part = F.shiftright(name, 33).alias("_part")
    sizes = placed.groupBy(part).count()
    # One row for each partition.
    before = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    found = placed.withColumn("_part", part).join(F.broadcast(before), "_part")
    return found.withColumn(name, F.col("_before") + F.col(name).bitwiseAND(F.lit(_PLACE))).drop("_part", "_before")


def _runs(nodes: DataFrame, width: int) -> DataFrame:
    """``tree, up, of, run``: the ``nodes`` (``tree``, ``at``, ``of``, ``digest`` and what else they carry) below each parent, in order."""

    def by_place(a: Column, b: Column) -> Column:
        return F.when(a["at"] < b["at"], -1).when(a["at"] > b["at"], 1).otherwise(0)

    held = F.struct("at", "digest", *[c for c in nodes.columns if c not in ("tree", "at", "of", "digest")])
    up = (F.col("at") / width).cast("long").alias("up")
    return nodes.groupBy("tree", up, "of").agg(F.array_sort(F.collect_list(held), by_place).alias("run"))


def _parents(level: DataFrame, width: int) -> DataFrame:
    """The nodes above the runs of ``level``; a tree of one node has reached its root and stays."""
    up = F.when(F.col("of") > 1, F.sha2(F.array_join("run.digest", ""), 256)).otherwise(F.col("run")[0]["digest"])
    return level.select("tree", F.col("up").alias("at"), F.ceil(F.col("of") / width).alias("of"), up.alias("digest"))


def _climb(nodes: DataFrame, most: int, width: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels (one at least) up to the roots of trees with ``most`` nodes at most, and the roots."""
    levels = []
    while most > 1 or not levels:
        levels.append(cut_lineage(_runs(nodes, width)))
        nodes = _parents(levels[-1], width)
        most = -(-most // width)
    return levels, cut_lineage(nodes)


def _descend(levels: list[DataFrame], paths: DataFrame, width: int) -> DataFrame:
    """``tree, at, path`` of every lowest node and what it carries, from the ``paths`` of the roots.

    A run meets the path above it as one row, and its nodes get their own afterwards.
    """
    for level in reversed(levels):
        above = paths.select("tree", F.col("at").alias("up"), "path")
        each = level.join(above, ["tree", "up"]).select("tree", "of", "path", F.col("run.digest").alias("run"), F.posexplode("run").alias("i", "node"))
        before, after = F.slice("run", 1, F.col("i")), F.slice("run", F.col("i") + 2, width)
        beside = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
        step = F.when(F.col("of") > 1, F.array(beside)).otherwise(F.array().cast("array<struct<before:string,after:string>>"))
        paths = each.select("tree", "node.*", F.concat(step, "path").alias("path")).drop("digest")
    return paths


def with_proofs(leaves: DataFrame, part: str, order: str, width: int = WIDTH) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``.

    ``leaf`` holds each record's digest.  The records of a ``part`` are taken
    by ascending ``order``, nulls first and ties by digest.  While a part has
    several nodes, every ``width`` consecutive ones become the digest of their
    joined hex texts; what remains is its ``subroot``.  The subroots, ordered
    by part with null first, are joined to ``root`` alike.  ``path`` lists for
    each level that was joined the digests ``before`` and ``after`` the
    record's own.  Columns named like the three new ones are replaced.
    """
    rows = leaves.select(F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "path")]).alias("row"))
    rows = rows.select("row", F.col("row")[part].alias("part"), F.col("row")[order].alias("order"), F.col("row")["leaf"].alias("digest"))
    # Stored first: finding the ranges reads the rows once more, which would hash all records again.
    rows = numbered(cut_lineage(rows), "part", "order", "digest", name="at")
    parts = cut_lineage(rows.groupBy("part").agg(F.min("at").alias("first"), F.count("*").alias("of")))
    parts = numbered(parts, "part", name="tree")
    most, trees = parts.agg(F.max("of"), F.count("*")).first()
    named = parts.select(F.col("part").alias("_part"), "tree", "first", "of")
    rows = rows.join(sized(named), F.col("part").eqNullSafe(F.col("_part"))).withColumn("at", F.col("at") - F.col("first"))

    levels, subroots = _climb(rows.select("row", "tree", "at", "of", "digest"), most or 0, width)
    top = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("of"), "digest")
    top_levels, root = _climb(top, trees, width)
    start = root.select("tree", "at", F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    tops = _descend(top_levels, start, width).select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    found = _descend(levels, tops, width).join(sized(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
    top = root.first()
    return found.select("row.*", "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"), "path")


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a record's digest leads to by its ``path``: the tree's root exactly if the record is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: Column | str = "path") -> Column:
    """SHA-256 of all digests of a ``path``, from the record up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)
