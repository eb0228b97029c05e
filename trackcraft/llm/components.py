"""Connected components of a link table, as repeated joins over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackcraft.llm.tables import sized
from trackcraft.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``), the component being its smallest node.

    Every round gives a node the smallest label among its neighbours and then
    that label's own label, so paths shorten by half or more.  Minimums combine
    before they are shuffled, and joins on a node with very many links can be
    split, so a component may hold any share of the nodes.  Links with a null
    end, and links of a node to itself, are ignored.
    """
    ways = links.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
    ways = cut_lineage(ways.select("x.a", "x.b").distinct())
    labels = cut_lineage(ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        held = sized(labels)
        near = ways.join(held, ways.b == held.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        best = near.join(held, "node").select("node", F.least("label", "near").alias("new"), F.col("label").alias("old"))
        up = held.select(F.col("node").alias("new"), F.col("label").alias("up"))
        after = cut_lineage(best.join(up, "new").select("node", F.least("new", "up").alias("label"), (F.least("new", "up") < F.col("old")).alias("changed")))
        labels = after.select("node", "label")
        if after.where("changed").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
