"""Shards of near-equal size: sampled splitters, exact measurement, and division of overfull ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackcraft.llm.tables import sized
from trackcraft.session import cut_lineage

#: Ranges for each shard, splitters that one search step compares, and sampled rows for each range.
RANGES, STEP, SAMPLED = 64, 32, 8
#: Bytes of text that one task sorts at most.
PIECE_BYTES = 256_000_000


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    ``size`` is the text's UTF-8 bytes plus one; a null text has none.  The
    shards' total sizes differ by a few hundredths at most unless single texts
    are larger than that.  Rows are ordered by a hash of their text, so equal
    texts share a shard but for those at an edge between two and those that
    fill more than a range.

    Splitters are quantiles of a sample drawn by size, so ranges hold about
    equal bytes.  Each range is then measured, and one that holds more than a
    piece should, as when a third of all rows are one text, is divided by
    ``doc_id``.  Columns named like the three new ones are replaced.
    """
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]).alias("row"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.xxhash64("text").alias("_key"),
        F.xxhash64("doc_id", F.lit("salt")).alias("_salt"),
    )
    narrow = cut_lineage(rows.select("size", "_key", "_salt"))
    total = narrow.agg(F.sum("size")).first()[0] or 0
    n = shards * RANGES

    # The smallest -ln(u) / size of all rows draw a sample in which every row counts by its size.
    chance = (F.shiftrightunsigned(F.xxhash64("_salt", "_key"), 11) + 0.5) / F.lit(2.0**53)
    drawn = narrow.orderBy(-F.log(chance) / F.col("size")).limit(n * SAMPLED).select("_key").orderBy("_key")
    keys = [r[0] for r in drawn.collect()]  # a fixed number, whatever the input
    splitters = keys[SAMPLED::SAMPLED]

    def ranged(df: DataFrame) -> DataFrame:
        held = F.array(*map(F.lit, splitters)) if splitters else F.array().cast("array<long>")
        coarse = F.array(*map(F.lit, splitters[STEP - 1 :: STEP])) if splitters[STEP - 1 :: STEP] else F.array().cast("array<long>")

        def up_to(a: Column) -> Column:
            return F.size(F.filter(a, lambda x: x <= F.col("_key")))

        df = df.withColumn("_step", up_to(coarse) * STEP)
        return df.withColumn("_range", F.col("_step") + up_to(F.slice(held, F.col("_step") + 1, STEP))).drop("_step")

    most = max(1, min(PIECE_BYTES, total // n))
    parts = dict(ranged(narrow).groupBy("_range").agg(F.ceil(F.sum("size") / most)).collect())  # a row for each range
    into = F.array(*[F.lit(int(parts.get(r, 1))) for r in range(n + 1)])

    def pieced(df: DataFrame) -> DataFrame:
        return ranged(df).withColumn("_piece", F.pmod("_salt", F.element_at(into, F.col("_range") + 1)))

    order = Window.orderBy("_range", "_piece")
    pieces = pieced(narrow).groupBy("_range", "_piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    pieces = pieces.withColumn("middle", F.sum("bytes").over(order) - F.col("bytes") / 2)
    pieces = pieces.withColumn("shard", F.least(F.floor(F.col("middle") * shards / max(1, total)), F.lit(shards - 1)).cast("int"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("_range", "_piece")) - F.col("rows")
    pieces = cut_lineage(pieces.select("_range", "_piece", "shard", before.alias("_before")))

    found = pieced(rows).join(sized(pieces), ["_range", "_piece"])
    within = F.row_number().over(Window.partitionBy("_range", "_piece").orderBy("_key", "row.doc_id"))
    return found.withColumn("slot", F.col("_before") + within - 1).select("row.*", "size", "shard", "slot")
