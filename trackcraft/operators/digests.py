"""Fingerprints of tracks.

Two kinds:

* **Exact MD5 digests** of a track's ordered text (its times, or its rounded
  coordinates).  MD5 is sequential, so one task must read a track's rows in
  order; the rows stream through it in Arrow batches and the hash state is
  the only thing kept, so memory does not grow with the track.
* **Combinable fingerprints** used to *group* duplicate tracks: row count,
  bounds and two independent 64-bit hash sums.  They aggregate partially on
  every task, so a hot group never lands whole in one task.  Two different
  lists share a fingerprint only if both 64-bit sums collide at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackcraft.functions.numeric import round_half_away
from trackcraft.functions.timefmt import DIGEST_TIME_FORMAT

from trackcraft._shipping import ship_by_value

ship_by_value(__name__)


def ordered_md5(df: DataFrame, key: str, text: Column, order: Sequence[str], sep: str, out: str) -> DataFrame:
    """One row per ``key``: lower-case hex MD5 of ``text`` joined by ``sep`` in ``order``."""
    rows = (
        df.select(F.col(key).alias("_k"), text.alias("_t"), *[F.col(c) for c in order])
        .repartition(F.col("_k"))
        .sortWithinPartitions("_k", *order)
        .select("_k", "_t")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            keys_out, digests_out = [], []
            if batch.empty:
                continue
            ks = batch["_k"].to_numpy()
            ts = batch["_t"].to_numpy()
            starts = [0] + [i for i in range(1, len(ks)) if ks[i] != ks[i - 1]] + [len(ks)]
            for a, b in zip(starts[:-1], starts[1:]):
                k = ks[a]
                piece = sep.join(ts[a:b])
                if k == current:
                    state.update((sep + piece).encode("utf-8"))
                else:
                    if current is not None:
                        keys_out.append(current)
                        digests_out.append(state.hexdigest())
                    current, state = k, hashlib.md5(piece.encode("utf-8"))
            if keys_out:
                yield pd.DataFrame({"_k": keys_out, out: digests_out})
        if current is not None:
            yield pd.DataFrame({"_k": [current], out: [state.hexdigest()]})

    return rows.mapInPandas(digest, f"_k string, {out} string").withColumnRenamed("_k", key)


def time_text(c: Column | None = None) -> Column:
    c = F.col("time") if c is None else c
    return F.date_format(c, DIGEST_TIME_FORMAT)


def coordinate_text(places: int = 5) -> Column:
    """``lat::lon`` rounded to ``places`` decimals, printed with exactly that many.

    Adding 0.0 turns a rounded -0.0 into 0.0, so no '-' appears before a zero.
    """
    fmt = f"%.{places}f"
    lat = round_half_away(F.col("lat"), places) + F.lit(0.0)
    lon = round_half_away(F.col("lon"), places) + F.lit(0.0)
    return F.concat(F.format_string(fmt, lat), F.lit("::"), F.format_string(fmt, lon))


def _hash_sum(c: Column) -> Column:
    return F.sum(c.cast("decimal(38,0)"))


def multiset_fingerprint(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Per ``key``: a fingerprint equal for two keys when their value multisets are equal.

    The value is hashed twice with independent seeds and the hashes summed,
    so order and partitioning play no part and the sums combine map-side.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("fp_n"),
        F.min(value).alias("fp_min"),
        F.max(value).alias("fp_max"),
        _hash_sum(F.xxhash64(value)).alias("fp_h1"),
        _hash_sum(F.xxhash64(value, F.lit("second seed"))).alias("fp_h2"),
    )


FINGERPRINT_COLS = ["fp_n", "fp_min", "fp_max", "fp_h1", "fp_h2"]
