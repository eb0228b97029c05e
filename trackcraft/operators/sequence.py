"""Ordered scans over long sequences without putting a whole sequence in one task.

A *sequence* is the rows sharing ``keys`` (a track, a segment, or with no keys
the whole timeline) in a total ``order``.  Operators need the previous row,
the nearest earlier or later row meeting a condition, a row's position, or a
running total.  A plain window partitioned by ``keys`` would send every row of
a key to one task: the whole timeline, or a rolling device log that merges
into one track across many folders.

Instead each sequence is cut into buckets that are monotone in the order (by
default one UTC day of ``time``; rows with equal times always share a bucket).
The work then has three parts:

1. windows inside each ``(keys, bucket)``, the only place rows are sorted;
2. one summary row per ``(keys, bucket)`` (its last row, its first and last
   qualifying rows, its row count and flag total), computed with partial
   aggregation;
3. a window over the summary rows, which are few (one per bucket, bounded by
   the time span divided by the bucket width), carrying values across buckets;
   it is joined back on ``(keys, bucket)``.

The point rows are shuffled once, by ``(keys, bucket)``; the join and the
in-bucket windows reuse that partitioning.  In a large table, buckets that hold
more than ``BUCKET_ROWS`` rows, as a busy day of the whole timeline does, are
first cut into ranges of time with about that many rows each, and there are
enough tasks for each to hold half as many on average.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from trackcraft.session import cut_lineage, estimated_bytes

DAY_SECONDS = 86_400
#: Buckets of rows without a time start here, after every timed bucket; they
#: are cut by ``point_id`` so that untimed rows do not gather in one task.
UNTIMED_BUCKET_BASE = 1 << 60
UNTIMED_BUCKET_ROWS = 1 << 20

BUCKET = "_seq_bucket"

#: Rows of a full bucket and of a task, and estimated bytes of a table too small for any bucket to matter.
BUCKET_ROWS, SMALL_BYTES = 250_000, 256 << 20
#: Microseconds of the slots between which a full bucket can be cut.
SLOT = 10_000_000


def time_bucket(time: Column, width_s: int = DAY_SECONDS, untimed_by: Column | None = None) -> Column:
    """Bucket index monotone in ``time``; untimed rows go last, cut by ``untimed_by``."""
    timed = F.floor(F.unix_micros(time) / F.lit(float(width_s) * 1e6)).cast("bigint")
    if untimed_by is None:
        untimed = F.lit(UNTIMED_BUCKET_BASE)
    else:
        untimed = F.lit(UNTIMED_BUCKET_BASE) + F.floor(untimed_by / F.lit(UNTIMED_BUCKET_ROWS)).cast("bigint")
    return F.when(time.isNotNull(), timed).otherwise(untimed)


def even_buckets(df: DataFrame, keys: Sequence[str], time: str) -> tuple[DataFrame, int]:
    """Cut the buckets of ``df`` that hold too many rows into ranges of ``time`` with ``BUCKET_ROWS`` rows each; also how many rows there are.

    The ranges come from the row counts of short slots of time.  Rows of one
    slot stay together, so equal times still share a bucket, and buckets keep
    their order.  Only the keys and the time are read for it, and only full
    buckets are counted by slot.
    """
    part = [*keys, BUCKET]
    held = cut_lineage(df.groupBy(*part).agg(F.count(F.lit(1)).alias("_n")))
    total = held.agg(F.sum("_n")).first()[0] or 0
    full = held.where(F.col("_n") > BUCKET_ROWS).select(*part)
    if full.isEmpty():
        return df, total
    micros = F.unix_micros(time) if df.schema[time].dataType == TimestampType() else F.col(time)
    slotted = df.withColumn("_seq_slot", F.floor(micros / F.lit(SLOT)))
    counts = slotted.select(*part, "_seq_slot").join(full, part, "left_semi").groupBy(*part, "_seq_slot").count()
    before = F.sum("count").over(Window.partitionBy(*part).orderBy("_seq_slot")) - F.col("count")
    cuts = cut_lineage(counts.select(*part, "_seq_slot", F.floor(before / F.lit(BUCKET_ROWS)).alias("_seq_cut")))
    found = slotted.join(cuts, [*part, "_seq_slot"], "left")
    cut = F.struct(F.col(BUCKET).alias("bucket"), F.coalesce("_seq_cut", F.lit(0)).alias("cut"))
    return found.withColumn(BUCKET, cut).drop("_seq_slot", "_seq_cut"), total


@dataclass
class ScanSpec:
    """What a scan adds.  Column names are those of the output.

    ``lag``: for each name, ``prev_<name>`` from the preceding row (null on the first).
    ``valid``/``carry``: ``prev_valid`` and ``next_valid`` structs of the ``carry``
    columns from the nearest earlier and later row where ``valid`` holds,
    excluding the row itself.  ``position``: 1-based ``seq_pos``.
    ``running_sum``: ``(flag, range_col)``; ``run_sum`` totals ``flag`` over the
    rows whose ``range_col`` is at or before this row's (a RANGE frame).
    ``earlier_max``: ``prev_max`` is the largest value of the column over all
    earlier rows (a ROWS frame).
    ``first_of_ties``: keep only the first row of each run of equal values of
    this order column (the first order column), and take ``lag`` from the
    preceding *kept* row.  Equal values share a bucket, so whether a row is
    first is decided inside its bucket, and a bucket's last kept row is an
    aggregate; the rows are scanned once.
    """

    lag: Sequence[str] = ()
    valid: Column | None = None
    carry: Sequence[str] = ()
    position: bool = False
    running_sum: tuple[Column, str] | None = None
    earlier_max: str | None = None
    first_of_ties: str | None = None


def _struct(names: Sequence[str]) -> Column:
    return F.struct(*[F.col(n) for n in names])


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    spec: ScanSpec,
    descending: Sequence[str] = (),
    keep_bucket: bool = False,
) -> DataFrame:
    """Add the columns ``spec`` asks for to every row of ``df``.

    ``keys`` must be non-null columns (coalesce nullable group columns first).
    ``order`` names the sort columns (ascending, nulls last; names listed in
    ``descending`` must be numeric and sort descending, nulls last).
    The first one is a time, as a timestamp or in microseconds, and ``bucket``
    must be non-decreasing along that order within each key.

    With ``keep_bucket`` the output keeps the bucket column and its
    partitioning; a following scan over the same sequence passes
    ``bucket=None`` and reuses both, so the rows are shuffled only once.
    """
    keys = list(keys)
    part = keys + [BUCKET]

    def sort_cols() -> list[Column]:
        return [F.col(n).desc_nulls_last() if n in descending else F.col(n).asc_nulls_last() for n in order]

    def order_key() -> Column:
        # A struct compares field by field; flip descending fields so that a
        # larger struct is always later in the sequence.  Nulls sort last, as
        # in the windows.
        fields = []
        for name in order:
            c = F.col(name)
            if name in descending:
                c = -c
            fields.append(F.struct(c.isNull().alias("n"), c.alias("v")).alias(name))
        return F.struct(*fields)

    reuse = bucket is None
    keyed, tasks = df if reuse else df.withColumn(BUCKET, bucket), []
    if not reuse and estimated_bytes(df) > SMALL_BYTES:
        keyed, total = even_buckets(keyed, keys, order[0])
        # A task sorts its rows in memory several times, so their number grows with the table's.
        # It is always given: adaptive execution would join parts by their compressed size.
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tasks = [max(usual, -(-2 * total // BUCKET_ROWS))]
    keyed = keyed.withColumn("_seq_ord", order_key())

    aggs: list[Column] = [F.count(F.lit(1)).alias("_s_cnt")]
    if spec.lag and spec.first_of_ties:
        # The last kept row: the greatest tie value, and within it the first row.
        tie = spec.first_of_ties
        rest = [F.struct(F.col(n).isNull().alias("n"), (-F.col(n)).alias("v")) for n in order if n != tie]
        kept_ord = F.struct(F.struct(F.col(tie).isNull().alias("n"), F.col(tie).alias("v")), *rest)
        aggs.append(F.max_by(_struct(spec.lag), kept_ord).alias("_s_last"))
    elif spec.lag:
        aggs.append(F.max_by(_struct(spec.lag), F.col("_seq_ord")).alias("_s_last"))
    if spec.valid is not None:
        ok = F.when(spec.valid, F.col("_seq_ord"))
        aggs.append(F.max_by(_struct(spec.carry), ok).alias("_s_last_valid"))
        aggs.append(F.min_by(_struct(spec.carry), ok).alias("_s_first_valid"))
    if spec.running_sum is not None:
        aggs.append(F.sum(spec.running_sum[0].cast("long")).alias("_s_flags"))
    if spec.earlier_max is not None:
        aggs.append(F.max(spec.earlier_max).alias("_s_max"))
    # Aggregated map-side before its shuffle: one row per bucket leaves each task.
    summary = keyed.groupBy(*part).agg(*aggs)

    ws = Window.partitionBy(*keys).orderBy(F.col(BUCKET))
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    cross = [F.col(c) for c in part]
    if spec.lag:
        cross.append(F.lag("_s_last").over(ws).alias("_x_last"))
    if spec.valid is not None:
        cross.append(F.last("_s_last_valid", ignorenulls=True).over(before).alias("_x_prev_valid"))
        cross.append(F.last("_s_first_valid", ignorenulls=True).over(after).alias("_x_next_valid"))
    if spec.position:
        cross.append(F.coalesce(F.sum("_s_cnt").over(before), F.lit(0)).alias("_x_pos"))
    if spec.running_sum is not None:
        cross.append(F.coalesce(F.sum("_s_flags").over(before), F.lit(0)).alias("_x_flags"))
    if spec.earlier_max is not None:
        cross.append(F.max("_s_max").over(before).alias("_x_max"))
    summary = summary.select(*cross)

    # The point rows are shuffled once, by (keys, bucket); the join and every
    # window below keep that partitioning.
    base = keyed if reuse else keyed.repartition(*tasks, *[F.col(c) for c in part])
    out = base.join(summary, on=part, how="left")

    w = Window.partitionBy(*part).orderBy(*sort_cols())
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    if spec.first_of_ties:
        tie = spec.first_of_ties
        out = out.withColumn("_seq_lt", F.lag(F.col(tie)).over(w))
        out = out.withColumn("_seq_first", F.col("_seq_lt").isNull() | (F.col("_seq_lt") != F.col(tie)))
    forward: list[Column] = []
    if spec.valid is not None:
        # Rows equal in every order column (identical repeats) tie; the
        # backward pass orders by this forward number so it mirrors exactly.
        forward.append(F.row_number().over(w).alias("_seq_rn"))
    if spec.lag and spec.first_of_ties:
        cand_kept = F.when(F.col("_seq_first"), _struct(spec.lag))
        prev = F.coalesce(F.last(cand_kept, ignorenulls=True).over(earlier), F.col("_x_last"))
        forward.append(prev.alias("_prev_row"))
    elif spec.lag:
        prev = F.coalesce(F.lag(_struct(spec.lag)).over(w), F.col("_x_last"))
        forward.append(prev.alias("_prev_row"))
    if spec.valid is not None:
        cand = F.when(spec.valid, _struct(spec.carry))
        forward.append(F.coalesce(F.last(cand, ignorenulls=True).over(earlier), F.col("_x_prev_valid")).alias("prev_valid"))
    if spec.position:
        forward.append((F.col("_x_pos") + F.row_number().over(w)).alias("seq_pos"))
    if spec.earlier_max is not None:
        forward.append(F.greatest(F.max(spec.earlier_max).over(earlier), F.col("_x_max")).alias("prev_max"))
    if forward:
        out = out.select("*", *forward)
    if spec.first_of_ties:
        out = out.filter(F.col("_seq_first")).drop("_seq_lt", "_seq_first")
    if spec.lag:
        out = out.select("*", *[F.col("_prev_row")[n].alias(f"prev_{n}") for n in spec.lag]).drop("_prev_row")
    if spec.valid is not None:
        cand = F.when(spec.valid, _struct(spec.carry))
        w_back = Window.partitionBy(*part).orderBy(F.col("_seq_rn").desc()).rowsBetween(Window.unboundedPreceding, -1)
        nxt = F.last(cand, ignorenulls=True).over(w_back)
        out = out.withColumn("next_valid", F.coalesce(nxt, F.col("_x_next_valid")))
    if spec.running_sum is not None:
        flag, range_col = spec.running_sum
        wr = Window.partitionBy(*part).orderBy(F.col(range_col)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn("run_sum", F.col("_x_flags") + F.sum(flag.cast("long")).over(wr))
    drop = ([] if keep_bucket else [BUCKET]) + ["_seq_rn", "_seq_ord", "_x_last", "_x_prev_valid", "_x_next_valid", "_x_pos", "_x_flags", "_x_max"]
    return out.drop(*[c for c in drop if c in out.columns])
