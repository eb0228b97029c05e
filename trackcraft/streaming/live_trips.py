"""Trips that stay right while points arrive, however late.

A pause of more than eight hours always ends a trip, and nothing before it has
any influence on what follows.  Such pauses cut a person's timeline into
*stretches*.  A micro-batch joins its own times with the stretches they touch,
works out the trips of those stretches again from the stored points, and
leaves all others alone.  A late point can so lengthen, join, split or remove
trips, at a cost that depends on the stretches it falls into, not on the
length of the history.

The folder of a feed holds, with one part for each batch:

* ``points``: all timed points, by periods of 30 days;
* ``trips``: the trips of the stretches that the batch changed;
* ``stretches``: those stretches, and the older ones that each replaces.

``stretches`` is written last and makes the batch count.  A batch that failed
is run again under its number and overwrites what it left, so nothing is lost
or taken twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackcraft.operators.timeline import COARSE
from trackcraft.plans.people import with_person, with_person_id
from trackcraft.plans.timeline_jobs import timeline_tracks
from trackcraft.session import cut_lineage, temporary_tables
from trackcraft.streaming.ingest_stream import NO_AGE_LIMIT

PAUSE_S = COARSE[2]
DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
PERIOD_DAYS = 30

SCHEMAS = {
    "points": "_person string, time timestamp, lat double, lon double, ele double, day long, batch long, period long",
    "trips": "_person string, stretch timestamp, start_time timestamp, end_time timestamp, points long, distance_m double, batch long",
    "stretches": "_person string, start timestamp, end timestamp, replaces array<struct<start: timestamp, batch: long>>, batch long",
}


def stream_points(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The Parquet point table at ``path`` as a stream of its files, old ones included."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", NO_AGE_LIMIT)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # As a pattern: Spark's file stream takes a plain path for a folder, and the table may be one file.
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.parquet(f"{parent}/{{{name}}}")


def _read(spark: SparkSession, out: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{out}/{table}")


def _day(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(DAY_MICROS))


def _period(day: Column) -> Column:
    return F.floor(day / F.lit(PERIOD_DAYS))


def _valid_stretches(stretches: DataFrame) -> DataFrame:
    """Those that no later batch replaced."""
    old = stretches.select("_person", F.explode("replaces").alias("old")).select("_person", "old.start", "old.batch")
    return stretches.join(old, ["_person", "start", "batch"], "left_anti")


def _changed_stretches(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """The stretches that hold the times of ``arrived``, with the ``known`` ones they replace.

    Times are first reduced to one span an hour, and known stretches lie hours
    apart, so a person's window is bounded by the years recorded, not by points.
    """
    hour = F.floor(F.unix_micros("time") / F.lit(HOUR_MICROS))
    spans = arrived.groupBy("_person", hour.alias("hour")).agg(F.min("time").alias("start"), F.max("time").alias("end"))
    spans = spans.select("_person", "start", "end", F.lit(None).cast("long").alias("batch"))
    near = known.join(spans.select("_person").distinct(), "_person", "left_semi").select(spans.columns)
    by_start = Window.partitionBy("_person").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("start") - F.unix_micros(reached) > F.lit(PAUSE_S * 1e6)
    found = spans.unionByName(near).withColumn("opens", F.coalesce(pause, F.lit(True)).cast("int"))
    found = found.withColumn("number", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    old = F.when(F.col("batch").isNotNull(), F.struct("start", "batch"))
    return (
        found.groupBy("_person", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_list(old).alias("replaces"), F.count_if(F.col("batch").isNull()).alias("new"))
        .filter("new > 0").select("_person", "start", "end", "replaces")
    )


def _trips(points: DataFrame, stretches: DataFrame) -> DataFrame:
    """The trips of ``stretches``, each from its own points only."""
    days = F.explode(F.sequence(_day(F.col("start")), _day(F.col("end")))).alias("day")
    wanted = stretches.select("_person", "start", "end", days).withColumn("period", _period(F.col("day")))
    rows = points.join(wanted, ["_person", "period", "day"]).filter(F.col("time").between(F.col("start"), F.col("end")))
    rows = rows.select("_person", F.col("start").alias("stretch"), "time", "lat", "lon", "ele")
    found = timeline_tracks(rows, "coarse", entity_cols=["_person", "stretch"])
    # What led to a trip's first point is no part of the trip.
    length = F.sum("distance_delta") - F.min_by("distance_delta", "time")
    return found.groupBy("_person", "stretch", "track_id").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("points"), length.alias("distance_m")
    ).drop("track_id")


def follow_trips(points: DataFrame, owners: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the trips of the streamed ``points`` up to date in the folder ``out``.

    ``owners`` gives the ``person_id`` of each ``source_file``; points without
    one count together as one person's.  Started again with the same ``out``,
    the stream goes on where it stopped.  Rows without a time are left out.
    One stream at a time may write to a folder.
    """
    out = out.rstrip("/")
    for table, schema in SCHEMAS.items():
        # An empty first part, so that every batch finds all tables.
        empty = points.sparkSession.createDataFrame([], schema).drop("batch", "period")
        first = f"{out}/{table}/batch=-1" + ("/period=0" if table == "points" else "")
        empty.write.mode("ignore").parquet(first)

    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        timed = batch.select("source_file", "time", "lat", "lon", "ele").filter(F.col("time").isNotNull())
        rows = with_person(timed, owners).drop("source_file").withColumn("day", _day(F.col("time"))).withColumn("period", _period(F.col("day")))
        rows.repartitionByRange("period", "time").write.mode("overwrite").partitionBy("period").parquet(f"{out}/points/batch={number}")
        with temporary_tables(spark):
            stored = _read(spark, out, "points").filter(F.col("batch") <= number)
            known = _valid_stretches(_read(spark, out, "stretches").filter(F.col("batch") < number))
            changed = cut_lineage(_changed_stretches(stored.filter(F.col("batch") == number), known))
            _trips(stored, changed).write.mode("overwrite").parquet(f"{out}/trips/batch={number}")
            changed.write.mode("overwrite").parquet(f"{out}/stretches/batch={number}")

    writer = points.writeStream.foreachBatch(update).option("checkpointLocation", f"{out}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_trips(spark: SparkSession, out: str) -> DataFrame:
    """The trips as of the last finished batch: ``person_id``, bounds, points and length of each."""
    out = out.rstrip("/")
    valid = _valid_stretches(_read(spark, out, "stretches")).select("_person", F.col("start").alias("stretch"), "batch")
    trips = _read(spark, out, "trips").join(valid, ["_person", "stretch", "batch"], "left_semi")
    return with_person_id(trips).select("person_id", "start_time", "end_time", "points", "distance_m")
