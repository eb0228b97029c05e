"""Ingest recording files as they land, surviving stops and restarts.

GPX files are read with the ``binaryFile`` streaming source, oldest
modification time first.  Decoded FIT records arrive as Parquet files of
``record`` messages.  Each micro-batch runs the batch ingest logic and writes
its rows to a folder named after the stream and the batch id:

* the file source's log in the checkpoint remembers which files each batch
  took, so a restart resumes with the next unseen file;
* a batch replayed after a failure overwrites its own folder, so no row is
  written twice (the sink is idempotent per batch id);
* malformed GPX files of a batch are written to the quarantine folder under
  the same batch id, so each is quarantined once.

Late files are expected (a recording can be copied in years after it was
made), so the source's age limit is lifted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackcraft.functions.geometry import wkb_point
from trackcraft.plans.ingest import ingest_points
from trackcraft.sources.fit import fit_records_to_points
from trackcraft.sources.gpx import malformed_gpx

FIT_RECORD_SCHEMA = (
    "source_file string, point_id bigint, timestamp timestamp, position_lat int, position_long int, "
    "enhanced_altitude double, altitude double, heart_rate int, cadence int, speed double, distance double"
)
#: Columns of Spark's ``binaryFile`` source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
#: Files copied in late keep their old modification times; never skip them.
NO_AGE_LIMIT = "36500d"


@dataclass
class IngestStreams:
    gpx: StreamingQuery
    fit: StreamingQuery | None

    def await_all(self) -> None:
        self.gpx.awaitTermination()
        if self.fit is not None:
            self.fit.awaitTermination()

    def stop(self) -> None:
        self.gpx.stop()
        if self.fit is not None:
            self.fit.stop()


def _batch_dir(root: str, stream: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{stream}-{batch_id:012d}"


def start_ingest_streams(
    spark: SparkSession,
    gpx_landing: str,
    out_dir: str,
    checkpoint_root: str,
    fit_landing: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> IngestStreams:
    """Start the GPX (and FIT) ingest streams; points land under ``<out_dir>/points``.

    A micro-batch has a fixed cost, so many small recordings are best limited
    by ``max_bytes_per_trigger``, not by their number.
    """
    out = out_dir.rstrip("/")
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NO_AGE_LIMIT)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    files = reader.load(gpx_landing).withColumnRenamed("modificationTime", "modification_time")

    def write_gpx(batch: DataFrame, batch_id: int) -> None:
        gpx = batch.filter(F.lower(F.col("path")).endswith(".gpx"))
        ingest_points(gpx, None, "quarantine").write.mode("overwrite").parquet(_batch_dir(f"{out}/points", "gpx", batch_id))
        malformed_gpx(gpx).write.mode("overwrite").parquet(_batch_dir(f"{out}/quarantine", "gpx", batch_id))

    def trigger(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")

    gpx_query = trigger(files.writeStream.foreachBatch(write_gpx).option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/gpx")).start()

    fit_query = None
    if fit_landing is not None:
        records = (
            spark.readStream.schema(FIT_RECORD_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", NO_AGE_LIMIT)
            .parquet(fit_landing)
        )

        def write_fit(batch: DataFrame, batch_id: int) -> None:
            pts = fit_records_to_points(batch).withColumn("geometry", wkb_point())
            pts.write.mode("overwrite").parquet(_batch_dir(f"{out}/points", "fit", batch_id))

        fit_query = trigger(records.writeStream.foreachBatch(write_fit).option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/fit")).start()
    return IngestStreams(gpx_query, fit_query)


def read_ingested(spark: SparkSession, out_dir: str, table: str = "points") -> DataFrame:
    """The accumulated table written by the streams (all batch folders)."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir.rstrip('/')}/{table}")
