"""Session settings the operators rely on, and lineage cuts between job stages."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and enable adaptive execution.

    Point times are UTC instants; text output and day buckets assume a UTC
    session.  Adaptive execution lets Spark coalesce small shuffles, convert
    joins to broadcast joins when a side is measured small at run time, and
    split skewed join partitions.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; when none is named, one inside the warehouse folder.

    The warehouse folder is the shared location the session already writes
    tables to.  On a cluster it must not be a local path, which executors on
    other machines cannot see.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("intermediate tables need a folder that all executors share: set spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of the size of ``df``, without running it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


#: Estimated bytes of a table from which on its shuffles are sized, and how many of them each part gets.
LARGE_BYTES, PART_BYTES = 256 << 20, 4 << 20
#: Shuffled bytes up to which small parts are joined again.  They are compressed: sorting them takes some ten times as much memory.
JOINED_PARTS = "16m"
#: Bytes of a large table's files that one task reads.  An aggregate may have to sort all of them before it can shuffle.
READ_PARTS = "32m"


def size_shuffles(df: DataFrame) -> DataFrame:
    """Let the session read the large table ``df`` in small parts and begin its shuffles with as many as it asks for; returns ``df``.

    A fixed number of parts makes every task sort or hash more rows as tables
    grow, until it spills.  Adaptive execution joins parts that turn out
    small.  A larger number or another size of parts set before is kept.
    """
    conf, size = df.sparkSession.conf, estimated_bytes(df)
    if size > LARGE_BYTES:
        number, joined = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        if size // PART_BYTES > int(conf.get(number, None) or conf.get("spark.sql.shuffle.partitions")):
            conf.set(number, str(size // PART_BYTES))
        for name, most in ((joined, JOINED_PARTS), ("spark.sql.files.maxPartitionBytes", READ_PARTS)):
            if conf.get(name, None) is None:
                conf.set(name, most)
    return df


#: The intermediate folders made inside the current :func:`temporary_tables` block of this thread.
_made: ContextVar[list[str] | None] = ContextVar("_made", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables made inside the block when it ends.

    For applications that never end, such as streams.  Results that read those
    tables must be written before the block ends.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_folder(spark: SparkSession) -> str:
    """The path of a folder, not yet made, for one intermediate table or file set in the shared checkpoint folder.

    What is written there is removed when the application ends.
    """
    # Spark makes a checkpoint folder of its own for each application, so ``tables`` is this one's.
    own = ensure_checkpoint_dir(spark).rstrip("/") + "/tables"
    path = spark._jvm.org.apache.hadoop.fs.Path(own)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(path)
    store.deleteOnExit(path)
    folder = f"{own}/{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(folder)
    return folder


def cut_lineage(df: DataFrame, codec: str = "snappy") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and continue from it.

    Multi-stage jobs read some intermediate tables several times (a per-track
    summary is joined back to the rows it came from); without a cut the plan
    repeats the whole upstream work for every use.  A written table is
    computed once (an eager ``checkpoint()`` computes its input twice unless
    cached), keeps column pruning on the way back in, and lives in the shared
    folder, so a lost executor costs a re-read, never a recomputation.
    """
    spark = df.sparkSession
    folder = new_folder(spark)
    df.write.option("compression", codec).parquet(folder)
    return spark.read.parquet(folder)
