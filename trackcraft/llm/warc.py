"""Web pages as WARC archives, and archives as rows.

Reading never trusts a record's first line alone, since a payload may hold
whole records.  Every place where a record could begin names the place where
the next would; only places that the chain from the file's start reaches are
records.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackcraft._shipping import ship_by_value
from trackcraft.llm.tables import sized
from trackcraft.session import cut_lineage

#: How records of all versions 1.x begin; the version's last digit follows.
MAGIC, BLANK = "WARC/1.", "\r\n\r\n"
#: Payloads of fewer bytes are always stored in full.
REVISIT_BYTES = 1000


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", records: int = 50_000) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to the new ``folder``.

    Files are gzip-compressed and hold ``records`` records at most.  Of equal
    payloads of ``REVISIT_BYTES`` or more, the one with the largest ``page_id``
    is stored as a response and the others as revisits of it.  A null ``html``
    is an empty payload; spaces and control characters in a ``url`` are
    escaped; a null ``url`` gives no target.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("n"), F.sha1(html.cast("binary")).alias("digest"))
    large = rows.where(F.col("n") >= REVISIT_BYTES).groupBy("digest", "n").agg(F.max("page_id").alias("first"), F.count("*").alias("copies"))
    repeats = cut_lineage(large.where("copies > 1").drop("copies"))
    rows = rows.join(sized(repeats), ["digest", "n"], "left").withColumn("again", F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False)))

    http = F.format_string("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n", "n")
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    record = F.concat(
        F.lit(MAGIC + "0\r\n"), F.when(F.col("again"), "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(f">\r\nWARC-Date: {date}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit("\r\n")), F.lit("")),
        F.when(F.col("again"), F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Length: "), (F.octet_length(http) + F.when(F.col("again"), 0).otherwise(F.col("n"))).cast("string"), F.lit(BLANK),
        http, F.when(F.col("again"), "").otherwise(F.col("html")),
    )
    # Each line of the text writer is a record, and the line's end the two line breaks that close it.
    rows.select(record.alias("value")).write.options(lineSep=BLANK, compression="gzip", maxRecordsPerFile=records).text(folder)
    _name_archives(pages.sparkSession, folder)


def _name_archives(spark: SparkSession, folder: str) -> None:
    """Give the files that the text writer just made the suffix that archive tools look for."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    for found in store.listStatus(path):
        name = found.getPath().getName()
        if name.endswith(".txt.gz"):
            store.rename(found.getPath(), spark._jvm.org.apache.hadoop.fs.Path(path, name.removesuffix(".txt.gz") + ".warc.gz"))


def _head(value: str | Column) -> Column:
    return F.substring_index(value, BLANK, 1)


def _field(head: str, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _chain(table: pa.Table) -> pa.Table:
    """Give the pieces of one file the record that each belongs to.

    ``table`` has a row for each place where a record could begin: its offset
    and that of its successor.  Pointer jumping doubles the reach from the
    start with every step.  A place whose successor is no such place, as after
    a wrong length, goes on with the next one that has a successor.
    """
    table = table.sort_by("at")
    at, to = table["at"].to_numpy(), table["to"].fill_null(-1).to_numpy()
    end, last = len(at), table["at"][-1].as_py() + table["size"][-1].as_py()
    jump = np.append(np.searchsorted(at, to), end)
    jump[:-1][(to < 0) | (np.append(at, -1)[jump[:-1]] != to)] = end
    sound = (jump[:-1] < end) | (to == last)
    after = np.minimum.accumulate(np.append(np.where(sound, np.arange(end), end), end)[::-1])[::-1]
    jump[:-1] = np.where(sound, jump[:-1], after[1:])
    reached = np.zeros(end + 1, bool)
    reached[0] = True
    while not reached[jump[reached]].all():
        reached[jump[reached]] = True
        jump = jump[jump]
    starts = np.maximum.accumulate(np.where(reached[:-1], np.arange(end), 0))
    ids = table["id"].to_numpy()
    return pa.table({"id": ids, "record": ids[starts], "pieces": np.bincount(starts, minlength=end)[starts], "sound": sound[starts]})


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, type, uri, date, refers_to, payload_bytes, payload_digest, payload`` of every record.

    Archives may be plain or gzip files with any payload bytes.  A revisit has
    no ``payload``; its length and digest are those it names.  ``sound`` is
    false where a record's length does not lead to the next record: its payload
    is uncertain, and reading goes on behind it.  A file's list of record
    offsets, some 24 bytes a record, is held by one task; its payloads are not.
    """
    raw = spark.read.option("lineSep", MAGIC).text(folder).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("id"))
    length = _field("head", "Content-Length").try_cast("long")
    whole = F.when((F.instr("value", BLANK) > 0) & F.col("value").rlike(r"^\d\r\n"), F.octet_length("head") + length + len(MAGIC + BLANK + BLANK))
    pieces = cut_lineage(raw.withColumn("head", _head("value")).select("file", "split", "id", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"), whole.alias("whole"), "value"), codec="zstd")

    # What stands before a file's first magic is one piece too; it is empty in a sound archive.
    order = Window.partitionBy("file").orderBy("split", "id")
    places = pieces.select("file", "id", "whole", "size", (F.sum("size").over(order) - F.col("size") - len(MAGIC)).alias("at")).where("at >= 0")
    chained = places.select("file", "id", "at", "size", (F.col("at") + F.col("whole")).alias("to")).groupBy("file").applyInArrow(_chain, "id long, record long, pieces long, sound boolean")
    owners = cut_lineage(chained)

    owned = pieces.select("id", "value").join(sized(owners), "id")
    split = owned.where("pieces > 1").groupBy("record").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("id", "value"))), lambda x: x["value"]), MAGIC).alias("value"), F.first("sound").alias("sound"))
    records = owned.where("pieces = 1").select("value", "sound").unionByName(split.select("value", "sound"))

    body = F.expr("substring(cast(value as binary), octet_length(head) + 5, cast(length as int))")
    payload = F.expr("substring(body, octet_length(http) + 5, octet_length(body))")
    parsed = records.withColumn("head", _head("value")).withColumn("length", _field("head", "Content-Length").try_cast("long"))
    parsed = parsed.withColumn("body", body).withColumn("http", _head(F.col("body").cast("string"))).withColumn("payload", F.when(F.lower(_field("head", "WARC-Type")) != "revisit", payload))
    return parsed.select(
        _field("head", "WARC-Record-ID").alias("record_id"), _field("head", "WARC-Type").alias("type"), _field("head", "WARC-Target-URI").alias("uri"), _field("head", "WARC-Date").alias("date"), _field("head", "WARC-Refers-To").alias("refers_to"),
        F.coalesce(F.octet_length("payload"), _field("http", "Content-Length").try_cast("int")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index(_field("head", "WARC-Payload-Digest"), ":", -1)).alias("payload_digest"), "payload", "sound",
    )


ship_by_value(__name__)
