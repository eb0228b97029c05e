"""Byte-level BPE ids of whole texts, and a compact file format for them.

Ids are replaced by their rank in the corpus, the most frequent first, and a
rank takes one to four bytes.  How many is said by two bits in a separate
control stream, so a block is decoded by table lookups over whole arrays.  The
files are Parquet, so that any store Spark writes to can hold them, and a
folder appears only when complete:

* ``ranks``: ``rank, id, uses``
* ``blocks``: ``shard, start, doc_ids, counts, control, data``; shards, and the
  blocks in them by ``start``, follow ascending ``doc_id``
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackcraft._shipping import ship_by_value
from trackcraft.llm.chunks import gathered, ids_by_chunk, ragged, remembered
from trackcraft.llm.words import give_back, lean
from trackcraft.session import cut_lineage

#: Ids in a block, unless a single document has more.
BLOCK_IDS = 1_000_000
#: Text bytes of one task: the more it holds, the fewer chunks are encoded again elsewhere.
TASK_BYTES = 64_000_000
#: Text bytes of one step in a task.
STEP_BYTES = 2_000_000
#: Texts that the tokenizer gets at once: its results take far more memory than their ids.
CALL_TEXTS = 50
_LENGTHS = np.array([[1 + (c >> 2 * k & 3) for k in range(4)] for c in range(256)], np.int64)


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Mark the white space before which the tokenizer always splits.

    Its pattern puts no white space after another character in one token, so
    ASCII white space begins a chunk wherever the character before it is surely
    none: visible ASCII, a letter of two bytes, or one from U+4000 to U+DFFF.
    """
    space = (data == 0x20) | (data == 0x0A)
    solid = (data > 0x20) & (data < 0x7F)
    solid[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    solid[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xED)
    out = np.zeros(len(data), bool)
    out[1:] = space[1:] & solid[:-1]
    return out


def _stands_alone(chunk: str) -> bool:
    """Whether a chunk must be encoded as a text of its own: it begins without white space, or may end with some."""
    last = chunk[-1:]
    return chunk[:1] not in (" ", "\n") or not ("!" <= last <= "~" or "\u00c0" <= last <= "\u07ff" or "\u4000" <= last <= "\udfff")


def _encoder(tokenizer: str):
    """A function from distinct chunks to their ids end to end and how many each has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    sizes = np.zeros(library.get_vocab_size(), np.int64)
    for piece, number in library.get_vocab().items():
        sizes[number] = len(piece)  # each character of a piece stands for one byte

    def encode(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = [x.decode() for x in chunks.to_pylist()]
        alone = np.fromiter(map(_stands_alone, texts), bool, len(texts))
        order = np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone)])
        n = len(texts) - int(alone.sum())
        lines = ["".join([texts[i] for i in order[at : min(n, at + 200)]]) for at in range(0, n, 200)]
        lines += [texts[i] for i in order[n:]]
        calls = (library.encode_batch_fast(lines[at : at + CALL_TEXTS], add_special_tokens=False) for at in range(0, len(lines), CALL_TEXTS))
        ids = np.concatenate([np.zeros(0, np.int32), *(np.array(x.ids, np.int32) for found in calls for x in found)])
        widths = np.diff(np.frombuffer(chunks.buffers()[1], np.int32)[chunks.offset :][: len(chunks) + 1])
        ends = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(widths[order])) + 1
        count, first = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        count[order] = np.diff(ends, prepend=0)
        first[order] = ends - count[order]
        del texts, lines
        give_back()
        return ragged(ids, first, count), count

    return encode


def encode_in_order(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """``shard, start, doc_id, n_tokens, ids`` for every row of ``docs`` (``doc_id``, ``text``), in ascending ``doc_id`` order.

    ``ids`` holds little-endian unsigned 32-bit integers: those that the
    ``tokenizers`` library gives for the whole text with the file
    ``tokenizer`` and no added special tokens, and then ``end_id``.  Null is an
    empty text; rows without a ``doc_id`` come first, rows that share one stand
    together.  ``start`` counts the ids before the document in its shard.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids, start = remembered(_encoder(tokenizer)), 0
        for batch in gathered(batches, most=STEP_BYTES):
            ids, at = ids_by_chunk(batch.column("text"), safe_cuts, chunk_ids)
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            packed = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(start + at[:-1]), batch.column("doc_id"), pa.array(np.diff(at)), packed], ["shard", "start", "doc_id", "n_tokens", "ids"])
            start += int(at[-1])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.repartitionByRange(-(-size // TASK_BYTES) or 1, "doc_id").sortWithinPartitions("doc_id", "text").withColumn("shard", F.spark_partition_id())
    return rows.mapInArrow(lean(encode), "shard int, start long, doc_id long, n_tokens long, ids binary")


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes (two bits a rank: its bytes less one) and data bytes of ``ranks``."""
    ranks = ranks.astype("<u4")
    length = 1 + (ranks >> 8 > 0).astype(np.uint8) + (ranks >> 16 > 0) + (ranks >> 24 > 0)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` stored."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(length) - length
    four = np.ndarray((len(data) + 1,), "<u4", data + bytes(4), 0, (1,))
    return four[at] & np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)[length]


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"), minlength=len(total))
        found[: len(total)] += total
        total = found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "uses"])


def _blocks(rank_of: np.ndarray):
    """Pack runs of consecutive documents of a shard."""

    def block(rows: list[dict]) -> pa.RecordBatch:
        control, data = pack(rank_of[np.frombuffer(b"".join(r["ids"] for r in rows), "<u4")])
        row = {"shard": rows[0]["shard"], "start": rows[0]["start"], "doc_ids": [r["doc_id"] for r in rows], "counts": [r["n_tokens"] for r in rows], "control": control, "data": data}
        return pa.RecordBatch.from_pylist([row], BLOCKS)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                follows = held and row["shard"] == held[0]["shard"] and row["start"] == held[0]["start"] + size
                if held and (not follows or size + row["n_tokens"] > BLOCK_IDS):
                    yield block(held)
                    held, size = [], 0
                held.append(row)
                size += row["n_tokens"]
        if held:
            yield block(held)

    return blocks


BLOCKS = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])


def write_ids(encoded: DataFrame, folder: str) -> None:
    """Write the rows of ``encode_in_order`` as an id file set in the new ``folder``."""
    spark = encoded.sparkSession
    encoded = cut_lineage(encoded, codec="zstd")
    uses = encoded.select("ids").mapInArrow(lean(_uses), "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses")).toPandas()
    uses = uses.sort_values(["uses", "id"], ascending=[False, True])  # a row for each vocabulary entry at most
    rank_of = np.zeros(int(uses["id"].max()) + 1 if len(uses) else 1, np.uint32)
    rank_of[uses["id"].to_numpy(np.int64)] = np.arange(len(uses))
    ranks = spark.createDataFrame(list(zip(range(len(uses)), uses["id"].tolist(), uses["uses"].tolist())), "rank long, id long, uses long")
    ranks.coalesce(1).write.parquet(f"{folder}/ranks")
    encoded.mapInArrow(lean(_blocks(rank_of)), "shard int, start long, doc_ids array<long>, counts array<long>, control binary, data binary").write.option("compression", "none").parquet(f"{folder}/blocks")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in an id file set; ``start`` counts all ids before it."""
    ranks = spark.read.parquet(f"{folder}/ranks").toPandas().sort_values("rank")
    id_of = ranks["id"].to_numpy("<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                ends = np.cumsum(row["counts"])
                ids = id_of[unpack(row["control"], row["data"], int(ends[-1]))]
                starts = row["start"] + ends - row["counts"]
                packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["counts"], pa.int64()), packed], ["shard", "doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))  # a row for each shard
    found = blocks.mapInArrow(lean(decode), "shard int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(before), "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


ship_by_value(__name__)
