"""One entry point per operator, over the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackcraft.llm.decontamination import passage_overlaps
from trackcraft.llm.language_model import backoff_scores
from trackcraft.llm.nearest import nearest_neighbours
from trackcraft.llm.near_duplicates import near_duplicate_groups
from trackcraft.llm.pieces import decode_pieces, encode_pieces
from trackcraft.llm.quality import held_out, learn_quality, score_quality
from trackcraft.llm.repeated_passages import repeated_passages as find_repeats
from trackcraft.llm.sharding import assign_shards
from trackcraft.llm.token_ids import encode_in_order, read_ids, write_ids
from trackcraft.llm.vector_links import linked_vectors
from trackcraft.llm.warc import read_warc, write_warc
from trackcraft.session import new_folder, prepare_session


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")  # rows hold whole texts
    return prepare_session(spark).read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, written to id files and read back: where each begins, its length and checksum."""
    stored = new_folder(spark)
    write_ids(encode_in_order(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json")), stored)
    return read_ids(spark, stored).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    model = _tokenizer("piece_bpe_32k.model")
    both = decode_pieces(encode_pieces(_table(spark, folder, "documents"), model), model)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload length and digest, and what it revisits."""
    stored = new_folder(spark)
    write_warc(_table(spark, folder, "pages"), stored)
    found = read_warc(spark, stored)
    number = {c: F.regexp_extract(c, r"urn:page:(\d+)", 1).try_cast("long") for c in ("record_id", "refers_to")}
    return found.select(number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), number["refers_to"].alias("refers_to"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into sixteen shards of near-equal bytes."""
    found = assign_shards(_table(spark, folder, "documents"))
    return found.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, and the verdict at 0.3."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_quality(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return passage_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that an earlier place of the corpus also holds."""
    return find_repeats(_table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return linked_vectors(_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty embeddings of largest inner product with every twentieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log score of every document's words under the counts of all documents."""
    return backoff_scores(_table(spark, folder, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
