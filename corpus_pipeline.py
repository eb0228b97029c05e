"""The corpus pipeline: documents in, clean, distinct and encoded training texts out.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackcraft.llm.decontamination import passage_overlaps
from trackcraft.llm.near_duplicates import near_duplicate_groups
from trackcraft.llm.pieces import decode_pieces, encode_pieces
from trackcraft.llm.quality import learn_quality, score_quality
from trackcraft.llm.repeated_passages import repeated_passages, without_passages
from trackcraft.llm.tables import sized, unused
from trackcraft.session import cut_lineage, prepare_session

#: Documents with a lower probability of being good are rejected.
GOOD = 0.3


def _prepared(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")  # rows hold whole texts
    return prepare_session(spark)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    known = _prepared(spark).read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_quality(known, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused(docs, "score")
    return score_quality(docs, model, score).where(F.col(score) >= GOOD).drop(score)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _prepared(spark)
    gone = cut_lineage(near_duplicate_groups(docs).where("not kept").select("doc_id").distinct())
    return docs.join(sized(gone), "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier place of the corpus holds."""
    _prepared(spark)
    found = without_passages(docs, repeated_passages(docs))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = passage_overlaps(docs, _prepared(spark).read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(sized(cut_lineage(found.select("doc_id").distinct())), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every remaining text, and the text that they decode to."""
    _prepared(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(docs, model), model)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_test_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, storing each one's result for the next."""
    docs = _prepared(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
