"""From raw documents to token ids for training a language model.

Good documents are kept, one of each group of near copies stays, documents with
benchmark questions go, personal data is replaced, and the rest is encoded. Each
stage is written to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import benchmark_leaks, jaccard_join, personal_data, quality, sentencepiece
from quotelake.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    scored = quality.classify_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = scored.where(~F.col("keep")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = jaccard_join.near_duplicate_groups(docs)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a benchmark question."""
    leaks = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With the kind of personal data in place of the data."""
    marked = docs.withColumn("text", personal_data.redact("text", personal_data.personal_spans("text")))
    return marked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.encode_documents(spark, docs, model)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("personal data", hide_personal_data),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in the folder; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
