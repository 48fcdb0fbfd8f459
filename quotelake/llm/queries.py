"""Corpus queries over a folder with documents, labels, benchmark and conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (benchmark_leaks, collocations, jaccard_join, language, licenses, personal_data,
                           quality, secrets, token_files)
from quotelake.llm.storage import stored

# Appended to each document in the token files.
END_ID = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.span_digests(personal_data.find_personal_data(_documents(spark, folder)))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    return benchmark_leaks.find_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard_join.near_duplicate_groups(_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    return secrets.scan_documents(spark, _documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.classify_quality(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by a checksum of the id, is held out
    from learning, so that the result shows the accuracy on new texts."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = language.identify_language(docs, language.fit_languages(docs.where(~held_out)))
    return found.withColumn("held_out", held_out)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    path = token_files.write_token_files(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, path, digest=True).withColumnRenamed("ids", "ids_crc32")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.license_digests(licenses.find_licenses(_documents(spark, folder)))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return collocations.mine_collocations(_documents(spark, folder))
