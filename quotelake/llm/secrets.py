"""Incremental secret scan with a ledger of scanned contents.

Every version of a text is addressed by the SHA-256 of its content. The ledger
has a row per content and rule version that were scanned; a run scans only pairs
that are not in it and joins the findings back to every path with that content.
All steps are SQL functions. Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.session import new_run_dir

# Raise this when a rule changes: every content is then scanned again.
RULE_VERSION = 1

ASSIGN = ("(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"
          "([A-Za-z0-9+/_.=-]+)")
# Kinds in the order in which spans with one start are listed. A maximal run
# is long enough or not, so the least length can stand in the pattern.
RULES = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    "private_key": "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----",
}
BASE_KINDS = ["assign", "access", "hex"]
LEAST_ASSIGNED = 12
LEDGER = ("blob string, rule_version int, "
          "spans array<struct<start:int,rank:int,end:int,kind:string>>")


def _matches(rank: int, kind: str, pattern: str) -> Column:
    """The matches of a rule in order, each with the length of the gap before it."""
    pieces = F.arrays_zip(F.split("text", pattern, -1).alias("gap"),
                          F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))
    found = F.transform(F.filter(pieces, lambda x: x.match.isNotNull()), lambda x, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("place"), F.length(x.gap).alias("gap"),
        F.length(x.match).alias("length"),
        (F.length(F.regexp_extract(x.match, pattern, 2)) >= LEAST_ASSIGNED if kind == "assign"
         else F.lit(True)).alias("valid")))
    return F.coalesce(F.when(F.col("text").rlike(pattern), found), F.array())


def scan(blobs: DataFrame) -> DataFrame:
    """``blob`` and ``spans`` of a table with distinct ``blob`` and ``text``; no
    spans give an empty array. A span starts where the gaps and matches before
    it end, so a running sum over the matches of a text places all of them."""
    found = F.flatten(F.array(*(_matches(i, kind, rule) for i, (kind, rule) in enumerate(RULES.items()))))
    before = Window.partitionBy("blob", "m.rank").orderBy("m.place")
    placed = blobs.select("blob", F.explode_outer(found).alias("m")).withColumn(
        "end", F.sum(F.col("m.gap") + F.col("m.length")).over(before).cast("int"))
    kind = F.element_at(F.array(*map(F.lit, RULES)), F.col("m.rank") + 1)
    span = F.struct((F.col("end") - F.col("m.length")).alias("start"), F.col("m.rank").alias("rank"), "end",
                    kind.alias("kind"))
    return placed.groupBy("blob").agg(F.array_sort(F.collect_list(F.when(F.col("m.valid"), span))).alias("spans"))


def find_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``doc_id``, ``blob`` and ``spans`` of every row of ``docs``.

    ``ledger`` is a folder that keeps earlier scans; it is created by the first
    run, and each run adds what was new to it. A null text counts as empty.
    Repeated rows stay; other columns are left out. Contents that two runs at
    once have both added count once.
    """
    spark = docs.sparkSession
    versions = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "blob", F.sha2("text", 256))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
    unseen = versions.select("blob", "text").join(known.select("blob"), "blob", "left_anti")
    scan(unseen.dropDuplicates(["blob"])).select(
        "blob", F.lit(RULE_VERSION).alias("rule_version"), "spans").write.mode("append").parquet(ledger)
    spark.catalog.refreshByPath(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where(
        (F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0)).dropDuplicates(["blob"])
    return versions.select("doc_id", "blob").join(known.select("blob", "spans"), "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array()).alias("spans"))


def joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts and digests of the secrets of each document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind.isin(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def scan_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Digests of all documents, from a scan with a new ledger."""
    return secret_digests(find_secrets(docs, new_run_dir(spark, "secret-ledger")))
