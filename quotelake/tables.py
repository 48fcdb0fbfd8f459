"""Loading the landed tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYLOADS = "payloads"
MARKET_SNAPSHOTS = "market_snapshots"
PRICE_HISTORY = "price_history"
WATCHLIST = "watchlist"
LANDINGS = "landings"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    A table stored as a single row group scans in one task, which would leave
    the parsing and casting before the first shuffle on one core. When the
    scan yields fewer splits than the cluster has cores, rows are spread
    round-robin first; large tables already split finely and pass through
    untouched.
    """
    df = spark.read.parquet(table_path(folder, name))
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df
