"""Small test datasets with complete series, cut out of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import tables as T
from quotelake.operators.series import attach_per_key
from quotelake.operators.watchlist import clean_asset_id
from quotelake.session import checkpointed

# Each table, the column with its asset, and the column that counts its rows.
PARTS = {
    T.PRICE_HISTORY: (F.col, "asset_id", "n_history_rows"),
    T.MARKET_SNAPSHOTS: (F.col, "id", "n_snapshot_rows"),
    T.WATCHLIST: (clean_asset_id, "asset_id", "n_watchlist_rows"),
}


def draw_assets(history: DataFrame, snapshots: DataFrame, percent: int, seed: int = 0) -> DataFrame:
    """``percent`` of all assets, rounded up. A hash draws them, so the same
    tables give the same assets whatever the order of their rows."""
    assets = checkpointed(history.select("asset_id").union(snapshots.select("id")).distinct())
    wanted = -(-assets.count() * percent // 100)
    return assets.orderBy(F.xxhash64(F.lit(seed), "asset_id"), "asset_id").limit(wanted)


def build_test_dataset(spark: SparkSession, source: dict[str, DataFrame], folder: str, percent: int,
                       seed: int = 0) -> DataFrame:
    """Store all rows of the drawn assets below ``folder``, one table each, in
    the layout that the queries read. Returns the drawn assets with their
    number of rows in each table.

    Whole assets are kept because returns and averages look back over rows: with
    complete series, the marts have the same rows for them as on the full tables.
    """
    drawn = checkpointed(draw_assets(source[T.PRICE_HISTORY], source[T.MARKET_SNAPSHOTS], percent, seed))
    counts = [drawn.select("asset_id", *[F.lit(0).cast("bigint").alias(name) for *_, name in PARTS.values()])]
    for table, (asset_of, column, counted) in PARTS.items():
        rows = attach_per_key(source[table].withColumn("_asset", asset_of(column)),
                              drawn.withColumnRenamed("asset_id", "_asset"), ["_asset"], how="left_semi", stored=True)
        rows.drop("_asset").write.parquet(T.table_path(folder, table))
        counts.append(spark.read.parquet(T.table_path(folder, table)).groupBy(asset_of(column).alias("asset_id")).agg(
            F.count(F.lit(1)).alias(counted)))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return together.groupBy("asset_id").agg(*[F.sum(name).alias(name) for *_, name in PARTS.values()])
