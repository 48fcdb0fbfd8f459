"""Duplicates in the raw price history, and days that only snapshots cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import instant, strict_date
from quotelake.functions.timeparts import utc_day

HISTORY_COLUMNS = ["asset_id", "price_date", "price", "market_cap", "volume", "vs_currency",
                   "observed_ms"]


def dedup_price_history(price_history: DataFrame) -> DataFrame:
    """One row per distinct history row (all seven columns, NULL equal to
    NULL, text compared exactly) with the number of copies landed."""
    return price_history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_history_points(price_history: DataFrame) -> DataFrame:
    """Instants reported more than once for one asset and currency, with how
    many rows and distinct non-NULL prices they carry."""
    keyed = price_history.select("asset_id", F.lower("vs_currency").alias("vs_currency"),
                                 "observed_ms", "price")
    agg = keyed.groupBy("asset_id", "vs_currency", "observed_ms").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("price").alias("n_prices"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return agg.where(F.col("n_rows") > 1)


def extend_with_snapshots(price_history: DataFrame, market_snapshots: DataFrame) -> DataFrame:
    """One priced point per asset, currency and UTC day: the day's last history
    point, or its last snapshot where the history has none (``source`` tells).

    All values come from that one row. Ties go to the larger price, market cap
    and volume, so the result doesn't depend on repeats or landing order. Both
    sources meet in one aggregate, which keeps one row per day before the
    shuffle.
    """
    def points(rows: DataFrame, asset: str, day, order, price: str, volume: str, source: str) -> DataFrame:
        return rows.where(F.col(price).isNotNull() & day.isNotNull()).select(
            F.col(asset).alias("asset_id"), F.lower("vs_currency").alias("vs_currency"), day.alias("day"),
            F.struct(F.lit(source == "history").alias("preferred"), order.alias("order"),
                     F.col(price).alias("price"), F.col("market_cap").alias("market_cap"),
                     F.col(volume).alias("volume"), F.lit(source).alias("source")).alias("_point"))

    taken = instant("extracted_at")
    both = points(price_history, "asset_id", strict_date("price_date"), F.col("observed_ms"), "price", "volume",
                  "history").unionByName(
        points(market_snapshots, "id", utc_day(taken), F.unix_micros(taken), "current_price", "total_volume",
               "snapshot"))
    best = both.groupBy("asset_id", "vs_currency", "day").agg(F.max("_point").alias("_point"))
    return best.select("asset_id", "vs_currency", "day", "_point.price", "_point.market_cap", "_point.volume",
                       "_point.source")
