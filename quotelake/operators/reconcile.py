"""Cross-checks between the snapshot feed and the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import instant
from quotelake.functions.timeparts import utc_day
from quotelake.operators.closes import daily_close

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def kept_snapshots(snapshots: DataFrame) -> DataFrame:
    """The snapshot kept per asset, currency and UTC day: the latest
    extraction (ties to the larger source file, then the larger price)."""
    rows = (snapshots.withColumn("_ts", instant("extracted_at"))
            .withColumn("snapshot_date", utc_day("_ts")))
    pick = F.max(F.struct("_ts", "source_file", "current_price", "market_cap", "total_volume",
                          "price_change_percentage_24h"))
    agg = (rows.groupBy("id", F.lower("vs_currency").alias("vs_currency"), "snapshot_date")
           .agg(pick.alias("_p")))
    return agg.select("id", "vs_currency", "snapshot_date",
                      F.col("_p._ts").alias("extracted_at"),
                      F.col("_p.current_price").alias("current_price"),
                      F.col("_p.price_change_percentage_24h").alias("reported_pct"))


def snapshot_history_reconciliation(snapshots: DataFrame, price_history: DataFrame) -> DataFrame:
    """Snapshot price against the history close of the same asset, currency
    and UTC day; one row where both exist and are non-NULL."""
    snap = (kept_snapshots(snapshots).where(F.col("current_price").isNotNull())
            .select(F.col("id").alias("asset_id"), "vs_currency",
                    F.col("snapshot_date").alias("day"),
                    F.col("current_price").alias("snapshot_price")))
    hist = daily_close(price_history).select("asset_id", "vs_currency", "day",
                                             F.col("close").alias("history_price"))
    joined = snap.join(hist, on=["asset_id", "vs_currency", "day"], how="inner")
    rel = F.when(F.col("history_price") != 0,
                 (F.col("snapshot_price") - F.col("history_price")) / F.col("history_price"))
    return joined.select("asset_id", "vs_currency", "day", "snapshot_price", "history_price",
                         rel.cast("double").alias("rel_diff"))


def snapshot_24h_change_check(snapshots: DataFrame, price_history: DataFrame,
                              tolerance_hours: int = 6) -> DataFrame:
    """The reported 24-hour change of each kept snapshot against the history
    price 24 hours earlier.

    The as-of lookup is a bucketed equi-join: each snapshot asks for the hour
    buckets covering [target - tolerance, target]; history points join on
    (asset, currency, hour) and the latest one in range wins. Hot series are
    spread over many hour buckets.
    """
    kept = kept_snapshots(snapshots).withColumn(
        "_target", F.unix_micros("extracted_at") - DAY_MS * 1000)
    # In microseconds, as the stamps are.
    lo = F.col("_target") - tolerance_hours * HOUR_MS * 1000
    asks = kept.select("id", "vs_currency", "snapshot_date", "_target",
                       F.explode(F.sequence(F.floor(lo / (HOUR_MS * 1000)),
                                            F.floor(F.col("_target") / (HOUR_MS * 1000))))
                       .alias("_bucket"))
    points = (price_history.where(F.col("price").isNotNull())
              .select(F.col("asset_id").alias("id"), F.lower("vs_currency").alias("vs_currency"),
                      "observed_ms", "price",
                      F.floor(F.col("observed_ms") / HOUR_MS).alias("_bucket")))
    matched = (asks.join(points, on=["id", "vs_currency", "_bucket"], how="inner")
               .where((F.col("observed_ms") * 1000 <= F.col("_target"))
                      & (F.col("observed_ms") * 1000 >= F.col("_target") - tolerance_hours * HOUR_MS * 1000)))
    best = matched.groupBy("id", "vs_currency", "snapshot_date").agg(
        F.max(F.struct("observed_ms", "price")).alias("_b"))
    joined = kept.join(best, on=["id", "vs_currency", "snapshot_date"], how="left")
    past = F.col("_b.price")
    computed = F.when(past != 0, (F.col("current_price") / past - 1) * 100)
    return joined.select("id", "vs_currency", "snapshot_date",
                         F.col("_b.observed_ms").alias("past_ms"), past.alias("past_price"),
                         "reported_pct", computed.alias("computed_pct"),
                         (computed - F.col("reported_pct")).alias("diff_pct"))
