"""How easily assets can be traded, from the daily points of their history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.casts import strict_date
from quotelake.operators.returns import SERIES


def _finite(name: str) -> Column:
    value = F.col(name)
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value).alias(name)


def daily_points(price_history: DataFrame) -> DataFrame:
    """The last priced row of each series and day. Ties go to the larger price,
    market cap and volume, so repeats and landing order don't matter."""
    rows = price_history.select("asset_id", F.lower("vs_currency").alias("vs_currency"),
                                strict_date("price_date").alias("day"), "observed_ms",
                                *map(_finite, ("price", "market_cap", "volume"))).where(F.col("price").isNotNull())
    last = rows.groupBy(*SERIES, "day").agg(
        F.max(F.struct("observed_ms", "price", "market_cap", "volume")).alias("_last"))
    return last.select(*SERIES, "day", "_last.price", "_last.market_cap", "_last.volume")


def liquidity_summary(price_history: DataFrame) -> DataFrame:
    """Per series: the median share of the market cap that is traded in a day,
    and the mean price move against the day before, for each million traded.

    Both are percentages, and NULL when no day qualifies. A day counts for the
    move only if the calendar day before it has a price, so that gaps don't pass
    for large moves. A window holds at most one row per calendar day.
    """
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    before = F.when((F.datediff("day", F.lag("day").over(by_day)) == 1) & (F.lag("price").over(by_day) != 0),
                    F.lag("price").over(by_day))
    days = daily_points(price_history).withColumn("_before", before)
    volume = F.col("volume")
    turnover = F.when(F.col("market_cap") > 0, volume / F.col("market_cap") * 100)
    impact = F.when((volume > 0) & F.col("_before").isNotNull(),
                    F.abs(F.col("price") / F.col("_before") - 1) * 100 / (volume / 1_000_000))
    return days.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_days"), F.median(turnover).alias("turnover_pct"),
        F.count(impact).alias("n_moves"), F.avg(impact).alias("impact_pct_per_million"))
