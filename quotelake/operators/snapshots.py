"""Queries over landed market snapshots.

A snapshot row is one asset in one extraction batch. ``extracted_at`` is ISO
text with an offset; it is read as an instant and its UTC day is computed
without the session time zone. Picking "the latest row" is a ``max`` over a
struct whose fields are the tie-break order, which Spark aggregates map-side,
so a busy asset never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.casts import instant
from quotelake.functions.timeparts import utc_day


def _with_instant(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("_ts", instant("extracted_at"))


def latest_snapshot_per_asset(snapshots: DataFrame) -> DataFrame:
    """The most recent snapshot of every asset in every quote currency.

    Ties on the instant go to the larger ``source_file``, then the larger
    ``current_price`` (NULL loses). Values come from the chosen row as they are.
    """
    pick = F.max(F.struct("_ts", "source_file", "current_price", "market_cap",
                          "total_volume", "price_change_percentage_24h"))
    agg = (_with_instant(snapshots)
           .groupBy("id", F.lower("vs_currency").alias("vs_currency"))
           .agg(pick.alias("_p")))
    return agg.select("id", "vs_currency", F.col("_p._ts").alias("extracted_at"),
                      *[F.col(f"_p.{c}").alias(c) for c in
                        ("current_price", "market_cap", "total_volume",
                         "price_change_percentage_24h")])


def daily_snapshot_dedup(snapshots: DataFrame) -> DataFrame:
    """One snapshot per asset, currency and UTC day: the day's last extraction.

    ``n_batches`` counts the distinct extraction instants of that asset,
    currency and day, so a same-day rerun gives 2 and a copied file adds
    nothing.
    """
    rows = _with_instant(snapshots).withColumn("snapshot_date", utc_day("_ts"))
    pick = F.max(F.struct("_ts", "source_file", "current_price", "market_cap", "total_volume"))
    agg = (rows.groupBy("id", F.lower("vs_currency").alias("vs_currency"), "snapshot_date")
           .agg(pick.alias("_p"), F.countDistinct("_ts").alias("n_batches")))
    return agg.select("id", "vs_currency", "snapshot_date",
                      F.col("_p._ts").alias("extracted_at"),
                      F.col("_p.current_price").alias("current_price"),
                      F.col("_p.market_cap").alias("market_cap"),
                      F.col("_p.total_volume").alias("total_volume"), "n_batches")


def market_cap_rank_changes(snapshots: DataFrame) -> DataFrame:
    """Day-over-day movement of each asset's market-cap rank per currency.

    Each asset, currency and UTC day is represented by the day's last
    extraction (ties as in :func:`daily_snapshot_dedup`, then the larger
    rank). ``previous_rank`` is the rank on the asset's previous snapshot day,
    however far back, ``days_since_previous`` the days between the two and
    ``rank_change`` = previous_rank - market_cap_rank, so climbing the ranking
    is positive. Rows whose stamp cannot be read as an instant have no day and
    are left out. The per-asset window holds one row per calendar day.
    """
    rows = (_with_instant(snapshots).where(F.col("_ts").isNotNull())
            .withColumn("snapshot_date", utc_day("_ts")))
    pick = F.max(F.struct("_ts", "source_file", "current_price", "market_cap", "total_volume",
                          "market_cap_rank"))
    daily = (rows.groupBy("id", F.lower("vs_currency").alias("vs_currency"), "snapshot_date")
             .agg(pick.alias("_p"))
             .select("id", "vs_currency", "snapshot_date",
                     F.col("_p.market_cap_rank").alias("market_cap_rank")))
    w = Window.partitionBy("id", "vs_currency").orderBy("snapshot_date")
    prev_rank, prev_day = F.lag("market_cap_rank").over(w), F.lag("snapshot_date").over(w)
    lagged = daily.withColumn("previous_rank", prev_rank).withColumn("_pd", prev_day)
    return lagged.select(
        "id", "vs_currency", "snapshot_date", "market_cap_rank", "previous_rank",
        (F.col("previous_rank") - F.col("market_cap_rank")).alias("rank_change"),
        F.datediff("snapshot_date", "_pd").alias("days_since_previous"))


def asset_dimension(snapshots: DataFrame) -> DataFrame:
    """One descriptive row per asset id: latest ticker and name (ties to the
    larger source file, then the larger name), first and last extraction,
    number of quote currencies and rows."""
    rows = _with_instant(snapshots)
    agg = rows.groupBy("id").agg(
        F.max(F.struct("_ts", "source_file", "name", "symbol")).alias("_p"),
        F.min("_ts").alias("first_seen"), F.max("_ts").alias("last_seen"),
        F.countDistinct(F.lower("vs_currency")).alias("n_currencies"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.select("id", F.col("_p.symbol").alias("symbol"), F.col("_p.name").alias("name"),
                      "first_seen", "last_seen", "n_currencies", "n_rows")


def market_dominance(snapshots: DataFrame) -> DataFrame:
    """Each asset's share of its batch's total market cap, in percent.

    A batch is the rows sharing ``extracted_at`` text and ``vs_currency``;
    identical rows count once. Totals are a grouped sum joined back by batch.
    """
    rows = snapshots.distinct()
    batch = ["extracted_at", "vs_currency"]
    totals = rows.groupBy(*batch).agg(F.sum("market_cap").alias("_total"))
    joined = rows.join(totals, on=batch, how="inner")
    share = F.when(F.col("_total") != 0, F.col("market_cap") / F.col("_total") * 100)
    return joined.select(*batch, "id", "market_cap", share.cast("double").alias("share_pct"))


def top_by_market_cap(snapshots: DataFrame, n: int = 4) -> DataFrame:
    """The first ``n`` assets of each batch by market cap (NULLs last), ties
    by id, then by the larger price. Identical rows count once."""
    rows = snapshots.distinct()
    rank = F.row_number().over(Window.partitionBy("extracted_at", "vs_currency").orderBy(
        F.col("market_cap").desc_nulls_last(), F.col("id").asc(),
        F.col("current_price").desc_nulls_last()))
    ranked = rows.withColumn("rank", rank).where(F.col("rank") <= n)
    return ranked.select("extracted_at", "vs_currency", F.col("rank").cast("int").alias("rank"),
                         "id", "market_cap", "current_price")


_FOLDER = r"year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})(/|$)"


def folder_date(path_col: str = "source_file"):
    """The date named by the year=/month=/day= segments of a lake path, or
    NULL when the path lacks them."""
    parts = [F.regexp_extract(path_col, _FOLDER, i) for i in (1, 2, 3)]
    text = F.concat_ws("-", *parts)
    return F.when(F.col(path_col).rlike(_FOLDER), F.try_to_date(text, "yyyy-MM-dd"))


def folder_date_mismatches(snapshots: DataFrame) -> DataFrame:
    """Landed rows whose day folder disagrees with the UTC day of their own
    extraction stamp, including rows whose path has no day folder."""
    rows = snapshots.select("source_file", "extracted_at", "id", "vs_currency",
                            folder_date().alias("folder_date"),
                            utc_day(instant("extracted_at")).alias("stamp_date"))
    return rows.where(~F.col("folder_date").eqNullSafe(F.col("stamp_date"))
                      | F.col("folder_date").isNull())


def approx_distinct_assets_daily(snapshots: DataFrame, lg_k: int = 14) -> DataFrame:
    """Rows and an approximate count of distinct asset ids per UTC day and
    currency. The sketches merge map-side, count small groups exactly and hold
    at most 2**``lg_k`` buckets."""
    rows = _with_instant(snapshots).withColumn("day", utc_day("_ts"))
    return rows.groupBy("day", F.lower("vs_currency").alias("vs_currency")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(lg_k))).cast("double").alias("approx_assets"))
