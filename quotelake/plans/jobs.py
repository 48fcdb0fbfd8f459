"""End-to-end jobs: landing, backfill, merge, reload, refresh and the daily run.

Each job takes DataFrames of landed input plus the storage locations it
writes, so the same code runs on any cluster and any storage.

Order of the daily flow: snapshots are landed into the lake, both raw tables
are rebuilt from their inputs, staging views are published over them, the
returns table is stored once and both marts are built from it, and only then
are the seven checks run. A failing check is reported; it does not roll back
what was published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.casts import instant
from quotelake.functions.timeparts import utc_day
from quotelake.operators import decode, quality
from quotelake.operators.returns import (daily_prices_from_returns, returns_of_staged,
                                         volatility_summary)
from quotelake.operators.staging import history_view_sql, snapshot_view_sql
from quotelake.sources import lake as L
from quotelake.session import write_parallelism
from quotelake.sources.warehouse import Warehouse


@dataclass
class LandingResult:
    """Rows written by one landing run, and per landed batch (payload) its
    day folder keys and rows written."""
    rows_written: int
    batches: DataFrame


def ingest_market_snapshots(spark: SparkSession, payloads: DataFrame, lake: str) -> LandingResult:
    """Validate, decode and append markets payloads to the snapshot lake.

    Payloads already in the lake are skipped, so the job can be stopped and
    restarted, or rerun, without landing anything twice.
    """
    written, batches = L.land_new_snapshots(
        spark, decode.decode_markets(L.not_landed(payloads, lake)), lake)
    return LandingResult(written, batches)


def backfill_price_history(payloads: DataFrame, store: str) -> int:
    """Decode every valid chart payload and replace the stored history with
    the result; returns the rows written."""
    return L.replace_history(decode.decode_history(payloads), store)


def merge_price_history(spark: SparkSession, payloads: DataFrame, store: str) -> int:
    """Upsert the points decoded from chart payloads into the history store."""
    return L.merge_into_store(spark, decode.chart_points(payloads), store)


RAW_SNAPSHOTS = "raw_snapshots"
RAW_HISTORY = "raw_history"
SNAPSHOT_DAY = "extracted_day"


def reload_raw_tables(spark: SparkSession, snapshots: DataFrame, history: DataFrame,
                      wh: Warehouse) -> DataFrame:
    """Rebuild both raw tables from the lake's full contents.

    Snapshots are partitioned by the UTC day of their stamp and history by
    ``price_date``; within a day rows are range-partitioned and sorted by
    asset, so files carry tight min/max statistics on the asset id. Every
    input row is kept. Returns one row per target with its row count.
    """
    snap = (snapshots.withColumn(SNAPSHOT_DAY, utc_day(instant("extracted_at")))
            .repartitionByRange(write_parallelism(spark, snapshots.count()), SNAPSHOT_DAY, "id")
            .sortWithinPartitions(SNAPSHOT_DAY, "id"))
    hist = (history.repartitionByRange(write_parallelism(spark, history.count()), "price_date",
                                       "asset_id", "observed_ms")
            .sortWithinPartitions("price_date", "asset_id", "observed_ms"))
    n_snap = wh.publish_table(snap, wh.raw(RAW_SNAPSHOTS), partition_by=[SNAPSHOT_DAY])
    n_hist = wh.publish_table(hist, wh.raw(RAW_HISTORY), partition_by=["price_date"])
    return spark.createDataFrame([(RAW_SNAPSHOTS, n_snap), (RAW_HISTORY, n_hist)],
                                 "target string, n_rows bigint")


def publish_models(spark: SparkSession, wh: Warehouse) -> dict[str, str]:
    """Publish the staging views, the returns table and both marts over the
    raw tables; returns the qualified name of each model."""
    names = {m: wh.analytics(m) for m in
             ("snapshots", "history", "returns", "daily_prices", "volatility")}
    wh.publish_view(names["snapshots"], snapshot_view_sql(wh.raw(RAW_SNAPSHOTS)))
    wh.publish_view(names["history"], history_view_sql(wh.raw(RAW_HISTORY)))
    wh.publish_table(returns_of_staged(spark.table(names["history"])), names["returns"])
    stored = spark.table(names["returns"])
    wh.publish_table(daily_prices_from_returns(stored), names["daily_prices"])
    wh.publish_table(volatility_summary(stored), names["volatility"])
    return names


def refresh_warehouse(spark: SparkSession, snapshots: DataFrame, history: DataFrame,
                      wh: Warehouse) -> DataFrame:
    """Reload both raw tables, rebuild staging, returns and marts, run the
    seven checks after publishing and return their report (also stored as
    the ``quality_report`` table)."""
    reload_raw_tables(spark, snapshots, history, wh)
    names = publish_models(spark, wh)
    report = quality.run_checks({m: spark.table(names[m])
                                 for m in ("snapshots", "daily_prices", "volatility")})
    report_name = wh.analytics("quality_report")
    wh.publish_table(report, report_name)
    return spark.table(report_name)


def daily_run(spark: SparkSession, payloads: DataFrame, snapshots: DataFrame,
              history: DataFrame, lake: str, wh: Warehouse) -> DataFrame:
    """The scheduled run: land markets payloads next to the snapshots already
    in the lake, then refresh the warehouse and return the check report.

    History marts are rebuilt from ``history`` only; chart payloads are not
    read (they reach the marts through the backfill). A new lake is first
    filled with ``snapshots``. Rerunning lands nothing new.
    """
    if L.read_lake(spark, lake) is None:
        L.seed_snapshot_lake(snapshots, lake)
    L.land_new_snapshots(
        spark, decode.decode_markets(L.not_landed(payloads, lake)), lake)
    return refresh_warehouse(spark, L.read_lake(spark, lake), history, wh)


def landed_rows(spark: SparkSession, lake: str) -> DataFrame:
    """Rows landed from payloads, with the columns decoding produces."""
    rows = L.read_lake(spark, lake)
    if rows is None:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return rows.where(F.col("payload_id").isNotNull()).select(*decode.LANDED_COLUMNS)


LANDED_SCHEMA = ("payload_id bigint, id string, symbol string, name string, "
                 "current_price double, market_cap double, total_volume double, "
                 "price_change_percentage_24h double, extracted_at string, "
                 "vs_currency string, raw_json string, year string, month string, day string")
