"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding ``payloads``,
``market_snapshots``, ``price_history`` and ``watchlist`` as Parquet, and
returns a DataFrame. Queries that write (lakes, stores, catalog tables) keep
their files in a fresh folder under ``spark.checkpoint.dir`` and return what
they stored, read back.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import tables as T
from quotelake.operators import closes, decode, history, landings, liquidity, reconcile
from quotelake.operators import snapshots, staging
from quotelake.plans import jobs, testsets
from quotelake.session import new_run_dir
from quotelake.sources import compaction, versions
from quotelake.streaming import alerts
from quotelake.streaming import jobs as S

# Parameters the queries are defined with.
BENCHMARK_ASSET = "veltacoin"
QUOTE_CURRENCY = "brl"
WATCHLIST_AS_OF = "2026-07-01T00:00:00Z"
CHART_AS_OF = "2026-06-30"
CHART_DAYS = 365
STALE_AFTER_DAYS = 2
DAILY_RUN_HOURS = 24
TOP_PAGE = 4
TOP_MOVERS = 5
EWMA_LAMBDA = 0.94
TEST_SHARE_PERCENT = 5


def _history(spark, folder):
    return T.load(spark, folder, T.PRICE_HISTORY)


def _snapshots(spark, folder):
    return T.load(spark, folder, T.MARKET_SNAPSHOTS)


def _payloads(spark, folder):
    return T.load(spark, folder, T.PAYLOADS)


def _watchlist(spark, folder):
    return T.load(spark, folder, T.WATCHLIST)


# Staging, returns and marts -------------------------------------------------

def stage_market_data(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_snapshots(_snapshots(spark, folder))


def stage_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_history(_history(spark, folder))


# Daily closes ----------------------------------------------------------------

def daily_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    return closes.daily_ohlc(_history(spark, folder))


def forward_fill_daily(spark: SparkSession, folder: str) -> DataFrame:
    return closes.forward_fill_daily(closes.daily_close(_history(spark, folder)))


def history_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return closes.history_gaps(_history(spark, folder))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return closes.series_coverage(_history(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return closes.max_drawdown(closes.daily_close(_history(spark, folder)))


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return closes.ewma_volatility(closes.daily_close(_history(spark, folder)), EWMA_LAMBDA)


def benchmark_beta(spark: SparkSession, folder: str) -> DataFrame:
    return closes.benchmark_beta(closes.daily_close(_history(spark, folder)), BENCHMARK_ASSET)


def annualised_risk_return(spark: SparkSession, folder: str) -> DataFrame:
    return closes.annualised_risk_return(closes.daily_close(_history(spark, folder)))


def cap_weighted_index(spark: SparkSession, folder: str) -> DataFrame:
    return closes.cap_weighted_index(_history(spark, folder))


def rolling_beta_90(spark: SparkSession, folder: str) -> DataFrame:
    return closes.rolling_beta(closes.daily_close(_history(spark, folder)), BENCHMARK_ASSET, 90)


def implied_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    hist = _history(spark, folder).where(F.col("asset_id") == BENCHMARK_ASSET)
    return closes.implied_fx_rates(closes.daily_close(hist), BENCHMARK_ASSET)


def prices_in_home_currency(spark: SparkSession, folder: str) -> DataFrame:
    return closes.home_currency_closes(closes.daily_close(_history(spark, folder)), QUOTE_CURRENCY,
                                       BENCHMARK_ASSET)


def top_movers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return closes.top_movers(closes.daily_close(_history(spark, folder)), TOP_MOVERS)


# History duplicates ----------------------------------------------------------

def dedup_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.dedup_price_history(_history(spark, folder))


def duplicate_history_points(spark: SparkSession, folder: str) -> DataFrame:
    return history.duplicate_history_points(_history(spark, folder))


# Snapshots -------------------------------------------------------------------

def latest_snapshot_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.latest_snapshot_per_asset(_snapshots(spark, folder))


def daily_snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.daily_snapshot_dedup(_snapshots(spark, folder))


def asset_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.asset_dimension(_snapshots(spark, folder))


def market_cap_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.market_cap_rank_changes(_snapshots(spark, folder))


def market_dominance(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.market_dominance(_snapshots(spark, folder))


def top_by_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.top_by_market_cap(_snapshots(spark, folder), TOP_PAGE)


def folder_date_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.folder_date_mismatches(_snapshots(spark, folder))


def approx_distinct_assets_daily(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.approx_distinct_assets_daily(_snapshots(spark, folder))


def snapshot_history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.snapshot_history_reconciliation(_snapshots(spark, folder),
                                                     _history(spark, folder))


def snapshot_24h_change_check(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.snapshot_24h_change_check(_snapshots(spark, folder),
                                               _history(spark, folder))


# Watchlist -------------------------------------------------------------------


# Payloads --------------------------------------------------------------------

def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return decode.quarantine(_payloads(spark, folder))


def snapshot_batch_folders(spark: SparkSession, folder: str) -> DataFrame:
    return decode.snapshot_batches(_payloads(spark, folder))


def chart_alignment_audit(spark: SparkSession, folder: str) -> DataFrame:
    return decode.chart_alignment_audit(_payloads(spark, folder))


def compact_snapshot_lake(spark: SparkSession, folder: str) -> DataFrame:
    return compaction.compact_snapshots(_snapshots(spark, folder), new_run_dir(spark, "compacted-lake"))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return decode.payload_fields(_payloads(spark, folder))


def payload_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    return landings.payload_latency(_payloads(spark, folder), T.load(spark, folder, T.LANDINGS))


def ingest_market_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_run_dir(spark, "snapshot-lake") + "/market_data"
    jobs.ingest_market_snapshots(spark, _payloads(spark, folder), lake)
    return jobs.landed_rows(spark, lake)


def resume_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landing is restartable: a second start after a complete (or stopped)
    run lands only what is missing, here nothing."""
    lake = new_run_dir(spark, "snapshot-lake") + "/market_data"
    payloads = _payloads(spark, folder)
    jobs.ingest_market_snapshots(spark, payloads, lake)
    jobs.ingest_market_snapshots(spark, payloads, lake)
    return jobs.landed_rows(spark, lake)


# Warehouse -------------------------------------------------------------------


def versioned_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value reported for a history point, with the period it held."""
    store = new_run_dir(spark, "history-versions")
    versions.add_reports(spark, _payloads(spark, folder), store)
    return versions.read_versions(spark, store)


def liquidity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return liquidity.liquidity_summary(_history(spark, folder))


# Expected-result SQL -----------------------------------------------------------

_SQL_DIR = Path(__file__).with_name("sql")

# Queries whose result plain SQL states exactly; the text is DuckDB SQL over
# the four tables registered as views under their names.
EXPECTED_SQL = sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def expected_sql(name: str) -> str:
    """DuckDB SQL that states the result of query ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


# Streaming -------------------------------------------------------------------

def stream_ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Markets payloads landed by the continuous job, after it caught up."""
    root = new_run_dir(spark, "stream-landing")
    payloads = S.table_stream(spark, f"{folder}/{T.PAYLOADS}.parquet", S.PAYLOAD_SCHEMA)
    for query in S.start_snapshot_landing(payloads, f"{root}/market_data",
                                          f"{root}/quarantine", f"{root}/checkpoint"):
        S.run_until_caught_up(query)
    return jobs.landed_rows(spark, f"{root}/market_data")


def _history_stream(spark, folder):
    return S.table_stream(spark, f"{folder}/{T.PRICE_HISTORY}.parquet", S.HISTORY_SCHEMA)


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "stream-latest")
    S.run_until_caught_up(S.start_running_table(
        S.latest_prices(_history_stream(spark, folder)), f"{root}/latest", f"{root}/checkpoint"))
    out = spark.read.parquet(f"{root}/latest")
    return out.select("asset_id", "vs_currency", F.col("_latest.observed_ms").alias("latest_ms"),
                      F.col("_latest.price").alias("price"), "n_rows")


def stream_null_price_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "stream-nulls")
    S.run_until_caught_up(S.start_running_table(
        S.null_counts(_history_stream(spark, folder)), f"{root}/counts", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/counts")


def stream_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of the complete days, after the continuous job caught up."""
    root = new_run_dir(spark, "stream-bars")
    S.run_until_caught_up(S.start_daily_bars(_history_stream(spark, folder), f"{root}/bars", f"{root}/checkpoint"))
    return S.complete_bars(spark, f"{root}/bars")


def stream_landing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue responses, after the continuous job consumed both streams."""
    root = new_run_dir(spark, "stream-alerts")
    S.run_until_caught_up(alerts.start_landing_alerts(
        S.table_stream(spark, f"{folder}/{T.PAYLOADS}.parquet", S.PAYLOAD_SCHEMA),
        S.table_stream(spark, f"{folder}/{T.LANDINGS}.parquet", alerts.LANDING_SCHEMA),
        f"{root}/states", f"{root}/checkpoint"))
    return alerts.landing_alerts(spark, f"{root}/states")


# Learned views ---------------------------------------------------------------
