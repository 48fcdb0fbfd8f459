"""Streaming jobs end where the batch jobs end, across restarts and splits."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quotelake import tables as T
from quotelake.operators import closes
from quotelake.plans import jobs, queries
from quotelake.streaming import jobs as S


def _split(spark, df, folder, parts, name):
    """Write ``df`` as several files so a stream sees several micro-batches."""
    salted = df.withColumn("_part", (F.abs(F.hash(*df.columns)) % parts))
    for i in range(parts):
        salted.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_stream_landing_survives_restart_and_repeats(spark, sf001, scratch):
    payloads = T.load(spark, sf001, T.PAYLOADS)
    # Each payload is delivered twice, in different files.
    src = os.path.join(scratch, "src")
    doubled = payloads.unionByName(payloads)
    folders = _split(spark, doubled, src, 3, "payloads")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    lake, quarantine, ckpt = (os.path.join(scratch, n) for n in ("lake", "bad", "ckpt"))
    for i, folder in enumerate(folders):
        # Files arrive one at a time; the query is restarted for each.
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(inbox, f"{i}-{f}"))
        stream = S.read_stream(spark, inbox, S.PAYLOAD_SCHEMA, "*.parquet", files_per_batch=1)
        for q in S.start_snapshot_landing(stream, lake, quarantine, ckpt):
            S.run_until_caught_up(q)
    batch_lake = os.path.join(scratch, "batch")
    jobs.ingest_market_snapshots(spark, payloads, batch_lake)
    assert _rows(jobs.landed_rows(spark, lake)) == _rows(jobs.landed_rows(spark, batch_lake))
    bad = spark.read.parquet(quarantine)
    assert bad.select("payload_id").distinct().count() == bad.count()
    assert bad.where(F.col("endpoint") != "markets").count() == 0


def test_running_aggregates_match_batch(spark, sf001):
    hist = T.load(spark, sf001, T.PRICE_HISTORY)
    latest = {(r.asset_id, r.vs_currency): r for r in
              queries.stream_latest_prices(spark, sf001).collect()}
    priced = hist.where(F.col("price").isNotNull()).groupBy(
        "asset_id", F.lower("vs_currency").alias("vs_currency")).agg(
        F.max(F.struct("observed_ms", "price")).alias("m"))
    for r in priced.collect():
        got = latest[(r.asset_id, r.vs_currency)]
        assert (got.latest_ms, got.price) == (r.m.observed_ms, r.m.price)
    counts = queries.stream_null_price_counts(spark, sf001)
    want = hist.groupBy("asset_id", F.lower("vs_currency").alias("vs_currency")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("price").isNull().cast("long")).alias("n_null_price"),
        F.sum(F.col("market_cap").isNull().cast("long")).alias("n_null_market_cap"),
        F.sum(F.col("volume").isNull().cast("long")).alias("n_null_volume"),
        F.sum((F.col("price") == 0).cast("long")).alias("n_zero_price"))
    assert _rows(counts) == _rows(want.select(*counts.columns))


def test_streamed_daily_bars_match_batch_bars_for_closed_days(spark, sf001):
    bars = queries.stream_daily_close(spark, sf001)
    batch = closes.daily_ohlc(T.load(spark, sf001, T.PRICE_HISTORY))
    assert bars.count() > 0
    joined = bars.join(batch, ["asset_id", "vs_currency", "price_date"], "left_anti")
    assert joined.count() == 0
    common = bars.join(batch.select("asset_id", "vs_currency", "price_date"),
                       ["asset_id", "vs_currency", "price_date"])
    assert _rows(common.select(*batch.columns)) == _rows(
        batch.join(bars.select("asset_id", "vs_currency", "price_date"),
                   ["asset_id", "vs_currency", "price_date"]).select(*batch.columns))


def test_bars_do_not_depend_on_batches_or_late_points(spark, sf0001, scratch):
    history = spark.read.parquet(f"{sf0001}/price_history.parquet")
    # The oldest points come last, months late.
    parts = [history.where("observed_ms >= 1767225600000 and price > 1"), history.where("observed_ms >= 1767225600000 and not price > 1"),
             history.where("observed_ms >= 1767225600000 and price is null"), history.where("observed_ms < 1767225600000")]
    S.merge_bars(history, 0, f"{scratch}/one")
    for number, part in enumerate(parts):
        S.merge_bars(part, number, f"{scratch}/four")
        # A batch that comes again after a failure adds nothing.
        S.merge_bars(part, number, f"{scratch}/four")
    once, split = (S.complete_bars(spark, f"{scratch}/{name}") for name in ("one", "four"))
    assert once.count() > 100 and _rows(once) == _rows(split)
    assert S.complete_bars(spark, f"{scratch}/none").count() == 0
