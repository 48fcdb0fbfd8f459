"""Validation, decoding, landing and history storage of API responses.

All bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quotelake.operators import decode, snapshots
from quotelake.plans import jobs

SCHEMA = ("payload_id bigint, endpoint string, asset_id string, vs_currency string, days int, "
          "fetched_at timestamp, body string")
UTC = dt.timezone.utc

CHART = ('{"prices": [[1767225600000, 100], [1767311999999, 101.5], [1767312000000, 110], '
         '[1767312000000, 111]], "market_caps": [[1767225600000, 1000], [1767225600000, 1001], '
         '[1767312000001, 1100]], "total_volumes": [[1767225600000, 5], [1767225600000, null], '
         '[1767312000000, 7], [1767398400000, 9]]}')
MARKETS = ('[{"id": "beta", "symbol": "bet", "name": "Beta", "current_price": 2.5, '
           '"market_cap": 500, "total_volume": 40, "price_change_percentage_24h": null, '
           '"extra": {"a": 1}}, {"id": "alpha", "symbol": "alp", "name": "Alpha", '
           '"current_price": 350000, "market_cap": 7000000000000, "total_volume": 90, '
           '"price_change_percentage_24h": -1.25}, {"id": "gamma", "symbol": "gam", '
           '"name": "Gamma", "current_price": null, "market_cap": null, "total_volume": 0, '
           '"price_change_percentage_24h": 0}]')
FETCHED = dt.datetime(2026, 1, 2, 0, 30, 0, 123456, tzinfo=UTC)


def payloads(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def chart(pid, body, asset="a", fetched=FETCHED):
    return (pid, "market_chart", asset, "brl", 365, fetched, body)


def markets(pid, body, fetched=FETCHED):
    return (pid, "markets", None, "brl", None, fetched, body)


def test_chart_alignment(spark):
    out = decode.decode_history(payloads(spark, [chart(1, CHART), chart(1, CHART)])).collect()
    got = sorted((r.observed_ms, r.price_date, r.price, r.market_cap, r.volume) for r in out)
    assert got == [
        (1767225600000, "2026-01-01", 100.0, 1001.0, None),
        (1767311999999, "2026-01-01", 101.5, None, None),
        (1767312000000, "2026-01-02", 110.0, None, 7.0),
        (1767312000000, "2026-01-02", 111.0, None, 7.0),
    ]


def test_chart_audit_counts(spark):
    empty = '{"prices": [], "market_caps": [], "total_volumes": []}'
    out = {r.payload_id: r for r in decode.chart_alignment_audit(
        payloads(spark, [chart(1, CHART), chart(2, empty)])).collect()}
    one = out[1]
    assert (one.n_prices, one.n_cap_matched, one.n_vol_matched) == (4, 1, 3)
    assert (one.n_cap_orphans, one.n_vol_orphans, one.n_repeated_side) == (1, 1, 2)
    assert out[2].n_prices == 0 and out[2].n_repeated_side == 0


def test_quarantine_reasons(spark):
    rows = [
        chart(1, '{"prices": [[1, 2]], "market_caps": [], '),
        chart(2, '{"status": {"error_code": 429, "error_message": "quota"}}'),
        chart(3, '{"prices": [[1, 2]], "total_volumes": []}'),
        chart(4, '{"prices": [[1, 2, 3]], "market_caps": [], "total_volumes": []}'),
        chart(5, '{"prices": [], "market_caps": [], "total_volumes": []}'),
        markets(6, "[1, 2]"),
        markets(7, "[]"),
        markets(8, '{"status": {"error_code": 429}}'),
        markets(9, MARKETS),
    ]
    got = {r.payload_id: r.reason for r in decode.quarantine(payloads(spark, rows)).collect()}
    assert got == {1: "unparsable", 2: "error_response", 3: "missing_list", 4: "wrong_shape",
                   6: "wrong_shape", 8: "error_response"}


def test_top_two_by_market_cap(spark):
    rows = decode.decode_markets(payloads(spark, [markets(1, MARKETS)])).withColumn(
        "source_file", F.lit("f"))
    top = snapshots.top_by_market_cap(rows, 2).orderBy("rank").collect()
    assert [r.id for r in top] == ["alpha", "beta"]


def test_landing_is_idempotent_and_appends(spark, scratch):
    lake = os.path.join(scratch, "market_data")
    later = FETCHED + dt.timedelta(hours=5)
    first = payloads(spark, [markets(1, MARKETS)])
    both = payloads(spark, [markets(1, MARKETS), markets(2, MARKETS, later), markets(2, MARKETS,
                                                                                     later)])
    assert jobs.ingest_market_snapshots(spark, first, lake).rows_written == 3
    second = jobs.ingest_market_snapshots(spark, both, lake)
    assert second.rows_written == 3
    assert [(r.payload_id, r.day, r.rows_written) for r in second.batches.collect()] == [
        (2, "02", 3)]
    assert jobs.ingest_market_snapshots(spark, both, lake).rows_written == 0
    landed = jobs.landed_rows(spark, lake)
    assert landed.count() == 6
    assert os.listdir(lake) == ["year=2026"] or sorted(os.listdir(lake))[-1] == "year=2026"
    days = {(r.year, r.month, r.day) for r in landed.collect()}
    assert days == {("2026", "01", "02")}


def test_restart_after_a_stopped_run_lands_everything_once(spark, scratch):
    lake = os.path.join(scratch, "market_data")
    later = FETCHED + dt.timedelta(hours=5)
    every = payloads(spark, [markets(1, MARKETS), markets(2, MARKETS, later), markets(3, "[]")])
    # A stopped run: one payload landed, and uncommitted task output left in
    # the job's temporary folder (made up for the test).
    jobs.ingest_market_snapshots(spark, payloads(spark, [markets(1, MARKETS)]), lake)
    leftover = os.path.join(lake, "_temporary", "0", "task_0", "year=2026", "month=01",
                            "day=02")
    decode.decode_markets(payloads(spark, [markets(2, MARKETS, later)])).drop(
        "year", "month", "day").coalesce(1).write.parquet(leftover)
    jobs.ingest_market_snapshots(spark, every, lake)
    landed = jobs.landed_rows(spark, lake)
    assert landed.count() == 6
    assert landed.groupBy("payload_id").count().where("count <> 3").count() == 0
