"""Versions of history points, previews of mart changes, landing alerts and test datasets."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from quotelake.plans import queries, testsets
from quotelake.sources import versions
from quotelake.streaming import alerts
from quotelake.streaming import jobs as S

DAY = 1_735_689_600_000  # 2025-01-01
PAYLOADS = S.PAYLOAD_SCHEMA


def charts(spark, *fetched):
    """Chart responses from (payload id, second of the fetch, prices)."""
    rows = [(number, "market_chart", "a", "USD", 1, dt.datetime.fromtimestamp(second, dt.timezone.utc),
             json.dumps({"prices": [[DAY, p] for p in prices], "market_caps": [], "total_volumes": []}))
            for number, second, prices in fetched]
    return spark.createDataFrame(rows, PAYLOADS)


def periods(spark, store):
    rows = versions.read_versions(spark, store).select("price", F.unix_seconds("valid_from").alias("a"),
                                                       F.unix_seconds("valid_to").alias("b")).collect()
    return sorted((r.a, r.b, r.price) for r in rows)


def test_late_landings_close_or_withdraw_alerts(spark, scratch):
    fetched = [(n, "markets", None, "usd", None, dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc), "") for n in range(1, 5)]
    later = fetched[0][5] + dt.timedelta(hours=2)
    steps = [  # Landings: id, response, hours after the fetch (None: failed).
        (fetched[:3], [(1, 1, 0), (2, 2, None), (3, 9, 0), (4, 4, 3)], {2: (1, False), 3: (0, False)}),
        (fetched[3:] + fetched[:1], [(5, 2, 1), (6, 3, 5)], {3: (0, True), 4: (0, True)}),
    ]
    os.makedirs(f"{scratch}/p")
    os.makedirs(f"{scratch}/l")
    for payloads, landings, expected in steps:
        spark.createDataFrame(payloads, PAYLOADS).write.mode("append").parquet(f"{scratch}/p")
        spark.createDataFrame([(i, p, h if h is None else fetched[0][5] + dt.timedelta(hours=h)) for i, p, h in landings],
                              alerts.LANDING_SCHEMA).write.mode("append").parquet(f"{scratch}/l")
        S.run_until_caught_up(alerts.start_landing_alerts(
            S.table_stream(spark, f"{scratch}/p", PAYLOADS), S.table_stream(spark, f"{scratch}/l", alerts.LANDING_SCHEMA),
            f"{scratch}/states", f"{scratch}/checkpoint"))
        found = alerts.landing_alerts(spark, f"{scratch}/states").collect()
        assert {r.payload_id: (r.n_failed, r.landed_at is not None) for r in found} == expected
        assert len(found) == len(expected)
        assert alerts.landing_alerts(spark, f"{scratch}/states", later).count() == len(expected)
        assert alerts.landing_alerts(spark, f"{scratch}/states", fetched[0][5]).count() == 0


def test_drawn_assets_keep_all_their_rows(spark, sf0001, scratch):
    source = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in testsets.PARTS}
    drawn = testsets.build_test_dataset(spark, source, f"{scratch}/small", 20).collect()
    ids = {r.asset_id for r in drawn}
    every = {r[0] for r in source["price_history"].select("asset_id").union(source["market_snapshots"].select("id")).collect()}
    assert len(ids) == len(drawn) == -(-len(every) // 5) and ids <= every
    small = spark.read.parquet(f"{scratch}/small/price_history.parquet")
    whole = source["price_history"].where(F.col("asset_id").isin(ids))
    assert small.columns == whole.columns
    assert small.exceptAll(whole).count() == whole.exceptAll(small).count() == 0
    assert sum(r.n_history_rows for r in drawn) == whole.count()
    entries = source["watchlist"].where(F.lower(F.trim("asset_id")).isin(ids)).count()
    assert sum(r.n_watchlist_rows for r in drawn) == entries
    turned = testsets.draw_assets(source["price_history"].orderBy(F.rand()), source["market_snapshots"], 20)
    assert {r.asset_id for r in turned.collect()} == ids
