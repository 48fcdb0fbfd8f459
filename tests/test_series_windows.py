"""Chunked row-frame windows equal the plain per-series window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators.series import attach_per_key, chunked_frame, drop_halo

KEYS = ["asset_id", "vs_currency"]
ORDER = ["day", "ms", "v"]


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    # One hot series (many points a day, repeated instants, NULL values),
    # a few sparse ones and a one-row series.
    for i in range(3000):
        day = rng.randrange(0, 40)
        ms = day * 86_400_000 + rng.randrange(0, 86_400_000, 60_000)
        v = None if rng.random() < 0.05 else round(rng.uniform(1, 100), 3)
        rows.append(("hot", "usd", day, ms, v))
    for asset in ("a", "b", "c"):
        for day in rng.sample(range(0, 300), 50):
            rows.append((asset, "eur", day, day * 86_400_000, float(rng.randrange(1, 9))))
    rows.append(("single", "usd", 5, 5 * 86_400_000, 3.0))
    return rows


@pytest.mark.parametrize("target_rows", [1, 7, 50, 1_000_000])
@pytest.mark.parametrize("halo", [1, 6, 29])
def test_chunked_window_matches_plain_window(spark, target_rows, halo):
    base = (spark.createDataFrame(_rows(halo + target_rows),
                                  "asset_id string, vs_currency string, d int, ms long, v double")
            .withColumn("day", F.date_add(F.lit("2026-01-01").cast("date"), F.col("d")))
            .drop("d"))
    plain_w = Window.partitionBy(*KEYS).orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])

    def features(w):
        frame = w.rowsBetween(-halo, 0)
        return [F.lag("v", halo).over(w).alias("lagged"),
                F.sum("v").over(frame).alias("s"), F.count("v").over(frame).alias("n"),
                F.max("v").over(frame).alias("mx")]

    want = base.select(*KEYS, *ORDER, *features(plain_w))
    framed, w = chunked_frame(base, KEYS, ORDER, "day", "ms", halo, target_rows=target_rows)
    got = drop_halo(framed.select(*KEYS, *ORDER, "_chunk", "_halo", *features(w)))
    assert got.count() == base.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


@pytest.mark.parametrize("limit", [0, 2_000_000])
def test_per_key_join_broadcasts_only_under_the_limit(spark, limit):
    from quotelake.operators.series import attach_per_key
    big = spark.range(2000).select((F.col("id") % 3).cast("string").alias("k"), "id")
    small = spark.createDataFrame([("0", 10), ("1", 11), ("2", 12)], "k string, v int")
    joined = attach_per_key(big, small, ["k"], broadcast_limit=limit)
    assert joined.count() == 2000
    assert joined.groupBy("k").agg(F.max("v")).count() == 3
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert ("broadcast" in plan.lower()) == (limit > 0)


def test_many_keys_are_not_broadcast(spark):
    rows = spark.range(100).selectExpr("id % 10 as k", "id")
    per_key = spark.range(10).selectExpr("id as k", "id * 2 as twice")
    for limit, kind in ((9, "SortMergeJoin"), (10, "BroadcastHashJoin")):
        joined = attach_per_key(rows, per_key, ["k"], limit)
        assert joined.where("twice = 2 * k").count() == 100
        assert kind in joined._jdf.queryExecution().executedPlan().toString()
