"""Large values, stopped writes and folder tables."""

from __future__ import annotations

import os
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from quotelake.functions.casts import strict_decimal
from quotelake.plans import queries


def test_doubles_are_staged_by_their_shortest_text(spark):
    random.seed(5)
    values = [float(f"{random.uniform(-1, 1) * 10.0**random.randint(-8, 25):.{random.randint(1, 15)}g}") for _ in range(3000)]
    values += [72162072492349000.0, 2e-3, 1e23, 0.0, 5e-10, 4.9e-324, 123456789012345.6, 9007199254740993.0]
    found = spark.createDataFrame([(v,) for v in values], "v double").select("v", strict_decimal("v").alias("d"))
    for r in found.collect():
        assert r.d == Decimal(repr(r.v)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP, context=Context(prec=60)), r


def test_streams_read_folder_tables(spark, sf0001, scratch):
    folder = os.path.join(scratch, "tables")
    for name in ("price_history", "payloads"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(
            f"{folder}/{name}.parquet")
    for query in (queries.stream_latest_prices, queries.stream_ingest_snapshots):
        assert sorted(map(str, query(spark, folder).collect())) == sorted(
            map(str, query(spark, sf0001).collect()))
