"""Hand-made series with known returns, moving averages and summaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

# asset, day, hour, price, expected return_pct, expected moving_avg_7
GOLDEN = [
    ("alpha", "2026-01-01", 0, 100, None, "100"),
    ("alpha", "2026-01-02", 0, 110, "10", "105"),
    ("alpha", "2026-01-03", 0, 99, "-10", "103"),
    ("alpha", "2026-01-04", 0, 99, "0", "102"),
    ("alpha", "2026-01-05", 0, 132, "33.3333333", "108"),
    ("alpha", "2026-01-06", 0, 120, "-9.0909091", "110"),
    ("alpha", "2026-01-07", 0, 150, "25", "115.714285714"),
    ("alpha", "2026-01-08", 0, 75, "-50", "112.142857143"),
    ("alpha", "2026-01-09", 0, 100, "33.3333333", "110.714285714"),
    ("zero", "2026-01-01", 0, 10, None, "10"),
    ("zero", "2026-01-02", 0, 0, "-100", "5"),
    ("zero", "2026-01-03", 0, 5, None, "5"),
    ("hole", "2026-01-01", 0, 10, None, "10"),
    ("hole", "2026-01-02", 0, None, None, "10"),
    ("hole", "2026-01-03", 0, 12, None, "11"),
    ("hole", "2026-01-04", 0, 15, "25", "12.333333333"),
    ("solo", "2026-01-01", 0, 42, None, "42"),
    ("gap", "2026-01-01", 0, 3, None, "3"),
    ("gap", "2026-01-20", 0, 4, "33.3333333", "3.5"),
    ("tie", "2026-01-01", 0, 10, None, "10"),
    ("tie", "2026-01-02", 0, 20, "100", "15"),
    ("tie", "2026-01-02", 9, 30, "50", "20"),
    ("dust", "2026-01-01", 0, 0.0000000004, None, "0"),
    ("dust", "2026-01-02", 0, 0.0000000005, None, "0.000000001"),
    ("dust", "2026-01-03", 0, 0.000000002, "100", "0.000000001"),
]

SUMMARY = {
    "alpha": (9, "4.071969688", 28.023509, "75", "150"),
    "zero": (3, "-100", None, "0", "10"),
    "hole": (4, "25", None, "10", "15"),
    "solo": (1, None, None, "42", "42"),
    "gap": (2, "33.3333333", None, "3", "4"),
    "tie": (3, "75", 35.355339, "10", "30"),
    "dust": (3, "100", None, "0", "0.000000002"),
}

SCHEMA = ("asset_id string, price_date string, price double, market_cap double, "
          "volume double, vs_currency string, observed_ms bigint")


def _ms(day: str, hour: int) -> int:
    d = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp() * 1000) + hour * 3_600_000


def golden_history(spark):
    rows = [(a, d, None if p is None else float(p), None, None, "BRL", _ms(d, h))
            for a, d, h, p, _, _ in GOLDEN]
    return spark.createDataFrame(rows, SCHEMA)


def _dec(text):
    return None if text is None else Decimal(text)


def test_shortest_text_staging(spark):
    from quotelake.operators.staging import stage_history
    df = spark.createDataFrame([("x", "2026-01-01", 7.216207249234899e16, 1234567890123.45,
                                 0.30000000000000004, "usd", 1)], SCHEMA)
    row = stage_history(df).first()
    assert row.price == Decimal("72162072492349000.000000000")
    assert row.market_cap == Decimal("1234567890123.450000000")
    assert row.volume == Decimal("0.300000000")


def test_asset_selection_and_trailing_days(spark):
    from quotelake.operators.staging import select_assets, trailing_days
    hist = golden_history(spark)
    assert select_assets(hist, ["alpha", "zero"], "brl").count() == 12
    ids = spark.createDataFrame([("alpha",), ("alpha",)], "asset_id string")
    assert select_assets(hist, ids).count() == 9
    dated = hist.withColumn("price_date", F.col("price_date").cast("date"))
    assert trailing_days(dated, "2026-01-09", 3).where("asset_id = 'alpha'").count() == 4
