"""Learned views checked against brute force and against planted effects.

The series here are synthetic: random walks with planted bad ticks and
common factors, generated for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from quotelake.operators import closes

SCHEMA = ("asset_id string, price_date string, price double, market_cap double, "
          "volume double, vs_currency string, observed_ms bigint")
DAY0 = dt.date(2025, 1, 1)


def _row(asset, day_index, price, ccy="usd", hour=0):
    day = DAY0 + dt.timedelta(days=day_index)
    ms = (day - dt.date(1970, 1, 1)).days * 86_400_000 + hour * 3_600_000
    return (asset, day.isoformat(), price, None, None, ccy, ms)


def test_ewma_matches_recursion_per_day(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for asset in ("p", "q"):
        price, variance = 10.0, None
        rows.append(_row(asset, 0, price))
        for d in range(1, 400):
            new = price * math.exp(rng.gauss(0, 0.05))
            r = (new / price - 1) * 100
            variance = r * r if variance is None else 0.94 * variance + 0.06 * r * r
            expected[(asset, d)] = math.sqrt(variance)
            rows.append(_row(asset, d, new))
            price = new
    out = closes.ewma_volatility(closes.daily_close(spark.createDataFrame(rows, SCHEMA)))
    for r in out.collect():
        d = (r.day - DAY0).days
        assert math.isclose(r.ewma_vol_pct, expected[(r.asset_id, d)], rel_tol=1e-9)


def test_ewma_with_a_fast_decay_has_no_length_limit(spark):
    lam, rng = 0.5, random.Random(9)
    price, variance, rows = 10.0, None, [_row("z", 0, 10.0)]
    for d in range(1, 2000):
        new = price * math.exp(rng.gauss(0, 0.05))
        r = (new / price - 1) * 100
        variance = r * r if variance is None else lam * variance + (1 - lam) * r * r
        rows.append(_row("z", d, new))
        price = new
    daily = closes.daily_close(spark.createDataFrame(rows, SCHEMA))
    got = closes.ewma_volatility(daily, lam).orderBy("day").collect()
    assert len(got) == 1999 and math.isclose(got[-1].ewma_vol_pct, math.sqrt(variance), rel_tol=1e-9)
    with pytest.raises(ValueError):
        closes.ewma_volatility(daily, 1.0)
