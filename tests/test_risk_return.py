"""Hand-made daily closes for the annualised risk and return summary and the
rolling beta against a benchmark asset."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from quotelake.operators import closes

SCHEMA = "asset_id string, vs_currency string, day date, close double, close_ms bigint"


def _row(asset, day, close):
    d = dt.date.fromisoformat(day)
    return (asset, "usd", d, close, 0)


ROWS = [
    _row("updown", "2026-01-01", 100.0), _row("updown", "2026-01-02", 110.0),
    _row("updown", "2026-01-03", 99.0),
    _row("once", "2026-01-01", 10.0), _row("once", "2026-01-02", 11.0),
    # A zero close gives no return for the day after it.
    _row("zero", "2026-01-01", 0.0), _row("zero", "2026-01-02", 5.0),
    _row("zero", "2026-01-03", 10.0),
    # Days that are not consecutive give no return, so no row at all.
    _row("gap", "2026-01-01", 1.0), _row("gap", "2026-01-03", 2.0),
    _row("steady", "2026-01-01", 10.0), _row("steady", "2026-01-02", 20.0),
    _row("steady", "2026-01-03", 40.0),
]

SD = math.sqrt(0.1 ** 2 + 0.1 ** 2)
# asset: days, mean, daily sd, annual return, annual sd, ratio
EXPECTED = {
    "updown": (2, 0.0, SD, 0.0, SD * math.sqrt(365), 0.0),
    "once": (1, 0.1, None, 36.5, None, None),
    "zero": (1, 1.0, None, 365.0, None, None),
    "steady": (2, 1.0, 0.0, 365.0, 0.0, None),
}


def _same(a, b):
    if b is None:
        return a is None
    return a is not None and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_annualised_risk_return_by_hand(spark):
    out = closes.annualised_risk_return(spark.createDataFrame(ROWS, SCHEMA))
    assert out.columns == ["asset_id", "vs_currency", "n_days", "mean_daily_return",
                           "daily_volatility", "annual_return", "annual_volatility",
                           "sharpe_ratio"]
    got = {r.asset_id: tuple(r)[2:] for r in out.collect()}
    assert set(got) == set(EXPECTED)
    for asset, want in EXPECTED.items():
        assert got[asset][0] == want[0], asset
        assert all(_same(a, b) for a, b in zip(got[asset][1:], want[1:])), (asset, got[asset])


def test_rolling_beta_by_hand(spark):
    # The benchmark alternates +10% and -5%; "double" moves twice as much, so
    # its beta is 2 and its correlation 1 on every full frame. "late" starts
    # later, so its frames hold fewer common days.
    moves = [0.1 if i % 2 == 0 else -0.05 for i in range(12)]
    rows, bench, double = [], 100.0, 100.0
    for i in range(13):
        day = (dt.date(2026, 1, 1) + dt.timedelta(days=i)).isoformat()
        rows += [_row("bench", day, bench), _row("double", day, double)]
        if i >= 6:
            rows.append(_row("late", day, double))
        if i < 12:
            bench *= 1 + moves[i]
            double *= 1 + 2 * moves[i]
    out = closes.rolling_beta(spark.createDataFrame(rows, SCHEMA), "bench", n=4, min_days=3)
    got = {(r.asset_id, r.day.day): r for r in out.collect()}
    # Returns start on the second day; three common days first fill on day 4.
    assert sorted(d for a, d in got if a == "double") == list(range(4, 14))
    assert sorted(d for a, d in got if a == "late") == list(range(10, 14))
    for r in got.values():
        assert r.n_days == min(4, r.day.day - (1 if r.asset_id == "double" else 7))
        assert math.isclose(r.beta, 2.0, rel_tol=1e-9)
        assert math.isclose(r.correlation, 1.0, rel_tol=1e-9)


def test_ewma_of_a_very_long_series_follows_the_recursion(spark):
    random.seed(2)
    # Long stretches without any move, and more days than one block holds.
    prices = [100.0]
    for i in range(20_000):
        prices.append(prices[-1] * (1 if 3000 < i < 9000 else random.uniform(0.95, 1.052)))
    days = spark.createDataFrame([("a", "usd", i, p) for i, p in enumerate(prices)],
                                 "asset_id string, vs_currency string, n int, close double")
    found = closes.ewma_volatility(days.withColumn("day", F.date_from_unix_date("n")), 0.94).orderBy("day").collect()
    variance = None
    for row, before, after in zip(found, prices, prices[1:], strict=False):
        r = (after / before - 1) * 100
        variance = r * r if variance is None else 0.94 * variance + 0.06 * r * r
        assert math.isclose(row.ewma_vol_pct, math.sqrt(variance), rel_tol=1e-9, abs_tol=1e-100)
    assert len(found) == 20_000
