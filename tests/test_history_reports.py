"""Reports on the history, worked out by hand on a few made-up rows."""

from __future__ import annotations

import datetime as dt

from quotelake.operators import closes, history, landings

DAY_MS = 86_400_000
HISTORY = ("asset_id string, price_date string, price double, market_cap double, volume double, "
           "vs_currency string, observed_ms bigint")


def _point(asset, day, price, currency, cap=None, at=0):
    ms = (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * DAY_MS + at
    return asset, day, price, cap, None, currency, ms


def _day(text):
    return dt.date.fromisoformat(text)


def test_home_currency_takes_the_latest_earlier_rate(spark):
    rows = [_point("coin", "2025-01-02", 10.0, "usd"), _point("coin", "2025-01-02", 55.0, "brl"),
            _point("coin", "2025-01-05", 10.0, "USD"), _point("coin", "2025-01-05", 60.0, "brl"),
            # Without both closes, or with a zero one, a day has no rate.
            _point("coin", "2025-01-07", 0.0, "usd"), _point("coin", "2025-01-07", 99.0, "brl"),
            *(_point("x", day, 2.0, "usd") for day in ("2025-01-01", "2025-01-04", "2025-01-05", "2027-03-01")),
            _point("x", "2025-01-01", 7.0, "brl"), _point("x", "2025-01-05", 3.0, "eur")]
    daily = closes.daily_close(spark.createDataFrame(rows, HISTORY))
    found = {(r.vs_currency, str(r.day)): (r.rate, r.rate_day and str(r.rate_day), r.close_home)
             for r in closes.home_currency_closes(daily, "brl", "coin").where("asset_id = 'x'").collect()}
    assert found == {
        ("usd", "2025-01-01"): (None, None, None), ("usd", "2025-01-04"): (5.5, "2025-01-02", 11.0),
        ("usd", "2025-01-05"): (6.0, "2025-01-05", 12.0), ("usd", "2027-03-01"): (6.0, "2025-01-05", 12.0),
        ("brl", "2025-01-01"): (1.0, "2025-01-01", 7.0), ("eur", "2025-01-05"): (None, None, None)}
    assert closes.home_currency_closes(daily.limit(0)).count() == 0


def test_delays_from_fetch_to_landing(spark):
    at = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    payloads = spark.createDataFrame([(i, "markets", at) for i in (1, 2, 3, 4, 4)] + [(9, "market_chart", at)],
                                     "payload_id long, endpoint string, fetched_at timestamp")
    log = [(1, 5.0), (1, 2.5), (2, None), (2, -0.25), (3, 90.0), (4, None), (7, 1.0)]
    rows = spark.createDataFrame([(i, s if s is None else at + dt.timedelta(seconds=s)) for i, s in log],
                                 "payload_id long, landed_at timestamp")
    found = {tuple(r) for r in landings.payload_latency(payloads, rows).collect()}
    assert found == {("markets", _day("2025-01-01"), 4, 3, 2.5, 90.0, 90.0, 90.0),
                     ("market_chart", _day("2025-01-01"), 1, 0, None, None, None, None)}


def test_snapshots_fill_days_without_history(spark):
    points = spark.createDataFrame([_point("a", "2025-01-01", 1.0, "USD", 5.0), _point("a", "2025-01-01", 2.0, "usd", None, 9),
                                    _point("a", "2025-01-02", None, "usd", 7.0)], HISTORY)
    taken = [("a", "usd", 8.0, 1.0, 2.0, "2025-01-01T23:00:00+00:00"), ("a", "usd", 0.0, 3.0, 4.0, "2025-01-02T09:00:00+00:00"),
             ("a", "usd", 9.0, 3.0, 4.0, "2025-01-02T08:00:00+00:00"), ("a", "usd", None, 3.0, 4.0, "2025-01-03T08:00:00+00:00"),
             ("a", "usd", 6.0, None, 4.0, "2025-01-03T23:30:00-02:00")]
    snapshots = spark.createDataFrame(taken, "id string, vs_currency string, current_price double, market_cap double, "
                                      "total_volume double, extracted_at string")
    found = {tuple(r) for r in history.extend_with_snapshots(points, snapshots).collect()}
    assert found == {("a", "usd", _day("2025-01-01"), 2.0, None, None, "history"),
                     ("a", "usd", _day("2025-01-02"), 0.0, 3.0, 4.0, "snapshot"),
                     ("a", "usd", _day("2025-01-04"), 6.0, None, 4.0, "snapshot")}
