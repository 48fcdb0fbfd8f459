"""Hand-made snapshots for the day-over-day market-cap rank report."""

from __future__ import annotations

import datetime as dt

from quotelake.operators import snapshots

SCHEMA = ("id string, vs_currency string, extracted_at string, source_file string, "
          "current_price double, market_cap double, total_volume double, market_cap_rank bigint")


def _row(asset, stamp, rank, currency="usd", price=1.0):
    day = stamp[:10].replace("-", "")
    path = f"market_data/day={day}/market_{day}.parquet"
    return (asset, currency, stamp, path, price, 10.0, 1.0, rank)


ROWS = [
    _row("a", "2026-01-01T09:00:00+00:00", 5),
    # A same-day rerun: the later extraction is the day's snapshot.
    _row("a", "2026-01-02T09:00:00+00:00", 4),
    _row("a", "2026-01-02T10:30:00+00:00", 3),
    # A copied file repeats the row and changes nothing.
    _row("a", "2026-01-02T10:30:00+00:00", 3),
    # Two days later, in another spelling of the currency.
    _row("a", "2026-01-04T09:00:00+00:00", 7, "USD"),
    # A stamp with an offset falls on the previous UTC day.
    _row("b", "2026-01-02T01:00:00+02:00", 2),
    _row("b", "2026-01-02T09:00:00+00:00", None),
    _row("b", "2026-01-03T09:00:00+00:00", 1),
    _row("a", "2026-01-01T09:00:00+00:00", 9, "eur"),
]

# id, currency, day: rank, previous rank, change, days since previous
EXPECTED = {
    ("a", "usd", "2026-01-01"): (5, None, None, None),
    ("a", "usd", "2026-01-02"): (3, 5, 2, 1),
    ("a", "usd", "2026-01-04"): (7, 3, -4, 2),
    ("b", "usd", "2026-01-01"): (2, None, None, None),
    ("b", "usd", "2026-01-02"): (None, 2, None, 1),
    ("b", "usd", "2026-01-03"): (1, None, None, 1),
    ("a", "eur", "2026-01-01"): (9, None, None, None),
}


def test_market_cap_rank_changes_by_hand(spark):
    out = snapshots.market_cap_rank_changes(spark.createDataFrame(ROWS, SCHEMA))
    assert out.columns == ["id", "vs_currency", "snapshot_date", "market_cap_rank",
                           "previous_rank", "rank_change", "days_since_previous"]
    got = {(r.id, r.vs_currency, r.snapshot_date.isoformat()): tuple(r)[3:]
           for r in out.collect()}
    assert got == EXPECTED
    assert all(isinstance(r.snapshot_date, dt.date) for r in out.collect())
