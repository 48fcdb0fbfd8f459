"""Snapshots checked against the history, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from quotelake.operators import reconcile

SNAPSHOTS = ("id string, vs_currency string, extracted_at string, source_file string, "
             "current_price double, market_cap double, total_volume double, "
             "price_change_percentage_24h double")
HISTORY = "asset_id string, vs_currency string, observed_ms long, price double"


def _ms(hour, minute=0):
    return int(dt.datetime(2026, 6, 1, hour, minute, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_reported_change_against_the_price_a_day_before(spark):
    noon = "2026-06-02T12:00:00+00:00"
    snapshots = spark.createDataFrame([
        ("edge", "usd", noon, "f", 110.0, 1.0, 1.0, 9.0),
        # Half a millisecond later, so the same point is too old.
        ("late", "usd", "2026-06-02T12:00:00.000500+00:00", "f", 110.0, 1.0, 1.0, 9.0),
        ("near", "USD", noon, "f", 90.0, 1.0, 1.0, -10.0),
    ], SNAPSHOTS)
    history = spark.createDataFrame([
        ("edge", "usd", _ms(6), 100.0), ("late", "usd", _ms(6), 100.0),
        # The last priced point up to noon counts.
        ("near", "usd", _ms(10), 50.0), ("near", "usd", _ms(11, 30), 120.0),
        ("near", "usd", _ms(11, 45), None), ("near", "usd", _ms(12, 1), 70.0),
    ], HISTORY)
    found = {r.id: r for r in reconcile.snapshot_24h_change_check(snapshots, history).collect()}
    assert {k: (r.past_ms, r.past_price) for k, r in found.items()} == {
        "edge": (_ms(6), 100.0), "late": (None, None), "near": (_ms(11, 30), 120.0)}
    assert found["edge"].diff_pct == pytest.approx(1.0)
    assert found["late"].computed_pct is None
    assert found["near"].computed_pct == pytest.approx(-25.0)
