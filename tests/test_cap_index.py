"""Hand-made series for the market-cap weighted index."""

from __future__ import annotations

import datetime as dt
import math

from quotelake.operators import closes

SCHEMA = ("asset_id string, price_date string, price double, market_cap double, "
          "volume double, vs_currency string, observed_ms bigint")


def _row(asset, day, hour, price, cap, currency="usd"):
    d = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return (asset, day, price, cap, 1.0, currency, int(d.timestamp() * 1000) + hour * 3_600_000)


ROWS = [
    # The close is the latest priced point; a later unpriced point is ignored.
    _row("a", "2026-01-01", 0, 100.0, 1000.0),
    _row("a", "2026-01-02", 0, 105.0, 5.0),
    _row("a", "2026-01-02", 9, 110.0, 1100.0),
    _row("a", "2026-01-02", 12, None, 9999.0),
    # Two points at one instant and price: the larger cap is the close cap.
    _row("a", "2026-01-03", 0, 99.0, None),
    _row("a", "2026-01-03", 0, 99.0, 990.0),
    _row("a", "2026-01-04", 0, 99.0, 5.0),
    # A NULL cap removes the asset from the next day only.
    _row("b", "2026-01-01", 0, 10.0, 3000.0),
    _row("b", "2026-01-02", 0, 9.0, None),
    _row("b", "2026-01-03", 0, 9.9, 2970.0),
    # A zero previous close gives no return.
    _row("c", "2026-01-01", 0, 0.0, 500.0),
    _row("c", "2026-01-02", 0, 5.0, 500.0),
    _row("c", "2026-01-03", 0, 10.0, 1000.0),
    # A zero cap (unknown supply) carries no weight.
    _row("d", "2026-01-01", 0, 50.0, 0.0),
    _row("d", "2026-01-02", 0, 50.0, 100.0),
    _row("d", "2026-01-03", 0, 55.0, 110.0),
    # Days that are not consecutive give no return.
    _row("e", "2026-01-01", 0, 20.0, 100.0),
    _row("e", "2026-01-03", 0, 40.0, 100.0),
    # A fall to zero breaks the compounded level for good; the currency code
    # is compared in lower case.
    _row("x", "2026-01-01", 0, 10.0, 10.0, "EUR"),
    _row("x", "2026-01-02", 0, 0.0, 10.0, "eur"),
    _row("x", "2026-01-03", 0, 5.0, 10.0, "eur"),
    _row("y", "2026-01-02", 0, 1.0, 1.0, "eur"),
    _row("y", "2026-01-03", 0, 2.0, 1.0, "eur"),
]

# currency, day, assets, index return, index level
EXPECTED = {
    ("usd", "2026-01-02"): (2, -0.05, 95.0),
    ("usd", "2026-01-03"): (3, 400 / 1700, 95 * 2100 / 1700),
    ("usd", "2026-01-04"): (1, 0.0, 95 * 2100 / 1700),
    ("eur", "2026-01-02"): (1, -1.0, None),
    ("eur", "2026-01-03"): (1, 1.0, None),
}


def test_cap_weighted_index_by_hand(spark):
    out = closes.cap_weighted_index(spark.createDataFrame(ROWS, SCHEMA))
    assert out.columns == ["vs_currency", "day", "n_assets", "index_return", "index_level"]
    got = {(r.vs_currency, r.day.isoformat()): (r.n_assets, r.index_return, r.index_level)
           for r in out.collect()}
    assert set(got) == set(EXPECTED)
    for key, (n, ret, level) in EXPECTED.items():
        g_n, g_ret, g_level = got[key]
        assert g_n == n, key
        assert math.isclose(g_ret, ret, rel_tol=1e-12, abs_tol=1e-15), key
        if level is None:
            assert g_level is None, key
        else:
            assert math.isclose(g_level, level, rel_tol=1e-12), key
