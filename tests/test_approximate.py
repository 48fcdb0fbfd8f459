"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quotelake import tables as T
from quotelake.functions.casts import instant
from quotelake.functions.timeparts import utc_day
from quotelake.plans import queries


def test_distinct_asset_estimates_within_five_percent(spark, data_root):
    for tables in ("sf0.01", "odd"):
        folder = f"{data_root}/{tables}"
        snaps = T.load(spark, folder, T.MARKET_SNAPSHOTS)
        exact = {(str(r[0]), r[1]): (r[2], r[3]) for r in snaps.groupBy(
            utc_day(instant("extracted_at")), F.lower("vs_currency")).agg(
            F.count(F.lit(1)), F.countDistinct("id")).collect()}
        out = queries.approx_distinct_assets_daily(spark, folder).collect()
        assert len(out) == len(exact)
        for r in out:
            n_rows, n_ids = exact[(str(r.day), r.vs_currency)]
            assert r.n_rows == n_rows
            assert math.isclose(r.approx_assets, n_ids, rel_tol=0.05)
