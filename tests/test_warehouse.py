"""Data checks, raw-table reloads and the warehouse refresh."""

from __future__ import annotations

import os
import uuid

import pytest

from quotelake import tables as T
from quotelake.plans import queries


@pytest.mark.parametrize("name", ["daily_snapshot_dedup", "folder_date_mismatches",
                                  "snapshot_batch_folders", "approx_distinct_assets_daily",
                                  "ingest_market_snapshots", "stage_market_data"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    def run():
        return sorted((tuple(str(v) for v in r) for r in
                       getattr(queries, name)(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Timestamps print in the session zone; compare everything else.
    if name in ("daily_snapshot_dedup", "stage_market_data"):
        utc = [r[:3] + r[4:] for r in utc] if name == "daily_snapshot_dedup" else \
            [r[:8] + r[9:] for r in utc]
        shifted = [r[:3] + r[4:] for r in shifted] if name == "daily_snapshot_dedup" else \
            [r[:8] + r[9:] for r in shifted]
    assert utc == shifted
