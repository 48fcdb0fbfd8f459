"""Every value that the source ever reported for a history point.

Two day stores lie side by side: ``reports`` holds what each response said about
each point, ``versions`` the periods in which a value held. A response that arrives
late can split a period, which is why the reports are kept. The versions are
written first: a run that stops in between is repeated by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.timeparts import utc_day_from_ms
from quotelake.operators.decode import chart_points
from quotelake.session import checkpointed
from quotelake.sources import daystore

POINT = ["asset_id", "vs_currency", "observed_ms"]
VALUES = ["price", "market_cap", "volume"]


def _deciding(rows: DataFrame) -> DataFrame:
    """One report per point and fetch instant: of the largest payload id, and
    there the last one in the list."""
    best = rows.groupBy(*POINT, "fetched_at").agg(F.max(F.struct("payload_id", "pos", *VALUES)).alias("_r"))
    return best.select(*POINT, "fetched_at", "_r.*")


def reports(payloads: DataFrame) -> DataFrame:
    """What valid chart responses report for each point."""
    return _deciding(chart_points(payloads).withColumn("vs_currency", F.lower("vs_currency")))


def versions_of(found: DataFrame) -> DataFrame:
    """Successive reports with equal values as one version, with the period in
    which it held; the current version has no end. NULL equals NULL."""
    in_order = Window.partitionBy(*POINT).orderBy("fetched_at")
    values = F.struct(*VALUES)
    starts = found.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_order))).where("not _same")
    return starts.select(*POINT, *VALUES, F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(in_order).alias("valid_to"))


def add_reports(spark: SparkSession, payloads: DataFrame, store: str) -> int:
    """Add what chart responses report to the stored versions; returns how many
    reports were new. The same responses again change nothing."""
    new = checkpointed(reports(payloads))
    day = utc_day_from_ms("observed_ms")
    # At most one for each day of the calendar.
    days = [row.day for row in new.select(day.cast("string").alias("day")).distinct().collect()]
    known = daystore.read_version(spark, f"{store}/reports", folders=[daystore.day_folder(d) for d in days])
    n_new = new.count()
    if known is not None:
        # Not broadcast: a small file can hold very many reports.
        n_new = new.join(known.hint("merge"), [*POINT, "fetched_at", "payload_id"], "left_anti").count()
        new = _deciding(known.unionByName(new))
    if n_new:
        new = checkpointed(new)
        daystore.write_days(versions_of(new), day, f"{store}/versions", ["asset_id", "observed_ms"])
        daystore.write_days(new, day, f"{store}/reports", ["asset_id", "observed_ms"])
    return n_new


def read_versions(spark: SparkSession, store: str) -> DataFrame | None:
    """All versions of all points; None when nothing was stored."""
    return daystore.read_version(spark, f"{store}/versions")


def history_at(spark: SparkSession, store: str, instant) -> DataFrame:
    """The history as it was known at an instant."""
    at = F.lit(instant).cast("timestamp")
    return read_versions(spark, store).where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*POINT, *VALUES)
