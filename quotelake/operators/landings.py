"""How long responses take from the fetch to the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timeparts import utc_day
from quotelake.operators.ranks import exact_percentiles
from quotelake.session import checkpointed

PERCENTS = {"p50_delay_s": 50, "p95_delay_s": 95, "p99_delay_s": 99}


def payload_delays(payloads: DataFrame, landings: DataFrame) -> DataFrame:
    """Each payload once, with the microseconds from its fetch to its first
    complete landing: negative when the clocks disagree, NULL when it never
    landed. Landings of unknown payloads are left out."""
    landed = (landings.where(F.col("landed_at").isNotNull()).groupBy("payload_id")
              .agg(F.min("landed_at").alias("landed_at")))
    once = payloads.select("payload_id", "endpoint", "fetched_at").dropDuplicates(["payload_id"])
    return once.join(landed, "payload_id", "left").select(
        "payload_id", "endpoint", utc_day("fetched_at").alias("day"),
        (F.unix_micros("landed_at") - F.unix_micros("fetched_at")).alias("delay_us"))


def payload_latency(payloads: DataFrame, landings: DataFrame) -> DataFrame:
    """Per endpoint and UTC day of the fetch: payloads, those that landed, and
    exact percentiles of their delay in seconds (occurring delays, not
    interpolated). A streaming job that should see 99 of 100 responses needs a
    watermark of at least the last of them."""
    delays = checkpointed(payload_delays(payloads, landings))
    counts = delays.groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("n_payloads"), F.count("delay_us").alias("n_landed"),
        (F.max("delay_us") / 1_000_000).alias("max_delay_s"))
    ranked = exact_percentiles(delays, ["endpoint", "day"], "delay_us", PERCENTS)
    return counts.join(ranked, ["endpoint", "day"], "left").select(
        "endpoint", "day", "n_payloads", "n_landed",
        *[(F.col(name) / 1_000_000).alias(name) for name in PERCENTS], "max_delay_s")
