"""Alerts for fetched responses that are not stored in time.

Responses and landings arrive as two streams, in any order. One small state per
response joins them: what was fetched, its first complete landing and its failed
attempts. After each micro-batch the states that changed replace the stored ones,
so a late landing closes or withdraws its alert, and a batch that is delivered
again after a failure changes nothing. The state has no time limit, since a landing
counts whenever the stream delivers it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.timeparts import utc_day
from quotelake.session import checkpointed
from quotelake.sources import daystore
from quotelake.streaming.jobs import CATCH_UP

LANDING_SCHEMA = "landing_id bigint, payload_id bigint, landed_at timestamp"
ALERT_SCHEMA = ("payload_id bigint, endpoint string, asset_id string, vs_currency string, fetched_at timestamp, "
                "n_failed bigint, landed_at timestamp")
IN_TIME = dt.timedelta(hours=1)


def response_states(payloads: DataFrame, landings: DataFrame) -> DataFrame:
    """The running state of each response id; ``response`` is NULL while only
    landings of it were seen."""
    response = F.struct("fetched_at", "endpoint", "asset_id", "vs_currency")
    fetched = payloads.select("payload_id", response.alias("response"),
                              F.lit(None).cast("timestamp").alias("landed_at"), F.lit(False).alias("failed"))
    landed = landings.select("payload_id", F.lit(None).cast(fetched.schema["response"].dataType).alias("response"),
                             "landed_at", F.col("landed_at").isNull().alias("failed"))
    return fetched.unionByName(landed).groupBy("payload_id").agg(
        F.max("response").alias("response"), F.count_if("failed").alias("n_failed"),
        F.min("landed_at").alias("landed_at"))


def keep_states(states: DataFrame, store: str) -> None:
    """Replace the stored states of the responses in ``states``. Only the days on
    which these were fetched are written again, all at once."""
    new = checkpointed(states.where(F.col("response").isNotNull()).select(
        "payload_id", "response.endpoint", "response.asset_id", "response.vs_currency", "response.fetched_at",
        "n_failed", "landed_at"))
    day = utc_day("fetched_at")
    # At most one for each day of the calendar.
    days = [row.day for row in new.select(day.cast("string").alias("day")).distinct().collect()]
    if not days:
        return
    known = daystore.read_version(states.sparkSession, store, folders=[daystore.day_folder(d) for d in days])
    if known is not None:
        new = new.unionByName(known.join(new.select("payload_id"), "payload_id", "left_anti"))
    daystore.write_days(new, day, store, ["payload_id"])


def start_landing_alerts(payloads: DataFrame, landings: DataFrame, store: str, checkpoint: str,
                         trigger: dict = CATCH_UP) -> StreamingQuery:
    """Follow both streams and keep the state of every response in ``store``."""
    return (response_states(payloads, landings).writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: keep_states(batch, store))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def landing_alerts(spark: SparkSession, store: str, now: dt.datetime | None = None) -> DataFrame:
    """Responses without a landing within an hour of their fetch. An alert with
    ``landed_at`` is closed. While the streams run, pass ``now``: responses
    whose hour is not over are then left out."""
    states = daystore.read_version(spark, store)
    if states is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    due = F.col("fetched_at") + F.lit(IN_TIME)
    late = F.col("landed_at").isNull() | (F.col("landed_at") > due)
    return states.where(late if now is None else late & (due < F.lit(now)))
