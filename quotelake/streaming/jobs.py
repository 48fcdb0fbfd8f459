"""Continuous versions of the landing, merge and monitoring jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off; re-running a micro-batch after a failure is
harmless because each sink is idempotent:

* snapshot landing uses the batch landing code, which skips payload ids that
  the lake already holds;
* the history merge upserts each micro-batch with the batch merge, which
  gives the same table when a batch is applied twice;
* daily bars are merged into a day store that remembers the last batch;
* running aggregates keep their state in the state store and rewrite a small
  result table (one row per series) after each micro-batch.

Every ``start_*`` function takes the trigger as keyword arguments of
``DataStreamWriter.trigger``. The default, available-now, processes
everything present in as many micro-batches as the source limits allow and
stops (a catch-up run, driven by ``run_until_caught_up``); a long-running
deployment passes for example ``{"processingTime": "1 minute"}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CATCH_UP = {"availableNow": True}

from quotelake.functions.timeparts import MS_PER_DAY, utc_day_from_ms
from quotelake.operators import decode
from quotelake.session import checkpointed
from quotelake.sources import daystore
from quotelake.sources import lake as L
from quotelake.sources.files import file_names, try_read

PAYLOAD_SCHEMA = ("payload_id bigint, endpoint string, asset_id string, vs_currency string, "
                  "days int, fetched_at timestamp, body string")
BAR_SCHEMA = ("asset_id string, vs_currency string, price_date date, open double, high double, low double, "
              "close double, close_ms bigint, n_points bigint")
HISTORY_SCHEMA = ("asset_id string, price_date string, price double, market_cap double, "
                  "volume double, vs_currency string, observed_ms bigint")


def read_stream(spark: SparkSession, folder: str, schema: str, glob: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stream of one Parquet table, be it a file or a folder of part files."""
    if file_names(spark, path):
        return spark.readStream.schema(schema).parquet(path)
    folder, name = path.rsplit("/", 1)
    return read_stream(spark, folder, schema, name)


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_snapshot_landing(payloads: DataFrame, lake: str, quarantine: str,
                           checkpoint: str, trigger: dict = CATCH_UP) -> list[StreamingQuery]:
    """Land markets payloads continuously under the lake's day folders.

    Chart payloads are ignored. Each micro-batch goes through the batch landing
    code, so batch and streaming runs can alternate on one lake and a payload id
    lands once. Invalid bodies are written to ``quarantine`` with their reason.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        markets = L.not_landed(batch.where(F.col("endpoint") == decode.MARKETS), lake)
        parsed = checkpointed(decode.with_parsed_body(markets.dropDuplicates(["payload_id"])))
        rows = decode.markets_rows(parsed.where(F.col("reason").isNull()))
        L.land_new_snapshots(spark, rows.select(*decode.LANDED_COLUMNS), lake)
        bad = parsed.where(F.col("reason").isNotNull()).select(
            "payload_id", "endpoint", "asset_id", "vs_currency", "fetched_at", "reason")
        known = try_read(spark, quarantine)
        if known is not None:
            bad = bad.join(known.select("payload_id"), "payload_id", "left_anti").select(bad.columns)
        checkpointed(bad).write.mode("append").parquet(quarantine)

    return [payloads.writeStream.foreachBatch(land)
            .option("checkpointLocation", f"{checkpoint}/landing")
            .trigger(**trigger).start()]


def start_history_merge(spark: SparkSession, payloads: DataFrame, store: str,
                        checkpoint: str, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Merge chart payloads into the history store micro-batch by micro-batch."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        L.merge_into_store(spark, decode.chart_points(batch), store)

    charts = payloads.where(F.col("endpoint") == decode.CHART)
    return (charts.writeStream.foreachBatch(merge_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def _series(history: DataFrame) -> DataFrame:
    return history.withColumn("vs_currency", F.lower("vs_currency"))


def latest_prices(history: DataFrame) -> DataFrame:
    """Running latest priced point per series, with rows consumed so far. A
    late row with an older instant never replaces a newer one."""
    priced = F.when(F.col("price").isNotNull(), F.struct("observed_ms", "price"))
    return _series(history).groupBy("asset_id", "vs_currency").agg(
        F.max(priced).alias("_latest"), F.count(F.lit(1)).alias("n_rows"))


def null_counts(history: DataFrame) -> DataFrame:
    """Running data-quality counts per series."""
    return _series(history).groupBy("asset_id", "vs_currency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("price").isNull()).alias("n_null_price"),
        F.count_if(F.col("market_cap").isNull()).alias("n_null_market_cap"),
        F.count_if(F.col("volume").isNull()).alias("n_null_volume"),
        F.count_if(F.col("price") == 0).alias("n_zero_price"))


def start_running_table(aggregate: DataFrame, out: str, checkpoint: str,
                        trigger: dict = CATCH_UP) -> StreamingQuery:
    """Keep a running aggregate's full result in ``out`` after every
    micro-batch. The result has one row per series, so rewriting it is cheap;
    state lives in the checkpoint and survives restarts."""
    def rewrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (aggregate.writeStream.outputMode("complete").foreachBatch(rewrite)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def _bars_of(points: DataFrame) -> DataFrame:
    """What some points add to the bars of their UTC days."""
    priced = F.when(F.col("price").isNotNull(), F.struct("observed_ms", "price"))
    return _series(points).groupBy("asset_id", "vs_currency", utc_day_from_ms("observed_ms").alias("price_date")).agg(
        F.min(priced).alias("first"), F.max(priced).alias("last"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.count(F.lit(1)).alias("n_points"), F.max("observed_ms").alias("seen_ms"))


def merge_bars(points: DataFrame, batch_id: int, store: str) -> None:
    """Add a micro-batch of history points to the stored daily bars.

    Only the days that the batch holds points of are rewritten, all at once and
    marked with the batch, so that a batch which is delivered again after a
    failure is not counted twice.
    """
    spark = points.sparkSession
    new = checkpointed(_bars_of(points).withColumn("batch", F.lit(batch_id).cast("bigint")))
    if new.isEmpty():
        return
    # At most one for each day of the calendar.
    days = [row.price_date for row in new.select(F.col("price_date").cast("string")).distinct().collect()]
    known = daystore.read_version(spark, store, folders=[daystore.day_folder(day) for day in days])
    if known is not None:
        if not known.where(F.col("batch") >= batch_id).isEmpty():
            return
        new = known.unionByName(new).groupBy("asset_id", "vs_currency", "price_date").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
            F.min("low").alias("low"), F.sum("n_points").alias("n_points"), F.max("seen_ms").alias("seen_ms"),
            F.max("batch").alias("batch"))
    daystore.write_days(new, F.col("price_date"), store, ["asset_id", "vs_currency"])


def start_daily_bars(history: DataFrame, store: str, checkpoint: str, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Keep daily open/high/low/close bars of all points that arrive. A point
    that comes late, however late, corrects the bar of its day."""
    return (history.writeStream.foreachBatch(lambda batch, batch_id: merge_bars(batch, batch_id, store))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def complete_bars(spark: SparkSession, store: str, late_by_ms: int = MS_PER_DAY) -> DataFrame:
    """The bars of complete days: those that ended at least ``late_by_ms``
    before the latest point seen. They don't depend on how points were split
    into batches, or on their order."""
    bars = daystore.read_version(spark, store)
    if bars is None:
        return spark.createDataFrame([], BAR_SCHEMA)
    latest = bars.agg(F.max("seen_ms")).first()[0]
    day_end = (F.unix_date("price_date").cast("long") + 1) * MS_PER_DAY
    return bars.where(day_end + late_by_ms <= latest).select(
        "asset_id", "vs_currency", "price_date", F.col("first.price").alias("open"), "high", "low",
        F.col("last.price").alias("close"), F.col("last.observed_ms").alias("close_ms"), "n_points")
