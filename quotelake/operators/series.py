"""Row-frame windows over long price series that stay balanced under skew.

A plain ``Window.partitionBy(series)`` sends each series to one task. One
asset fetched every five minutes in many currencies can hold a large share of
all rows, so that task would dominate the job. Row frames that look back a
fixed number of rows (``lag``, a 7-row average, a 30-row deviation) do not
need the whole series in one place, only the rows of a chunk plus the few rows
just before it. This module cuts each series into chunks by day and, within
very dense days, by time of day, then attaches to every chunk a *halo*: the
last ``halo`` rows of the series that precede the chunk, wherever they are.

Usage::

    framed, window = chunked_frame(df, keys, order, day_col, ms_col, halo=6)
    out = framed.select(..., F.avg("price").over(window.rowsBetween(-6, 0)))
    out = drop_halo(out)

Any expression over ``window`` whose frame reaches back at most ``halo`` rows
gives, on the non-halo rows, exactly what it gives over the unchunked series.

Chunk sizes adapt to each series: a series with few rows per day becomes one
chunk (no halo rows at all), a dense one is split so that a chunk holds about
``target_rows`` rows. The per-series statistics are one row per series; they
are checkpointed, counted, and broadcast only when that count is under
``broadcast_limit`` rows, otherwise joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.timeparts import MS_PER_DAY
from quotelake.session import checkpointed

CHUNK = "_chunk"
HALO = "_halo"
_SUB = "_sub"

DEFAULT_TARGET_ROWS = 1_000_000
DEFAULT_BROADCAST_LIMIT = 2_000_000


def _series_stats(df: DataFrame, keys: list[str], day_col: str,
                  target_rows: int) -> DataFrame:
    day = F.unix_date(F.col(day_col))
    stats = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.min(day).alias("_d0"), F.max(day).alias("_d1")))
    rows_per_day = F.col("_n") / (F.col("_d1") - F.col("_d0") + 1)
    return stats.select(
        *keys, "_d0", (F.col("_d1") - F.col("_d0") + 1).alias("_span"),
        # Whole days per chunk; at least one.
        F.greatest(F.lit(1), F.floor(F.lit(target_rows) / rows_per_day))
        .cast("long").alias("_days_per_chunk"),
        # Pieces per day, above one only for days denser than the target.
        F.greatest(F.lit(1), F.ceil(rows_per_day / F.lit(target_rows)))
        .cast("long").alias("_pieces_per_day"))


def attach_per_key(df: DataFrame, per_key: DataFrame, keys: list[str],
                   broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
                   how: str = "inner", stored: bool = False) -> DataFrame:
    """Join a table with one row per key onto rows that may be heavily skewed
    on that key.

    The per-key table is checkpointed (cutting its lineage, so it is computed
    once) and counted. Under ``broadcast_limit`` rows it is broadcast and the
    large side is not shuffled at all; above it the join shuffles and sorts,
    whatever size Spark expects, and adaptive execution splits hot partitions.
    ``stored`` says the per-key table is already checkpointed.
    """
    if not stored:
        per_key = checkpointed(per_key)
    small = per_key.count() <= broadcast_limit
    return df.join(per_key.hint("broadcast" if small else "merge"), on=keys, how=how)


def chunked_frame(df: DataFrame, keys: list[str], order: list[str],
                  day_col: str, ms_col: str, halo: int,
                  target_rows: int = DEFAULT_TARGET_ROWS,
                  broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
                  ) -> tuple[DataFrame, Window]:
    """Add ``_chunk`` and ``_halo`` columns and the window to use over them.

    ``order`` names the sort columns, each ascending with NULLs first. It must
    start with ``day_col`` and then ``ms_col``, so that a chunk, a function of
    the day and the instant, never splits rows that tie on the order. Key
    columns must not be NULL.
    """
    if halo < 0:
        raise ValueError("halo must be >= 0")
    stats = checkpointed(_series_stats(df, keys, day_col, target_rows))
    # Whether any series spans more than one chunk; if none does, no chunk
    # has rows before it and the halo step is skipped.
    split = (F.col("_span") > F.col("_days_per_chunk")) | (F.col("_pieces_per_day") > 1)
    any_split = stats.where(split).limit(1).count() > 0
    with_stats = attach_per_key(df, stats, keys, broadcast_limit, stored=True)
    day = F.unix_date(F.col(day_col))
    in_day = F.col(ms_col) - day.cast("long") * MS_PER_DAY
    chunked = (with_stats
               .withColumn(CHUNK, F.struct(
                   F.floor((day - F.col("_d0")) / F.col("_days_per_chunk"))
                   .cast("long").alias("block"),
                   F.when(F.col("_pieces_per_day") > 1,
                          F.floor(in_day * F.col("_pieces_per_day") / MS_PER_DAY))
                   .otherwise(F.lit(0)).cast("long").alias(_SUB)))
               .drop("_d0", "_span", "_days_per_chunk", "_pieces_per_day"))
    window = Window.partitionBy(*keys, CHUNK).orderBy(
        *[F.col(c).asc_nulls_first() for c in order])
    base = chunked.withColumn(HALO, F.lit(False))
    if halo == 0 or not any_split:
        return base, window

    # The last `halo` rows of each chunk. Spark limits each group map-side,
    # so only those rows cross the shuffle.
    tail_rank = Window.partitionBy(*keys, CHUNK).orderBy(
        *[F.col(c).desc_nulls_last() for c in order])
    tails = (chunked.withColumn("_rk", F.row_number().over(tail_rank))
             .where(F.col("_rk") <= halo).drop("_rk"))
    # Number the tail rows along the series. The tail table holds at most
    # `halo` rows per chunk, however large the series is.
    # They are stored once (a few rows per chunk), so both uses below read
    # the same numbering and the input is not scanned again for them.
    tails = checkpointed(tails.withColumn(
        "_tpos", F.row_number().over(Window.partitionBy(*keys).orderBy(
            CHUNK, *[F.col(c).asc_nulls_first() for c in order]))))
    # For each chunk, how many tail rows precede it.
    per_chunk = tails.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_tn"))
    before = per_chunk.withColumn(
        "_before",
        F.coalesce(F.sum("_tn").over(
            Window.partitionBy(*keys).orderBy(CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    needs = (before.where(F.col("_before") > 0)
             .select(*keys, F.col(CHUNK).alias("_target"),
                     F.explode(F.sequence(
                         F.greatest(F.lit(1), F.col("_before") - halo + 1).cast("long"),
                         F.col("_before").cast("long"))).alias("_tpos")))
    halo_rows = (tails.join(needs, on=[*keys, "_tpos"], how="inner")
                 .drop(CHUNK, "_tpos")
                 .withColumnRenamed("_target", CHUNK)
                 .withColumn(HALO, F.lit(True)))
    return base.unionByName(halo_rows), window


def drop_halo(df: DataFrame) -> DataFrame:
    """Keep the rows that belong to their chunk and remove helper columns."""
    return df.where(~F.col(HALO)).drop(CHUNK, HALO)

