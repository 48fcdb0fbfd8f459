"""Exact percentiles of groups of any size.

A group is never sorted or gathered. Its values are read as whole numbers, a few
binary digits at a time from the highest on: counting the values by their next
digits tells which digits the wanted rank has. Counts are added up before they are
shuffled, so a group that holds most of the rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.series import attach_per_key
from quotelake.session import checkpointed

# Binary digits read in one step, and in all steps together.
STEP = 16
DIGITS = 64


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int],
                      step: int = STEP) -> DataFrame:
    """Per group, the smallest occurring ``value`` such that at least so many
    percent of the values are no larger; one column for each entry of
    ``percents``, and ``n_values``.

    ``value`` is a bigint; NULLs don't count, and a group without values has no
    row. Keys must not be NULL. ``df`` is read once for each step, so store it
    first if it is costly to compute.
    """
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_values"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(percent).alias("percent"))
                                 for name, percent in percents.items()]))
    # How many values at or below the wanted one remain to be passed, and the
    # digits known so far.
    state = checkpointed(sizes.select(*keys, "n_values", wanted.alias("_w")).select(
        *keys, "n_values", F.col("_w.name").alias("_name"),
        F.expr("(n_values * _w.percent + 99) div 100").alias("_rank"), F.lit(None).cast("bigint").alias("_prefix")))
    for low in range(DIGITS - step, -1, -step):
        state = checkpointed(_next_digits(values, state, keys, low, step))
    return state.groupBy(*keys, "n_values").agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_prefix"))).alias(name) for name in percents])


def _next_digits(values: DataFrame, state: DataFrame, keys: list[str], low: int, step: int) -> DataFrame:
    digits = F.shiftright("_value", low)
    # Shifting keeps the order, negative values included.
    above = F.shiftright("_value", low + step) if low + step < DIGITS else F.lit(None).cast("bigint")
    prefixes = state.select(*keys, "_prefix").distinct()
    rows = values.select(*keys, digits.alias("_digits"), above.alias("_above"))
    counts = rows.groupBy(*keys, "_above", "_digits").agg(F.count(F.lit(1)).alias("_n"))
    open_counts = counts.join(prefixes.withColumnRenamed("_prefix", "_known"), keys).where(
        F.col("_above").eqNullSafe(F.col("_known"))).drop("_known")
    # At most 2**step counts for each group and prefix.
    running = Window.partitionBy(*keys, "_above").orderBy("_digits")
    open_counts = open_counts.withColumn("_through", F.sum("_n").over(running))
    found = attach_per_key(open_counts, state, keys, stored=True).where(
        F.col("_above").eqNullSafe(F.col("_prefix")) & (F.col("_through") >= F.col("_rank"))
        & (F.col("_through") - F.col("_n") < F.col("_rank")))
    return found.select(*keys, "n_values", "_name", (F.col("_rank") - F.col("_through") + F.col("_n")).alias("_rank"),
                        F.col("_digits").alias("_prefix"))
