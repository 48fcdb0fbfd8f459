"""Daily resampling of price points and the analytics built on daily closes.

``daily_ohlc`` collapses raw points to one row per series and UTC day with a
two-phase aggregate, so a densely sampled series costs no more than a sparse
one. Everything after it works on daily closes: at most one row per series
and calendar day, so a per-series window holds a bounded number of rows (the
length of the calendar), whatever the raw volume is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.casts import strict_date
from quotelake.operators.series import attach_per_key
from quotelake.session import checkpointed

SERIES = ["asset_id", "vs_currency"]


def _series_rows(raw_history: DataFrame) -> DataFrame:
    return raw_history.select(
        "asset_id", F.lower("vs_currency").alias("vs_currency"),
        strict_date("price_date").alias("price_date"), "observed_ms", "price")


def daily_ohlc(raw_history: DataFrame) -> DataFrame:
    """Open, high, low, close per series and UTC day from the raw points.

    Only non-NULL prices count: open is the earliest point (ties: smaller
    price), close the latest (ties: larger price). ``n_points`` counts every
    row of the day, NULL prices and repeats included.
    """
    rows = _series_rows(raw_history)
    priced = F.when(F.col("price").isNotNull(), F.struct("observed_ms", "price"))
    agg = rows.groupBy(*SERIES, "price_date").agg(
        F.min(priced).alias("_open"), F.max(priced).alias("_close"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.count(F.lit(1)).alias("n_points"))
    return agg.select(*SERIES, "price_date", F.col("_open.price").alias("open"), "high", "low",
                      F.col("_close.price").alias("close"),
                      F.col("_close.observed_ms").alias("close_ms"), "n_points")


def daily_close(raw_history: DataFrame) -> DataFrame:
    """One row per series and day that has a non-NULL price: the close (the
    latest point, ties to the larger price) and its instant."""
    rows = _series_rows(raw_history).where(F.col("price").isNotNull())
    agg = rows.groupBy(*SERIES, "price_date").agg(
        F.max(F.struct("observed_ms", "price")).alias("_close"))
    return agg.select(*SERIES, F.col("price_date").alias("day"),
                      F.col("_close.price").alias("close"),
                      F.col("_close.observed_ms").alias("close_ms"))


def _by_day(partition: list[str] | None = None) -> Window:
    return Window.partitionBy(*(partition or SERIES)).orderBy("day")


def forward_fill_daily(closes: DataFrame) -> DataFrame:
    """Dense daily closes from each series' first to its last close day.

    A missing day carries the latest earlier close; ``filled`` marks carried
    values and ``days_stale`` counts days since the close they come from. Each
    close row is expanded up to the day before the next close, so no join
    against a calendar is needed.
    """
    nxt = F.lead("day").over(_by_day())
    spans = closes.withColumn("_next", nxt)
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("day"))
    filled = spans.select(*SERIES, F.col("day").alias("_from"), "close",
                          F.explode(F.sequence(F.col("day"), last_day)).alias("day"))
    stale = F.datediff(F.col("day"), F.col("_from"))
    return filled.select(*SERIES, "day", "close", (stale > 0).alias("filled"),
                         stale.cast("int").alias("days_stale"))


def history_gaps(raw_history: DataFrame) -> DataFrame:
    """Missing calendar days strictly inside each series' history.

    A day is present when the series has any row for it, even a NULL price.
    """
    days = _series_rows(raw_history).select(*SERIES, F.col("price_date").alias("day")).distinct()
    nxt = days.withColumn("_next", F.lead("day").over(_by_day()))
    gap = F.datediff(F.col("_next"), F.col("day")) - 1
    return (nxt.where(gap > 0)
            .select(*SERIES, F.date_add("day", 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end"),
                    gap.cast("int").alias("missing_days")))


def series_coverage(raw_history: DataFrame) -> DataFrame:
    """Span, days present, rows and NULL prices of each series."""
    rows = _series_rows(raw_history)
    agg = rows.groupBy(*SERIES).agg(
        F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date"),
        F.countDistinct("price_date").alias("n_days"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("price").isNull()).alias("n_null_prices"))
    return agg.select(*SERIES, "first_date", "last_date", "n_days",
                      (F.datediff("last_date", "first_date") + 1).cast("int").alias("span_days"),
                      "n_rows", "n_null_prices",
                      (F.col("n_rows") / F.col("n_days")).cast("double").alias("n_points_per_day"))


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the daily close per series.

    The running peak carries the day it was first reached (a running ``max``
    over (close, -day)), so the peak date comes out of the same window pass.
    """
    peak = F.max(F.struct(F.col("close"), (-F.unix_date("day")).alias("neg_day"))).over(
        _by_day().rowsBetween(Window.unboundedPreceding, 0))
    rows = closes.withColumn("_peak", peak)
    dd = F.when(F.col("_peak.close") != 0, F.col("close") / F.col("_peak.close") - 1)
    worst = F.min(F.when(dd.isNotNull(), F.struct(
        dd.alias("dd"), F.unix_date("day").alias("trough"),
        (-F.col("_peak.neg_day")).alias("peak"))))
    agg = rows.groupBy(*SERIES).agg(worst.alias("_w"))
    return agg.select(*SERIES, (F.col("_w.dd") * 100).alias("max_drawdown_pct"),
                      F.date_from_unix_date(F.col("_w.peak")).alias("peak_date"),
                      F.date_from_unix_date(F.col("_w.trough")).alias("trough_date"))


def ewma_volatility(closes: DataFrame, lam: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility of close-to-close returns.

    r = (close / prev - 1) * 100 where prev is the latest earlier non-zero
    close. The first return seeds the variance with r**2; each later one gives
    lam * previous + (1 - lam) * r**2. So a return weighs lam**age, and the
    variance is a running sum of terms scaled by lam**-j. That scale would
    overflow in a long series, so it starts again with each block of returns,
    and a block adds what the two blocks before it have left. Older returns
    weigh less than 1e-250.
    """
    if not 0.0 < lam < 1.0:
        raise ValueError("lam must lie strictly between 0 and 1")
    # lam**size is about e**-300.
    size = max(1, int(300 / -math.log(lam)))
    prev = F.last(F.when(F.col("close") != 0, F.col("close")), ignorenulls=True).over(
        _by_day().rowsBetween(Window.unboundedPreceding, -1))
    rets = (closes.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
            .withColumn("return_pct", (F.col("close") / F.col("_prev") - 1) * 100))
    j = F.row_number().over(_by_day()) - 1
    rets = rets.withColumn("_j", j).withColumns({
        "_block": F.floor(F.col("_j") / size).cast("int"), "_at": (F.col("_j") % size + 1).cast("double")})
    weight = F.when(F.col("_j") == 0, F.lit(1.0)).otherwise(F.lit(1.0 - lam)) * F.col("return_pct") * F.col("return_pct")
    rets = rets.withColumns({"_up": weight * F.pow(F.lit(lam), -F.col("_at")),
                             "_left": weight * F.pow(F.lit(lam), size - F.col("_at"))})
    here = F.sum("_up").over(_by_day([*SERIES, "_block"]).rowsBetween(Window.unboundedPreceding, 0))
    blocks = Window.partitionBy(*SERIES).orderBy("_block")
    before = [F.coalesce(F.sum("_left").over(blocks.rangeBetween(-k, -k)), F.lit(0.0)) * lam ** (size * (k - 1)) for k in (1, 2)]
    variance = F.pow(F.lit(lam), F.col("_at")) * (here + before[0] + before[1])
    return rets.select(*SERIES, "day", "return_pct", F.sqrt(variance).alias("ewma_vol_pct"))


def consecutive_day_returns(closes: DataFrame) -> DataFrame:
    """Simple returns between closes on consecutive calendar days:
    r = close_d / close_(d-1) - 1, only when both days have closes and the
    earlier one is not zero."""
    w = _by_day()
    prev_day, prev_close = F.lag("day").over(w), F.lag("close").over(w)
    rows = closes.withColumn("_pd", prev_day).withColumn("_pc", prev_close)
    ok = (F.datediff("day", "_pd") == 1) & (F.col("_pc") != 0)
    return rows.where(ok).select(*SERIES, "day", (F.col("close") / F.col("_pc") - 1).alias("r"))


def benchmark_beta(closes: DataFrame, benchmark: str = "veltacoin",
                   min_days: int = 30) -> DataFrame:
    """Correlation and beta of each series' daily returns against the
    benchmark asset's returns in the same currency, over common days.

    The benchmark side has at most one row per currency and day, so its size
    is bounded by the calendar; it is still joined through a size check.
    Spark's ``corr``, ``covar_samp`` and ``var_samp`` are mergeable, so the
    per-series aggregate runs map-side first.
    """
    rets = consecutive_day_returns(closes)
    bench = (rets.where(F.col("asset_id") == benchmark)
             .select("vs_currency", "day", F.col("r").alias("_b")))
    others = rets.where(F.col("asset_id") != benchmark)
    pairs = attach_per_key(others, bench, ["vs_currency", "day"])
    agg = pairs.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp("r", "_b").alias("_cov"),
        F.var_samp("r").alias("_vr"), F.var_samp("_b").alias("_vb"))
    corr = F.when((F.col("_vr") > 0) & (F.col("_vb") > 0),
                  F.col("_cov") / F.sqrt(F.col("_vr") * F.col("_vb")))
    beta = F.when(F.col("_vb") > 0, F.col("_cov") / F.col("_vb"))
    return (agg.where(F.col("n_days") >= min_days)
            .select(*SERIES, "n_days", corr.alias("correlation"), beta.alias("beta")))


def annualised_risk_return(closes: DataFrame, periods_per_year: int = 365) -> DataFrame:
    """Annualised return, volatility and their ratio per series.

    Uses the simple returns between closes on consecutive calendar days
    (markets trade every day, hence 365 periods a year by default): the mean
    daily return times ``periods_per_year``, the sample standard deviation
    times its square root, and the ratio of the two (a Sharpe ratio with a
    zero risk-free rate), NULL when the volatility is NULL or zero. One
    mergeable aggregate per series, computed map-side first.
    """
    rets = consecutive_day_returns(closes)
    agg = rets.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("r").alias("mean_daily_return"),
        F.stddev_samp("r").alias("daily_volatility"))
    annual_return = F.col("mean_daily_return") * periods_per_year
    annual_vol = F.col("daily_volatility") * F.sqrt(F.lit(float(periods_per_year)))
    ratio = F.when(F.col("daily_volatility") > 0, annual_return / annual_vol)
    return agg.select(*SERIES, "n_days", "mean_daily_return", "daily_volatility",
                      annual_return.alias("annual_return"),
                      annual_vol.alias("annual_volatility"), ratio.alias("sharpe_ratio"))


def cap_weighted_index(raw_history: DataFrame, base: float = 100.0) -> DataFrame:
    """A market-cap weighted index of all tracked assets per quote currency.

    Each asset's daily close point is its latest priced point of the day (ties
    to the larger price, then the larger market cap). A day's index return is
    the average of the assets' close-to-close returns over consecutive
    calendar days, weighted by each asset's market cap at the previous day's
    close point; an asset whose previous close is zero or whose previous cap
    is NULL or not positive (cap is 0 when supply is unknown) does not take
    part that day. ``index_level`` starts from ``base`` and compounds the
    index returns in day order; from the first day whose factor
    ``1 + index_return`` is not positive it is NULL.

    Per-series lags run over daily closes (one row per calendar day), the
    per-day sums are two-phase aggregates, and the level is a running window
    over one row per currency and day, so no step grows with raw volume.
    """
    priced = raw_history.where(F.col("price").isNotNull()).select(
        "asset_id", F.lower("vs_currency").alias("vs_currency"),
        strict_date("price_date").alias("day"),
        F.struct("observed_ms", "price", "market_cap").alias("_pt"))
    day_closes = (priced.groupBy(*SERIES, "day").agg(F.max("_pt").alias("_pt"))
                  .select(*SERIES, "day", F.col("_pt.price").alias("close"),
                          F.col("_pt.market_cap").alias("cap")))
    w = _by_day()
    lagged = day_closes.select(
        "vs_currency", "day", "close", F.lag("day").over(w).alias("_pd"),
        F.lag("close").over(w).alias("_pc"), F.lag("cap").over(w).alias("_wt"))
    ok = (F.datediff("day", "_pd") == 1) & (F.col("_pc") != 0) & (F.col("_wt") > 0)
    parts = lagged.where(ok).select(
        "vs_currency", "day", "_wt", (F.col("close") / F.col("_pc") - 1).alias("_r"))
    daily = parts.groupBy("vs_currency", "day").agg(
        F.count(F.lit(1)).alias("n_assets"),
        (F.sum(F.col("_wt") * F.col("_r")) / F.sum("_wt")).alias("index_return"))
    so_far = (Window.partitionBy("vs_currency").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    factor = 1 + F.col("index_return")
    broken = F.max(F.when(factor > 0, 0).otherwise(1)).over(so_far)
    growth = F.sum(F.when(factor > 0, F.log(factor))).over(so_far)
    level = F.when(broken == 0, F.lit(base) * F.exp(growth))
    return daily.select("vs_currency", "day", "n_assets", "index_return",
                        level.alias("index_level"))


def rolling_beta(closes: DataFrame, benchmark: str = "veltacoin", n: int = 90,
                 min_days: int = 30) -> DataFrame:
    """Correlation and beta of each series' daily returns against the
    benchmark asset's, over the trailing ``n`` days both have returns for.

    One row per series and common day once at least ``min_days`` common days
    are in the frame. Returns are those of :func:`consecutive_day_returns`;
    the benchmark side (one row per currency and day) is joined through the
    size check, and the frame is a row window over one row per calendar day
    of the series.
    """
    rets = consecutive_day_returns(closes)
    bench = (rets.where(F.col("asset_id") == benchmark)
             .select("vs_currency", "day", F.col("r").alias("_b")))
    others = rets.where(F.col("asset_id") != benchmark)
    pairs = attach_per_key(others, bench, ["vs_currency", "day"])
    frame = _by_day().rowsBetween(1 - n, 0)
    stats = pairs.select(
        *SERIES, "day", F.count(F.lit(1)).over(frame).alias("n_days"),
        F.covar_samp("r", "_b").over(frame).alias("_cov"),
        F.var_samp("r").over(frame).alias("_vr"), F.var_samp("_b").over(frame).alias("_vb"))
    corr = F.when((F.col("_vr") > 0) & (F.col("_vb") > 0),
                  F.col("_cov") / F.sqrt(F.col("_vr") * F.col("_vb")))
    beta = F.when(F.col("_vb") > 0, F.col("_cov") / F.col("_vb"))
    return (stats.where(F.col("n_days") >= min_days)
            .select(*SERIES, "day", "n_days", corr.alias("correlation"), beta.alias("beta")))


def implied_fx_rates(closes: DataFrame, benchmark: str = "veltacoin",
                     base: str = "usd") -> DataFrame:
    """Units of each currency per unit of ``base``, implied by the benchmark
    asset's daily closes quoted in both."""
    bench = closes.where(F.col("asset_id") == benchmark).select("vs_currency", "day", "close")
    base_close = (bench.where(F.col("vs_currency") == base)
                  .select("day", F.col("close").alias("_base")))
    quoted = bench.where(F.col("vs_currency") != base)
    joined = quoted.join(base_close, on="day", how="inner").where(F.col("_base") != 0)
    return joined.select("day", "vs_currency", (F.col("close") / F.col("_base")).alias("rate"))


def home_currency_closes(closes: DataFrame, home: str = "brl", benchmark: str = "veltacoin") -> DataFrame:
    """Every daily close restated in the ``home`` currency.

    A currency's rate on a day is the benchmark's close in ``home`` over its
    close in that currency. Days without one take the latest earlier rate,
    however old, never a later one; ``rate_day`` tells which. Closes before
    the first rate have none.

    Each rate is written out for the days it holds, which is one row per
    currency and day, so that closes find theirs by equality: no look-back
    limit, and no currency whose closes all meet in one task.
    """
    closes = checkpointed(closes.select(*SERIES, "day", "close"))
    bench = closes.where((F.col("asset_id") == benchmark) & (F.col("close") != 0)).select("vs_currency", "day", "close")
    at_home = bench.where(F.col("vs_currency") == home).select("day", F.col("close").alias("_home"))
    rates = (bench.where(F.col("vs_currency") != home).join(at_home, "day")
             .select("vs_currency", F.col("day").alias("rate_day"), (F.col("_home") / F.col("close")).alias("rate")))
    following = F.lead("rate_day").over(Window.partitionBy("vs_currency").orderBy("rate_day"))
    last_day = closes.agg(F.max("day")).first()[0]
    rates = rates.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.lit(last_day).cast("date")))
    held = rates.select("vs_currency", "rate", "rate_day", F.explode(F.sequence("rate_day", "_until")).alias("day"))
    rows = attach_per_key(closes, held, ["vs_currency", "day"], how="left")
    is_home = F.col("vs_currency") == home
    rate = F.when(is_home, 1.0).otherwise(F.col("rate"))
    return rows.select(*SERIES, "day", "close", rate.alias("rate"),
                       F.when(is_home, F.col("day")).otherwise(F.col("rate_day")).alias("rate_day"),
                       (F.col("close") * rate).alias("close_home"))


def top_movers(closes: DataFrame, k: int = 5) -> DataFrame:
    """Per day and currency, the ``k`` series with the largest absolute move
    since their previous close (however far back), ties by asset id.

    Ranking uses ``row_number() <= k``, which Spark limits map-side, so a
    currency with very many assets never sends them all to one task.
    """
    prev = F.lag("close").over(_by_day())
    moves = (closes.withColumn("_prev", prev)
             .where(F.col("_prev").isNotNull() & (F.col("_prev") != 0))
             .withColumn("move_pct", (F.col("close") / F.col("_prev") - 1) * 100))
    rank = F.row_number().over(Window.partitionBy("day", "vs_currency").orderBy(
        F.abs("move_pct").desc(), F.col("asset_id").asc()))
    ranked = moves.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("day").alias("price_date"), "vs_currency",
                         F.col("rank").cast("int").alias("rank"), "asset_id", "move_pct")


def last_close_instant(raw_history: DataFrame) -> DataFrame:
    """Per series, the latest instant with a non-NULL price."""
    rows = raw_history.where(F.col("price").isNotNull()).select(
        "asset_id", F.lower("vs_currency").alias("vs_currency"), "observed_ms")
    return rows.groupBy(*SERIES).agg(F.max("observed_ms").alias("last_ms"))

