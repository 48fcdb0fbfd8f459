"""Staged relations: the raw landed columns renamed and strictly typed.

Each staging step is a list of ``(sql_expression, name)`` pairs applied over a
raw relation. The same text feeds ``selectExpr`` and the published views, so a
view and the DataFrame code can never drift apart. Staging keeps every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import (strict_date_sql, strict_decimal_sql,
                                       strict_instant_sql, utc_day_of_instant_sql)

# Staged snapshots: raw column (or cast) -> staged name.
SNAPSHOT_COLUMNS = [
    ("id", "asset_id"),
    ("symbol", "ticker"),
    ("name", "asset_name"),
    ("vs_currency", "quote_currency"),
    (strict_decimal_sql("current_price"), "price"),
    (strict_decimal_sql("market_cap"), "market_cap"),
    (strict_decimal_sql("total_volume"), "volume_24h"),
    (strict_decimal_sql("price_change_percentage_24h"), "change_pct_24h"),
    (strict_instant_sql("extracted_at"), "extracted_at"),
]

HISTORY_COLUMNS = [
    ("asset_id", "asset_id"),
    (strict_date_sql("price_date"), "price_date"),
    (strict_decimal_sql("price"), "price"),
    (strict_decimal_sql("market_cap"), "market_cap"),
    (strict_decimal_sql("volume"), "volume"),
    ("vs_currency", "quote_currency"),
    ("observed_ms", "observed_ms"),
]


def _select_sql(columns: list[tuple[str, str]]) -> list[str]:
    return [f"{expr} AS {name}" for expr, name in columns]


def stage_snapshots(raw: DataFrame) -> DataFrame:
    """Typed snapshots: ids and text unchanged, measures as decimal(38,9),
    ``extracted_at`` as an instant and ``snapshot_date`` its UTC day.

    A value that cannot be cast strictly fails the job.
    """
    staged = raw.selectExpr(*_select_sql(SNAPSHOT_COLUMNS))
    return staged.withColumn("snapshot_date", F.expr(utc_day_of_instant_sql("extracted_at")))


def stage_history(raw: DataFrame) -> DataFrame:
    """Typed history: ``price_date`` as a date, measures as decimal(38,9),
    the currency renamed to ``quote_currency``. A bad value fails the job."""
    return raw.selectExpr(*_select_sql(HISTORY_COLUMNS))


def snapshot_view_sql(source: str) -> str:
    """View text for staged snapshots over the relation named ``source``."""
    inner = ", ".join(_select_sql(SNAPSHOT_COLUMNS))
    return (f"SELECT *, {utc_day_of_instant_sql('extracted_at')} AS snapshot_date "
            f"FROM (SELECT {inner} FROM {source})")


def history_view_sql(source: str) -> str:
    """View text for the staged history over the relation named ``source``."""
    return f"SELECT {', '.join(_select_sql(HISTORY_COLUMNS))} FROM {source}"


def select_assets(df: DataFrame, ids, currency: str | None = None,
                  key: str = "asset_id", currency_col: str = "vs_currency") -> DataFrame:
    """Keep the rows of the given assets, optionally in one quote currency.

    ``ids`` is a list of ids or a DataFrame with a ``key`` column; a table of
    ids is applied as a left-semi join, so it never multiplies rows.
    """
    if isinstance(ids, DataFrame):
        out = df.join(ids.select(key).distinct(), on=key, how="left_semi")
    else:
        out = df.where(F.col(key).isin(list(ids)))
    if currency is not None:
        out = out.where(F.lower(F.col(currency_col)) == currency.lower())
    return out


def trailing_days(df: DataFrame, as_of: str, days: int = 365,
                  date_col: str = "price_date") -> DataFrame:
    """Keep rows dated from ``as_of`` minus ``days`` up to ``as_of``."""
    end = F.lit(as_of).cast("date")
    return df.where(F.col(date_col).between(F.date_sub(end, days), end))
