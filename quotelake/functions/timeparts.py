"""UTC calendar arithmetic that does not depend on the session time zone.

``to_date`` and ``date_format`` follow ``spark.sql.session.timeZone``; the lake
layout and price dates are defined in UTC, so they are derived from epoch
arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_from_ms(ms) -> Column:
    """UTC date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def utc_date_text_from_ms(ms) -> Column:
    """UTC day of epoch milliseconds as 'YYYY-MM-DD'."""
    return utc_day_from_ms(ms).cast("string")


def utc_day(ts) -> Column:
    """UTC date of an instant (timestamp)."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / US_PER_DAY).cast("int"))


def day_number(date) -> Column:
    """Days since 1970-01-01 of a date column."""
    return F.unix_date(_col(date))


def date_parts(date) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day text of a date."""
    d = _col(date)
    return (F.lpad(F.year(d).cast("string"), 4, "0"),
            F.lpad(F.month(d).cast("string"), 2, "0"),
            F.lpad(F.dayofmonth(d).cast("string"), 2, "0"))


def _clock_parts(ts):
    us = F.unix_micros(_col(ts))
    days = F.floor(us / US_PER_DAY)
    in_day = us - days * US_PER_DAY
    secs = F.floor(in_day / 1_000_000)
    frac = in_day - secs * 1_000_000
    return (F.date_from_unix_date(days.cast("int")),
            F.floor(secs / 3600).cast("int"),
            F.floor((secs % 3600) / 60).cast("int"),
            (secs % 60).cast("int"),
            frac.cast("int"))


def utc_iso_text(ts) -> Column:
    """'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00' in UTC, fraction omitted when zero."""
    day, hh, mi, ss, frac = _clock_parts(ts)
    base = F.format_string("%sT%02d:%02d:%02d", day.cast("string"), hh, mi, ss)
    fraction = F.when(frac == 0, F.lit("")).otherwise(F.format_string(".%06d", frac))
    return F.when(_col(ts).isNotNull(), F.concat(base, fraction, F.lit("+00:00")))


def utc_batch_label(ts) -> Column:
    """'YYYYMMDDTHHMMSS' in UTC, truncated to the second."""
    day, hh, mi, ss, _ = _clock_parts(ts)
    return F.when(_col(ts).isNotNull(), F.format_string(
        "%sT%02d%02d%02d", F.regexp_replace(day.cast("string"), "-", ""), hh, mi, ss))


def utc_folder(ts) -> Column:
    """'year=YYYY/month=MM/day=DD' of the UTC day of an instant."""
    y, m, d = date_parts(utc_day(ts))
    return F.when(_col(ts).isNotNull(),
                  F.concat(F.lit("year="), y, F.lit("/month="), m, F.lit("/day="), d))
