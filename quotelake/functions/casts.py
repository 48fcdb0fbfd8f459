"""Strict staging casts.

Staged measures are ``decimal(38,9)``: the double's shortest decimal text
rounded half away from zero to nine places. Spark's own cast does exactly that
rounding, but turns NaN and infinity into NULL even under ANSI mode, so each
cast carries an explicit guard that fails the job instead. The same checks
are exposed as predicates so a pre-flight report can list offending values.

The casts are written as SQL text so that published views and DataFrame code
share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,9)"
# A decimal(38,9) holds 29 integer digits.
DECIMAL_LIMIT = "1e29"

DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INSTANT_PATTERN = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                   "([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$")


def bad_number_sql(col: str) -> str:
    """True for a non-NULL double that cannot become a decimal(38,9)."""
    return f"(isnan({col}) OR abs({col}) >= {DECIMAL_LIMIT})"


def bad_date_sql(col: str) -> str:
    """True for non-NULL text that is not a valid date written 'YYYY-MM-DD'."""
    return (f"({col} IS NOT NULL AND (NOT ({col} RLIKE '{DATE_PATTERN}') "
            f"OR try_cast({col} AS DATE) IS NULL))")


def bad_instant_sql(col: str) -> str:
    """True for non-NULL text that is not an ISO-8601 instant with an offset."""
    return (f"({col} IS NOT NULL AND (NOT ({col} RLIKE '{INSTANT_PATTERN}') "
            f"OR try_cast({col} AS TIMESTAMP) IS NULL))")


def _digits_sql(col: str, digits: int) -> str:
    return f"format_string('%.{digits}g', {col})"


def shortest_decimal_sql(col: str) -> str:
    """A double as decimal(38,9) through its shortest round-trip decimal text.

    Casting a double straight to decimal goes through the JVM's
    ``Double.toString``, which on some runtimes prints 17 digits where 16 or
    fewer identify the value (7.2162072492349E16 comes out as
    72162072492348992). The text with the fewest of 15, 16 or 17 significant
    digits that reads back as the same double is the shortest one; it is then
    rounded half away from zero to nine places.

    Formatting is slow, and most values don't need it: no two numbers of up to 15
    digits are the same double, so where the JVM prints that few, they are right.
    """
    few_digits = f"length(substring_index(CAST({col} AS STRING), 'E', 1)) <= 16"
    branches = " ".join(
        f"WHEN CAST({_digits_sql(col, d)} AS DOUBLE) = {col} "
        f"THEN CAST({_digits_sql(col, d)} AS {DECIMAL_TYPE})" for d in (15, 16))
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {few_digits} THEN CAST({col} AS {DECIMAL_TYPE}) {branches} "
            f"ELSE CAST({_digits_sql(col, 17)} AS {DECIMAL_TYPE}) END")


def strict_decimal_sql(col: str) -> str:
    return (f"CASE WHEN {bad_number_sql(col)} THEN raise_error(concat("
            f"'value of {col} cannot be staged as {DECIMAL_TYPE}: ', "
            f"cast({col} AS STRING))) ELSE {shortest_decimal_sql(col)} END")


def strict_date_sql(col: str) -> str:
    return (f"CASE WHEN {bad_date_sql(col)} THEN raise_error(concat("
            f"'value of {col} is not a yyyy-MM-dd date: ', {col})) "
            f"ELSE try_cast({col} AS DATE) END")


def strict_instant_sql(col: str) -> str:
    return (f"CASE WHEN {bad_instant_sql(col)} THEN raise_error(concat("
            f"'value of {col} is not an ISO-8601 instant: ', {col})) "
            f"ELSE cast({col} AS TIMESTAMP) END")


def utc_day_of_instant_sql(col: str) -> str:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return (f"date_from_unix_date(CAST(floor(unix_micros({col}) / 86400000000) "
            f"AS INT))")


def strict_decimal(col: str) -> Column:
    return F.expr(strict_decimal_sql(col))


def strict_date(col: str) -> Column:
    return F.expr(strict_date_sql(col))


def strict_instant(col: str) -> Column:
    return F.expr(strict_instant_sql(col))


def instant(col: str) -> Column:
    """Lenient read of ISO text with an offset as an instant (NULL if invalid)."""
    return F.col(col).try_cast("timestamp")
