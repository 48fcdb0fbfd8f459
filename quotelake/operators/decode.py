"""Validation and decoding of landed quote-API responses.

A response body is parsed once into a VARIANT with ``try_parse_json`` and
every check and field read works on that value, inside the JVM. Nothing is
decoded in Python.

Two kinds of response are landed:

* ``markets``: a JSON array of objects, one per asset.
* ``market_chart``: an object with lists ``prices``, ``market_caps`` and
  ``total_volumes`` of ``[epoch_ms, value]`` pairs for one asset.

A response delivered twice carries the same ``payload_id`` and is processed
once. Bodies that fail validation contribute nothing and are listed by
:func:`quarantine` with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timeparts import (date_parts, utc_batch_label, utc_date_text_from_ms,
                                           utc_day, utc_folder, utc_iso_text)

MARKETS = "markets"
CHART = "market_chart"
CHART_LISTS = ("prices", "market_caps", "total_volumes")

# Validation outcomes, in the order they are tested.
UNPARSABLE = "unparsable"
ERROR_RESPONSE = "error_response"
WRONG_SHAPE = "wrong_shape"
MISSING_LIST = "missing_list"

# Whether an object may name a field twice, as JSON allows; the last value counts.
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"

PAYLOAD_COLUMNS = ["payload_id", "endpoint", "asset_id", "vs_currency", "fetched_at", "body"]


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id``; repeated deliveries are identical copies."""
    return payloads.select(*PAYLOAD_COLUMNS).dropDuplicates(["payload_id"])


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _elements(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _is_pair(e: Column) -> Column:
    return F.coalesce(F.size(_elements(e)) == 2, F.lit(False))


def classify(endpoint: Column, v: Column) -> Column:
    """Why a parsed body fails validation, or NULL when it is valid. ``v`` is
    the body parsed with ``try_parse_json`` (NULL when it is not JSON)."""
    has_status = _is_object(v) & F.try_variant_get(v, "$.status", "variant").isNotNull()
    markets_ok = F.coalesce(F.forall(_elements(v), _is_object), F.lit(False))
    list_missing = F.lit(False)
    list_bad = F.lit(False)
    for name in CHART_LISTS:
        present = F.try_variant_get(v, f"$.{name}", "variant").isNotNull()
        list_missing = list_missing | ~present
        items = _elements(v, f"$.{name}")
        list_bad = list_bad | items.isNull() | ~F.forall(items, _is_pair)
    return (F.when(v.isNull(), F.lit(UNPARSABLE))
            .when(has_status, F.lit(ERROR_RESPONSE))
            .when((endpoint == MARKETS) & ~markets_ok, F.lit(WRONG_SHAPE))
            .when((endpoint == CHART) & (~_is_object(v) | list_missing), F.lit(MISSING_LIST))
            .when((endpoint == CHART) & list_bad, F.lit(WRONG_SHAPE)))


def with_parsed_body(payloads: DataFrame) -> DataFrame:
    """Add ``_v``, the body parsed once, and ``reason`` (NULL when valid).

    The parse is produced by a generator rather than a projection: filters on
    ``reason`` then stay above it, instead of being pushed down with the
    parse inlined into every reference (a body can be hundreds of kB).
    """
    spark = payloads.sparkSession
    before = spark.conf.get(REPEATED_NAMES, "false")
    # Read when the column is built, so the session can have its own value back.
    spark.conf.set(REPEATED_NAMES, "true")
    try:
        parsed = payloads.select(
            "*", F.inline(F.array(F.struct(F.try_parse_json("body").alias("_v")))))
    finally:
        spark.conf.set(REPEATED_NAMES, before)
    return parsed.withColumn("reason", classify(F.col("endpoint"), F.col("_v")))


def parse(payloads: DataFrame) -> DataFrame:
    """Distinct payloads with the parsed body ``_v`` and ``reason`` (NULL
    when the body is valid)."""
    return with_parsed_body(distinct_payloads(payloads))


def quarantine(payloads: DataFrame) -> DataFrame:
    """Every distinct payload whose body fails validation, with the reason."""
    return (parse(payloads).where(F.col("reason").isNotNull())
            .select("payload_id", "endpoint", "asset_id", "vs_currency", "fetched_at", "reason"))


def valid(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Distinct, valid payloads of one endpoint, with the parsed body ``_v``."""
    parsed = parse(payloads.where(F.col("endpoint") == endpoint))
    return parsed.where(F.col("reason").isNull()).drop("reason", "body")


SNAPSHOT_FIELDS_TEXT = ("id", "symbol", "name")
SNAPSHOT_FIELDS_NUMBER = ("current_price", "market_cap", "total_volume",
                          "price_change_percentage_24h")

LANDED_COLUMNS = ["payload_id", "id", "symbol", "name", "current_price", "market_cap",
                  "total_volume", "price_change_percentage_24h", "extracted_at",
                  "vs_currency", "raw_json", "year", "month", "day"]


def decode_markets(payloads: DataFrame) -> DataFrame:
    """One row per asset object of every valid markets payload.

    Text and number fields are read from the object (NULL when absent);
    ``raw_json`` keeps the whole object. Each batch is stamped with the fetch
    instant as UTC ISO text, and ``year``/``month``/``day`` are the zero-padded
    parts of its UTC day, the lake's folder keys.
    """
    return markets_rows(valid(payloads, MARKETS))


def markets_rows(good: DataFrame) -> DataFrame:
    """Decode valid markets payloads that carry their parsed body ``_v``."""
    rows = good.select("payload_id", "vs_currency", "fetched_at",
                       F.explode(_elements(F.col("_v"))).alias("_e"))
    year, month, day = date_parts(utc_day("fetched_at"))
    e = F.col("_e")
    return rows.select(
        "payload_id",
        *[F.try_variant_get(e, f"$.{f}", "string").alias(f) for f in SNAPSHOT_FIELDS_TEXT],
        *[F.try_variant_get(e, f"$.{f}", "double").alias(f) for f in SNAPSHOT_FIELDS_NUMBER],
        utc_iso_text("fetched_at").alias("extracted_at"), "vs_currency",
        F.to_json(e).alias("raw_json"),
        year.alias("year"), month.alias("month"), day.alias("day"))


def snapshot_batches(payloads: DataFrame) -> DataFrame:
    """Where each valid markets payload lands: its UTC day folder, its batch
    label (fetch instant to the second) and its number of rows."""
    good = valid(payloads, MARKETS)
    return good.select("payload_id", "vs_currency", utc_folder("fetched_at").alias("folder"),
                       utc_batch_label("fetched_at").alias("batch_label"),
                       F.size(_elements(F.col("_v"))).cast("long").alias("n_rows"))


_CONTEXT = ["payload_id", "asset_id", "vs_currency", "fetched_at"]


def _tagged_points(charts: DataFrame) -> DataFrame:
    """Every pair of the three lists of each chart, exploded in one pass:
    ``side`` (0 prices, 1 market caps, 2 volumes), ``pos`` (place in its
    list), ``observed_ms`` and ``value``. Each payload also yields one marker
    row with side -1, so a chart with empty lists is still seen."""
    v = F.col("_v")

    def tag(side: int, name: str) -> Column:
        return F.transform(_elements(v, f"$.{name}"),
                           lambda e, i: F.struct(F.lit(side).alias("side"), i.alias("pos"),
                                                 e.alias("pair")))

    marker = F.array(F.struct(F.lit(-1).alias("side"), F.lit(-1).alias("pos"),
                              F.lit(None).cast("variant").alias("pair")))
    everything = F.concat(marker, *[tag(s, n) for s, n in enumerate(CHART_LISTS)])
    rows = charts.select(*_CONTEXT, F.explode(everything).alias("_t"))
    return rows.select(*_CONTEXT, F.col("_t.side").alias("side"), F.col("_t.pos").alias("pos"),
                       F.try_variant_get("_t.pair", "$[0]", "long").alias("observed_ms"),
                       F.try_variant_get("_t.pair", "$[1]", "double").alias("value"))


def _valid_charts(payloads: DataFrame) -> DataFrame:
    return valid(payloads, CHART).select(*_CONTEXT, "_v")


def chart_points(payloads: DataFrame) -> DataFrame:
    """Every price point of every valid chart payload, with the market cap and
    volume listed at exactly the same millisecond.

    All three lists are exploded together and grouped once per (payload,
    millisecond): the prices listed there all survive, and each side list
    contributes the value it lists last at that instant, even a NULL. No
    price at an instant means no row; no side value means NULL. Keeps
    ``pos``, the point's place in the prices list, and ``fetched_at`` for
    later merges. A payload is bounded in size, so each group is small.
    """
    pts = _tagged_points(_valid_charts(payloads)).where(F.col("side") >= 0)
    side = F.col("side")
    grouped = pts.groupBy(*_CONTEXT, "observed_ms").agg(
        F.collect_list(F.when(side == 0, F.struct("pos", F.col("value").alias("price"))))
        .alias("_prices"),
        F.max(F.when(side == 1, F.struct("pos", "value"))).alias("_cap"),
        F.max(F.when(side == 2, F.struct("pos", "value"))).alias("_vol"))
    rows = grouped.select(*_CONTEXT, "observed_ms", F.col("_cap.value").alias("market_cap"),
                          F.col("_vol.value").alias("volume"),
                          F.explode("_prices").alias("_p"))
    return rows.select("payload_id", "asset_id",
                       utc_date_text_from_ms("observed_ms").alias("price_date"),
                       F.col("_p.price").alias("price"), "market_cap", "volume", "vs_currency",
                       "observed_ms", F.col("_p.pos").alias("pos"), "fetched_at")


HISTORY_COLUMNS = ["payload_id", "asset_id", "price_date", "price", "market_cap", "volume",
                   "vs_currency", "observed_ms"]


def decode_history(payloads: DataFrame) -> DataFrame:
    """Decoded history rows of all valid chart payloads."""
    return chart_points(payloads).select(*HISTORY_COLUMNS)


def chart_alignment_audit(payloads: DataFrame) -> DataFrame:
    """Per valid chart payload: prices, how many price points found a market
    cap or volume at the same millisecond, side instants with no price, and
    instants listed more than once within a side list.

    The three lists are exploded together, counted per (payload, instant) in
    one shuffle, then rolled up per payload.
    """
    pts = _tagged_points(_valid_charts(payloads))
    keys = ["payload_id", "asset_id", "vs_currency"]
    per_instant = pts.groupBy(*keys, "observed_ms").agg(
        *[F.count_if(F.col("side") == s).alias(f"_n{s}") for s in range(3)])
    p, c, v = F.col("_n0"), F.col("_n1"), F.col("_n2")
    counts = {
        "n_prices": F.sum(p),
        "n_cap_matched": F.sum(F.when(c > 0, p).otherwise(0)),
        "n_vol_matched": F.sum(F.when(v > 0, p).otherwise(0)),
        "n_cap_orphans": F.count_if((c > 0) & (p == 0)),
        "n_vol_orphans": F.count_if((v > 0) & (p == 0)),
        "n_repeated_side": F.count_if(c > 1) + F.count_if(v > 1),
    }
    per_payload = per_instant.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in counts.items()])
    return per_payload.select(*keys, *[F.col(n).cast("long").alias(n) for n in counts])


# JSON types by how Spark names them in a variant's schema.
_JSON_TYPES = [("VOID", "null"), ("BOOLEAN", "boolean"), ("STRING", "string"), ("ARRAY", "array"),
               ("OBJECT", "object"), ("BIGINT", "integer")]


def json_type(value: Column) -> Column:
    """The JSON type of a variant. A number written without point or exponent
    is an integer, so 5 and 5.0 differ. (Integers of more than 38 digits count
    as decimal, they are kept as floating-point numbers.)"""
    name = F.schema_of_variant(value)
    long_integer = name.rlike(r"^DECIMAL\([0-9]+,0\)$") & (
        F.abs(F.try_variant_get(value, "$", "decimal(38,0)")) > F.lit(2**63 - 1))
    found = F.when(long_integer, "integer")
    for start, kind in _JSON_TYPES:
        found = found.when(name.startswith(start), kind)
    return found.otherwise("decimal")


def payload_fields(payloads: DataFrame) -> DataFrame:
    """Which fields valid payloads hold, with which JSON types and since when.

    For markets payloads these are the fields of each asset object, whatever
    they are; for charts the values in the three lists. A new type or a new
    field shows up as a new row, before a load that infers types breaks on it.
    Each payload is counted by field and type on its own first, so no field's
    values are ever gathered.
    """
    context = ["payload_id", "endpoint", "fetched_at"]
    objects = (valid(payloads, MARKETS)
               .select(*context, F.explode(_elements(F.col("_v"))).alias("_e")))
    fields = objects.select(*context, F.explode(F.try_variant_get("_e", "$", "map<string,variant>"))
                            .alias("field", "value"))
    charts = valid(payloads, CHART)
    lists = F.map_from_arrays(F.array(*map(F.lit, CHART_LISTS)),
                              F.array(*[_elements(F.col("_v"), f"$.{name}") for name in CHART_LISTS]))
    points = (charts.select(*context, F.explode(lists).alias("field", "_pairs"))
              .select(*context, "field", F.explode("_pairs").alias("_pair"))
              .select(*context, "field", F.try_variant_get("_pair", "$[1]", "variant").alias("value")))
    typed = fields.unionByName(points).withColumn("json_type", json_type(F.col("value")))
    per_payload = typed.groupBy(*context, "field", "json_type").agg(F.count(F.lit(1)).alias("n"))
    return per_payload.groupBy("endpoint", "field", "json_type").agg(
        F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("n_payloads"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
