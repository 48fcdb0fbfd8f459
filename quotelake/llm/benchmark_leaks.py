"""Benchmark questions that leaked into documents, also with other values.

Numbers, units and names become typed placeholders, one for each run of them, so
a question with changed values has the same template. Every window of the
documents' templates is hash-joined with every window of the benchmark's; an item
shorter than a window is one window of its own length. The windows that a
document and an item share at one distance, and at distances near it, since a
changed value can move what follows, must add up to most of the item. The words
behind the placeholders must map one to one, else the resemblance is chance.
All steps are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.storage import stored

WINDOW_WORDS = 6
# Part of an item's words that a leak must match.
LEAST_SHARE = 0.6
# Matched words below which only a whole item is a leak: stock phrases are shorter.
LEAST_WORDS = 10
# Benchmark windows up to this number are sent to all tasks (about 200 bytes each).
BROADCAST_WINDOWS = 500_000
# Units after a number.
UNITS = ["%", "km", "m", "cm", "mm", "kg", "g", "mg", "l", "ml", "s", "min", "h", "hours", "days",
         "years", "miles", "feet", "dollars", "euros", "usd", "eur"]


def _marked(text: Column) -> Column:
    """Text with single spaces and a sign before and after each number (1, 4),
    unit (2, 5) and name (3, 6). Neighbours of one kind are one word."""
    text = F.trim(F.regexp_replace(text, "[\\s\u0001-\u0007]+", " "))
    text = F.regexp_replace(text, "[0-9]+(?:[.,:][0-9]+)*", "\u0001$0\u0004")
    text = F.when(F.instr(text, "\u0004") > 0, F.regexp_replace(
        text, "(?i)(?<=\u0004 ?)(?:" + "|".join(UNITS) + ")(?![\\p{L}0-9])", "\u0002$0\u0005")).otherwise(text)
    # A capital after a word that does not end a sentence.
    text = F.regexp_replace(text, "(?<=[^\\s.!?:] )\\p{Lu}[\\p{Ll}'-]+(?![\\p{L}])", "\u0003$0\u0006")
    return F.regexp_replace(text, "\u0004 \u0001|\u0006 \u0003", "\u0007")


def _split(rows: DataFrame) -> DataFrame:
    """Add the words of ``marked``, and their ``kinds``: placeholders for values,
    lower case, no quotes or punctuation around them."""
    sign = "!-/:-@\\[-`{-~“”„‘’«»…¿¡"
    kinds = F.lower(F.regexp_replace(
        "marked", "([\u0001-\u0003])[^\u0004-\u0006]*[\u0004-\u0006]"
        f"|(?=[{sign}])(?:(?<=[^ {sign}])[{sign}]+(?= |$)|(?<![^ ])[{sign}]+(?=[^ {sign}]))", "$1"))
    return rows.withColumn("kinds", F.split(kinds, " ")).withColumn("marked", F.split("marked", " "))


def _hash(length: int) -> Column:
    """Of the window of so many words that begins at ``at``."""
    return F.xxhash64(F.lit(length), *[F.get("kinds", F.col("at") + k) for k in range(length)])


def _item_windows(benchmark: DataFrame) -> DataFrame:
    # The first word may be a name only where the item stands within a sentence.
    within = F.substring(_marked(F.concat(F.lit("x "), "text")), 3, 2**31 - 1)
    forms = benchmark.select("item_id", "text").where("text rlike '\\\\S'").distinct().select(
        "item_id", F.explode(F.array_distinct(F.array(_marked(F.col("text")), within))).alias("marked"))
    n_words = F.size("kinds")
    values = F.size(F.filter("kinds", lambda k: k.rlike("[\u0001-\u0003]")))
    places = _split(forms.withColumn("form", F.xxhash64("marked"))).withColumn(
        "length", F.least(n_words, F.lit(WINDOW_WORDS))).select(
        "*", n_words.alias("n_words"), (2 * values < n_words).alias("telling"),
        F.explode(F.sequence(F.lit(0), n_words - F.col("length"))).alias("at"))
    hashes = F.array(*[_hash(n) for n in range(1, WINDOW_WORDS + 1)])
    return places.select("item_id", "form", "n_words", "length", "telling", F.col("at").alias("item_at"),
                         F.element_at(hashes, F.col("length")).alias("hash"),
                         F.slice("marked", F.col("at") + 1, F.col("length")).alias("item"))


def _value(word: Column) -> Column:
    """What stands between the first and the last sign."""
    return F.regexp_replace(word, "^[^\u0001-\u0003]+|[^\u0004-\u0006]+$", "")


def _one_to_one(slots: Column) -> Column:
    return (F.size(slots) == F.size(F.array_distinct(slots.item))) & (
        F.size(slots) == F.size(F.array_distinct(slots.doc)))


def _slots(hits: Column) -> Column:
    return F.array_distinct(F.flatten(F.transform(hits, lambda h: h.slots)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the item.

    Also returns ``windows`` (matched), ``verbatim`` (whole, no value changed)
    and ``at`` (the word where the item begins, runs of names or numbers counted
    as one). A leak matches 60 % of the item's words and at least ten, or all of
    a shorter item. Where half of an item or more is values, only the same
    values match. Nulls and empty texts match nothing. Rows without doc_id give
    one result per item. Repeated rows and copies of an item give the pair once
    per id. Other columns are left out.
    """
    items = stored(_item_windows(benchmark), "benchmark-windows")
    counts = dict(items.groupBy("length").count().collect())
    if sum(counts.values()) <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    own = _split(docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), _marked(F.col("text")).alias("marked")))
    # Both arrays have one entry per word.
    own = own.select("*", F.explode(F.sequence(
        F.lit(0), F.least(F.size("kinds"), F.size("marked")) - 1)).alias("at"))
    own = own.select("doc_id", "text_key", "at", F.slice("marked", F.col("at") + 1, WINDOW_WORDS).alias("doc"),
                     F.explode(F.array(*[_hash(n) for n in sorted(counts)]).cast("array<long>")).alias("hash"))
    both = F.arrays_zip(F.col("item"), F.slice("doc", 1, F.col("length")).alias("doc"))
    slots = F.transform(F.filter(both, lambda w: w.item.rlike("[\u0001-\u0003]")),
                        lambda w: F.struct(_value(w.item).alias("item"), _value(w.doc).alias("doc")))
    pair = ["doc_id", "text_key", "item_id", "form", "n_words", "length", "telling"]
    runs = own.join(items, "hash").groupBy(*pair, (F.col("at") - F.col("item_at")).alias("at")).agg(
        F.collect_set(F.struct(F.col("item_at").alias("at"), slots.alias("slots"))).alias("hits"))
    # Each run is in two stretches, so that runs near each other meet in one.
    reach = F.greatest(F.lit(WINDOW_WORDS), F.floor(F.col("n_words") / 4))
    stretch = F.floor(F.col("at") / reach)
    passages = runs.select("*", F.explode(F.array(stretch, stretch + 1)).alias("stretch")).groupBy(
        *pair, "stretch").agg(F.min("at").alias("at"), F.sort_array(F.collect_list(F.struct(
            (-F.size("hits")).alias("order"), "at", "hits"))).alias("runs"))

    def joined(taken: Column, run: Column) -> Column:
        """With the run's windows that overlap none of the longer runs', if the values still fit."""
        fresh = F.filter(run.hits, lambda h: ~F.exists(taken, lambda t: F.abs(t["at"] - h["at"]) < F.col("length")))
        return F.element_at(F.transform(F.array(F.concat(taken, fresh)), lambda both: F.when(
            _one_to_one(_slots(both)), both).otherwise(taken)), 1)

    nothing = F.slice(F.element_at("runs", 1).hits, 1, 0)
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h["at"], h["at"] + F.col("length") - 1)))))
    found = passages.withColumn("hits", F.aggregate("runs", nothing, joined)).select(
        "*", covered.alias("covered"), F.forall(_slots(F.col("hits")), lambda s: s.item == s.doc).alias("same")).where(
        F.col("covered") >= F.greatest(F.col("n_words") * LEAST_SHARE, F.least("n_words", F.lit(LEAST_WORDS)))).where(
        "telling or same")
    return found.groupBy("doc_id", "item_id").agg(
        F.max(F.size("hits")).alias("windows"), F.min("at").alias("at"),
        F.max(F.col("same") & (F.col("covered") == F.col("n_words"))).alias("verbatim"))
