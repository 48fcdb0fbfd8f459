"""Phrases whose words stand together more often than their parts suggest.

Only frequent phrases can matter, and most phrases are rare. So the texts are
read for each length once to count hashes of phrases, only where the shorter
phrases inside are frequent, and then once to count the frequent phrases
themselves. These counts form one stream per length. To score a phrase, its
stream is merge-joined with the shorter ones, once in prefix order, which gives
the counts of its beginnings and the ways it extends to the right, and once in
suffix order, for its endings and the ways it extends to the left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.storage import stored
from quotelake.llm.words import blocks, mix, utf8, word_hashes

# Text that one counting step takes in, unless one text is longer.
BLOCK_BYTES = 1 << 22
# Slots of the table that tells which phrases may be frequent.
FILTER_BITS = 26
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IS_GAP = _IS_BREAK.copy()
_IS_GAP[[0x20, 0x09]] = True


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of texts in lower case (A-Z only), the text that each comes
    from, and the piece: words of one piece have no break between them."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_GAP[data], out=inside[1:-1])
    inside = inside[1:-1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    kept = _LOWER[data[inside]]
    ends = np.append(np.cumsum(inside)[starts] - 1, len(kept))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kept)])
    text = np.searchsorted(offsets, starts, "right") - 1
    return words, text, np.cumsum(_IS_BREAK[data])[starts] + text if len(starts) else text


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for the ``width`` words from each position on."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _FACTOR + words[k:k + n]
    return mix(out)


def _word_hashes(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8(texts)
    hashes = [word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])[0]
              for a, b in blocks(data, offsets)]
    return np.concatenate([np.zeros(0, np.uint64), *hashes])


def _may_be_frequent(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    slots = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (table[slots >> 6] >> (slots & 63) & 1).astype(bool)


class _Block:
    """The words of some texts, as numbers and as hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.words, self.text, self.piece = split_words(data, offsets)
        encoded = self.words.dictionary_encode()
        self.n_words = len(encoded.dictionary)
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.hashes = _word_hashes(encoded.dictionary.cast(pa.large_string()))[self.codes]

    def starts(self, width: int, table: np.ndarray | None) -> np.ndarray:
        """Where phrases of ``width`` words begin whose parts one word shorter
        may be frequent by ``table``."""
        at = np.arange(max(0, len(self.codes) - width + 1))
        at = at[self.piece[at] == self.piece[at + width - 1]]
        if table is None:
            return at
        known = _may_be_frequent(run_hashes(self.hashes, width - 1), table)
        return at[known[at] & known[at + 1]]


def _hash_counts(batches: Iterator[pa.RecordBatch], width: int, table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for start, end in blocks(data, offsets, BLOCK_BYTES):
            own = offsets[start:end + 1]
            block = _Block(data[own[0]:own[-1]], own - own[0])
            hashes, counts = np.unique(run_hashes(block.hashes, width)[block.starts(width, table)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])


def _filter_table(texts: DataFrame, width: int, table: np.ndarray | None, least: int) -> np.ndarray:
    """A bit for each slot that a frequent phrase of ``width`` words falls
    into. The table has a fixed size: the more phrases there are, the more rare
    ones share a slot with a frequent one, and no frequent one is left out."""
    counts = texts.mapInArrow(partial(_hash_counts, width=width, table=table), "hash bigint, n bigint")
    slots = (counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("slot")))
    bits = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    # Stored, so that the shuffle files of this length are gone before the next.
    bits = stored(bits, "frequent-slots").toArrow()
    found = np.zeros(1 << FILTER_BITS - 6, np.int64)
    found[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return found


def _phrases(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts (lang, width, phrase, n) of the phrases in each block of texts
    that may be frequent. The empty phrase counts all words."""
    names = ["lang", "width", "phrase", "n"]
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        lang = langs.indices.to_numpy().astype(np.int64)
        data, offsets = utf8(batch["text"])
        for start, end in blocks(data, offsets, BLOCK_BYTES):
            own = offsets[start:end + 1]
            block = _Block(data[own[0]:own[-1]], own - own[0])
            word_lang = lang[start:end][block.text]
            totals = np.bincount(word_lang)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.slice(0, len(totals)), pa.array([0] * len(totals), pa.int32()),
                 pa.array([""] * len(totals)), pa.array(totals)], names)
            for width, table in enumerate(tables, 1):
                at = block.starts(width, None)
                at = at[_may_be_frequent(run_hashes(block.hashes, width)[at], table)]
                key = word_lang[at] * block.n_words + block.codes[at]
                for k in range(1, width):
                    key = np.unique(key, return_inverse=True)[1] * block.n_words + block.codes[at + k]
                _, first, counts = np.unique(key, return_index=True, return_counts=True)
                at = at[first]
                phrase = pc.binary_join_element_wise(*[block.words.take(at + k) for k in range(width)],
                                                     pa.scalar(b" ", pa.large_binary()))
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(word_lang[at]), pa.array(np.full(len(at), width, np.int32)),
                     phrase.cast(pa.string()), pa.array(counts)], names)


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words per language, and for each length the phrases
    (lang, phrase, n) with at least ``least`` occurrences."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    tables: list[np.ndarray] = []
    for width in range(1, longest + 1):
        tables.append(_filter_table(texts, width, tables[-1] if tables else None, least))
    counts = (texts.mapInArrow(partial(_phrases, tables=tables), "lang string, width int, phrase string, n bigint")
              .groupBy("lang", "width", "phrase").agg(F.sum("n").alias("n"))
              .where((F.col("n") >= least) | (F.col("width") == 0)))
    counts = stored(counts, "phrases")
    return (counts.where("width = 0 and n > 0").select("lang", F.col("n").alias("n_words")),
            [counts.where(F.col("width") == width).drop("width") for width in range(1, longest + 1)])


def _first(k: int) -> Column:
    return F.substring_index("phrase", " ", k)


def _last(k: int) -> Column:
    return F.substring_index("phrase", " ", -k)


def _scored(streams: list[DataFrame], width: int) -> DataFrame:
    """Phrases of ``width`` words with the cut that scores lowest."""
    found = streams[width - 1].withColumnRenamed("n", "a")
    for k in range(1, width):
        # In prefix order, then in suffix order.
        for part, size, name in ((_first(k), k, f"l{k}"), (_last(width - k), width - k, f"r{k}")):
            counts = streams[size - 1].select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
            found = (found.withColumn("part", part).join(counts.hint("merge"), ["lang", "part"]).drop("part"))
    # Products pass 64 bits, the quotient is a million at most.
    cuts = [F.struct(F.expr(f"1000000 * cast(a as decimal(19)) * a div (cast(l{k} as decimal(19)) * r{k})")
                     .alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
            for k in range(1, width)]
    return found.withColumn("cut", F.array_min(F.array(*cuts))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50,
                      most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words of each language.

    Texts are split at punctuation and line breaks; A-Z is read as lower case;
    a null text is empty and a null language is "und". With a, l and r the
    occurrences of a phrase, of its part before a cut and of the part behind
    it, the score is floor(1,000,000 a a / (l r)), at the cut that gives the
    least. A phrase goes when a longer one around it has ``covered`` percent of
    its occurrences or more. Repeated rows count each time; other columns are
    left out; no texts give no rows.
    """
    totals, streams = count_phrases(docs, longest, least)
    kept = []
    for width in range(2, longest + 1):
        scored = _scored(streams, width)
        if width < longest:
            # Extensions to the right and to the left.
            around = streams[width].select("lang", F.explode(F.array(_first(width), _last(width))).alias("phrase"), "n")
            around = around.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
            scored = (scored.join(around.hint("merge"), ["lang", "phrase"], "left")
                      .where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True))).drop("longer"))
        kept.append(scored)
    found = kept[0]
    for other in kept[1:]:
        found = found.unionByName(other)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return best.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
