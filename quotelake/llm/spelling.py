"""Groups of spelling variants: words that differ by one letter.

When two words differ by one inserted, deleted or replaced letter, one of their
halves is the same in both. So words meet that share a half, and an FM-index of
each such share of the vocabulary finds the pairs: a search reads the equal half
exactly and goes on over the other half with one error. It starts at the end of a
word and keeps an interval of suffix ranks, one step a letter. The second half
is matched in the words as they are, the first half in the reversed words, which
is the other direction of the index.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.storage import stored

RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
# Words that one task counts before it hands them on.
COUNTED_WORDS = 200_000
# Words of one index; a half that more words share is dealt to several.
INDEX_WORDS = 20_000
# Searches that advance together.
SEARCHES = 4096


def _counted(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def batch() -> pa.RecordBatch:
        kept = {word: n for word, n in counts.items() if len(word) >= shortest}
        return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                          ["word", "n"])

    for part in batches:
        for text in part["text"]:
            # Bytes in lower case: of the letters, only A-Z change.
            counts.update(RUN.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) >= COUNTED_WORDS:
                yield batch()
                counts.clear()
    yield batch()


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words (runs of Latin letters, A-Z read as lower case) of at least
    ``shortest`` letters with ``least`` occurrences, as (word, n). Repeated
    rows count each time, a null text has no words."""
    return (docs.select("text").mapInArrow(partial(_counted, shortest=shortest), "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


class FmIndex:
    """Suffix ranks over words with a delimiter before each, read as a ring."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer("\0".join(["", *words]).encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(letters, return_inverse=True)
        n = self.size = len(text)
        # Ranks by the first 1, 2, 4, ... letters until no two are equal.
        rank, width = text, 1
        while width < 2 * n:
            rank = np.unique(rank * n + np.roll(rank, -width), return_inverse=True)[1]
            width *= 2
            if rank.max() == n - 1:
                break
        order = np.empty(n, np.int64)
        order[rank] = np.arange(n)
        self.before = text[order - 1]
        # Rank by letter: where each letter stands before a suffix, in order.
        self.places = np.sort(self.before * (n + 1) + np.arange(n))
        # The suffixes that begin with a delimiter come first.
        self.word = (np.cumsum(text == 0) - 1)[order[:len(words)]]

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of those suffixes that begin with ``letter`` and go on
        with a suffix in ``low`` to ``high``."""
        base = letter * (self.size + 1)
        return np.searchsorted(self.places, base + low), np.searchsorted(self.places, base + high)

    def codes(self, words: list[str]) -> np.ndarray:
        """Words of one length as rows of letter numbers; -1 if the index lacks the letter."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        found = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        return np.where(self.letters[found] == letters, found, -1)


def _searched(index: FmIndex, words: np.ndarray, exact: int,
              across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``words``, number of an indexed word) where the last
    ``exact`` letters are equal and, before them, the indexed word has one
    letter replaced or one less. ``across`` says whether to leave out a letter
    that repeats up to the exact part: the search from the other end may too."""
    low, high = index.step(np.zeros(len(words), np.int64), np.zeros(len(words), np.int64),
                           np.full(len(words), index.size))
    row = np.arange(len(words))
    # Searches that have met their error: row, low, high.
    met = [np.zeros(0, np.int64)] * 3
    length = words.shape[1]
    repeats = np.ones(len(words), bool)
    for at in range(length - 1, -1, -1):
        letter = words[:, at]
        after = [met[0], *index.step(letter[met[0]], met[1], met[2])]
        if at < length - exact:
            replaced = _other_letters(index, row, low, high, letter[row])
            # Of equal letters in a row, only the first is left out.
            left_out = letter[row] != words[row, at - 1] if at else np.ones(len(row), bool)
            repeats &= letter == words[:, at + 1]
            if not across:
                left_out &= ~repeats[row]
            after = [np.concatenate(parts) for parts in zip(
                after, replaced, (row[left_out], low[left_out], high[left_out]))]
        met = [values[after[2] > after[1]] for values in after]
        low, high = index.step(letter[row], low, high)
        alive = high > low
        row, low, high = row[alive], low[alive], high[alive]
    low, high = index.step(np.zeros(len(met[0]), np.int64), met[1], met[2])
    # Words are distinct, so at most one is left for each search.
    return met[0][high > low], index.word[low[high > low]]


def _other_letters(index: FmIndex, row: np.ndarray, low: np.ndarray, high: np.ndarray,
                   letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The searches that go on with each letter but the given one. Small
    intervals are read rank by rank, large ones are tried for each letter."""
    few = high - low <= len(index.letters)
    width = (high - low)[few]
    which = np.repeat(np.flatnonzero(few), width)
    ranks = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + low[which]
    choice = np.unique(which * len(index.letters) + index.before[ranks])
    many = np.flatnonzero(~few)[:, None] * len(index.letters) + np.arange(len(index.letters))
    choice = np.concatenate([choice, many.ravel()])
    which, other = choice // len(index.letters), choice % len(index.letters)
    keep = (other != letter[which]) & (other > 0)
    which, other = which[keep], other[keep]
    return row[which], *index.step(other, low[which], high[which])


def _near_in_share(batches: Iterator[pa.RecordBatch], longer_half: bool) -> Iterator[pa.RecordBatch]:
    """For the words of one share, the number of near words found in it and
    the most frequent of them."""
    parts = [part for part in batches if part.num_rows]
    if not parts:
        return
    share = pa.Table.from_batches(parts).to_pandas()
    if not longer_half:
        share["word"] = share["word"].str[::-1]
    counts = dict(zip(share["word"], share["n"]))
    indexed = share["word"][share["part"] == share["own_part"]].unique().tolist()
    index = FmIndex(indexed)
    marks = np.array([zlib.crc32((w if longer_half else w[::-1]).encode()) for w in indexed])
    searches = share[share["searched"]]
    near: dict[str, list] = {}

    def add(word: str, other: str) -> None:
        # The word as it is read, not as it is searched for, decides ties.
        best = (-counts[other], other if longer_half else other[::-1])
        known = near.setdefault(word, [0, best])
        known[0] += 1
        known[1] = min(known[1], best)

    for length, group in searches.groupby(searches["word"].str.len()):
        for start in range(0, len(group), SEARCHES):
            some = group[start:start + SEARCHES]
            queries = some["word"].tolist()
            row, found = _searched(index, index.codes(queries), (length + longer_half) // 2, longer_half)
            # A half that is dealt to several shares finds each word in one.
            own = marks[found] % some["parts"].to_numpy()[row] == some["part"].to_numpy()[row]
            for i, k in zip(row[own].tolist(), found[own].tolist()):
                add(queries[i], indexed[k])
                if len(indexed[k]) < length:
                    # Only the longer word searches for the shorter one.
                    add(indexed[k], queries[i])
    words = [w if longer_half else w[::-1] for w in near]
    yield pa.RecordBatch.from_arrays(
        [pa.array(words, pa.string()), pa.array([n for n, _ in near.values()], pa.int64()),
         pa.array([-best[0] for _, best in near.values()], pa.int64()),
         pa.array([best[1] for _, best in near.values()], pa.string())], ["word", "n_near", "best_n", "best"])


def _dealt(words: DataFrame, longer_half: bool, index_words: int) -> DataFrame:
    """Each word once for each half by which it searches or is found, and
    the part of that half's words to which it belongs."""
    text = F.col("word") if longer_half else F.reverse("word")
    extra = int(longer_half)
    halves = words.select(
        "word", "n", F.explode(F.array_distinct(F.transform(
            F.array(F.lit(extra), F.lit(extra + 1)),
            lambda more: F.floor((F.length("word") + more) / 2).cast("int")))).alias("size"))
    halves = halves.select(
        "word", "n", F.substring(text, -F.col("size"), F.col("size")).alias("half"),
        (F.col("size") == F.floor((F.length("word") + extra) / 2)).alias("searched"))
    large = (halves.groupBy("half").agg(F.ceil(F.count(F.lit(1)) / index_words).cast("int").alias("parts"))
             .where("parts > 1"))
    dealt = halves.join(large, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = (F.crc32(F.col("word").cast("binary")) % F.col("parts")).cast("int")
    every = F.when(F.col("searched"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    return dealt.select("half", "word", "n", "searched", "parts", own.alias("own_part"), F.explode(every).alias("part"))


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """For each word with near words (exactly one letter inserted, deleted or
    replaced): their number, and the most frequent one with its count, the
    first in code-point order among equals. ``words`` has distinct words of two
    letters or more, with their counts ``n``."""
    shares = max(1, -(-words.count() // index_words))
    found = []
    for longer_half in (True, False):
        dealt = _dealt(words, longer_half, index_words).repartition(shares, "half", "part")
        found.append(dealt.mapInArrow(partial(_near_in_share, longer_half=longer_half),
                                      "word string, n_near bigint, best_n bigint, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return (found[0].unionByName(found[1]).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.word").alias("best")))


def group_variants(words: DataFrame, times: int = 2, index_words: int = INDEX_WORDS) -> DataFrame:
    """Each word with its form, the most frequent near word if that is at
    least ``times`` as frequent, and its root, the last form of the chain.

    Every word stays; one without form is its own root. No words give no rows.
    Counts grow along a chain, so that it ends, and jumping to the form's form
    reaches the end of all chains in few steps."""
    if times < 2:
        raise ValueError("a form must be at least twice as frequent")
    words = stored(words.select("word", "n"), "words")
    near = near_words(words, index_words)
    has_form = F.col("best_n") >= F.col("n") * times
    grouped = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best")).alias("form"),
        F.when(has_form, F.col("best_n")).alias("form_n")), "forms")
    jumps = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(jumps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        jumps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return grouped.join(jumps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
