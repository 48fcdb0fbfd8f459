"""Language identification by the nearest centroid.

A text becomes a vector of hashed byte trigrams of its lower-cased text,
weighted by TF-IDF and scaled to length one. Each language has several
centroids, found by clustering its sample, since prose, tables and capitals
look different. The language of the centroid with the largest cosine wins; a
text farther from it than nearly all of the centroid's own members is marked as
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.storage import stored
from quotelake.llm.words import BYTE_VALUES, blocks, utf8
from quotelake.operators.series import attach_per_key

BUCKETS = 2048
CENTROIDS = 4
# Labelled texts that the model is fitted on, per language, at most.
SAMPLE_ROWS = 400
# Texts that are drawn first, as a multiple of SAMPLE_ROWS.
DRAWN_TIMES = 4
# Share of a centroid's own members that lie beyond its rejection distance.
REJECTED_SHARE = 0.005
UNKNOWN = "und"


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed byte trigrams, texts by BUCKETS, for runs of texts."""
    data, offsets = utf8(texts)
    for start, end in blocks(data, offsets):
        for start in range(start, end, 256):
            own = offsets[start:min(start + 256, end) + 1]
            values = BYTE_VALUES[data[own[0]:own[-1]]]
            rows = len(own) - 1
            if len(values) < 3:
                yield np.zeros((rows, BUCKETS), np.float32)
                continue
            # Odd factors keep the order of the three bytes.
            hashed = values[:-2] * np.uint64(0x9E3779B97F4A7C15) + values[1:-1] * np.uint64(
                0xC2B2AE3D27D4EB4F) + values[2:]
            # The last two places of a text would reach into the next one.
            bucket = np.append((hashed >> np.uint64(53)).astype(np.int64), [0, 0])
            bucket += np.repeat(np.arange(rows) * BUCKETS, np.diff(own))
            inside = np.ones(len(bucket), bool)
            ends = own[1:][np.diff(own) > 0] - own[0]
            inside[ends - 1] = False
            inside[np.maximum(ends - 2, 0)] = False
            yield np.bincount(bucket[inside], minlength=rows * BUCKETS).reshape(
                rows, BUCKETS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    languages: list[str]
    idf: np.ndarray
    centres: np.ndarray
    owner: np.ndarray
    least: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row of counts, and its cosine."""
        cosine = _unit(np.log1p(counts) * self.idf) @ self.centres.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def _sampled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [row.astype(np.int32).tobytes() for part in trigram_counts(batch.column("text"))
                  for row in part]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(counts, pa.binary())],
                                         ["lang", "counts"])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each bucket occurs; bucket -1 counts the texts."""
    for batch in batches:
        if batch.num_rows:
            counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int32).reshape(-1, BUCKETS)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(-1, BUCKETS)),
                pa.array(np.append(len(counts), (counts > 0).sum(axis=0)).astype(np.int64))], ["bucket", "n"])


def _clustered(table: pa.Table, idf: np.ndarray) -> pa.Table:
    """The centroids of one language, and the least cosine of each."""
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32).reshape(-1, BUCKETS)
    # The order of the rows must not change the result.
    own = _unit(np.log1p(counts[np.lexsort(counts.T)]) * idf)
    # Start from members far from each other.
    chosen = [own.mean(axis=0)]
    for _ in range(min(CENTROIDS, len(own)) - 1):
        chosen.append(own[(own @ _unit(np.array(chosen)).T).max(axis=1).argmin()])
    found = _unit(np.array(chosen))
    for _ in range(15):
        member = (own @ found.T).argmax(axis=1)
        found = _unit(np.array([own[member == k].mean(axis=0) if (member == k).any() else found[k]
                                for k in range(len(found))]))
    member = (own @ found.T).argmax(axis=1)
    used = np.unique(member)
    return pa.table({
        "lang": pa.array([table["lang"][0].as_py()] * len(used), pa.string()),
        "centre": pa.array([found[k].astype(np.float32).tobytes() for k in used], pa.binary()),
        "least": pa.array([np.quantile(own[member == k] @ found[k], REJECTED_SHARE) for k in used], pa.float64())})


def sample_texts(usable: DataFrame) -> DataFrame:
    """SAMPLE_ROWS distinct texts per ``lang``, or all where there are fewer.

    A hash of the text decides. The estimated number of distinct texts of a
    language gives a bound for the hash that lets a few times as many pass as
    are needed, so that no task ranks all texts of a frequent language.
    """
    drawn = usable.withColumn("draw", F.xxhash64("text"))
    sizes = drawn.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n_texts"))
    place = (F.col("draw") / 2.0**64 + 0.5) * F.col("n_texts")
    few = attach_per_key(drawn, stored(sizes, "languages"), ["lang"], stored=True).where(
        (F.col("n_texts") < 2 * DRAWN_TIMES * SAMPLE_ROWS) | (place < DRAWN_TIMES * SAMPLE_ROWS))
    first = Window.partitionBy("lang").orderBy("draw")
    return few.groupBy("lang", "draw").agg(F.min("text").alias("text")).withColumn(
        "place", F.row_number().over(first)).where(F.col("place") <= SAMPLE_ROWS).select("text", "lang")


def fit_languages(docs: DataFrame) -> Centroids | None:
    """Learn centroids from ``text`` and ``lang``, of SAMPLE_ROWS whole texts
    for each language that occurs. Each language is clustered in a task of its
    own. Rows where either is null or the text has no letter are left out; None
    if no rows remain."""
    usable = docs.select("text", "lang").where("lang is not null and text rlike '\\\\p{L}'")
    rows = stored(sample_texts(usable).mapInArrow(_sampled_counts, "lang string, counts binary"), "language-sample")
    found = dict(rows.mapInArrow(_document_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect())
    if not found:
        return None
    idf = np.log((1 + found[-1]) / (1 + np.array([found[i] for i in range(BUCKETS)]))) + 1

    def clustered(table: pa.Table) -> pa.Table:
        return _clustered(table, idf)

    centres = rows.groupBy("lang").applyInArrow(
        clustered, "lang string, centre binary, least double").orderBy("lang", "centre").toArrow()
    languages = sorted(set(centres["lang"].to_pylist()))
    return Centroids(languages, idf.astype(np.float32),
                     np.frombuffer(b"".join(centres["centre"].to_pylist()), np.float32).reshape(-1, BUCKETS),
                     np.searchsorted(languages, centres["lang"].to_pylist()), centres["least"].to_numpy())


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = model.value
    for batch in batches:
        lang, score, rejected = [], [], []
        for counts in trigram_counts(batch.column("text")):
            best, cosine = model.nearest(counts)
            lang += [model.languages[i] for i in model.owner[best]]
            score += cosine.tolist()
            rejected += (cosine < model.least[best]).tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
             pa.array(rejected, pa.bool_()), batch.column("letters")],
            ["doc_id", "lang_pred", "score", "rejected", "letters"])


def identify_language(docs: DataFrame, model: Centroids | None) -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and
    ``rejected``. Texts that are null or without a letter, and all texts if
    there is no model, get ``und`` with score 0. Other columns are ignored."""
    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letters.alias("letters"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("rejected"))
    found = rows.mapInArrow(
        partial(_predict, model=docs.sparkSession.sparkContext.broadcast(model)),
        "doc_id long, lang_pred string, score double, rejected boolean, letters boolean")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
                        (F.col("rejected") | ~F.col("letters")).alias("rejected"))
