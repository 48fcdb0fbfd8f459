"""Document quality from the text itself and from the sites it comes from.

A logistic model on a few measures of the text gives each document's evidence.
Sites add what is known about their other documents: a host's share of good
documents is drawn toward the share of all documents, and a path's share toward
its host's, the more the fewer documents they have. The document's odds are
then moved from the overall share to the share of its path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.storage import stored
from quotelake.llm.words import blocks, utf8, word_hashes
from quotelake.operators.series import attach_per_key

# Labelled documents that the text model is fitted on, at most.
SAMPLE_ROWS = 20_000
# Documents that the prior share of a host or path counts for.
PRIOR_DOCUMENTS = 50.0
# Documents less likely to be good than this are rejected.
LEAST_QUALITY = 0.35
EMPTY_QUALITY = 0.0

_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_MARK = np.isin(np.arange(256), [ord(c) for c in "!#$%&*|~^=<>{}[]\\_+"])


def measures(texts: pa.Array) -> np.ndarray:
    """Per text: share of capitals, of marks and of other signs, share of
    repeated words and of words equal to the one before, and its length."""
    data, offsets = utf8(texts)
    out = np.zeros((len(texts), 6), np.float32)
    for start, end in blocks(data, offsets):
        own = offsets[start:end + 1]
        part = data[own[0]:own[-1]]
        at = own - own[0]
        words, first = word_hashes(part, at)
        sums = [np.concatenate([[0], np.cumsum(table[part])]) for table in (_LETTER, _UPPER, _MARK)]
        letters, upper, marks = (s[at[1:]] - s[at[:-1]] for s in sums)
        size = np.maximum(np.diff(at), 1)
        for i in range(end - start):
            own_words = words[first[i]:first[i + 1]]
            n = max(len(own_words), 1)
            out[start + i, 3:5] = (1 - len(np.unique(own_words)) / n if len(own_words) else 0,
                                   (own_words[1:] == own_words[:-1]).sum() / n)
        out[start:end, 0] = upper / np.maximum(letters, 1)
        out[start:end, 1] = marks / size
        out[start:end, 2] = 1 - letters / size
        out[start:end, 5] = np.log1p(np.diff(first)) / 10
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.array(list(measures(batch.column("text"))), pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("site"), rows],
                                         ["doc_id", "site", "measures"])


def _basis(x: np.ndarray) -> np.ndarray:
    """Measures, their square roots and a constant."""
    return np.column_stack([x, np.sqrt(np.maximum(x, 0)), np.ones(len(x))])


def fit(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps."""
    x = _basis(x)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return weights


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``evidence`` (the text alone), ``quality`` (0 to 1, with the
    site) and ``keep`` of each row.

    ``docs`` has doc_id, text and source, read as host or host/path; ``labels``
    has doc_id and quality (1 good, 0 bad). A null source is a site of its own.
    Null and empty texts have quality 0 and are rejected. Without labels of
    both classes every other document is kept with quality 0.5. Repeated rows
    stay; other columns are left out.
    """
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("site"),
        F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _measured, "doc_id long, site string, measures array<float>"), "text-measures")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    sample = rows.where("measures[5] > 0").join(known, "doc_id").orderBy(F.xxhash64("doc_id")).limit(
        SAMPLE_ROWS).select("measures", "good").toArrow()
    good = sample["good"].to_numpy().astype(float)
    if not 0 < good.sum() < len(good):
        weights = np.zeros(13)
    else:
        weights = fit(np.array(sample["measures"].to_pylist()), good)
    values = [F.element_at("measures", i + 1).cast("double") for i in range(6)]
    line = sum((F.lit(float(w)) * v for w, v in zip(
        weights, [*values, *(F.sqrt(F.greatest(v, F.lit(0.0))) for v in values), F.lit(1.0)])), F.lit(0.0))
    scored = rows.select("doc_id", "site", (F.element_at("measures", 6) > 0).alias("filled"),
                         F.greatest(F.lit(-30.0), F.least(F.lit(30.0), line)).alias("logit")).withColumn(
        "evidence", 1 / (1 + F.exp(-F.col("logit")))).withColumn("host", F.substring_index("site", "/", 1))
    # Group sums first, then priors from the level above.
    paths = scored.groupBy("host", "site").agg(F.sum("evidence").alias("sum"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("sum").alias("host_sum"), F.sum("n").alias("host_n"))
    total, n = hosts.agg(F.sum("host_sum"), F.sum("host_n")).first()
    overall = min(max((total or 0) / max(n or 0, 1), 0.01), 0.99)
    k = PRIOR_DOCUMENTS
    shares = paths.join(hosts, "host").withColumn(
        "host_share", (F.col("host_sum") + k * overall) / (F.col("host_n") + k)).select(
        "site", ((F.col("sum") + k * F.col("host_share")) / (F.col("n") + k)).alias("share"))
    odds = F.exp(-F.col("logit")) * (overall / (1 - overall)) * (1 - F.col("share")) / F.col("share")
    quality = F.when(F.col("filled"), 1 / (1 + odds)).otherwise(EMPTY_QUALITY)
    return attach_per_key(scored, shares, ["site"]).select(
        "doc_id", F.when(F.col("filled"), F.col("evidence")).otherwise(EMPTY_QUALITY).alias("evidence"),
        quality.alias("quality"), (quality >= LEAST_QUALITY).alias("keep"))
