"""MinHash fingerprints of documents, and near copies found through them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from quotelake.llm.storage import stored
from quotelake.llm.words import blocks, shingle_hashes, shingle_sets, utf8, word_hashes

PERMUTATIONS = 128
# Four values to a band: documents of similarity 0.75 share one of the 32 bands
# with a chance of 0.999995.
BAND_VALUES = 4
LEAST_SIMILARITY = 0.75
# Turns with one candidate per band before all pairs left are compared.
HEAD_TURNS = 4

_draw = np.random.default_rng(31415)
# The permutations h -> a*h + b modulo 2**32, with odd a.
_FACTORS = _draw.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_TERMS = _draw.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row per text: the smallest value of its shingles under each
    permutation, cut to 16 bits. Texts without words have all ones."""
    data, offsets = utf8(texts)
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    for start, end in blocks(data, offsets):
        own = offsets[start:end + 1]
        hashes, at = shingle_hashes(*word_hashes(data[own[0]:own[-1]], own - own[0]))
        full = np.flatnonzero(np.diff(at))
        if not len(full):
            continue
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        moved = np.empty_like(hashes)
        for k in range(PERMUTATIONS):
            np.multiply(hashes, _FACTORS[k], out=moved)
            np.add(moved, _TERMS[k], out=moved)
            out[start + full, k] = np.minimum.reduceat(moved, at[full]) >> np.uint32(8)
    return out


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The MinHash signature of a text as bytes; equal texts give equal bytes,
    a null counts as an empty text."""
    return pa.array([row.tobytes() for row in signatures(texts)], pa.binary())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The estimated Jaccard similarity of the texts behind two fingerprints."""
    if not len(left):
        return pa.array([], pa.float64())
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, PERMUTATIONS)
            for x in (left, right))
    return pa.array((a == b).mean(axis=1))


def _bands(signature: Column) -> Column:
    """The signature's bands, each with its number in front."""
    width = 2 * BAND_VALUES
    return F.transform(F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND_VALUES - 1)),
                       lambda i: F.xxhash64(i, F.substring(signature, i * width + 1, F.lit(width))))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for a, b in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(shared / max(1, len(a) + len(b) - shared))
        similarity = pa.array(found, pa.float64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("near_id"), similarity],
            ["doc_id", "near_id", "similarity"]).filter(
            pa.array([x >= LEAST_SIMILARITY for x in found], pa.bool_()))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of doc_id and near_id whose texts are near copies."""
    return stored(pairs.distinct().join(docs.withColumnRenamed("text", "text_a"), "doc_id").join(
        docs.select(F.col("doc_id").alias("near_id"), F.col("text").alias("text_b")), "near_id").select(
        "doc_id", "near_id", "text_a", "text_b").mapInArrow(
        _similar, "doc_id long, near_id long, similarity double"), "near-copies")


def near_copies(docs: DataFrame) -> DataFrame:
    """Documents that resemble an earlier one: ``doc_id``, ``near_id`` (smaller)
    and their exact ``similarity`` of 0.75 or more.

    Each document is compared with the smallest doc_id in each of its bands,
    so a group of copies gives rows in proportion to its size. Documents without
    a partner are taken up again with new heads, and those still left are compared
    with every earlier document of their bands. Rows without doc_id and texts
    without words have no partner; other columns of ``docs`` are ignored;
    repeated rows give repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        "doc_id is not null and text rlike '[^ \\\\t-\\\\r]'")
    signed = docs.select("doc_id", fingerprint("text").alias("signature"))
    bands = stored(signed.select("doc_id", F.explode(_bands(F.col("signature"))).alias("band")), "bands")
    single, heads, found = bands, bands, None
    for _ in range(HEAD_TURNS):
        first = heads.groupBy("band").agg(F.min("doc_id").alias("near_id"), F.max("doc_id").alias("last"))
        met = stored(heads.join(first.where("near_id < last"), "band").where("near_id < doc_id").select(
            "doc_id", "band", "near_id"), "band-members")
        links = _verified(met.select("doc_id", "near_id"), docs)
        found = links if found is None else found.unionByName(links)
        linked = links.select("doc_id").distinct()
        single = single.join(linked, "doc_id", "left_anti")
        # A head has met its whole band.
        heads = stored(met.select("doc_id", "band").join(linked, "doc_id", "left_anti"), "open-bands")
        if links.isEmpty():
            break
    earlier = bands.select("band", F.col("doc_id").alias("near_id")).distinct()
    left = single.join(earlier, "band").where("near_id < doc_id").select("doc_id", "near_id")
    return found.unionByName(_verified(left, docs))
