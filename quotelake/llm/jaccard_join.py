"""Exact Jaccard self-join of documents over word shingles, and its groups.

The Jaccard distance between shingle sets is a metric, and the join uses it
three times:

1. Regions. Every shingle ``{s}`` is a pivot; the pivots nearest to a document
   are its own shingles, all equally far, so one fixed order (rare shingles
   first) breaks the tie. If two documents are linked, at most a quarter of
   either one's shingles is missing in the other. A document is therefore
   copied into the regions of its first ``n - ceil(3n/4) + 1`` shingles, and
   two linked documents always meet in a region.
2. Pivots within regions. A member of each region serves as the region's own
   pivot. Each document is compared with the pivot with which it shares most
   regions, and linked documents merge into components. A region whose members
   all ended in one component is finished, so a group of a million near copies
   costs about a million comparisons, not their square.
3. Recursion. Regions that still hold several components are taken up again
   with other pivots. Once the pairs left are few, all of them are taken, so that
   no link is lost. The number of regions that a pair shares bounds its
   similarity; only pairs that can still be linked are compared.

Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.components import contract
from quotelake.llm.storage import stored
from quotelake.llm.words import (blocks, mix, shingle_hashes, shingle_sets, utf8,
                                 word_hashes)
from quotelake.operators.series import attach_per_key

# Two sets are linked when SHARE * |union| <= 100 * |intersection|.
SHARE = 75
# Shingles this frequent are ordered by their frequency, the others by hash.
# One in COMMON_PART of all shingles bounds their table to that many rows.
COMMON_PART = 1 << 20
COMMON_LEAST = 8
# Pairs left over per shared region row below which all of them are compared.
PAIRS_PER_ROW = 16


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that a batch of documents holds at least three times, and the
    number of all shingles under the key 0."""
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        parts = [np.zeros(0, np.uint64)]
        for start, end in blocks(data, offsets):
            own = offsets[start:end + 1]
            parts.append(shingle_hashes(*word_hashes(data[own[0]:own[-1]], own - own[0]))[0])
        hashes = np.sort(np.concatenate(parts))
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
        counts = np.diff(np.append(starts, len(hashes)))
        keep = counts >= 3
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(hashes[starts[keep]], np.uint64(0)).view(np.int64)),
            pa.array(np.append(counts[keep], len(hashes)).astype(np.int64))], ["key", "n"])


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of frequent shingles and their counts.

    At most COMMON_PART rows reach the driver, since each stands for more than
    that share of all shingles. Counts may be low for shingles spread thinly;
    the join stays exact under any order, the counts only keep regions small.
    """
    counts = stored(texts.mapInArrow(_frequent, "key long, n long")
                    .groupBy("key").agg(F.sum("n").alias("n")), "frequent")
    total = counts.where("key = 0").agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") >= max(COMMON_LEAST, total // COMMON_PART)).where(
        "key <> 0").toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["n"].to_numpy()[order]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit identity of a shingle set, 0 for the empty set."""
    if not len(shingles):
        return 0
    return int(mix(np.array([mix(shingles + np.uint64(1)).sum() + np.uint64(len(shingles))],
                            dtype=np.uint64)).view(np.int64)[0]) or 1


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids = [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            ids.append(set_id(shingles))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
            ["doc_id", "n_shingles", "set_id"])


def _regions(batches: Iterator[pa.RecordBatch], common) -> Iterator[pa.RecordBatch]:
    """Rows (region, set, size, position) of each set's first shingles. Copies
    met by the same task are given once."""
    keys, counts = common.value
    maybe = np.zeros(1 << 24, dtype=bool)
    maybe[(keys >> np.uint64(40)).astype(np.int64)] = True
    seen: set[int] = set()
    for batch in batches:
        regions, ids, sizes = [np.zeros(0, np.uint64)], [], []
        for shingles in shingle_sets(batch.column(0)):
            own = set_id(shingles)
            if not own or own in seen:
                continue
            seen.add(own)
            n = len(shingles)
            hits = np.flatnonzero(maybe[(shingles >> np.uint64(40)).astype(np.int64)])
            if len(hits) and len(keys):
                at = np.minimum(np.searchsorted(keys, shingles[hits]), len(keys) - 1)
                weight = np.zeros(n, np.int64)
                weight[hits] = np.where(keys[at] == shingles[hits], counts[at], 0)
                shingles = shingles[np.argsort(weight, kind="stable")]
            regions.append(shingles[:n - (n * SHARE + 99) // 100 + 1])
            ids.append(own)
            sizes.append(n)
        lengths = [len(r) for r in regions[1:]]
        position = np.concatenate([np.zeros(0, np.int64), *map(np.arange, lengths)])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate(regions).view(np.int64)),
            pa.array(np.repeat(np.array(ids, np.int64), lengths)),
            pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
            pa.array(position.astype(np.int32))], ["region", "node", "n", "at"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set behind each node, 40 bits of each hash: two sets of a thousand
    shingles get one match too many with a chance of one in a million."""
    for batch in batches:
        nodes, packed = [], []
        for node, shingles in zip(batch.column("node").to_pylist(), shingle_sets(batch.column("text"))):
            # Rows may repeat a doc_id with another text.
            if set_id(shingles) == node:
                nodes.append(node)
                packed.append(shingles.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(packed, pa.binary())],
                                         ["node", "shingles"])


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    part = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 5)
    full = np.zeros((len(part), 8), np.uint8)
    full[:, 3:] = part
    return full.view(np.uint64).ravel()


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets reach the similarity."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            both = np.sort(np.concatenate([_unpacked(a), _unpacked(b)]))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= SHARE * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _may_link(n_a: Column, at_a: Column, n_b: Column, at_b: Column) -> Column:
    """Whether two sets that share a region can reach the similarity, taking
    the region for their first common one (a linked pair passes there)."""
    shared = F.least(n_a - at_a, n_b - at_b, n_a, n_b)
    return 100 * shared >= SHARE * (n_a + n_b - shared)


def _pairs_left(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that share a region and can be linked.

    Of two sets, let the one whose last region comes first in the common order
    be the shorter read. Every shingle that its regions have in common with the
    other set is a region of both, so the others of its regions are missing in
    the other set. Which one is the shorter read is not known here, so the
    weaker of the two bounds counts.
    """
    other = rows.select("region", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "at", "comp")))
    n, n_b, at, at_b = (F.col(c) for c in ("n", "n_b", "at", "at_b"))
    # At any common region, at most as many shingles are shared before it as
    # the smaller position.
    most = F.least(at, at_b) + F.least(n - at, n_b - at_b)
    pairs = rows.join(other, "region").where("node < node_b and comp <> comp_b").where(
        100 * most >= SHARE * (n + n_b - most)).groupBy(
        F.col("node").alias("a"), F.col("node_b").alias("b")).agg(
        F.count("*").cast("int").alias("regions"), F.min("n").alias("n"), F.min("n_b").alias("n_b"),
        F.min("at").alias("at"), F.min("at_b").alias("at_b"))
    behind = F.ceil(F.greatest(n, n_b) * SHARE / 100).cast("int") - 1
    most = F.least(F.col("regions") + behind, n, n_b)
    return pairs.where(_may_link(n, at, n_b, at_b)).where(
        100 * most >= SHARE * (n + n_b - most)).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The linked pairs. Sets in no pair are left out before the shuffle."""
    pairs = stored(pairs, "pairs")
    used = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = attach_per_key(sets, stored(used, "paired-nodes"), ["node"], stored=True)
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.select("a", "b").join(b, "b").join(a, "a").select(
        "a", "b", "set_a", "set_b").mapInArrow(_linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents that chains of links of similarity 0.75 connect.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles`` (distinct five-word shingles; a
    shorter text counts as one) and ``component_id``, the smallest doc_id of
    the group. A text that is null or has no words is linked with nothing. If
    every doc_id of a group is null, so is the component_id. Repeated rows
    stay and share a group. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.select("text")
    described = stored(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, set_id long"), "shingle-sets")
    common = spark.sparkContext.broadcast(common_shingles(texts))

    # Regions with a single set cannot hold a link. Copies of a set in several
    # tasks count once.
    rows = texts.mapInArrow(partial(_regions, common=common),
                            "region long, node long, n int, at int")
    region = Window.partitionBy("region")
    shared = stored(
        rows.withColumn("low", F.min("node").over(region))
        .withColumn("high", F.max("node").over(region))
        .where("low <> high").drop("low", "high").distinct(), "regions")
    nodes = stored(shared.select("node").distinct(), "nodes")

    # One text for each set that shares a region.
    first = described.groupBy(F.col("set_id").alias("node")).agg(
        F.min("doc_id").alias("doc_id")).join(nodes, "node")
    sets = stored(docs.join(first, "doc_id").select("node", "text")
                  .mapInArrow(_sets, "node long, shingles binary"), "candidate-sets")

    labels = nodes.select("node", F.col("node").alias("comp"))
    open_rows = shared.withColumn("comp", F.col("node"))
    turn = 0
    while True:
        # The member with the smallest hash is the pivot, another one each turn.
        drawn = F.struct(F.xxhash64("region", "node", F.lit(turn)).alias("draw"),
                         F.col("node").alias("a"), F.col("n").alias("n_a"),
                         F.col("at").alias("at_a"), F.col("comp").alias("comp_a"))
        pairs = open_rows.withColumn("pivot", F.min(drawn).over(region)).select(
            "pivot.*", F.col("node").alias("b"), F.col("comp").alias("comp_b"), "n", "at").where(
            F.col("comp_a") != F.col("comp_b")).where(
            _may_link(F.col("n_a"), F.col("at_a"), F.col("n"), F.col("at")))
        # Of its pivots, a document is compared with the one it shares most with.
        pairs = pairs.groupBy("a", "b").count().groupBy("b").agg(
            F.max_by("a", "count").alias("a"))
        links = _verified(pairs, sets)
        by_comp = links.join(labels.select(F.col("node").alias("a"), F.col("comp").alias("ca")), "a")
        by_comp = by_comp.join(labels.select(F.col("node").alias("b"), F.col("comp").alias("cb")), "b")
        labels = contract(labels, stored(by_comp.select(
            F.col("ca").alias("a"), F.col("cb").alias("b")), "links"))

        open_rows = stored(
            shared.join(labels, "node")
            .withColumn("low", F.min("comp").over(region))
            .withColumn("high", F.max("comp").over(region))
            .where("low <> high").drop("low", "high"), "open-regions")
        rows_left, pairs_left = open_rows.groupBy("region").count().agg(
            F.coalesce(F.sum("count"), F.lit(0)),
            F.coalesce(F.sum(F.col("count") * (F.col("count") - 1) / 2), F.lit(0))).first()
        turn += 1
        if pairs_left <= max(1000, PAIRS_PER_ROW * shared.count()) or turn >= 8:
            break

    if rows_left:
        links = _verified(_pairs_left(open_rows), sets)
        by_comp = links.join(labels.select(F.col("node").alias("a"), F.col("comp").alias("ca")), "a")
        by_comp = by_comp.join(labels.select(F.col("node").alias("b"), F.col("comp").alias("cb")), "b")
        labels = contract(labels, stored(by_comp.select(
            F.col("ca").alias("a"), F.col("cb").alias("b")), "links"))

    # Sets outside every shared region are groups of their own.
    per_set = described.where("set_id <> 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    grouped = per_set.join(labels, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "least", F.coalesce("comp", "set_id").alias("comp"))
    smallest = grouped.groupBy("comp").agg(F.min("least").alias("component_id"))
    per_set = grouped.join(smallest, "comp").select("set_id", "component_id")
    return described.join(per_set, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id") == 0, F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))
