"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.storage import stored


def contract(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components that ``links`` connect.

    ``labels`` has a row (node, comp) per node, ``links`` rows (a, b) of
    component labels. Returns new labels: nodes joined by a chain of links get
    the same one. Each step moves every component to the smallest label next
    to it and rewrites the links accordingly. Labels are meant to be hashes,
    so that a step removes a constant share of the components whatever the
    graph looks like. Nothing is gathered per component.
    """
    while True:
        links = links.where("a <> b")
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"),
                                                               F.col("a").alias("b")))
        moves = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "moves")
        if moves.isEmpty():
            return labels
        labels = stored(labels.join(moves, labels.comp == moves.a, "left")
                        .select("node", F.coalesce("to", "comp").alias("comp")), "labels")
        left = moves.select("a", F.col("to").alias("to_a"))
        right = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = stored(links.join(left, "a").join(right, "b")
                       .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                       .where("a <> b").distinct(), "links")
