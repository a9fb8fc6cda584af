"""Connected components of a large graph, computed by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b): root is the smallest node it reaches.

    Every round first links each node's larger neighbours to its smallest one, then its smaller
    ones, which keeps all connections and turns each component into a star around its smallest
    node in a logarithmic number of rounds. Minima are combined before they are shuffled, so a
    node with very many neighbours is no burden.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = staged(large.where("a <> b").distinct(), "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        edges = staged(
            small.select("a", F.col("root").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("root").alias("b")))
            .where("a <> b").distinct(),
            "small-star",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
