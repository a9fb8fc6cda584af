"""Communities of committees that draw on the same donors, by modularity.

Every committee starts as a community of its own and moves to the neighbouring one that gains most
modularity. All committees decide at once, but only those on one side of a coin, tossed anew each
round, may move; otherwise pairs would swap places for ever. When moves no longer help, each
community becomes one node and the same begins again between communities. The graph has one node
per committee and whole-number weights, so the result does not depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators.affinity import shared_donors
from donorlens.session import stored

PATIENCE = 4  # rounds without a better division before a level ends


def _modularity(links: DataFrame, homes: DataFrame, total: int) -> float:
    """Weight inside communities as a fraction of all, minus the fraction expected from their totals."""
    sides = links.join(homes.select(F.col("node").alias("a"), F.col("home").alias("_ha")), "a").join(
        homes.select(F.col("node").alias("b"), F.col("home").alias("_hb")), "b"
    )
    per_home = sides.groupBy(F.col("_ha").alias("home")).agg(F.sum("w").alias("all"), F.sum(F.when(F.col("_ha") == F.col("_hb"), F.col("w")).otherwise(0)).alias("inside"))
    share = F.sum(F.col("inside") / total - (F.col("all") / total) ** 2)
    return per_home.orderBy("home").coalesce(1).agg(share).first()[0]


def _moved(links: DataFrame, homes: DataFrame, total: int, turn: int) -> DataFrame:
    """`homes` (node, home, k) after one round of moves. k is the weight of a node's links."""
    sizes = homes.groupBy("home").agg(F.sum("k").alias("size"))
    near = links.where("a <> b").join(homes.select(F.col("node").alias("b"), "home"), "b").groupBy(F.col("a").alias("node"), "home").agg(F.sum("w").alias("w"))
    # Staying is an option too, also for a node without a neighbour at home.
    options = near.unionByName(homes.select("node", "home", F.lit(0).cast("bigint").alias("w"))).groupBy("node", "home").agg(F.sum("w").alias("w"))
    own = homes.select("node", F.col("home").alias("now"), "k")
    weighed = options.join(own, "node").join(sizes, "home")
    others = F.col("size") - F.when(F.col("home") == F.col("now"), F.col("k")).otherwise(0)
    gain = F.col("w") - F.col("k") * others.cast("double") / total
    stays = (F.col("home") == F.col("now")).cast("int")
    best = weighed.groupBy("node", "now", "k").agg(F.max_by("home", F.struct(gain.alias("gain"), stays.alias("stays"), F.xxhash64("home").alias("tie"))).alias("to"))
    may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return best.select("node", F.when(may_move, F.col("to")).otherwise(F.col("now")).alias("home"), "k")


def communities(edges: DataFrame) -> DataFrame:
    """(node, community) of an undirected graph (a, b, w: bigint), each edge given once.

    Nodes without a path between them never share a community, which is named after its least node.
    """
    both = stored(edges.select("a", "b", "w").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w")), "links")
    total = both.agg(F.sum("w")).first()[0]
    belongs = stored(both.select(F.col("a").alias("node"), F.col("a").alias("community")).distinct(), "communities")
    if not total:
        return belongs
    links, reached, turn = both, -1.0, 0
    while True:
        homes = links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("k")).select("node", F.col("node").alias("home"), "k")
        best, best_homes, waited = reached, None, 0
        while waited < PATIENCE:
            turn += 1
            homes = stored(_moved(links, homes, total, turn), "homes")
            now = _modularity(links, homes, total)
            if now > best + 1e-9:
                best, best_homes, waited = now, homes, 0
            else:
                waited += 1
        if best_homes is None:
            break
        reached = best
        into = best_homes.select("node", "home")
        belongs = stored(belongs.join(into.withColumnRenamed("node", "community"), "community").select("node", F.col("home").alias("community")), "communities")
        ends = links.join(into.select(F.col("node").alias("a"), F.col("home").alias("_a")), "a").join(into.select(F.col("node").alias("b"), F.col("home").alias("_b")), "b")
        links = stored(ends.groupBy(F.col("_a").alias("a"), F.col("_b").alias("b")).agg(F.sum("w").alias("w")), "links")
    least = belongs.groupBy("community").agg(F.min("node").alias("_least"))
    return belongs.join(least, "community").select("node", F.col("_least").alias("community"))


def committee_communities(master: DataFrame, min_shared: int = 3) -> DataFrame:
    """cmte_id, community_id, community_size for committees that share `min_shared` donors with another."""
    pairs = shared_donors(master, min_shared).select(F.col("_a").alias("a"), F.col("_b").alias("b"), F.col("shared_donors").alias("w"))
    found = communities(pairs).select(F.col("node").alias("cmte_id"), F.col("community").alias("community_id"))
    sizes = found.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return found.join(sizes, "community_id").select("cmte_id", "community_id", "community_size")
