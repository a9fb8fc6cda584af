"""Committee-to-committee money network and its weighted PageRank.

Edges run from the giving committee (other_id) to the receiving one (cmte_id), weighted by
the money given. Aggregating the contributions into edges is the only step that touches the
large table; the iteration then runs on the edge list (one row per committee pair) and the
rank list (one row per committee), both bounded by the number of committees. Each round is
one join and one aggregation in Spark; ranks are checkpointed into the shared folder every
round so the plan stays short. Edges and ranks stay dealt out by committee from round to round,
so tasks pass each other only the money flowing in, and the driver gets no ranks at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.clean import is_number
from donorlens.functions.money import money
from donorlens.session import ensure_checkpoint_dir


ROWS_A_TASK = 250_000  # edges in one task of a round


def money_edges(contributions: DataFrame) -> DataFrame:
    """src, dst, weight: money given from other_id to cmte_id, one row per ordered pair."""
    # Rows sharing a sub_id are exact copies: distinct() over the used columns keeps one.
    records = contributions.select("sub_id", "other_id", "cmte_id", "transaction_amt").distinct()
    ok = (
        F.col("other_id").isNotNull()
        & F.col("cmte_id").isNotNull()
        & (F.col("other_id") != F.col("cmte_id"))
        & is_number("transaction_amt")
        & (F.col("transaction_amt") > 0)
    )
    return (
        records.where(ok)
        .groupBy(F.col("other_id").alias("src"), F.col("cmte_id").alias("dst"))
        .agg(F.sum(money("transaction_amt")).cast("double").alias("weight"))
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, check_every: int = 5, max_rounds: int = 100_000
) -> DataFrame:
    """Weighted PageRank to convergence: node, rank (ranks sum to 1).

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u) + dangling / N),
    where `dangling` is the rank held by nodes without out-edges. The dangling mass is a
    window sum over the rank table inside the plan, so each round is a single job (its
    checkpoint). Every `check_every` rounds the L1 change of the last round is measured;
    iteration stops once it is below `tol`.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_w"))
    links = (
        edges.join(out_w.withColumnRenamed("node", "src"), "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
    )
    parts = 1 + edges.count() // ROWS_A_TASK
    links = links.repartition(parts, "src").checkpoint()
    nodes = nodes.join(out_w, "node", "left").select("node", F.col("out_w").isNull().alias("dangling"))
    nodes = nodes.repartition(parts, "node").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("_old"))
    ranks = ranks.checkpoint()
    for round_no in range(1, max_rounds + 1):
        # The hints keep joins from collecting one side on the driver, which over many rounds adds up.
        inflow = links.join(ranks.select(F.col("node").alias("src"), "rank").hint("shuffle_hash"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        dangling = ranks.agg(F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("_lost"))
        new_rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("_lost") / n)
        ranks = (
            ranks.join(inflow.hint("shuffle_hash"), "node", "left")
            .crossJoin(F.broadcast(dangling))  # one row
            .select("node", "dangling", new_rank.alias("rank"), F.col("rank").alias("_old"))
            .checkpoint()
        )
        if round_no % check_every == 0:
            change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            if change < tol:
                return ranks.select("node", "rank")
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")


def committee_money_flow_rank(contributions: DataFrame) -> DataFrame:
    """cmte_id, rank, in_amount, out_amount for every committee on some money edge."""
    edges = money_edges(contributions).checkpoint()
    ranks = pagerank(edges)
    inn = edges.groupBy(F.col("dst").alias("cmte_id")).agg(F.sum("weight").alias("in_amount"))
    out = edges.groupBy(F.col("src").alias("cmte_id")).agg(F.sum("weight").alias("out_amount"))
    return (
        ranks.withColumnRenamed("node", "cmte_id")
        .join(inn, "cmte_id", "left")
        .join(out, "cmte_id", "left")
        .select(
            "cmte_id",
            "rank",
            F.coalesce("in_amount", F.lit(0.0)).alias("in_amount"),
            F.coalesce("out_amount", F.lit(0.0)).alias("out_amount"),
        )
    )
