"""Committees that share donors.

Donors are first reduced to the set of committees they gave to, and donors with the same set are
counted together. Most donors gave to one committee and drop out there; each remaining set yields
its pairs once, however many donors have it, and pairs are summed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.operators.common import DONOR, donor_donations
from donorlens.operators.master import broadcast_if_small
from donorlens.session import ensure_checkpoint_dir


def _committee_sets(master: DataFrame) -> DataFrame:
    """Each set of committees that some donor gave to (_set), and how many donors did (_n)."""
    ensure_checkpoint_dir(master.sparkSession)
    gave = donor_donations(master).groupBy(*DONOR).agg(F.array_sort(F.collect_set("cmte_id")).alias("_set"))
    return gave.groupBy("_set").agg(F.count(F.lit(1)).alias("_n")).checkpoint()


def _pairs(sets: DataFrame, min_shared: int) -> DataFrame:
    """_a, _b, shared_donors: committees (_a before _b) with at least `min_shared` donors in common."""
    first = sets.where(F.size("_set") > 1).select("_set", "_n", F.posexplode("_set").alias("_i", "_a"))
    later = F.slice("_set", F.col("_i") + 2, F.size("_set"))
    pairs = first.select("_a", F.explode(later).alias("_b"), "_n").groupBy("_a", "_b").agg(
        F.sum("_n").cast("bigint").alias("shared_donors")
    )
    return pairs.where(F.col("shared_donors") >= min_shared)


def shared_donors(master: DataFrame, min_shared: int = 3) -> DataFrame:
    """_a, _b, shared_donors: how many donors each pair of committees has in common, from `min_shared`."""
    return _pairs(_committee_sets(master), min_shared)


def similar_committees(master: DataFrame, k: int = 10, min_shared: int = 3) -> DataFrame:
    """For each committee, the `k` committees with the most similar sets of donors.

    Similarity is the number of shared donors over the donors of either committee; pairs with
    fewer than `min_shared` shared donors do not count, and ties go to the smaller committee id.
    """
    sets = _committee_sets(master)
    sizes = sets.select(F.explode("_set").alias("_c"), "_n").groupBy("_c").agg(F.sum("_n").alias("_donors"))
    sizes = broadcast_if_small(sizes.checkpoint())
    pairs = _pairs(sets, min_shared)
    for side in ("_a", "_b"):
        pairs = pairs.join(sizes.select(F.col("_c").alias(side), F.col("_donors").alias(f"{side}_donors")), side)
    either = F.col("_a_donors") + F.col("_b_donors") - F.col("shared_donors")
    scored = pairs.withColumn("similarity", F.col("shared_donors") / either)

    directions = F.array(*[
        F.struct(F.col(x).alias("cmte_id"), F.col(y).alias("similar_cmte_id")) for x, y in (("_a", "_b"), ("_b", "_a"))
    ])
    both = scored.select(F.explode(directions).alias("_p"), "shared_donors", "similarity").select(
        "_p.*", "shared_donors", "similarity"
    )
    nearest = Window.partitionBy("cmte_id").orderBy(F.col("similarity").desc(), "similar_cmte_id")
    return both.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "cmte_id", "rank", "similar_cmte_id", "shared_donors", "similarity"
    )
