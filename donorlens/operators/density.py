"""Groups of donors and committees that are linked unusually densely.

The densest set is approached by peeling: in every round all donors and committees go whose links
weigh little against the average, and the densest set seen on the way is kept. A donor is one row
with the committees it gave to, so donors are judged where they are; only one number per committee
travels, and the committees' weights fit on the driver as any table of registered committees does.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators.common import DONOR, donor_donations
from donorlens.session import stored

# Removing what has at most this many times the density keeps 1 / 2.2, over 0.45, of the greatest density.
SPARSE = 2.2
MEMBERS = "group_no int, name string, zip_code string, cmte_id string, links bigint, density double"


def _links_per_committee(donors: DataFrame) -> tuple[int, dict[int, int]]:
    """The number of donors, and of each committee's links; committees go by number."""
    marked = donors.select(F.explode(F.concat("gave", F.array(F.lit(-1)))).alias("c")).groupBy("c").count()
    counts = {r["c"]: r["count"] for r in marked.collect()}
    return counts.pop(-1, 0), counts


def _peeled(donors: DataFrame, weights: list[float], kept: set[int], least: float) -> DataFrame:
    """Donors whose links weigh more than `least`, with their links to `kept` committees."""
    board = donors.sparkSession.createDataFrame([(weights, [c in kept for c in range(len(weights))])], "weights array<double>, kept array<boolean>")
    weight = F.aggregate("gave", F.lit(0.0), lambda total, c: total + F.get("weights", c))
    left = donors.crossJoin(F.broadcast(board)).where(weight > least)  # one row
    return left.select(*DONOR, F.filter("gave", lambda c: F.get("kept", c)).alias("gave")).where(F.size("gave") > 0)


def _densest(donors: DataFrame, weights: list[float]) -> tuple[float, DataFrame, dict[int, int]]:
    """Density, donors and committees of the densest set met while peeling; density 0 without links."""
    best = (0.0, donors, {})
    while True:
        n, links = _links_per_committee(donors)
        if not links:
            return best
        density = sum(weights[c] * count for c, count in links.items()) / (n + len(links))
        if density > best[0]:
            best = density, donors, links
        kept = {c for c, count in links.items() if weights[c] * count > SPARSE * density}
        donors = stored(_peeled(donors, weights, kept, SPARSE * density), "donors")


def dense_donor_groups(master: DataFrame, k: int = 10) -> DataFrame:
    """Up to `k` groups, one row per member: a donor (name, zip_code) or a committee (cmte_id).

    A link between a donor and a committee it gave to weighs 1 / ln(5 + the committee's donors).
    A group's density is the weight of its links over its members, and at least 0.45 times the
    greatest possible. Each group is searched among the donors that no earlier group has.
    """
    spark = master.sparkSession
    links = stored(donor_donations(master).where(F.col("cmte_id").isNotNull()).select(*DONOR, "cmte_id").distinct(), "links")
    sizes = {r["cmte_id"]: r["count"] for r in links.groupBy("cmte_id").count().collect()}
    names = sorted(sizes)
    numbers = spark.createDataFrame(list(zip(names, range(len(names)))), "cmte_id string, c int")
    donors = stored(links.join(F.broadcast(numbers), "cmte_id").groupBy(*DONOR).agg(F.sort_array(F.collect_list("c")).alias("gave")), "donors")
    weights = [1 / log(5 + sizes[name]) for name in names]
    found = spark.createDataFrame([], MEMBERS)
    for number in range(1, k + 1):
        density, own, committees = _densest(donors, weights)
        if not committees:
            break
        tail = [F.lit(density).alias("density")]
        people = own.select(F.lit(number).alias("group_no"), *DONOR, F.lit(None).cast("string").alias("cmte_id"), F.size("gave").cast("bigint").alias("links"), *tail)
        rows = [(number, None, None, names[c], count, density) for c, count in committees.items()]
        found = found.unionByName(people).unionByName(spark.createDataFrame(rows, MEMBERS))
        donors = stored(donors.join(own.select(*DONOR), DONOR, "left_anti"), "donors")
    return found
