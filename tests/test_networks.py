"""Dense groups and communities of made-up donors and committees against exhaustive and sequential versions."""

import datetime
import itertools
import math
import random
from collections import defaultdict

import pytest

from donorlens import schemas
from donorlens.operators.communities import committee_communities, communities
from donorlens.operators.density import dense_donor_groups

DAY = datetime.date(2020, 1, 1)


def master_rows(spark, gifts):
    """Donations as master rows from (name, cmte_id, amount)."""
    names = [f.name for f in schemas.MASTER_SCHEMA.fields]
    fixed = {"zip_code": "1", "transaction_dt": DAY, "refund_amt": 0.0}
    rows = [fixed | {"name": name, "cmte_id": cmte, "contribution_amt": amount} for name, cmte, amount in gifts]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.MASTER_SCHEMA)


def density_of(links, weight, members):
    return sum(weight[c] for d, c in links if d in members and c in members) / len(members)


def grouped(found):
    groups = defaultdict(set)
    for r in found:
        groups[r["group_no"]].add(r["name"] or r["cmte_id"])
    return groups


@pytest.mark.parametrize("seed", range(3))
def test_groups_are_nearly_as_dense_as_any_set(spark, seed):
    rng = random.Random(seed)
    links = {(f"D{rng.randrange(7)}", f"C{rng.randrange(4)}") for _ in range(rng.randrange(8, 20))}
    noise = [("UNIDENTIFIED", "C0", 5.0), ("D0", "C9", 0.0), ("D0", None, 5.0)]
    found = dense_donor_groups(master_rows(spark, [(*link, 5.0) for link in links] * 2 + noise)).collect()
    weight = {c: 1 / math.log(5 + sum(c == other for _, other in links)) for _, c in links}
    left = links
    for number, members in sorted(grouped(found).items()):
        nodes = sorted({n for link in left for n in link})
        best = max(density_of(left, weight, set(s)) for k in range(1, len(nodes) + 1) for s in itertools.combinations(nodes, k))
        own = density_of(left, weight, members)
        assert own >= 0.45 * best
        for r in (r for r in found if r["group_no"] == number):
            me = r["name"] or r["cmte_id"]
            assert r["density"] == pytest.approx(own) and r["links"] == sum(me in link and set(link) <= members for link in left)
        left = {link for link in left if link[0] not in members}
    assert not left


def test_planted_straw_donors_come_first(spark):
    rng = random.Random(4)
    crowd = [(f"D{i}", f"C{rng.randrange(60)}", 5.0) for i in range(3000)]
    planted = [(f"S{i}", f"X{c}", 5.0) for i in range(12) for c in range(10)]
    groups = grouped(dense_donor_groups(master_rows(spark, crowd + planted), k=1).collect())
    assert groups == {1: {f"S{i}" for i in range(12)} | {f"X{c}" for c in range(10)}}
    assert dense_donor_groups(master_rows(spark, crowd).where("false")).count() == 0


def test_planted_communities_are_recovered_whatever_the_partitioning(spark):
    rng = random.Random(5)
    camp = {f"C{i:02}": i % 3 for i in range(24)}
    gifts = []
    for donor in range(1500):
        side = donor % 3 if rng.random() < 0.9 else rng.randrange(3)
        gifts += [(f"D{donor}", c, 5.0) for c in rng.sample([c for c, own in camp.items() if own == side], 3)]
    gifts += [("E1", "Y1", 5.0), ("E1", "Y2", 5.0)]  # two donors in common are too few
    gifts += [(f"F{i}", c, 5.0) for i in range(3) for c in ("Z1", "Z2")]  # a pair that nobody else is linked to
    rows = master_rows(spark, gifts)
    found = {tuple(r) for r in committee_communities(rows.repartition(7)).collect()}
    assert found == {(c, f"C{own:02}", 8) for c, own in camp.items()} | {("Z1", "Z1", 2), ("Z2", "Z1", 2)}
    assert found == {tuple(r) for r in committee_communities(rows.repartition(2, "name")).collect()}


def test_graphs_without_links_have_no_communities(spark):
    assert communities(spark.createDataFrame([], "a string, b string, w bigint")).count() == 0
