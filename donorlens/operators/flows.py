"""Following donors' money through committees to the candidates with whom it ends.

Contributions are summed once: into what donors gave to each committee, and into one row per pair
of committees that passed money on. Everything after that works on these small tables. All the
money on its way moves one transfer at a time, each committee keeping the share that its own
transfers leave, until less than a tenth of a cent per cycle is still on its way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.clean import is_number, parse_mmddyyyy
from donorlens.functions.money import money_sum
from donorlens.operators.snapshots import latest_committee_snapshot
from donorlens.session import stored

STEPS = 5  # transfers followed between checkpoints
REST = 0.001  # dollars per cycle


def _money_received(contributions: DataFrame) -> DataFrame:
    """cycle, giver (NULL: a donor), cmte_id, amount: gifts and transfers between different committees."""
    records = contributions.select("sub_id", "cmte_id", "other_id", "transaction_dt", "transaction_amt").distinct()
    year, amount = F.year(parse_mmddyyyy("transaction_dt")), F.col("transaction_amt")
    counted = records.where(F.col("cmte_id").isNotNull() & is_number(amount) & (amount > 0) & (amount < float("inf")) & year.isNotNull())
    counted = counted.where(~F.col("other_id").eqNullSafe(F.col("cmte_id")))
    return counted.groupBy((year + year % 2).alias("cycle"), F.col("other_id").alias("giver"), "cmte_id").agg(money_sum(amount).alias("amount"))


def _one_transfer(state: DataFrame, passed: DataFrame) -> DataFrame:
    """All money that is `moving` goes on to the next committees; `came` sums what has arrived so far."""
    stays = F.struct(F.col("cmte_id").alias("to"), F.lit(0.0).alias("moving"), F.col("came").alias("came"))
    goes = F.transform(
        "passes", lambda p: F.struct(p["to"].alias("to"), (F.col("moving") * p["part"]).alias("moving"), (F.col("moving") * p["part"]).alias("came"))
    )
    sent = state.join(passed, ["cycle", "cmte_id"], "left").select("cycle", F.explode(F.concat(F.array(stays), F.coalesce(goes, F.array()))).alias("s"))
    return sent.groupBy("cycle", F.col("s.to").alias("cmte_id")).agg(F.sum("s.moving").alias("moving"), F.sum("s.came").alias("came"))


def money_kept(contributions: DataFrame) -> DataFrame:
    """cycle, cmte_id, direct_amount, indirect_amount of every committee that received anything.

    A committee passes on the share of its money that its transfers amount to, at most all of it,
    in proportion to them. Direct money is kept by the committee that the donor gave it to.
    """
    received = stored(_money_received(contributions), "received")
    given = received.where("giver is not null").groupBy("cycle", F.col("giver").alias("cmte_id")).agg(F.sum("amount").alias("out"))
    committees = received.groupBy("cycle", "cmte_id").agg(
        F.sum("amount").alias("all_in"), F.coalesce(F.sum(F.when(F.col("giver").isNull(), F.col("amount"))), F.lit(0.0)).alias("donated")
    )
    share = F.least(F.lit(1.0), F.coalesce(F.col("out") / F.col("all_in"), F.lit(0.0)))
    committees = committees.join(given, ["cycle", "cmte_id"], "left").select("cycle", "cmte_id", "donated", "out", share.alias("share"))
    committees = stored(committees, "committees")
    passed = received.join(committees.select("cycle", F.col("cmte_id").alias("giver"), "share", "out"), ["cycle", "giver"])
    part = (F.col("share") * F.col("amount") / F.col("out")).alias("part")
    # One row per committee, so that a step needs the state only once; at most all committees in a list.
    passed = passed.groupBy("cycle", F.col("giver").alias("cmte_id")).agg(F.collect_list(F.struct(F.col("cmte_id").alias("to"), part)).alias("passes"))
    passed = stored(passed, "passed")
    state = committees.select("cycle", "cmte_id", F.col("donated").alias("moving"), F.lit(0.0).alias("came"))
    while True:
        for _ in range(STEPS):
            state = _one_transfer(state, passed)
        state = stored(state, "moving")
        left = state.join(committees, ["cycle", "cmte_id"]).groupBy("cycle").agg(F.sum(F.col("moving") * F.col("share")).alias("left"))
        if left.where(F.col("left") > REST).isEmpty():
            break
    keeps = 1 - F.col("share")
    # What is still on its way stays where it is, so that nothing is lost.
    indirect = F.col("came") * keeps + F.col("moving") * F.col("share")
    return committees.join(state, ["cycle", "cmte_id"]).select("cycle", "cmte_id", (F.col("donated") * keeps).alias("direct_amount"), indirect.alias("indirect_amount"))


def trace_money_to_candidates(contributions: DataFrame, committee: DataFrame) -> DataFrame:
    """cycle, cand_id, direct_amount, indirect_amount: donors' money by the candidate of the committee that keeps it.

    Committees without a candidate, or in no committee file, come together under NULL.
    """
    candidates = latest_committee_snapshot(committee).select("cmte_id", "cand_id")
    kept = money_kept(contributions).join(candidates, "cmte_id", "left")
    return kept.groupBy("cycle", "cand_id").agg(F.sum("direct_amount").alias("direct_amount"), F.sum("indirect_amount").alias("indirect_amount"))
