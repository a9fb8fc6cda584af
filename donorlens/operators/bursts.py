"""Weeks in which unusually many people of one employer gave to the same committee.

Under chance, an employer's gifts to a committee fall into weeks as the committee's gifts do. How
unlikely a week is follows from three counts of gifts; only these counts reach Python. Among the
very many weeks tried some are unlikely anyway, so the false-discovery rate is controlled over all
of them. Its cut-off is found by counting, without ever sorting the tests.
"""

from __future__ import annotations

from math import exp, lgamma

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from donorlens import codes
from donorlens.functions.money import money_sum
from donorlens.operators.common import DONOR, donor_donations
from donorlens.session import ensure_checkpoint_dir


def chance_of_at_least(hits: int, drawn: int, marked: int, all_: int) -> float:
    """The chance of `hits` or more marked items when `drawn` of `all_` are taken, `marked` of which are marked."""
    if hits <= max(0, drawn + marked - all_):
        return 1.0
    up = hits * all_ > drawn * marked  # sum the smaller side, away from the most likely number
    x = hits if up else hits - 1
    ways = lambda n, k: lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
    term = total = exp(ways(marked, x) + ways(all_ - marked, drawn - x) - ways(all_, drawn))
    while term > total * 1e-17 and (x < min(drawn, marked) if up else x > max(0, drawn + marked - all_)):
        if up:  # each further term follows from the last one
            term *= (marked - x) * (drawn - x) / ((x + 1) * (all_ - marked - drawn + x + 1))
        else:
            term *= x * (all_ - marked - drawn + x) / ((marked - x + 1) * (drawn - x + 1))
        x, total = x + (1 if up else -1), total + term
    return min(1.0, total if up else 1 - total)


@F.pandas_udf(DoubleType())
def _chances(hits: pd.Series, drawn: pd.Series, marked: pd.Series, all_: pd.Series) -> pd.Series:
    return pd.Series([chance_of_at_least(*map(int, counts)) for counts in zip(hits, drawn, marked, all_)], dtype=float)


def discovery_cutoff(p_values: DataFrame, tests: int, rate: float) -> float:
    """The largest p_value that the Benjamini-Hochberg rule accepts at `rate` among `tests` tests; -1 if none.

    `p_values` holds the column p_value of all tests that can pass. A cut-off t is right when t is
    `rate` times the share of tests up to t. Starting from `rate`, the number of tests up to the
    last cut-off gives the next one, until it stays.
    """
    cutoff, passed = rate, -1
    while True:
        now = p_values.where(F.col("p_value") <= cutoff).count()
        if now == 0:
            return -1.0
        if now == passed:
            return cutoff
        cutoff, passed = rate * now / tests, now


def employer_giving_bursts(master: DataFrame, rate: float = 0.05) -> DataFrame:
    """Weeks with two or more gifts of an employer's people to a committee, and whether they are a burst.

    A gift is a donor's giving to a committee in a week (from Monday), however often. `rate` is the
    share of false alarms to expect among the bursts.
    """
    ensure_checkpoint_dir(master.sparkSession)
    rows = donor_donations(master).withColumn("week_start", F.trunc("transaction_dt", "week"))
    per_donor = rows.groupBy("employer", "cmte_id", "week_start", *DONOR).agg(money_sum("contribution_amt").alias("amount"))
    weeks = per_donor.groupBy("employer", "cmte_id", "week_start").agg(F.count("*").alias("gifts"), money_sum("amount").alias("donation_amount")).checkpoint()
    known = weeks.where(F.col("employer") != codes.EMPLOYMENT_MISSING)
    of_employer = known.groupBy("employer", "cmte_id").agg(F.sum("gifts").alias("_drawn"))
    in_week = weeks.groupBy("cmte_id", "week_start").agg(F.sum("gifts").alias("_marked"))
    of_committee = in_week.groupBy("cmte_id").agg(F.sum("_marked").alias("_all"), F.count("*").alias("_weeks"))
    tests = of_employer.join(of_committee, "cmte_id").agg(F.sum("_weeks")).first()[0] or 0
    counted = known.join(of_employer, ["employer", "cmte_id"]).join(in_week, ["cmte_id", "week_start"]).join(of_committee, "cmte_id")
    tested = counted.withColumn("p_value", _chances("gifts", "_drawn", "_marked", "_all")).checkpoint()
    cutoff = discovery_cutoff(tested, tests, rate)
    return tested.where("gifts >= 2").select(
        "employer", "cmte_id", "week_start", "gifts", "donation_amount",
        (F.col("_drawn") * F.col("_marked") / F.col("_all")).alias("expected_gifts"),
        "p_value", (F.col("p_value") <= cutoff).alias("is_burst"),
    )
