"""What recent months will total once all filings are in.

Filings arrive late, so the latest months look like a drop. How much of a month is known after so
many days is learned from earlier months of the same party. Contributions are summed once, per
party, month and days between the month's end and the filing; the rest works on that small table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.clean import parse_yyyymmdd
from donorlens.functions.money import money_sum, ratio
from donorlens.operators.common import donations
from donorlens.operators.kpis import PARTY

RECENT, BASE = 12, 24  # months
ALL_IN = 365  # days after which a month counts as complete


def complete_recent_months(master: DataFrame, as_of: date = date(2024, 10, 31)) -> DataFrame:
    """Per party and each of the twelve months up to `as_of`, a month's last day: month, known_amount,
    completeness, estimated_amount.

    `completeness` is the share of the 24 months before that was filed as soon after the month's end
    as `as_of` is; it is NULL, like the estimate, when nothing was filed by then. Filings after
    `as_of` and those without a readable filing date do not count.
    """
    now = F.lit(as_of)
    filed = parse_yyyymmdd(F.substring("image_num", 1, 8))
    month = F.trunc("transaction_dt", "month")
    age = F.months_between(F.trunc(now, "month"), month).cast("int")
    rows = donations(master).where((filed <= now) & age.between(0, RECENT + BASE - 1)).select(
        PARTY, month.alias("month"), (age < RECENT).alias("_recent"), F.datediff(filed, F.last_day("transaction_dt")).alias("_late"), "contribution_amt"
    )
    by_delay = rows.groupBy(PARTY, "month", "_recent", "_late").agg(money_sum("contribution_amt").alias("_amt"))
    recent = by_delay.where("_recent").groupBy(PARTY, "month").agg(money_sum("_amt").alias("known_amount"))
    recent = recent.withColumn("_days", F.datediff(now, F.last_day("month")))
    base = by_delay.where("not _recent").groupBy(F.col(PARTY).alias("_party"), "_late").agg(money_sum("_amt").alias("_amt"))
    met = recent.join(base, F.col(PARTY) == F.col("_party"), "left").groupBy(PARTY, "month", "known_amount").agg(
        money_sum(F.when(F.col("_late") <= F.col("_days"), F.col("_amt"))).alias("_by_then"),
        money_sum(F.when(F.col("_late") <= ALL_IN, F.col("_amt"))).alias("_in_all"),
    )
    share = ratio(F.when(F.col("_by_then") != 0, F.col("_by_then")), "_in_all")
    return met.select(PARTY, "month", "known_amount", share.alias("completeness")).withColumn("estimated_amount", ratio("known_amount", "completeness"))
