"""Distinct and returning donors of any period, from summaries stored once per day and state.

A summary is a theta sketch of the day's donors. Sketches of many days and states merge into one,
and two merged sketches intersect, so any question about periods reads only the small table of
summaries. Counts of up to 4,096 donors are exact; above, their usual error is below 1% of the
donors in either period.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.operators.common import DONOR, donor_donations

PRECISION = 14  # binary logarithm of how many donors a sketch keeps


def daily_donor_sketches(master: DataFrame) -> DataFrame:
    """day, state, donors: one sketch of the donors who gave, per day and state."""
    donor = F.xxhash64(*DONOR)
    return donor_donations(master).groupBy(F.col("transaction_dt").alias("day"), "state").agg(F.theta_sketch_agg(donor, PRECISION).alias("donors"))


def period_donor_overlap(sketches: DataFrame, first: tuple[date, date], second: tuple[date, date]) -> DataFrame:
    """Per state, and with state NULL for the whole country: donors of each period and of both.

    `sketches` is the table of `daily_donor_sketches`; periods include both ends. Rows without a donor
    in either period are left out.
    """
    in_first, in_second = (F.col("day").between(*map(F.lit, period)) for period in (first, second))
    merged = [F.theta_union_agg(F.when(part, F.col("donors")), PRECISION).alias(name) for name, part in (("a", in_first), ("b", in_second))]
    used = sketches.where(in_first | in_second)
    by_state = used.groupBy("state").agg(*merged)
    # Merging the states' sketches loses nothing against merging the days again.
    whole = by_state.agg(*(F.theta_union_agg(c, PRECISION).alias(c) for c in "ab")).select(F.lit(None).cast("string").alias("state"), "a", "b")

    def count(sketch: Column | str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    both = F.theta_intersection("a", "b")
    counts = by_state.unionByName(whole).select("state", count("a").alias("donors_first"), count("b").alias("donors_second"), count(both).alias("donors_both"))
    return counts.where("donors_first + donors_second > 0")
