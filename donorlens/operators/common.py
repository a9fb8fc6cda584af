"""Shared definitions over master rows: donations, refunds and donors.

* A donation is a master row with contribution_amt > 0; a refund, one with refund_amt > 0.
* A donor is a distinct (name, zip_code) pair compared exactly; rows whose name is the
  'UNIDENTIFIED' sentinel belong to no donor, or unrelated people would merge into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens import codes

DONOR = ["name", "zip_code"]


def is_donation() -> Column:
    return F.col("contribution_amt") > 0


def is_refund() -> Column:
    return F.col("refund_amt") > 0


def has_donor() -> Column:
    return F.col("name") != F.lit(codes.IDENTITY_MISSING)


def donations(master: DataFrame) -> DataFrame:
    return master.where(is_donation())


def refunds(master: DataFrame) -> DataFrame:
    return master.where(is_refund())


def donor_rows(master: DataFrame) -> DataFrame:
    """Master rows that belong to a donor."""
    return master.where(has_donor())


def donor_donations(master: DataFrame) -> DataFrame:
    return master.where(is_donation() & has_donor())


def left_join_known(df: DataFrame, other: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """Left join on `keys` for tables in which many rows of `df` have a NULL key.

    Such rows match nothing, but would all meet in one task; a hash of `spread_by` deals them out.
    """
    unknown = F.exists(F.array(*[F.col(k).isNull() for k in keys]), lambda null: null)
    left = df.withColumn("_spread", F.when(unknown, F.pmod(F.xxhash64(spread_by), F.lit(4096))).otherwise(0))
    right = other.withColumn("_spread", F.when(unknown, -1).otherwise(0).cast("long"))
    return left.join(right, [*keys, "_spread"], "left").drop("_spread")


def count_if(cond: Column) -> Column:
    """Number of rows where `cond` holds, as bigint."""
    return F.count_if(cond).cast("bigint")
