"""Per-cycle master files reduced to one current row per key, and their change history.

The committee and candidate files arrive once per two-year cycle, so a key repeats across
files (and sometimes within one). The current row is chosen deterministically: the greatest
cycle, then the smallest remaining columns in table order, NULL first. That makes every run
give the same row, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens import schemas


def _order(columns: list[str]) -> list:
    return [F.col(c).asc_nulls_first() for c in columns]


def latest_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per `key`: greatest cycle, then smallest other columns (NULL first).

    A window with row_number() == 1 lets Spark add a partial WindowGroupLimit before the
    shuffle, so each map task forwards only its own best row per key.
    """
    rest = [c for c in columns if c not in (key, "cycle")]
    w = Window.partitionBy(key).orderBy(F.col("cycle").desc_nulls_last(), *_order(rest))
    return (
        df.select(*columns)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_committee_snapshot(committee: DataFrame) -> DataFrame:
    return latest_per_key(committee, "cmte_id", schemas.COMMITTEE_COLUMNS)


def latest_candidate_snapshot(candidate: DataFrame) -> DataFrame:
    return latest_per_key(candidate, "cand_id", schemas.CANDIDATE_COLUMNS)


def one_per_cycle(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per `key` and cycle: the smallest by its other columns (NULL first)."""
    rest = [c for c in columns if c not in (key, "cycle")]
    w = Window.partitionBy(key, "cycle").orderBy(*_order(rest))
    return df.select(*columns).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def as_of_cycles(df: DataFrame, key: str, columns: list[str], cycles: Sequence[int]) -> DataFrame:
    """The row of each `key` that held in each of `cycles` (column `as_of`).

    A row holds from its own cycle until the next one of its key; the first also holds before.
    """
    by_cycle = Window.partitionBy(key).orderBy("cycle")
    first = F.lag("cycle").over(by_cycle).isNull()
    until = F.lead("cycle").over(by_cycle)
    ranges = one_per_cycle(df, key, columns).select("*", F.when(~first, F.col("cycle")).alias("_from"), until.alias("_until"))
    held = F.filter(
        F.array(*map(F.lit, cycles)),
        lambda c: F.coalesce(c >= F.col("_from"), F.lit(True)) & F.coalesce(c < F.col("_until"), F.lit(True)),
    )
    return ranges.withColumn("as_of", F.explode(held)).drop("_from", "_until")


def committee_history_scd2(committee: DataFrame) -> DataFrame:
    """Validity ranges of each committee's name, type, party and candidate across cycles.

    One row per (cmte_id, cycle) is chosen first (smallest by the other columns), then
    consecutive listed cycles with equal attributes form one run (gaps between cycles do not
    break a run). Runs are found with the gaps-and-islands pattern: a change flag from lag()
    and its running sum as the run number.
    """
    cols = schemas.COMMITTEE_COLUMNS
    one = one_per_cycle(committee, "cmte_id", cols).select(
        "cmte_id", "cycle", "cmte_name", "cmte_tp", "cmte_pty_affiliation", "cand_id"
    )
    attrs = ["cmte_name", "cmte_tp", "cmte_pty_affiliation", "cand_id"]
    by_cycle = Window.partitionBy("cmte_id").orderBy("cycle")
    same = None
    for a in attrs:
        eq = F.col(a).eqNullSafe(F.lag(a).over(by_cycle))
        same = eq if same is None else same & eq
    changed = F.when(F.lag("cycle").over(by_cycle).isNull() | ~same, 1).otherwise(0)
    runs = one.withColumn("_chg", changed).withColumn(
        "_run", F.sum("_chg").over(by_cycle.rowsBetween(Window.unboundedPreceding, 0))
    )
    # The attributes are equal within a run, so they are grouping columns, not aggregates.
    out = runs.groupBy("cmte_id", "_run", *attrs).agg(
        F.min("cycle").alias("valid_from_cycle"),
        F.max("cycle").alias("valid_to_cycle"),
    )
    last = Window.partitionBy("cmte_id")
    return out.select(
        "cmte_id",
        "valid_from_cycle",
        "valid_to_cycle",
        *attrs,
        (F.col("valid_to_cycle") == F.max("valid_to_cycle").over(last)).alias("is_current"),
    )
