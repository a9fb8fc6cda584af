"""Committee totals that regular runs keep current from newly received filings.

A run stores two small tables, each in a new folder: the records that it changed, with what they held
before, and the change of the totals that follows. Both count from the moment that the run is
listed as a version, in one step, so a stopped run leaves nothing behind. A filing changes a record
only if it is later than the stored one; repeating a run, or cutting the feed into other runs, thus
leads to the same totals.

Records are stored in parts by a hash of their id, so a run reads only the parts of earlier versions
that its filings fall into.

Totals are kept per committee and time of receipt. That lets a corrected record be taken back
whole, the latest time of receipt of its former committee included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.clean import is_number
from donorlens.operators.master import broadcast_if_small
from donorlens.streaming.merge import current_versions, list_version, versions

VALUES = ["cmte_id", "transaction_amt", "received_at", "delivery_id"]
CELL = ["cmte_id", "received_at"]
SUMS = ["records", "donations", "donation_amount", "refund_amount"]
_VALUE = "struct<cmte_id: string, transaction_amt: double, received_at: timestamp, delivery_id: bigint>"
PARTS = 32
SCHEMAS = {
    "records": f"sub_id bigint, new {_VALUE}, old {_VALUE}, part int",
    "totals": "cmte_id string, received_at timestamp, records bigint, donations bigint, "
              "donation_amount decimal(38,2), refund_amount decimal(38,2)",
}


def _order(record: str) -> Column:
    """Later filings of a record compare greater; one that did not come by the feed is first."""
    return F.struct(f"{record}.received_at", f"{record}.delivery_id")


def _part() -> Column:
    return F.pmod(F.xxhash64("sub_id"), F.lit(PARTS)).cast("int")


def _cells(signed: DataFrame) -> DataFrame:
    """Sums per committee and time of receipt of `signed` records (_sign 1: added, -1: taken back)."""
    amount, sign = F.col("transaction_amt"), F.col("_sign")
    exact = F.when(is_number(amount), amount).try_cast("decimal(38,2)")
    return signed.groupBy(*CELL).agg(
        F.sum(sign).alias("records"),
        F.sum(F.when(is_number(amount) & (amount > 0), sign).otherwise(0)).alias("donations"),
        F.sum(F.when(amount > 0, F.when(sign > 0, exact).otherwise(-exact))).alias("donation_amount"),
        F.sum(F.when(amount < 0, F.when(sign > 0, -exact).otherwise(exact))).alias("refund_amount"),
    )


def _add(spark: SparkSession, changed: DataFrame, path: str, number: int, whole: bool = False) -> None:
    """Stores `changed` (sub_id, new, old) and the change of the totals as version `number`."""
    folder = f"run={number}-{uuid.uuid4().hex[:12]}"
    # Spark splits a large part over several tasks, and small ones share a task: one file each.
    parted = changed.withColumn("part", _part()).hint("rebalance", "part")
    parted.write.partitionBy("part").parquet(f"{path}/records/{folder}")
    stored = spark.read.schema(parted.schema).parquet(f"{path}/records/{folder}")
    if not stored.isEmpty() or whole:
        both = F.array(F.struct(F.col("new").alias("v"), F.lit(1).alias("_sign")),
                       F.struct(F.col("old").alias("v"), F.lit(-1).alias("_sign")))
        signed = stored.select(F.explode(both).alias("_r")).where("_r.v IS NOT NULL").select("_r.v.*", "_r._sign")
        _cells(signed).write.parquet(f"{path}/totals/{folder}")
        list_version(spark, path, number, folder, whole)


def _read(spark: SparkSession, path: str, listed: list[Row], table: str) -> DataFrame:
    """All current versions of a table, in one scan."""
    reader = spark.read.schema(f"{SCHEMAS[table]}, run string").option("basePath", f"{path}/{table}")
    return reader.parquet(*[f"{path}/{table}/{v.folder}" for v in current_versions(listed)]).drop("run")


def stored_records(spark: SparkSession, path: str, parts: list[int]) -> DataFrame:
    """sub_id and content of the versions of all records in `parts`; other parts are not read."""
    return _read(spark, path, versions(spark, path), "records").where(F.col("part").isin(parts)).select("sub_id", "new")


def start_totals(spark: SparkSession, contributions: DataFrame, path: str) -> None:
    """Stores the totals of `contributions`, one record per sub_id, unless `path` holds totals already."""
    if versions(spark, path):
        return
    value = F.struct(
        "cmte_id", "transaction_amt",
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("delivery_id"),
    )
    records = contributions.groupBy("sub_id").agg(F.max(value).alias("new"))
    _add(spark, records.withColumn("old", F.when(F.lit(False), F.col("new"))), path, 0, whole=True)


def apply_filings(spark: SparkSession, filings: DataFrame, path: str, rewrite_every: int = 50) -> None:
    """Applies newly received filings to the totals stored at `path`.

    Runs must not overlap. After `rewrite_every` runs the stored tables are written anew as a whole;
    older folders stay for readers that still use them.
    """
    listed = versions(spark, path)
    if len(current_versions(listed)) >= rewrite_every:
        stored = _read(spark, path, listed, "records").groupBy("sub_id").agg(F.max_by("new", _order("new")).alias("new"))
        _add(spark, stored.withColumn("old", F.when(F.lit(False), F.col("new"))), path, len(listed), whole=True)
        listed = versions(spark, path)
    latest = filings.select("sub_id", F.struct(*VALUES).alias("new")).groupBy("sub_id").agg(
        F.max_by("new", _order("new")).alias("new")
    )
    # Only the parts, and in them the records, that the filings name are looked at further.
    ids = broadcast_if_small(latest.select("sub_id"))
    parts = [r.part for r in latest.select(_part().alias("part")).distinct().collect()]
    stored = stored_records(spark, path, parts).join(ids, "sub_id", "left_semi")
    stored = stored.groupBy("sub_id").agg(F.max_by("new", _order("new")).alias("old"))
    later = F.col("old").isNull() | F.col("old.received_at").isNull() | (_order("new") > _order("old"))
    _add(spark, latest.join(stored, "sub_id", "left").where(later).select("sub_id", "new", "old"), path, len(listed))


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """One row per committee with a current record, a missing committee id being a group of its own."""
    cells = _read(spark, path, versions(spark, path), "totals").groupBy(*CELL).agg(
        *[F.sum(c).alias(c) for c in SUMS]
    )
    return cells.where(F.col("records") > 0).groupBy("cmte_id").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("donations").cast("bigint").alias("donations"),
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in ("donation_amount", "refund_amount")],
        F.max("received_at").alias("last_received_at"),
    )
