"""Streaming jobs over the filing feed (newly received filings, in arrival order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens import codes, schemas
from donorlens.functions import clean as C
from donorlens.functions.money import money_sum
from donorlens.operators.master import build_master_frame
from donorlens.streaming.merge import START, add_version, merge_into, read_merged, stream_id, versions

FEED_COLUMNS = [f.name for f in schemas.FEED_SCHEMA.fields]


def read_feed(spark: SparkSession, folder: str, glob: str = "filing_feed*.parquet",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The filing feed as a stream: every Parquet file, or folder of part files, matching `glob` in `folder`."""
    reader = spark.readStream.schema(schemas.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def distinct_deliveries(feed: DataFrame) -> DataFrame:
    """Drops re-sent deliveries (same delivery_id), however much later they arrive.

    The ids seen so far are streaming state kept in the checkpoint; on large feeds run the
    query with the RocksDB state store so that state lives on local disk, not the heap.
    """
    return feed.dropDuplicates(["delivery_id"])


def _schema_of(df: DataFrame, cols: list[str]):
    from pyspark.sql.types import StructType

    return StructType([df.schema[c] for c in cols])


def run_append(df: DataFrame, sink: str, checkpoint: str, once: bool = True):
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def dedup_deliveries(spark: SparkSession, feed: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Writes each distinct delivery once to the Parquet sink; returns the sink's rows."""
    run_append(distinct_deliveries(feed).select(*FEED_COLUMNS), sink, checkpoint)
    return spark.read.schema(schemas.FEED_SCHEMA).parquet(sink)


def large_donation_alerts(
    spark: SparkSession, feed: DataFrame, sink: str, checkpoint: str, limit: float = codes.PER_ELECTION_LIMIT
) -> DataFrame:
    """Appends one alert per delivery whose amount is a number above `limit`.

    Re-sent deliveries are identical, so filtering first keeps only alerts in the state.
    """
    alerts = (
        distinct_deliveries(feed.where(C.is_number("transaction_amt") & (F.col("transaction_amt") > F.lit(limit))))
        .select("delivery_id", "received_at", "sub_id", "cmte_id", "name", "transaction_amt")
    )
    run_append(alerts, sink, checkpoint)
    return spark.read.schema(alerts.schema).parquet(sink)


def feed_to_master(
    spark: SparkSession, feed: DataFrame, committee: DataFrame, candidate: DataFrame, sink: str, checkpoint: str
) -> DataFrame:
    """Cleans distinct deliveries with the master rules and appends them to a master table.

    The committee dimension is static and joined to each micro-batch (broadcast after its
    size check); rows carry delivery_id and received_at.
    """
    rows = build_master_frame(
        distinct_deliveries(feed), committee, candidate, extra_columns=["delivery_id", "received_at"]
    )
    run_append(rows, sink, checkpoint)
    return spark.read.schema(rows.schema).parquet(sink).select(*rows.columns)


def daily_receipts(spark: SparkSession, feed: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Per-committee daily totals of received filings, kept up to date as batches arrive.

    The running aggregate is emitted in update mode; each micro-batch's changed groups are
    merged into the result table by key. A late row still counts in its own date.
    """
    keys = ["cmte_id", "received_date"]
    agg = (
        distinct_deliveries(feed)
        .withColumn("received_date", C.utc_date("received_at"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            money_sum("transaction_amt").alias("_amt"),
            F.max("received_at").alias("max_received_at"),
        )
        .select(*keys, "deliveries", F.coalesce("_amt", F.lit(0.0)).alias("amount"),
                "max_received_at")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Update mode emits the new running totals of each changed group; they replace the old.
        merge_into(spark, batch, target, keys, None, batch_id, stream=stream_id(spark, checkpoint))

    (
        agg.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    cols = [*keys, "deliveries", "amount", "max_received_at"]
    result = read_merged(spark, target, keys, F.col("_batch"))
    # No micro-batch ran (an empty feed): the result is an empty table of the same columns.
    return result.select(*cols) if result is not None else agg.sparkSession.createDataFrame([], _schema_of(agg, cols))


def upsert_contributions(
    spark: SparkSession, contributions: DataFrame, feed: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Merges feed versions into the contribution table by sub_id; the latest version wins.

    The table starts as `contributions` (received_at NULL). A feed row replaces the stored row
    of its sub_id when its (received_at, delivery_id) is greater, so the result does not depend
    on arrival order and replaying a batch changes nothing.
    """
    keys = ["sub_id"]
    order = F.struct(
        F.coalesce(F.unix_micros("received_at"), F.lit(-(2**63))), F.coalesce("delivery_id", F.lit(-(2**63)))
    )
    # Rows are stored as they come, copies and earlier versions included. Reading the table picks
    # one row per sub_id in any case; picking it here too would shuffle every row once more.
    base = contributions.select(
        *schemas.CONTRIBUTION_COLUMNS,
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("bigint").alias("delivery_id"),
    )
    # The starting table is loaded once; a restart goes on merging into it.
    if not versions(spark, target):
        add_version(spark, base, target, START, whole=True)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, batch.select(*base.columns), target, keys, order, batch_id, stream=stream_id(spark, checkpoint))

    (
        feed.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_merged(spark, target, keys, order).select(*schemas.CONTRIBUTION_COLUMNS, "received_at")


def hourly_totals(
    spark: SparkSession, feed: DataFrame, target: str, checkpoint: str, lateness: str = "6 hours"
) -> DataFrame:
    """Hourly event-time totals of received donations with a watermark.

    Rows more than `lateness` behind the latest event time seen are dropped, which bounds the
    state to the hours still open. Deliveries re-sent within the watermark are removed first.
    Each micro-batch emits the hours it changed (update mode) and merges them into the result
    table, so the final table also holds the hours still open when the stream stops.
    """
    donations = (
        feed.withWatermark("received_at", lateness)
        .dropDuplicatesWithinWatermark(["delivery_id"])
        .where(C.is_number("transaction_amt") & (F.col("transaction_amt") > 0))
    )
    hourly = donations.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("donations"),
        money_sum("transaction_amt").alias("donation_amount"),
    )
    out = hourly.select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "donations",
                        "donation_amount")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, batch, target, ["hour_start"], None, batch_id, stream=stream_id(spark, checkpoint))

    (
        out.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    cols = ["hour_start", "hour_end", "donations", "donation_amount"]
    result = read_merged(spark, target, ["hour_start"], F.col("_batch"))
    return result.select(*cols) if result is not None else spark.createDataFrame([], _schema_of(out, cols))


__all__ = [
    "read_feed",
    "run_append",
    "distinct_deliveries",
    "dedup_deliveries",
    "large_donation_alerts",
    "feed_to_master",
    "daily_receipts",
    "upsert_contributions",
    "hourly_totals",
]
