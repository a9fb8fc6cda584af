"""Alerts on donors whose running total to a committee passes the limit over many filings.

Two keyed states follow each other in one streaming query. The first keeps the current version of
every record, so that a correction takes back what the record added before; the second keeps the
total of every donor, committee and election, and emits an event whenever it crosses the limit.
Spark stores both states in the query's checkpoint, and the sink takes each batch exactly once.

Spark builds a table of output rows for every key, at a cost for each column, and most keys have one
row in a batch. Both states therefore put out a single column, a struct.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from donorlens import codes
from donorlens.functions.clean import is_number
from donorlens.streaming.feed import run_append

GROUP = ["name", "zip_code", "cmte_id", "transaction_pgi"]
_GROUP_DDL = "name string, zip_code string, cmte_id string, transaction_pgi string"
EVENTS_DDL = f"delivery_id bigint, received_at timestamp, {_GROUP_DDL}, event string, net_amount double"
_out = Row("out")
_change = Row("delivery_id", "received_at", *GROUP, "amount")
_event = Row("delivery_id", "received_at", *GROUP, "event", "net_amount")
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _whole(amount: Decimal | str) -> str:
    return format(Decimal(amount), "f")


class RecordChanges(StatefulProcessor):
    """Turns each delivery of a record into what it changes: the old version out, the new one in."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState("current", f"delivery_id bigint, received_at bigint, amount string, {_GROUP_DDL}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        last = tuple(self.current.get()) if self.current.exists() else None
        for row in sorted(rows, key=lambda r: r.delivery_id):
            if last and row.delivery_id <= last[0]:
                continue  # sent again
            if last and last[1] > row.received_at:
                last = (row.delivery_id, *last[1:])
                continue  # older than what is known
            group = tuple(row[c] for c in GROUP)
            changed = {group: Decimal(row.amount)}
            if last:
                changed[last[3:]] = changed.get(last[3:], Decimal(0)) - Decimal(last[2])
            for g, amount in changed.items():
                if amount and g[0] is not None and g[2] is not None:
                    yield _out(_change(row.delivery_id, row.received_at, *g, _whole(amount)))
            last = (row.delivery_id, row.received_at, row.amount, *group)
        self.current.update(last)

    def close(self) -> None:
        pass


class LimitCrossings(StatefulProcessor):
    """Keeps a group's total and reports the deliveries that take it over the limit or back."""

    def __init__(self, limit: float):
        self.limit = Decimal(str(limit))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "amount string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        total = Decimal(self.total.get()[0]) if self.total.exists() else Decimal(0)
        for row in sorted(rows, key=lambda r: r.delivery_id):
            before, total = total, total + Decimal(row.amount)
            if (before > self.limit) != (total > self.limit):
                event = "raised" if total > self.limit else "withdrawn"
                yield _out(_event(*row[:-1], event, float(total)))
        self.total.update((_whole(total),))

    def close(self) -> None:
        pass


def limit_events(feed: DataFrame, limit: float = codes.PER_ELECTION_LIMIT) -> DataFrame:
    """The stream of events of a stream of deliveries, one per delivery and group that crosses `limit`.

    A group is a donor (name, zip_code), committee and election, compared exactly; records without
    name or committee belong to none. 'raised' means from at most the limit to above it,
    'withdrawn' back. A delivery replaces its record's current version unless that was received
    later. Within a batch rows may come in any order; later batches hold later deliveries, and a
    delivery sent again changes nothing.
    """
    amount = F.when(is_number("transaction_amt"), F.col("transaction_amt").try_cast("decimal(38,2)"))
    deliveries = feed.select(
        "sub_id", "delivery_id", F.unix_micros("received_at").alias("received_at"), F.coalesce(amount, F.lit(0)).cast("string").alias("amount"), *GROUP
    )
    changes = deliveries.groupBy("sub_id").transformWithState(
        RecordChanges(), f"out struct<delivery_id bigint, received_at bigint, {_GROUP_DDL}, amount string>", "Append", "None"
    ).select("out.*")
    events = changes.groupBy(*GROUP).transformWithState(
        LimitCrossings(limit), f"out struct<delivery_id bigint, received_at bigint, {_GROUP_DDL}, event string, net_amount double>", "Append", "None"
    ).select("out.*")
    return events.withColumn("received_at", F.timestamp_micros("received_at"))


def limit_alerts(spark: SparkSession, feed: DataFrame, sink: str, checkpoint: str, limit: float = codes.PER_ELECTION_LIMIT) -> DataFrame:
    """Appends the events of everything in `feed` to the Parquet sink and returns all that it holds."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, _ROCKSDB)  # read when the query starts; keyed state needs it
    try:
        run_append(limit_events(feed, limit), sink, checkpoint)
    finally:
        spark.conf.set(key, before)
    return spark.read.schema(EVENTS_DDL).parquet(sink)
