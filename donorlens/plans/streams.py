"""Streaming jobs run over a folder of tables until the whole feed has been consumed.

Each job keeps its checkpoint and its sink in `folder`, reads `filing_feed.parquet` of
`tables_dir` as a file stream, processes everything available (trigger availableNow) and returns
the sink's contents. Another call with the same `folder` goes on where the last one stopped, so
new files of the feed are taken in once. Without `folder`, a call starts in a fresh one under the
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens import schemas
from donorlens.plans.sqltext import master_rows_sql
from donorlens.session import new_run_path, read_table
from donorlens.streaming import feed as S
from donorlens.streaming.limits import limit_alerts


def _run(spark: SparkSession, name: str, folder: str | None) -> tuple[str, str]:
    root = (folder or new_run_path(spark, "streams", name)).rstrip("/")
    return f"{root}/sink", f"{root}/checkpoint"


def stream_dedup_deliveries(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct deliveries of the filing feed, written once each to a sink."""
    sink, ckpt = _run(spark, "dedup_deliveries", folder)
    return S.dedup_deliveries(spark, S.read_feed(spark, tables_dir), sink, ckpt)


def stream_large_donation_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """One alert per received donation above the per-election limit."""
    sink, ckpt = _run(spark, "large_donation_alerts", folder)
    return S.large_donation_alerts(spark, S.read_feed(spark, tables_dir), sink, ckpt)


def stream_limit_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Events of donors whose running total to a committee passes the per-election limit, or falls back."""
    sink, ckpt = _run(spark, "limit_alerts", folder)
    return limit_alerts(spark, S.read_feed(spark, tables_dir), sink, ckpt)


def stream_feed_to_master(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Received filings cleaned with the master rules and appended to a master table."""
    sink, ckpt = _run(spark, "feed_to_master", folder)
    return S.feed_to_master(
        spark,
        S.read_feed(spark, tables_dir),
        read_table(spark, tables_dir, "committee_master"),
        read_table(spark, tables_dir, "candidate_master"),
        sink,
        ckpt,
    )


def stream_daily_receipts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per-committee daily totals of received filings, kept up to date from the stream."""
    sink, ckpt = _run(spark, "daily_receipts", folder)
    return S.daily_receipts(spark, S.read_feed(spark, tables_dir), sink, ckpt)


def stream_upsert_master(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The contribution table with feed versions merged in by sub_id, latest version winning."""
    sink, ckpt = _run(spark, "upsert_master", folder)
    return S.upsert_contributions(
        spark, read_table(spark, tables_dir, "contributions"), S.read_feed(spark, tables_dir), sink, ckpt
    )


def stream_hourly_totals_watermark(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly event-time donation totals of the feed with a six-hour watermark."""
    sink, ckpt = _run(spark, "hourly_totals", folder)
    return S.hourly_totals(spark, S.read_feed(spark, tables_dir), sink, ckpt)


_DISTINCT_FEED = "(SELECT DISTINCT ON (delivery_id) * FROM filing_feed)"

STREAM_DEDUP_DELIVERIES_SQL = f"SELECT * FROM {_DISTINCT_FEED}"

STREAM_LARGE_DONATION_ALERTS_SQL = f"""
SELECT delivery_id, received_at, sub_id, cmte_id, name, transaction_amt FROM {_DISTINCT_FEED}
WHERE transaction_amt > 3300 AND NOT isnan(transaction_amt)
"""

STREAM_FEED_TO_MASTER_SQL = master_rows_sql(_DISTINCT_FEED, ", c.delivery_id, c.received_at")

STREAM_DAILY_RECEIPTS_SQL = f"""
SELECT cmte_id, CAST(timezone('UTC', received_at) AS DATE) AS received_date, COUNT(*) AS deliveries,
       CAST(COALESCE(SUM(CASE WHEN NOT isnan(transaction_amt) THEN CAST(transaction_amt AS DECIMAL(18,2)) END), 0)
            AS DOUBLE) AS amount,
       MAX(received_at) AS max_received_at
FROM {_DISTINCT_FEED} GROUP BY 1, 2
"""

STREAM_UPSERT_MASTER_SQL = f"""
WITH base AS (SELECT DISTINCT ON (sub_id) *, CAST(NULL AS TIMESTAMPTZ) AS received_at FROM contributions),
latest AS (SELECT DISTINCT ON (sub_id) * FROM filing_feed ORDER BY sub_id, received_at DESC, delivery_id DESC)
SELECT COALESCE(l.cmte_id, b.cmte_id) AS cmte_id, {", ".join(
    f"CASE WHEN l.sub_id IS NULL THEN b.{c} ELSE l.{c} END AS {c}" for c in schemas.CONTRIBUTION_COLUMNS[1:]
)}, l.received_at
FROM base b FULL OUTER JOIN latest l ON b.sub_id = l.sub_id
""".replace("COALESCE(l.cmte_id, b.cmte_id) AS cmte_id", "CASE WHEN l.sub_id IS NULL THEN b.cmte_id ELSE l.cmte_id END AS cmte_id")
