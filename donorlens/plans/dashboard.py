"""Every dashboard table from the raw bulk files in one run.

The master table is stored once; each report then reads that copy alone and is stored and
registered as a table of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.money import money_sum
from donorlens.operators import anomalies as A
from donorlens.operators import kpis as K
from donorlens.operators import reports as R
from donorlens.operators.master import build_master_frame
from donorlens.plans.files import ingest_lines
from donorlens.session import read_table, tables_path
from donorlens.sources import bulk, writers


def _anomalies(master: DataFrame) -> DataFrame:
    return A.anomaly_summary(A.flag_unusual_amounts(master), A.flag_duplicate_donations(master), A.flag_over_limit(master))


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "contribution_totals_by_month": K.contribution_totals_by_month,
    "average_donation": K.average_donation,
    "donor_retention": K.donor_retention,
    "contribution_frequency": K.contribution_frequency,
    "refund_rate": K.refund_rate,
    "earmarked_ratio": K.earmarked_ratio,
    "regional_distribution_state": K.regional_distribution_state,
    "donors_by_occupation": K.donors_by_occupation,
    "donors_by_employer": K.donors_by_employer,
    "overview_summary": R.overview_summary,
    "party_comparison": R.party_comparison,
    "contribution_trend": R.contribution_trend,
    "anomaly_summary": _anomalies,
}


def publish_reports(
    spark: SparkSession, master: DataFrame, target: str, database: str = "campaign_reports", reports: dict[str, Callable[[DataFrame], DataFrame]] = REPORTS
) -> dict[str, DataFrame]:
    """Computes `reports` from a stored master table, writes each under `target` in place of the
    earlier one, registers it in `database`, and returns the stored tables by name."""
    stored = {}
    for name, report in reports.items():
        path = f"{target}/{name}"
        rows = report(master)
        writers.overwrite_parquet(rows, path)
        writers.register_table(spark, database, name, path)
        stored[name] = spark.read.schema(rows.schema).parquet(path)
    return stored


def publish_reports_from_files(spark: SparkSession, tables_dir: str, target: str | None = None, database: str = "campaign_reports") -> DataFrame:
    """Raw lines to dashboard tables: report, report_rows and donation_amount of each report.

    Quotes are ordinary characters; malformed lines are also kept apart with their reasons. The
    master table carries the memo text. Every step replaces its earlier output, so a run after a
    stop leaves one copy of each table. donation_amount is NULL for a report without that column.
    """
    target = target or tables_path(spark, tables_dir, "dashboard")
    lines = read_table(spark, tables_dir, "bulk_lines")
    typed = ingest_lines(spark, lines, f"{target}/typed", quoted=False)
    writers.overwrite_parquet(bulk.malformed_lines(lines), f"{target}/quarantine")
    rows = build_master_frame(typed["contributions"], typed["committee_master"], typed["candidate_master"], extra_columns=["memo_text"])
    writers.overwrite_parquet(rows, f"{target}/master")
    writers.register_table(spark, database, "master", f"{target}/master")
    stored = publish_reports(spark, spark.read.schema(rows.schema).parquet(f"{target}/master"), f"{target}/reports", database)
    summary = None
    for name, report in stored.items():
        amount = F.coalesce(money_sum("donation_amount"), F.lit(0.0)) if "donation_amount" in report.columns else F.lit(None).cast("double")
        row = report.agg(F.count("*").alias("report_rows"), amount.alias("donation_amount")).select(F.lit(name).alias("report"), "*")
        summary = row if summary is None else summary.unionByName(row)
    return summary
