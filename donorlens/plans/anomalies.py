"""Anomaly-flag and distribution jobs over the master rows, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import anomalies as A
from donorlens.plans.master import master_frame
from donorlens.plans.sqltext import with_master

_D = "CAST(contribution_amt AS DECIMAL(18,2))"

MEDIAN_DONATION_BY_STATE_SQL = with_master("""
SELECT state, COUNT(*) AS donations,
       quantile_cont(contribution_amt, 0.5) AS median, quantile_cont(contribution_amt, 0.9) AS p90
FROM master WHERE contribution_amt > 0 GROUP BY 1
""")

_UNUSUAL_BODY = """
, q AS (SELECT cmte_id, quantile_cont(contribution_amt, 0.25) AS q1, quantile_cont(contribution_amt, 0.75) AS q3
        FROM master WHERE contribution_amt > 0 GROUP BY 1)
SELECT m.sub_id, m.cmte_id, m.contribution_amt, q.q1, q.q3, q.q3 + 1.5 * (q.q3 - q.q1) AS threshold
FROM master m JOIN q USING (cmte_id)
WHERE m.contribution_amt > 0 AND m.contribution_amt > q.q3 + 1.5 * (q.q3 - q.q1)
"""

FLAG_UNUSUAL_AMOUNTS_SQL = with_master(_UNUSUAL_BODY)

FLAG_DUPLICATE_DONATIONS_SQL = with_master("""
SELECT name, zip_code, cmte_id, transaction_dt, contribution_amt, COUNT(*) AS copies,
       COUNT(DISTINCT sub_id) AS distinct_sub_ids
FROM master WHERE contribution_amt > 0 AND name <> 'UNIDENTIFIED'
GROUP BY 1, 2, 3, 4, 5 HAVING COUNT(*) >= 2
""")

_OVER_LIMIT_BODY = f"""
SELECT name, zip_code, cmte_id, election_year, election_tp,
       CAST(SUM({_D}) - SUM(CAST(refund_amt AS DECIMAL(18,2))) AS DOUBLE) AS net_amount,
       COUNT(*) FILTER (WHERE contribution_amt > 0) AS donations
FROM master WHERE name <> 'UNIDENTIFIED'
GROUP BY 1, 2, 3, 4, 5 HAVING SUM({_D}) - SUM(CAST(refund_amt AS DECIMAL(18,2))) > 3300
"""

FLAG_OVER_LIMIT_SQL = with_master(_OVER_LIMIT_BODY)

ANOMALY_SUMMARY_SQL = with_master(f"""
, q AS (SELECT cmte_id, quantile_cont(contribution_amt, 0.25) AS q1, quantile_cont(contribution_amt, 0.75) AS q3
        FROM master WHERE contribution_amt > 0 GROUP BY 1),
u AS (SELECT m.contribution_amt FROM master m JOIN q USING (cmte_id)
      WHERE m.contribution_amt > 0 AND m.contribution_amt > q.q3 + 1.5 * (q.q3 - q.q1)),
dd AS (SELECT contribution_amt, COUNT(*) AS copies FROM master WHERE contribution_amt > 0 AND name <> 'UNIDENTIFIED'
       GROUP BY name, zip_code, cmte_id, transaction_dt, contribution_amt HAVING COUNT(*) >= 2),
o AS ({_OVER_LIMIT_BODY})
SELECT 'unusual_amount' AS rule, COUNT(*) AS flags,
       CAST(COALESCE(SUM(CAST(contribution_amt AS DECIMAL(18,2))), 0) AS DOUBLE) AS flagged_amount FROM u
UNION ALL
SELECT 'duplicate_donation', COUNT(*), CAST(COALESCE(SUM(CAST(contribution_amt AS DECIMAL(18,2)) * copies), 0) AS DOUBLE)
FROM dd
UNION ALL
SELECT 'over_limit', COUNT(*), CAST(COALESCE(SUM(CAST(net_amount AS DECIMAL(18,2))), 0) AS DOUBLE) FROM o
""")


def median_donation_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of donation size per contributor state."""
    return A.median_donation_by_state(master_frame(spark, tables_dir))


def approx_donation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of donation size per election year."""
    return A.approx_donation_quantiles(master_frame(spark, tables_dir))


def flag_unusual_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations above their committee's upper quartile plus 1.5 interquartile ranges (exact quartiles)."""
    return A.flag_unusual_amounts(master_frame(spark, tables_dir))


def flag_unusual_amounts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unusual-amount rule with approximate quartiles, for the full data set."""
    return A.flag_unusual_amounts_approx(master_frame(spark, tables_dir))


def flag_duplicate_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same donor, committee, day and amount more than once."""
    return A.flag_duplicate_donations(master_frame(spark, tables_dir))


def flag_over_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors whose net giving to one committee for one election exceeds the per-election limit."""
    return A.flag_over_limit(master_frame(spark, tables_dir))


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per anomaly rule: number of flags and money involved."""
    master = master_frame(spark, tables_dir)
    return A.anomaly_summary(
        A.flag_unusual_amounts(master), A.flag_duplicate_donations(master), A.flag_over_limit(master)
    )


def approx_distinct_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct donors per committee (HyperLogLog++ sketch)."""
    return A.approx_distinct_donors(master_frame(spark, tables_dir))
