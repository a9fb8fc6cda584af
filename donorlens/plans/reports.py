"""Report jobs over the master rows, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import reports as R
from donorlens.operators.quality import committee_candidate_links
from donorlens.operators.snapshots import latest_candidate_snapshot, latest_committee_snapshot
from donorlens.plans.master import master_frame
from donorlens.plans.sqltext import LATEST_CANDIDATE_SQL, LATEST_COMMITTEE_SQL, state_name_sql, with_master
from donorlens.session import read_table

_D = "CAST(contribution_amt AS DECIMAL(18,2))"
_R = "CAST(refund_amt AS DECIMAL(18,2))"

OVERVIEW_SUMMARY_SQL = with_master(f"""
SELECT CASE WHEN GROUPING(election_year, election_tp, entity_tp, rpt_tp, transaction_tp) = 31 THEN 'all'
            WHEN GROUPING(election_year) = 0 THEN 'election_year'
            WHEN GROUPING(election_tp) = 0 THEN 'election_tp'
            WHEN GROUPING(entity_tp) = 0 THEN 'entity_tp'
            WHEN GROUPING(rpt_tp) = 0 THEN 'rpt_tp' ELSE 'transaction_tp' END AS dimension,
       COALESCE(election_year, election_tp, entity_tp, rpt_tp, transaction_tp) AS value,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE contribution_amt > 0) AS donations,
       CAST(SUM({_D}) AS DOUBLE) AS donation_amount,
       COUNT(*) FILTER (WHERE refund_amt > 0) AS refunds,
       CAST(SUM({_R}) AS DOUBLE) AS refund_amount
FROM master
GROUP BY GROUPING SETS ((), (election_year), (election_tp), (entity_tp), (rpt_tp), (transaction_tp))
""")

PARTY_COMPARISON_SQL = with_master(f"""
SELECT election_year,
       CAST(COALESCE(SUM({_D}) FILTER (WHERE committee_party_affiliation = 'DEM'), 0) AS DOUBLE) AS dem_amount,
       CAST(COALESCE(SUM({_D}) FILTER (WHERE committee_party_affiliation = 'REP'), 0) AS DOUBLE) AS rep_amount,
       COUNT(DISTINCT (name, zip_code)) FILTER (WHERE committee_party_affiliation = 'DEM' AND contribution_amt > 0
                                                AND name <> 'UNIDENTIFIED') AS dem_donors,
       COUNT(DISTINCT (name, zip_code)) FILTER (WHERE committee_party_affiliation = 'REP' AND contribution_amt > 0
                                                AND name <> 'UNIDENTIFIED') AS rep_donors,
       CAST(COALESCE(SUM({_D}) FILTER (WHERE committee_party_affiliation = 'DEM'), 0) AS DOUBLE)
         / NULLIF(CAST(COALESCE(SUM({_D}) FILTER (WHERE committee_party_affiliation IN ('DEM', 'REP')), 0) AS DOUBLE), 0)
         AS dem_share
FROM master GROUP BY 1
""")

CONTRIBUTION_TREND_SQL = with_master(f"""
, m AS (SELECT committee_party_affiliation, date_trunc('month', transaction_dt)::DATE AS month, SUM({_D}) AS amt
        FROM master WHERE contribution_amt > 0 GROUP BY 1, 2)
SELECT committee_party_affiliation, month, CAST(amt AS DOUBLE) AS donation_amount,
       CAST(SUM(amt) OVER (PARTITION BY committee_party_affiliation ORDER BY month) AS DOUBLE) AS running_amount,
       CAST(lag(amt) OVER (PARTITION BY committee_party_affiliation ORDER BY month) AS DOUBLE) AS prev_amount,
       100.0 * CAST(amt - lag(amt) OVER (PARTITION BY committee_party_affiliation ORDER BY month) AS DOUBLE)
         / NULLIF(CAST(lag(amt) OVER (PARTITION BY committee_party_affiliation ORDER BY month) AS DOUBLE), 0)
         AS change_pct
FROM m
""")

DAILY_MOVING_AVERAGE_SQL = with_master(f"""
, d AS (SELECT transaction_dt AS day, SUM({_D}) AS amt FROM master WHERE contribution_amt > 0 GROUP BY 1)
SELECT d.day, CAST(d.amt AS DOUBLE) AS donation_amount,
       CAST((SELECT SUM(e.amt) FROM d e WHERE e.day BETWEEN d.day - 6 AND d.day) AS DOUBLE) AS amount_7d,
       CAST((SELECT SUM(e.amt) FROM d e WHERE e.day BETWEEN d.day - 6 AND d.day) AS DOUBLE) / 7 AS avg_7d
FROM d
""")

COMMITTEE_FUNDRAISING_SUMMARY_SQL = with_master(f"""
, s AS (SELECT cmte_id, any_value(committee_party_affiliation) AS committee_party_affiliation,
               COUNT(*) FILTER (WHERE contribution_amt > 0) AS donations,
               SUM({_D}) AS amt, SUM({_R}) AS ref,
               COUNT(DISTINCT (name, zip_code)) FILTER (WHERE contribution_amt > 0 AND name <> 'UNIDENTIFIED') AS donors,
               MIN(transaction_dt) AS first_date, MAX(transaction_dt) AS last_date
        FROM master GROUP BY 1)
SELECT s.cmte_id, cm.cmte_name, s.committee_party_affiliation, s.donations,
       CAST(amt AS DOUBLE) AS donation_amount, CAST(ref AS DOUBLE) AS refund_amount,
       CAST(amt - ref AS DOUBLE) AS net_amount, donors, first_date, last_date,
       CAST(amt AS DOUBLE) / NULLIF(donations, 0) AS average_donation
FROM s LEFT JOIN ({LATEST_COMMITTEE_SQL}) cm ON s.cmte_id = cm.cmte_id
""")

CANDIDATE_FUNDRAISING_TOTALS_SQL = with_master(f"""
SELECT cn.cand_id, any_value(cn.cand_name) AS cand_name, any_value(cn.cand_office) AS cand_office,
       any_value(cn.cand_office_st) AS cand_office_st,
       any_value(COALESCE(cn.cand_pty_affiliation, 'UNDEFINED')) AS cand_party,
       COUNT(DISTINCT m.cmte_id) AS committees,
       COUNT(*) FILTER (WHERE m.contribution_amt > 0) AS donations,
       CAST(SUM(CAST(m.contribution_amt AS DECIMAL(18,2))) AS DOUBLE) AS donation_amount,
       CAST(SUM(CAST(m.refund_amt AS DECIMAL(18,2))) AS DOUBLE) AS refund_amount
FROM master m JOIN ({LATEST_COMMITTEE_SQL}) cm ON m.cmte_id = cm.cmte_id
JOIN ({LATEST_CANDIDATE_SQL}) cn ON cm.cand_id = cn.cand_id
GROUP BY cn.cand_id
""")

_COMMITTEE_DONORS_CTE = f"""
, t AS (SELECT cmte_id, name, zip_code, SUM({_D}) AS amt, COUNT(*) AS donations FROM master
        WHERE contribution_amt > 0 AND name <> 'UNIDENTIFIED' GROUP BY 1, 2, 3)
"""

TOP_DONORS_PER_COMMITTEE_SQL = with_master(_COMMITTEE_DONORS_CTE + """
, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY cmte_id ORDER BY amt DESC, name, zip_code) AS INTEGER) AS rank
        FROM t)
SELECT cmte_id, rank, name, zip_code, CAST(amt AS DOUBLE) AS donation_amount, donations FROM r WHERE rank <= 10
""")

COMMITTEE_DONOR_CONCENTRATION_SQL = with_master(_COMMITTEE_DONORS_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY cmte_id ORDER BY amt DESC) AS rn FROM t)
SELECT cmte_id, COUNT(*) AS donors, CAST(SUM(amt) AS DOUBLE) AS donor_amount,
       CAST(SUM(amt) FILTER (WHERE rn <= 10) AS DOUBLE) AS top10_amount,
       CAST(SUM(amt) FILTER (WHERE rn <= 10) AS DOUBLE) / CAST(SUM(amt) AS DOUBLE) AS top10_share
FROM r GROUP BY 1
""")

COMMITTEE_RANK_WITHIN_STATE_SQL = with_master(f"""
, s AS (SELECT state, cmte_id, SUM({_D}) AS amt FROM master WHERE contribution_amt > 0 GROUP BY 1, 2)
SELECT state, cmte_id, CAST(amt AS DOUBLE) AS donation_amount,
       CAST(dense_rank() OVER (PARTITION BY state ORDER BY amt DESC) AS INTEGER) AS dense_rank,
       CAST(SUM(amt) OVER (PARTITION BY state) AS DOUBLE) AS state_total
FROM s
""")

OCCUPATION_EMPLOYER_CUBE_SQL = with_master(f"""
SELECT CASE GROUPING(occupation, employer) WHEN 0 THEN 'both' WHEN 1 THEN 'occupation'
            WHEN 2 THEN 'employer' ELSE 'none' END AS grouping_level,
       occupation, employer, COUNT(*) AS donations, CAST(SUM({_D}) AS DOUBLE) AS donation_amount
FROM master WHERE contribution_amt > 0 GROUP BY CUBE (occupation, employer)
""")

TRANSACTION_TYPE_PIVOT_SQL = with_master(f"""
SELECT election_year,
       CAST(COALESCE(SUM({_D}) FILTER (WHERE transaction_tp = '15'), 0) AS DOUBLE) AS amount_15,
       CAST(COALESCE(SUM({_D}) FILTER (WHERE transaction_tp = '15E'), 0) AS DOUBLE) AS amount_15e,
       CAST(COALESCE(SUM({_D}) FILTER (WHERE transaction_tp = '22Y'), 0) AS DOUBLE) AS amount_22y,
       CAST(COALESCE(SUM({_D}) FILTER (WHERE transaction_tp IS NULL OR transaction_tp NOT IN ('15', '15E', '22Y')), 0)
            AS DOUBLE) AS amount_other,
       CAST(SUM({_D}) AS DOUBLE) AS total_amount
FROM master GROUP BY 1
""")

SMALL_DOLLAR_SHARE_SQL = with_master(f"""
SELECT cmte_id, COUNT(*) AS donations, COUNT(*) FILTER (WHERE contribution_amt <= 200) AS small_donations,
       CAST(SUM({_D}) AS DOUBLE) AS donation_amount,
       CAST(COALESCE(SUM({_D}) FILTER (WHERE contribution_amt <= 200), 0) AS DOUBLE) AS small_amount,
       CAST(COALESCE(SUM({_D}) FILTER (WHERE contribution_amt <= 200), 0) AS DOUBLE) / CAST(SUM({_D}) AS DOUBLE)
         AS small_share
FROM master WHERE contribution_amt > 0 GROUP BY 1
""")

EARMARK_CONDUIT_FLOWS_SQL = with_master(f"""
SELECT other_id AS conduit_id, cmte_id, election_year, COUNT(*) AS donations,
       CAST(SUM({_D}) AS DOUBLE) AS donation_amount,
       COUNT(DISTINCT CASE WHEN name <> 'UNIDENTIFIED' THEN (name, zip_code) END) AS donors
FROM master WHERE contribution_amt > 0 AND transaction_tp = '15E' AND other_id <> 'Individual' GROUP BY 1, 2, 3
""")

CYCLE_TOTALS_BY_PARTY_SQL = with_master(f"""
, c AS (SELECT CAST(CASE WHEN year(transaction_dt) % 2 = 0 THEN year(transaction_dt) ELSE year(transaction_dt) + 1 END
                    AS INTEGER) AS cycle,
               committee_party_affiliation, COUNT(*) AS donations, SUM({_D}) AS amt
        FROM master WHERE contribution_amt > 0 GROUP BY 1, 2)
SELECT cycle, committee_party_affiliation, donations, CAST(amt AS DOUBLE) AS donation_amount,
       CAST(amt AS DOUBLE) / CAST(SUM(amt) OVER (PARTITION BY cycle) AS DOUBLE) AS share_of_cycle
FROM c
""")

DONATIONS_BY_WEEKDAY_SQL = with_master(f"""
, w AS (SELECT election_tp, CAST(isodow(transaction_dt) AS INTEGER) AS weekday, COUNT(*) AS donations,
               CAST(SUM({_D}) AS DOUBLE) AS donation_amount
        FROM master WHERE contribution_amt > 0 GROUP BY 1, 2)
SELECT *, donations / SUM(donations) OVER (PARTITION BY election_tp) AS share FROM w
""")


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return committee_candidate_links(
        latest_committee_snapshot(read_table(spark, tables_dir, "committee_master")),
        latest_candidate_snapshot(read_table(spark, tables_dir, "candidate_master")),
    )


def overview_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard totals overall and per value of election year, election type, entity type, report type and transaction type."""
    return R.overview_summary(master_frame(spark, tables_dir))


def party_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Democratic and Republican committees side by side per election year: amounts, donors and share."""
    return R.party_comparison(master_frame(spark, tables_dir))


def contribution_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly donations per party bucket with running total and change on the previous month with data."""
    return R.contribution_trend(master_frame(spark, tables_dir))


def daily_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily donation amount with a trailing seven-calendar-day total and average."""
    return R.daily_moving_average(master_frame(spark, tables_dir))


def committee_fundraising_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committee: receipts, refunds, donors, active period, current name and party bucket."""
    snapshot = latest_committee_snapshot(read_table(spark, tables_dir, "committee_master"))
    return R.committee_fundraising_summary(master_frame(spark, tables_dir), snapshot)


def candidate_fundraising_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per candidate through all of the candidate's committees, with office and state."""
    return R.candidate_fundraising_totals(master_frame(spark, tables_dir), _links(spark, tables_dir))


def top_donors_per_committee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest donors of each committee by total donated."""
    return R.top_donors_per_committee(master_frame(spark, tables_dir))


def committee_donor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each committee's donor receipts coming from its ten biggest donors."""
    return R.committee_donor_concentration(master_frame(spark, tables_dir))


def committee_rank_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committees dense-ranked by donations received from each contributor state."""
    return R.committee_rank_within_state(master_frame(spark, tables_dir))


def occupation_employer_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donation totals over every combination of occupation and employer, subtotals included."""
    return R.occupation_employer_cube(master_frame(spark, tables_dir))


def transaction_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donation amount per election year, one column per main transaction type code."""
    return R.transaction_type_pivot(master_frame(spark, tables_dir))


def small_dollar_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each committee's donation amount from donations of 200 dollars or less."""
    return R.small_dollar_share(master_frame(spark, tables_dir))


def earmark_conduit_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earmarked donations per conduit, recipient committee and election year."""
    return R.earmark_conduit_flows(master_frame(spark, tables_dir))


CANDIDATE_OUT_OF_STATE_SHARE_SQL = with_master(f"""
, homes AS (SELECT cm.cmte_id, cn.cand_id, cn.cand_name, {state_name_sql("cn.cand_office_st")} AS home_state
            FROM ({LATEST_COMMITTEE_SQL}) cm JOIN ({LATEST_CANDIDATE_SQL}) cn ON cm.cand_id = cn.cand_id),
s AS (SELECT cand_id, cand_name, home_state,
             COALESCE(CAST(SUM({_D}) FILTER (WHERE state = home_state) AS DOUBLE), 0) AS home_amount,
             COALESCE(CAST(SUM({_D}) FILTER (WHERE state <> home_state AND state NOT LIKE '%UNKNOWN%') AS DOUBLE), 0)
               AS other_amount,
             COALESCE(CAST(SUM({_D}) FILTER (WHERE state LIKE '%UNKNOWN%') AS DOUBLE), 0) AS unknown_amount
      FROM master JOIN homes USING (cmte_id)
      WHERE contribution_amt > 0 AND home_state NOT LIKE '%UNKNOWN%' GROUP BY 1, 2, 3)
SELECT *, other_amount / NULLIF(home_amount + other_amount, 0) AS out_of_state_share FROM s
""")


def candidate_out_of_state_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each congressional candidate's money comes from outside the candidate's state."""
    links = committee_candidate_links(
        latest_committee_snapshot(read_table(spark, tables_dir, "committee_master")),
        latest_candidate_snapshot(read_table(spark, tables_dir, "candidate_master")),
    )
    return R.candidate_out_of_state_share(master_frame(spark, tables_dir), links)


def cycle_totals_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations per two-year cycle of the contribution date and party bucket, with share of the cycle."""
    return R.cycle_totals_by_party(master_frame(spark, tables_dir))


def donations_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donation counts and amounts by ISO weekday, per election type."""
    return R.donations_by_weekday(master_frame(spark, tables_dir))


COMMITTEE_TYPE_TOTALS_SQL = with_master(f"""
, p AS (SELECT cmte_id, election_year, COUNT(*) FILTER (WHERE contribution_amt > 0) AS n, SUM({_D}) AS amt,
               SUM({_R}) AS ref FROM master GROUP BY 1, 2)
SELECT cm.cmte_tp, p.election_year, COUNT(*) AS committees, CAST(SUM(n) AS BIGINT) AS donations,
       CAST(SUM(amt) AS DOUBLE) AS donation_amount, CAST(SUM(ref) AS DOUBLE) AS refund_amount
FROM p LEFT JOIN ({LATEST_COMMITTEE_SQL}) cm ON p.cmte_id = cm.cmte_id GROUP BY 1, 2
""")

STATE_PARTY_FLOWS_SQL = with_master(f"""
, s AS (SELECT state, committee_party_affiliation, COUNT(*) AS donations, SUM({_D}) AS amt
        FROM master WHERE contribution_amt > 0 GROUP BY 1, 2)
SELECT state, committee_party_affiliation, donations, CAST(amt AS DOUBLE) AS donation_amount,
       CAST(amt AS DOUBLE) / CAST(SUM(amt) OVER (PARTITION BY state) AS DOUBLE) AS state_share
FROM s
""")


def committee_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations, refunds and committees per current committee type and election year."""
    snapshot = latest_committee_snapshot(read_table(spark, tables_dir, "committee_master"))
    return R.committee_type_totals(master_frame(spark, tables_dir), snapshot)


def state_party_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations from each contributor state to each party bucket, with the party's share of the state."""
    return R.state_party_flows(master_frame(spark, tables_dir))


COMMITTEE_CYCLE_GROWTH_SQL = with_master(f"""
, c AS (SELECT cmte_id,
               CAST(CASE WHEN year(transaction_dt) % 2 = 0 THEN year(transaction_dt) ELSE year(transaction_dt) + 1 END
                    AS INTEGER) AS cycle,
               COUNT(*) AS donations, SUM({_D}) AS amt
        FROM master WHERE contribution_amt > 0 GROUP BY 1, 2)
SELECT cmte_id, cycle, donations, CAST(amt AS DOUBLE) AS donation_amount,
       CAST(lag(amt) OVER (PARTITION BY cmte_id ORDER BY cycle) AS DOUBLE) AS prev_amount,
       100.0 * CAST(amt - lag(amt) OVER (PARTITION BY cmte_id ORDER BY cycle) AS DOUBLE)
         / NULLIF(CAST(lag(amt) OVER (PARTITION BY cmte_id ORDER BY cycle) AS DOUBLE), 0) AS change_pct
FROM c
""")


def committee_cycle_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committee and two-year cycle: donations and the change on its previous cycle."""
    return R.committee_cycle_growth(master_frame(spark, tables_dir))
