"""Jobs over the raw tables: field rules, snapshots, amendments and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens import codes, schemas
from donorlens.operators import fields as FL
from donorlens.operators import quality as Q
from donorlens.operators import snapshots as S
from donorlens.plans.sqltext import LATEST_CANDIDATE_SQL, LATEST_COMMITTEE_SQL, _case_map
from donorlens.session import read_table, tables_path
from donorlens.sources import writers

_YEAR = "substr(transaction_pgi, 2, 4)"
_IN_RANGE = f"COALESCE(regexp_full_match(trim({_YEAR}), '[0-9]{{1,9}}') AND TRY_CAST(trim({_YEAR}) AS INTEGER) BETWEEN 2013 AND 2025, false)"
_DATE = "CASE WHEN regexp_full_match(transaction_dt, '[0-9]{8}') THEN CAST(try_strptime(transaction_dt, '%m%d%Y') AS DATE) END"

LATEST_COMMITTEE_SNAPSHOT_SQL = LATEST_COMMITTEE_SQL
LATEST_CANDIDATE_SNAPSHOT_SQL = LATEST_CANDIDATE_SQL

_ENTITY = f"upper(COALESCE({_case_map('entity_tp', codes.ENTITY_LABELS, 'NULL')}, entity_tp, 'UNDISCOVERED'))"

CLEAN_CONTRIBUTION_FIELDS_SQL = f"""
SELECT sub_id, {_case_map('amndt_ind', codes.AMENDMENT_LABELS, 'amndt_ind')} AS amndt_ind,
       CASE WHEN {_ENTITY} IN ('INDIVIDUAL', 'CANDIDATE', 'POLITICAL ACTION COMMITTEE') THEN {_ENTITY} ELSE 'OTHERS' END
         AS entity_tp,
       COALESCE(name, 'UNIDENTIFIED') AS name, COALESCE(city, 'UNIDENTIFIED') AS city,
       COALESCE(zip_code, 'ANONYMOUS') AS zip_code, COALESCE(employer, 'Unknown') AS employer,
       COALESCE(occupation, 'Unknown') AS occupation, COALESCE(memo_cd, 'I') AS memo_cd,
       COALESCE(other_id, 'Individual') AS other_id
FROM contributions
"""

DECODE_STATE_NAMES_SQL = f"""
SELECT sub_id, state AS state_code, {_case_map('state', codes.STATE_NAMES, "'OTHER / UNKNOWN'")} AS state_name
FROM contributions
"""

DERIVE_ELECTION_FIELDS_SQL = f"""
SELECT sub_id,
       CASE WHEN rpt_tp IN ('12P', '12G', '12C', '12R', '12S') THEN 'PRE-ELECTION'
            WHEN rpt_tp IN ('30G', '30P', '30D', '30R', '30S', '60D') THEN 'POST-ELECTION' ELSE 'OTHER' END AS rpt_tp,
       CASE substr(transaction_pgi, 1, 1) WHEN 'P' THEN 'Primary' WHEN 'G' THEN 'General' WHEN 'R' THEN 'Runoff'
            WHEN 'S' THEN 'Special' ELSE 'OTHERS' END AS election_tp,
       CASE WHEN trim({_YEAR}) <> '' THEN {_YEAR} ELSE 'UNKNOWN' END AS election_year,
       {_IN_RANGE} AS year_in_range
FROM contributions
"""

SPLIT_AMOUNTS_SQL = """
SELECT sub_id, transaction_amt,
       CASE WHEN transaction_amt > 0 AND NOT isnan(transaction_amt) THEN transaction_amt ELSE 0.0 END AS contribution_amt,
       CASE WHEN transaction_amt < 0 THEN -transaction_amt ELSE 0.0 END AS refund_amt
FROM contributions
"""

SCRUB_COMMITTEE_PARTY_SQL = """
SELECT raw_party,
       CASE WHEN raw_party IS NULL THEN 'UNRECOGNIZE'
            ELSE regexp_replace(raw_party, '\\(I\\)|\\.', 'UNDEFINED', 'g') END AS scrubbed_party,
       CASE WHEN raw_party IN ('REP', 'DEM', 'IND', 'DFL') THEN raw_party ELSE 'OTHERS' END AS party_bucket
FROM (SELECT DISTINCT cmte_pty_affiliation AS raw_party FROM committee_master)
"""

RESOLVE_AMENDMENTS_SQL = """
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY sub_id) AS rn FROM contributions)
           WHERE rn = 1),
k AS (SELECT *, CASE WHEN cmte_id IS NULL OR tran_id IS NULL THEN NULL ELSE cmte_id END AS k1,
             CASE WHEN cmte_id IS NULL OR tran_id IS NULL THEN NULL ELSE tran_id END AS k2,
             CASE WHEN cmte_id IS NULL OR tran_id IS NULL THEN sub_id END AS k3 FROM r),
v AS (SELECT *, CAST(COUNT(*) OVER (PARTITION BY k1, k2, k3) AS INTEGER) AS versions,
             row_number() OVER (PARTITION BY k1, k2, k3 ORDER BY file_num DESC NULLS LAST, sub_id DESC) AS rn FROM k)
SELECT * EXCLUDE (k1, k2, k3, rn) FROM v WHERE rn = 1
"""

COMMITTEE_CANDIDATE_LINKS_SQL = f"""
SELECT cm.cmte_id, cm.cmte_name, cm.cmte_tp,
       CASE WHEN cm.cmte_pty_affiliation IN ('REP', 'DEM', 'IND', 'DFL') THEN cm.cmte_pty_affiliation ELSE 'OTHERS' END
         AS committee_party,
       cn.cand_id, cn.cand_name, cn.cand_office, cn.cand_office_st,
       COALESCE(cn.cand_pty_affiliation, 'UNDEFINED') AS cand_party
FROM ({LATEST_COMMITTEE_SQL}) cm JOIN ({LATEST_CANDIDATE_SQL}) cn ON cm.cand_id = cn.cand_id
"""

UNMATCHED_COMMITTEE_REPORT_SQL = """
SELECT cmte_id, COUNT(*) AS rows, COUNT(DISTINCT sub_id) AS distinct_records,
       CAST(SUM(CASE WHEN NOT isnan(transaction_amt) THEN CAST(transaction_amt AS DECIMAL(18,2)) END) AS DOUBLE) AS amount
FROM contributions c
WHERE NOT EXISTS (SELECT 1 FROM committee_master m WHERE m.cmte_id = c.cmte_id)
GROUP BY 1
"""

COMMITTEES_WITHOUT_CANDIDATE_SQL = f"""
WITH cm AS ({LATEST_COMMITTEE_SQL}), cn AS ({LATEST_CANDIDATE_SQL}),
o AS (SELECT cmte_id, cmte_tp, cand_id FROM cm WHERE NOT EXISTS (SELECT 1 FROM cn WHERE cn.cand_id = cm.cand_id)),
c AS (SELECT cmte_id, COUNT(*) AS n,
             SUM(CASE WHEN NOT isnan(transaction_amt) THEN CAST(transaction_amt AS DECIMAL(18,2)) END) AS amt
      FROM contributions GROUP BY 1)
SELECT o.cmte_id, o.cmte_tp, o.cand_id, COALESCE(c.n, 0) AS rows, CAST(COALESCE(c.amt, 0) AS DOUBLE) AS amount
FROM o LEFT JOIN c ON o.cmte_id = c.cmte_id
"""

LATE_REPORTED_CONTRIBUTIONS_SQL = """
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY sub_id) AS rn FROM contributions)
           WHERE rn = 1),
d AS (SELECT sub_id, cmte_id,
             CASE WHEN regexp_full_match(transaction_dt, '[0-9]{8}')
                  THEN CAST(try_strptime(transaction_dt, '%m%d%Y') AS DATE) END AS transaction_date,
             CASE WHEN regexp_full_match(substr(image_num, 1, 8), '[0-9]{8}')
                  THEN CAST(try_strptime(substr(image_num, 1, 8), '%Y%m%d') AS DATE) END AS filed_date,
             transaction_amt FROM r)
SELECT sub_id, cmte_id, transaction_date, filed_date, CAST(filed_date - transaction_date AS INTEGER) AS days_late,
       transaction_amt
FROM d WHERE filed_date - transaction_date > 365
"""

VALIDATE_CONTRIBUTIONS_SQL = f"""
WITH cm AS ({LATEST_COMMITTEE_SQL}), cn AS ({LATEST_CANDIDATE_SQL}),
n AS (SELECT sub_id, COUNT(*) AS copies FROM contributions GROUP BY 1),
r AS (SELECT DISTINCT ON (sub_id) * FROM contributions),
x AS (SELECT r.sub_id, r.cmte_id, n.copies, {_DATE.replace('transaction_dt', 'r.transaction_dt')} AS dt,
             {_IN_RANGE.replace('transaction_pgi', 'r.transaction_pgi')} AS yr_ok,
             r.transaction_amt, cm.cmte_id IS NOT NULL AS cmte_ok, cn.cand_id IS NOT NULL AS cand_ok
      FROM r JOIN n USING (sub_id) LEFT JOIN cm ON r.cmte_id = cm.cmte_id LEFT JOIN cn ON cm.cand_id = cn.cand_id)
SELECT sub_id, 'repeated_sub_id' AS reason, cmte_id FROM x WHERE copies > 1
UNION ALL SELECT sub_id, 'bad_date', cmte_id FROM x WHERE dt IS NULL
UNION ALL SELECT sub_id, 'date_out_of_range', cmte_id FROM x WHERE year(dt) NOT BETWEEN 2013 AND 2025
UNION ALL SELECT sub_id, 'bad_election_year', cmte_id FROM x WHERE NOT yr_ok
UNION ALL SELECT sub_id, 'missing_amount', cmte_id FROM x WHERE transaction_amt IS NULL OR isnan(transaction_amt)
UNION ALL SELECT sub_id, 'unknown_committee', cmte_id FROM x WHERE NOT cmte_ok
UNION ALL SELECT sub_id, 'no_candidate', cmte_id FROM x WHERE cmte_ok AND NOT cand_ok
"""


def _contributions(spark, tables_dir):
    return read_table(spark, tables_dir, "contributions")


def _snapshots(spark, tables_dir):
    return (
        S.latest_committee_snapshot(read_table(spark, tables_dir, "committee_master")),
        S.latest_candidate_snapshot(read_table(spark, tables_dir, "candidate_master")),
    )


def clean_contribution_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contributor fields with missing values filled and amendment and entity codes decoded, per record."""
    return FL.clean_contribution_fields(_contributions(spark, tables_dir))


def decode_state_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contributor state codes with their upper-case state or territory names."""
    return FL.decode_state_names(_contributions(spark, tables_dir))


def derive_election_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report timing class, election type, election year and whether the year is in range, per record."""
    return FL.derive_election_fields(_contributions(spark, tables_dir))


def split_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each signed amount split into a contribution amount and a refund amount."""
    return FL.split_amounts(_contributions(spark, tables_dir))


def scrub_committee_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw committee party value with its scrubbed value and party bucket."""
    return FL.scrub_committee_party(read_table(spark, tables_dir, "committee_master"))


def latest_committee_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per committee from the per-cycle committee files."""
    return S.latest_committee_snapshot(read_table(spark, tables_dir, "committee_master"))


def latest_candidate_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per candidate from the per-cycle candidate files."""
    return S.latest_candidate_snapshot(read_table(spark, tables_dir, "candidate_master"))


def committee_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity ranges of each committee's name, type, party and candidate across cycle files."""
    return S.committee_history_scd2(read_table(spark, tables_dir, "committee_master"))


def committee_candidate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current committee with the current candidate it names."""
    return Q.committee_candidate_links(*_snapshots(spark, tables_dir))


def resolve_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reported version of each transaction, with its number of versions."""
    return Q.resolve_amendments(_contributions(spark, tables_dir))


def unmatched_committee_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contributions whose committee id matches no committee row, with the money they carry."""
    return Q.unmatched_committee_report(
        _contributions(spark, tables_dir), read_table(spark, tables_dir, "committee_master")
    )


def committees_without_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committees with no matching candidate, and the receipts the master table loses."""
    return Q.committees_without_candidate(_contributions(spark, tables_dir), *_snapshots(spark, tables_dir))


def late_reported_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records filed more than a year after their transaction date."""
    return Q.late_reported_contributions(_contributions(spark, tables_dir))


def validate_contributions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Checks every contribution; writes the (sub_id, reason) rows, and the records split in
    one pass into `status=quarantined` (with their sorted reasons) and `status=passed`
    folders; returns the (sub_id, reason) rows."""
    target = target or tables_path(spark, tables_dir, "tables", "validation")
    contributions = _contributions(spark, tables_dir)
    reasons = Q.validate_contributions(
        contributions, read_table(spark, tables_dir, "committee_master"), read_table(spark, tables_dir, "candidate_master")
    )
    writers.overwrite_parquet(reasons, f"{target}/reasons")
    stored = spark.read.parquet(f"{target}/reasons")
    per_record = stored.groupBy("sub_id").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    records = contributions.join(per_record, "sub_id", "left").withColumn(
        "status", F.when(F.col("reasons").isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    )
    records.write.mode("overwrite").partitionBy("status").parquet(f"{target}/records")
    return stored


_ONE_PER_CYCLE = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cmte_id, cycle ORDER BY
  {", ".join(c + " ASC NULLS FIRST" for c in schemas.COMMITTEE_COLUMNS if c not in ("cmte_id", "cycle"))}) AS rn FROM committee_master) WHERE rn = 1
"""

COMMITTEE_HISTORY_SCD2_SQL = f"""
WITH one AS ({_ONE_PER_CYCLE}),
f AS (SELECT *, CASE WHEN lag(cycle) OVER w IS NULL
                       OR cmte_name IS DISTINCT FROM lag(cmte_name) OVER w
                       OR cmte_tp IS DISTINCT FROM lag(cmte_tp) OVER w
                       OR cmte_pty_affiliation IS DISTINCT FROM lag(cmte_pty_affiliation) OVER w
                       OR cand_id IS DISTINCT FROM lag(cand_id) OVER w THEN 1 ELSE 0 END AS chg
      FROM one WINDOW w AS (PARTITION BY cmte_id ORDER BY cycle)),
r AS (SELECT *, SUM(chg) OVER (PARTITION BY cmte_id ORDER BY cycle) AS run FROM f),
g AS (SELECT cmte_id, run, MIN(cycle) AS valid_from_cycle, MAX(cycle) AS valid_to_cycle,
             any_value(cmte_name) AS cmte_name, any_value(cmte_tp) AS cmte_tp,
             any_value(cmte_pty_affiliation) AS cmte_pty_affiliation, any_value(cand_id) AS cand_id
      FROM r GROUP BY 1, 2)
SELECT cmte_id, valid_from_cycle, valid_to_cycle, cmte_name, cmte_tp, cmte_pty_affiliation, cand_id,
       valid_to_cycle = MAX(valid_to_cycle) OVER (PARTITION BY cmte_id) AS is_current
FROM g
"""
