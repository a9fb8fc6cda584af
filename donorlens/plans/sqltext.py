"""Reference SQL of the master rows, for checking the Spark jobs against another engine.

The text is plain ANSI-style SQL over the three input tables (contributions,
committee_master, candidate_master) as DuckDB runs it. The query modules prefix it as a CTE
named `master` to their own reference SQL.
"""

from __future__ import annotations

from donorlens import codes, schemas


def _case_map(expr: str, mapping: dict[str, str], default: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {expr} {whens} ELSE {default} END"


def state_name_sql(expr: str) -> str:
    return _case_map(expr, codes.STATE_NAMES, "'OTHER / UNKNOWN'")


def _in(values: list[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _latest(table: str, key: str, columns: list[str]) -> str:
    rest = ", ".join(f"{c} ASC NULLS FIRST" for c in columns if c not in (key, "cycle"))
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY cycle DESC NULLS LAST, {rest}) AS rn FROM {table}) WHERE rn = 1"
    )


LATEST_COMMITTEE_SQL = _latest("committee_master", "cmte_id", schemas.COMMITTEE_COLUMNS)
LATEST_CANDIDATE_SQL = _latest("candidate_master", "cand_id", schemas.CANDIDATE_COLUMNS)

_ENTITY = f"upper(COALESCE({_case_map('c.entity_tp', codes.ENTITY_LABELS, 'NULL')}, c.entity_tp, 'UNDISCOVERED'))"
_PGI_YEAR = "substr(c.transaction_pgi, 2, 4)"
_DATE = (
    "CASE WHEN regexp_full_match(c.transaction_dt, '[0-9]{8}') "
    "THEN CAST(try_strptime(c.transaction_dt, '%m%d%Y') AS DATE) END"
)

_JOINS = f"""JOIN ({LATEST_COMMITTEE_SQL}) cm ON c.cmte_id = cm.cmte_id
JOIN ({LATEST_CANDIDATE_SQL}) cn ON cm.cand_id = cn.cand_id"""


def master_rows_sql(source: str = "contributions", extra: str = "", joins: str = _JOINS) -> str:
    """Master rows of `source` (a table or parenthesized query with the 21 fields), 24 columns
    in order, then `extra` (a leading-comma list of further columns). `joins` finds each row's
    committee `cm` and candidate `cn`."""
    return f"""
SELECT
  c.cmte_id,
  {_case_map('c.amndt_ind', codes.AMENDMENT_LABELS, 'c.amndt_ind')} AS amndt_ind,
  CASE WHEN c.rpt_tp IN {_in(codes.PRE_ELECTION_REPORTS)} THEN 'PRE-ELECTION'
       WHEN c.rpt_tp IN {_in(codes.POST_ELECTION_REPORTS)} THEN 'POST-ELECTION' ELSE 'OTHER' END AS rpt_tp,
  c.image_num,
  c.transaction_tp,
  CASE WHEN {_ENTITY} IN {_in(codes.ENTITY_KEPT)} THEN {_ENTITY} ELSE 'OTHERS' END AS entity_tp,
  COALESCE(c.name, 'UNIDENTIFIED') AS name,
  COALESCE(c.city, 'UNIDENTIFIED') AS city,
  {state_name_sql("c.state")} AS state,
  COALESCE(c.zip_code, 'ANONYMOUS') AS zip_code,
  COALESCE(c.employer, 'Unknown') AS employer,
  COALESCE(c.occupation, 'Unknown') AS occupation,
  {_DATE} AS transaction_dt,
  COALESCE(c.other_id, 'Individual') AS other_id,
  c.tran_id,
  c.file_num,
  COALESCE(c.memo_cd, 'I') AS memo_cd,
  c.sub_id,
  CASE WHEN cm.cmte_pty_affiliation IN ('REP', 'DEM', 'IND', 'DFL') THEN cm.cmte_pty_affiliation
       ELSE 'OTHERS' END AS committee_party_affiliation,
  COALESCE(cn.cand_pty_affiliation, 'UNDEFINED') AS cand_party_affiliation,
  CASE substr(c.transaction_pgi, 1, 1) WHEN 'P' THEN 'Primary' WHEN 'G' THEN 'General'
       WHEN 'R' THEN 'Runoff' WHEN 'S' THEN 'Special' ELSE 'OTHERS' END AS election_tp,
  {_PGI_YEAR} AS election_year,
  CASE WHEN c.transaction_amt > 0 AND NOT isnan(c.transaction_amt) THEN c.transaction_amt ELSE 0.0 END
    AS contribution_amt,
  CASE WHEN c.transaction_amt < 0 THEN -c.transaction_amt ELSE 0.0 END AS refund_amt
  {extra}
FROM {source} c
{joins}
WHERE {_DATE} BETWEEN DATE '2013-01-01' AND DATE '2025-12-31'
  AND regexp_full_match({_PGI_YEAR}, '[0-9]{{4}}')
  AND TRY_CAST({_PGI_YEAR} AS INTEGER) BETWEEN 2013 AND 2025
"""


# All master rows, 24 columns in order.
MASTER_ROWS_SQL = master_rows_sql()


def with_master(body: str) -> str:
    """`body` (which selects FROM master) prefixed with the master rows as a CTE."""
    return f"WITH master AS ({MASTER_ROWS_SQL})\n{body}"


def _one_per_cycle(table: str, key: str, columns: list[str]) -> str:
    rest = ", ".join(f"{c} ASC NULLS FIRST" for c in columns if c not in (key, "cycle"))
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}, cycle ORDER BY {rest}) = 1"


def _taken(table: str, key: str) -> str:
    """For each key and gift cycle, the master-file cycle that counts."""
    return (
        f"SELECT {key}, g, COALESCE(max(cycle) FILTER (WHERE cycle <= g), min(cycle)) AS cycle "
        f"FROM {table}, range(2014, 2027, 2) t(g) GROUP BY ALL"
    )


_GIFT_YEAR = f"year({_DATE})"
MASTER_BY_GIFT_CYCLE_SQL = f"""
WITH cm_rows AS ({_one_per_cycle("committee_master", "cmte_id", schemas.COMMITTEE_COLUMNS)}),
cn_rows AS ({_one_per_cycle("candidate_master", "cand_id", schemas.CANDIDATE_COLUMNS)}),
cm_taken AS ({_taken("committee_master", "cmte_id")}), cn_taken AS ({_taken("candidate_master", "cand_id")})
""" + master_rows_sql(
    extra=", cm.cycle AS committee_cycle, cn.cycle AS candidate_cycle",
    joins=f"""JOIN cm_taken ct ON c.cmte_id = ct.cmte_id AND ct.g = {_GIFT_YEAR} + {_GIFT_YEAR} % 2
JOIN cm_rows cm ON cm.cmte_id = ct.cmte_id AND cm.cycle = ct.cycle
JOIN cn_taken nt ON cm.cand_id = nt.cand_id AND nt.g = ct.g
JOIN cn_rows cn ON cn.cand_id = nt.cand_id AND cn.cycle = nt.cycle""",
)
