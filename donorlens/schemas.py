"""Column lists and Spark schemas of the inputs and of the master table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields of the individual-contributions bulk file, in file order.
CONTRIBUTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("cmte_id", T.StringType()),
    ("amndt_ind", T.StringType()),
    ("rpt_tp", T.StringType()),
    ("transaction_pgi", T.StringType()),
    ("image_num", T.StringType()),
    ("transaction_tp", T.StringType()),
    ("entity_tp", T.StringType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip_code", T.StringType()),
    ("employer", T.StringType()),
    ("occupation", T.StringType()),
    ("transaction_dt", T.StringType()),
    ("transaction_amt", T.DoubleType()),
    ("other_id", T.StringType()),
    ("tran_id", T.StringType()),
    ("file_num", T.LongType()),
    ("memo_cd", T.StringType()),
    ("memo_text", T.StringType()),
    ("sub_id", T.LongType()),
]

# The 15 fields of the committee master bulk file, in file order.
COMMITTEE_FIELDS: list[tuple[str, T.DataType]] = [
    ("cmte_id", T.StringType()),
    ("cmte_name", T.StringType()),
    ("cmte_tres_nm", T.StringType()),
    ("cmte_st1", T.StringType()),
    ("cmte_st2", T.StringType()),
    ("cmte_city", T.StringType()),
    ("cmte_st", T.StringType()),
    ("cmte_zip", T.StringType()),
    ("cmte_dsgn", T.StringType()),
    ("cmte_tp", T.StringType()),
    ("cmte_pty_affiliation", T.StringType()),
    ("cmte_filing_freq", T.StringType()),
    ("org_tp", T.StringType()),
    ("connected_org_nm", T.StringType()),
    ("cand_id", T.StringType()),
]

# The 15 fields of the candidate master bulk file, in file order.
CANDIDATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("cand_id", T.StringType()),
    ("cand_name", T.StringType()),
    ("cand_pty_affiliation", T.StringType()),
    ("cand_election_yr", T.IntegerType()),
    ("cand_office_st", T.StringType()),
    ("cand_office", T.StringType()),
    ("cand_office_district", T.StringType()),
    ("cand_ici", T.StringType()),
    ("cand_status", T.StringType()),
    ("cand_pcc", T.StringType()),
    ("cand_st1", T.StringType()),
    ("cand_st2", T.StringType()),
    ("cand_city", T.StringType()),
    ("cand_st", T.StringType()),
    ("cand_zip", T.StringType()),
]

CYCLE_FIELD = ("cycle", T.IntegerType())


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONTRIBUTION_SCHEMA = struct(CONTRIBUTION_FIELDS)
COMMITTEE_SCHEMA = struct(COMMITTEE_FIELDS + [CYCLE_FIELD])
CANDIDATE_SCHEMA = struct(CANDIDATE_FIELDS + [CYCLE_FIELD])

CONTRIBUTION_COLUMNS = [n for n, _ in CONTRIBUTION_FIELDS]
COMMITTEE_COLUMNS = [n for n, _ in COMMITTEE_FIELDS] + ["cycle"]
CANDIDATE_COLUMNS = [n for n, _ in CANDIDATE_FIELDS] + ["cycle"]

# A delivered record of the filing feed: delivery id and arrival instant, then the 21 fields.
FEED_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("received_at", T.TimestampType())]
    + list(CONTRIBUTION_SCHEMA.fields)
)

# The master table: 24 columns in this order.
MASTER_FIELDS: list[tuple[str, T.DataType]] = [
    ("cmte_id", T.StringType()),
    ("amndt_ind", T.StringType()),
    ("rpt_tp", T.StringType()),
    ("image_num", T.StringType()),
    ("transaction_tp", T.StringType()),
    ("entity_tp", T.StringType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip_code", T.StringType()),
    ("employer", T.StringType()),
    ("occupation", T.StringType()),
    ("transaction_dt", T.DateType()),
    ("other_id", T.StringType()),
    ("tran_id", T.StringType()),
    ("file_num", T.LongType()),
    ("memo_cd", T.StringType()),
    ("sub_id", T.LongType()),
    ("committee_party_affiliation", T.StringType()),
    ("cand_party_affiliation", T.StringType()),
    ("election_tp", T.StringType()),
    ("election_year", T.StringType()),
    ("contribution_amt", T.DoubleType()),
    ("refund_amt", T.DoubleType()),
]
MASTER_SCHEMA = struct(MASTER_FIELDS)
MASTER_COLUMNS = [n for n, _ in MASTER_FIELDS]
