"""Row-by-row views of the cleaning rules, one per field group, over raw contributions.

These show the master table's rules applied to every contribution (before any join or
filter), for audits and for checking the rules on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens import codes
from donorlens.functions import clean as C
from donorlens.functions import money as M


def clean_contribution_fields(contributions: DataFrame) -> DataFrame:
    return contributions.select(
        "sub_id",
        C.decode_amendment("amndt_ind").alias("amndt_ind"),
        C.entity_type_bucket("entity_tp").alias("entity_tp"),
        C.fill("name", codes.IDENTITY_MISSING).alias("name"),
        C.fill("city", codes.IDENTITY_MISSING).alias("city"),
        C.fill("zip_code", codes.ZIP_MISSING).alias("zip_code"),
        C.fill("employer", codes.EMPLOYMENT_MISSING).alias("employer"),
        C.fill("occupation", codes.EMPLOYMENT_MISSING).alias("occupation"),
        C.fill("memo_cd", codes.MEMO_CODE_MISSING).alias("memo_cd"),
        C.fill("other_id", codes.OTHER_ID_MISSING).alias("other_id"),
    )


def decode_state_names(contributions: DataFrame) -> DataFrame:
    return contributions.select("sub_id", F.col("state").alias("state_code"), C.decode_state("state").alias("state_name"))


def derive_election_fields(contributions: DataFrame) -> DataFrame:
    year = C.election_year("transaction_pgi")
    return contributions.select(
        "sub_id",
        C.report_timing("rpt_tp").alias("rpt_tp"),
        C.election_type_bucket("transaction_pgi").alias("election_tp"),
        year.alias("election_year"),
        C.year_in_range(year).alias("year_in_range"),
    )


def split_amounts(contributions: DataFrame) -> DataFrame:
    return contributions.select(
        "sub_id",
        "transaction_amt",
        M.contribution_amount("transaction_amt").alias("contribution_amt"),
        M.refund_amount("transaction_amt").alias("refund_amt"),
    )


def scrub_committee_party(committee: DataFrame) -> DataFrame:
    """Each distinct raw committee party value with its scrubbed value and party bucket."""
    raw = committee.select(F.col("cmte_pty_affiliation").alias("raw_party")).distinct()
    return raw.select(
        "raw_party", C.scrub_party("raw_party").alias("scrubbed_party"), C.party_bucket("raw_party").alias("party_bucket")
    )
