"""The master table: contributions joined to their committee's and candidate's parties.

Plan shape (see `build_master_frame`):

* the two master files are reduced to their current rows and joined to each other first,
  giving a narrow committee dimension (cmte_id, committee party bucket, candidate party) with
  one row per committee;
* the contribution rows are filtered on their own columns (valid MMDDYYYY date in range,
  election year in range) before any join, so dropped rows never cross the network;
* the fact table is joined to the dimension once. The dimension is broadcast only after its
  row count has been checked against `max_broadcast_rows`; above that the join shuffles and
  adaptive execution splits skewed committee keys. With the broadcast the whole fact side is
  one scan-filter-join-project stage with no shuffle, so a committee holding a third of all
  rows costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens import codes, schemas
from donorlens.functions import clean as C
from donorlens.functions import money as M
from donorlens.operators.snapshots import as_of_cycles, latest_candidate_snapshot, latest_committee_snapshot

# Largest dimension, in rows, that is shipped to every executor. A committee dimension row is
# three short strings (well under 100 bytes), so this bounds the broadcast near 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Columns of the committee and its candidate that the master table can carry besides their parties.
DIMENSION_NAMES = ["cmte_name", "cand_id", "cand_name"]


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """`df` with a broadcast hint when it has at most `max_rows` rows, else unchanged.

    The row count is the proof of size that makes the broadcast safe; larger sides fall back
    to a shuffled join. `bound` is an optional cheaper table known to have at least as many
    rows as `df` (for a dimension reduced from a raw master file, the raw file, whose Parquet
    row count comes from file footers without reading data); `df` is counted only beyond it.
    """
    # A raw Parquet table counts from its row-group metadata; the table itself stops early.
    if bound is not None and bound.count() <= max_rows:
        return F.broadcast(df)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def committee_dimension(committee: DataFrame, candidate: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """One row per current committee linked to a current candidate: cmte_id and both parties.

    `names` adds any of the columns DIMENSION_NAMES.
    """
    cm = latest_committee_snapshot(committee).select(
        "cmte_id", "cmte_name", "cand_id", C.party_bucket("cmte_pty_affiliation").alias("committee_party_affiliation")
    )
    cn = latest_candidate_snapshot(candidate).select(
        "cand_id", "cand_name", C.candidate_party("cand_pty_affiliation").alias("cand_party_affiliation")
    )
    return cm.join(cn, "cand_id", "inner").select(
        "cmte_id", "committee_party_affiliation", "cand_party_affiliation", *names
    )


def valid_contributions(
    contributions: DataFrame,
    first_year: int = codes.FIRST_YEAR,
    last_year: int = codes.LAST_YEAR,
    keep_unknown_years: bool = False,
) -> DataFrame:
    """Rows with a valid in-range transaction date and (by default) an in-range election year.

    Adds the parsed date as `_dt`. With `keep_unknown_years`, rows whose election year is
    missing or out of range stay, labelled 'UNKNOWN'.
    """
    raw = F.col("transaction_dt")
    # Cheapest test first: the year's four characters compared as text (the same as comparing
    # numbers for four digits); then the full check that the eight digits form a real date.
    # The date is computed again only for surviving rows.
    in_range = F.substring(raw, 5, 4).between(f"{first_year:04d}", f"{last_year:04d}") & (
        C.parse_mmddyyyy(raw).isNotNull()
    )
    df = contributions.where(in_range).withColumn("_dt", C.parse_mmddyyyy(raw))
    if not keep_unknown_years:
        # Characters 2-5 can only read as a year in range when they are exactly four digits,
        # so the same text comparison applies (no integer parse per row).
        year = F.substring("transaction_pgi", 2, 4)
        df = df.where(year.rlike(r"^[0-9]{4}$") & year.between(f"{first_year:04d}", f"{last_year:04d}"))
    return df


def master_columns(
    df: DataFrame,
    first_year: int = codes.FIRST_YEAR,
    last_year: int = codes.LAST_YEAR,
    keep_unknown_years: bool = False,
    extra_columns: list[str] | None = None,
) -> DataFrame:
    """Projects joined rows to the 24 master columns, in order, with all cleaning applied.

    `extra_columns` follow the 24: memo_text with its NULLs filled, others unchanged.
    """
    year = C.election_year("transaction_pgi")
    if keep_unknown_years:
        year = F.when(C.year_in_range(year, first_year, last_year), year).otherwise(
            F.lit(codes.ELECTION_YEAR_MISSING)
        )
    cols = {
        "cmte_id": F.col("cmte_id"),
        "amndt_ind": C.decode_amendment("amndt_ind"),
        "rpt_tp": C.report_timing("rpt_tp"),
        "image_num": F.col("image_num"),
        "transaction_tp": F.col("transaction_tp"),
        "entity_tp": C.entity_type_bucket("entity_tp"),
        "name": C.fill("name", codes.IDENTITY_MISSING),
        "city": C.fill("city", codes.IDENTITY_MISSING),
        "state": C.decode_state("state"),
        "zip_code": C.fill("zip_code", codes.ZIP_MISSING),
        "employer": C.fill("employer", codes.EMPLOYMENT_MISSING),
        "occupation": C.fill("occupation", codes.EMPLOYMENT_MISSING),
        "transaction_dt": F.col("_dt"),
        "other_id": C.fill("other_id", codes.OTHER_ID_MISSING),
        "tran_id": F.col("tran_id"),
        "file_num": F.col("file_num"),
        "memo_cd": C.fill("memo_cd", codes.MEMO_CODE_MISSING),
        "sub_id": F.col("sub_id"),
        "committee_party_affiliation": F.col("committee_party_affiliation"),
        "cand_party_affiliation": F.col("cand_party_affiliation"),
        "election_tp": C.election_type_bucket("transaction_pgi"),
        "election_year": year,
        "contribution_amt": M.contribution_amount("transaction_amt"),
        "refund_amt": M.refund_amount("transaction_amt"),
    }
    filled = {"memo_text": C.fill("memo_text", codes.MEMO_TEXT_MISSING).alias("memo_text")}
    more = [filled.get(c, F.col(c)) for c in extra_columns or []]
    return df.select(
        *[cols[n].cast(t).alias(n) for n, t in schemas.MASTER_FIELDS], *more
    )


def build_master_frame(
    contributions: DataFrame,
    committee: DataFrame,
    candidate: DataFrame,
    first_year: int = codes.FIRST_YEAR,
    last_year: int = codes.LAST_YEAR,
    keep_unknown_years: bool = False,
    extra_columns: list[str] | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The cleaned 24-column master table (lazy).

    Every contribution row that survives both joins and the date and election-year filters
    gives one master row; repeated rows all stay. `extra_columns` appends raw contribution
    columns (for example 'memo_text') or any of DIMENSION_NAMES after the 24.
    """
    names = [c for c in extra_columns or [] if c in DIMENSION_NAMES]
    # The dimension has at most one row per committee row, so the raw committee table bounds it.
    dim = broadcast_if_small(committee_dimension(committee, candidate, names), max_broadcast_rows, bound=committee)
    fact = valid_contributions(contributions, first_year, last_year, keep_unknown_years)
    joined = fact.join(dim, "cmte_id", "inner")
    return master_columns(joined, first_year, last_year, keep_unknown_years, extra_columns)


def committee_dimension_by_cycle(committee: DataFrame, candidate: DataFrame, cycles: Sequence[int]) -> DataFrame:
    """For each committee and each of `cycles` (column gift_cycle): both parties as they stood then."""
    cm = as_of_cycles(committee, "cmte_id", schemas.COMMITTEE_COLUMNS, cycles).select(
        "cmte_id", "cand_id", "as_of", F.col("cycle").alias("committee_cycle"),
        C.party_bucket("cmte_pty_affiliation").alias("committee_party_affiliation"),
    )
    cn = as_of_cycles(candidate, "cand_id", schemas.CANDIDATE_COLUMNS, cycles).select(
        "cand_id", "as_of", F.col("cycle").alias("candidate_cycle"), C.candidate_party("cand_pty_affiliation").alias("cand_party_affiliation")
    )
    return cm.join(cn, ["cand_id", "as_of"]).drop("cand_id").withColumnRenamed("as_of", "gift_cycle")


def build_master_by_gift_cycle(
    contributions: DataFrame,
    committee: DataFrame,
    candidate: DataFrame,
    first_year: int = codes.FIRST_YEAR,
    last_year: int = codes.LAST_YEAR,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Master rows with each gift's committee and candidate as they stood in the gift's own cycle.

    A cycle is two years and named after the second. A gift takes the latest master-file row up to
    its own cycle, or else the earliest one, so later party changes leave earlier gifts as they
    were. The validity ranges are laid out per cycle on the side of the small master files, which
    leaves an equality join; with a broadcast the contributions are never shuffled. The cycles of
    the rows taken follow the 24 columns.
    """
    cycles = range(first_year + first_year % 2, last_year + last_year % 2 + 1, 2)
    dim = broadcast_if_small(committee_dimension_by_cycle(committee, candidate, cycles), max_broadcast_rows)
    year = F.year("_dt")
    fact = valid_contributions(contributions, first_year, last_year).withColumn("gift_cycle", year + year % 2)
    return master_columns(fact.join(dim, ["cmte_id", "gift_cycle"]), first_year, last_year, extra_columns=["committee_cycle", "candidate_cycle"])
