"""Data-quality operators: amendments, validation, keys lost in joins, late reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens import codes, schemas
from donorlens.functions import clean as C
from donorlens.functions.money import money
from donorlens.operators.master import broadcast_if_small


def resolve_amendments(contributions: DataFrame) -> DataFrame:
    """The latest reported version of each transaction, with its number of versions.

    Rows sharing a sub_id are copies of one record. A transaction is (cmte_id, tran_id); a
    record missing either is a transaction of its own. The kept record has the greatest
    file_num (NULL lowest), then the greatest sub_id.
    """
    alone = F.col("cmte_id").isNull() | F.col("tran_id").isNull()
    keys = ["cmte_id", "tran_id", "_alone"]
    others = [c for c in schemas.CONTRIBUTION_COLUMNS if c not in ("cmte_id", "tran_id", "file_num", "sub_id")]
    keyed = contributions.withColumn("_alone", F.when(alone, F.col("sub_id")))
    # Copies do not change which record is the greatest, so whole records are shuffled once, one
    # per transaction and task. Only the count of versions needs copies removed, and only ids for it.
    records = keyed.select(*keys, F.struct("file_num", "sub_id", *others).alias("_record"))
    versions = keyed.select(*keys, F.col("sub_id").alias("_version")).distinct()
    latest = records.unionByName(versions, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("_record").alias("_record"), F.count("_version").cast("int").alias("versions")
    )
    return latest.select("cmte_id", "tran_id", "_record.*", "versions").select(*schemas.CONTRIBUTION_COLUMNS, "versions")


def committee_candidate_links(committee_snapshot: DataFrame, candidate_snapshot: DataFrame) -> DataFrame:
    """Current committees with the current candidate they name (exact id match)."""
    cm = committee_snapshot.select(
        "cmte_id", "cmte_name", "cmte_tp", C.party_bucket("cmte_pty_affiliation").alias("committee_party"), "cand_id"
    )
    cn = candidate_snapshot.select(
        "cand_id", "cand_name", "cand_office", "cand_office_st",
        C.candidate_party("cand_pty_affiliation").alias("cand_party"),
    )
    return cm.join(cn, "cand_id").select(
        "cmte_id", "cmte_name", "cmte_tp", "committee_party", "cand_id", "cand_name", "cand_office", "cand_office_st",
        "cand_party",
    )


def unmatched_committee_report(contributions: DataFrame, committee: DataFrame) -> DataFrame:
    """Contributions whose cmte_id matches no committee row (NULL ids as one group)."""
    known = broadcast_if_small(
        committee.select("cmte_id").where(F.col("cmte_id").isNotNull()).distinct(), bound=committee
    )
    lost = contributions.join(known, "cmte_id", "left_anti")
    amt = F.when(C.is_number("transaction_amt"), money("transaction_amt"))
    return lost.groupBy("cmte_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sub_id").alias("distinct_records"),
        F.sum(amt).cast("double").alias("amount"),
    )


def committees_without_candidate(
    contributions: DataFrame, committee_snapshot: DataFrame, candidate_snapshot: DataFrame
) -> DataFrame:
    """Current committees with a NULL or unmatched cand_id, and the receipts they lose."""
    cands = candidate_snapshot.select("cand_id")
    orphans = committee_snapshot.select("cmte_id", "cmte_tp", "cand_id").join(cands, "cand_id", "left_anti")
    amt = F.when(C.is_number("transaction_amt"), money("transaction_amt"))
    per_cmte = contributions.groupBy("cmte_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(amt).alias("_amt")
    )
    return orphans.join(per_cmte, "cmte_id", "left").select(
        "cmte_id",
        "cmte_tp",
        "cand_id",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("_amt").cast("double"), F.lit(0.0)).alias("amount"),
    )


def late_reported_contributions(contributions: DataFrame, min_days: int = 365) -> DataFrame:
    """Records filed more than `min_days` after their transaction date.

    The filing date is the YYYYMMDD prefix of the image number.
    """
    records = contributions.select("sub_id", "cmte_id", "image_num", "transaction_dt", "transaction_amt").distinct()
    filed = C.parse_yyyymmdd(F.substring("image_num", 1, 8))
    tx = C.parse_mmddyyyy("transaction_dt")
    out = records.select(
        "sub_id", "cmte_id", tx.alias("transaction_date"), filed.alias("filed_date"), "transaction_amt"
    ).withColumn("days_late", F.datediff("filed_date", "transaction_date"))
    return out.where(F.col("days_late") > min_days).select(
        "sub_id", "cmte_id", "transaction_date", "filed_date", "days_late", "transaction_amt"
    )


def validate_contributions(contributions: DataFrame, committee: DataFrame, candidate: DataFrame) -> DataFrame:
    """Every failed check per record: one row per distinct (sub_id, reason).

    Reasons: repeated_sub_id, bad_date, date_out_of_range, bad_election_year, missing_amount,
    unknown_committee, no_candidate. `committee` and `candidate` are the raw master files,
    reduced here to their current rows; the committee lookup is broadcast after a size check
    bounded by the raw committee rows. The repeated-id check is a count per sub_id.
    """
    from donorlens.operators.snapshots import latest_candidate_snapshot, latest_committee_snapshot

    cands = latest_candidate_snapshot(candidate).select("cand_id").withColumn("_cand_ok", F.lit(True))
    dim = (
        latest_committee_snapshot(committee).select("cmte_id", "cand_id")
        .join(cands, "cand_id", "left")
        .select("cmte_id", F.lit(True).alias("_cmte_ok"), F.coalesce("_cand_ok", F.lit(False)).alias("_cand_ok"))
    )
    # Rows sharing a sub_id are exact copies: grouping by the used columns counts the copies
    # and keeps one, in a single hash aggregation.
    used = ["sub_id", "cmte_id", "transaction_dt", "transaction_pgi", "transaction_amt"]
    records = contributions.groupBy(*used).agg(F.count(F.lit(1)).alias("_copies"))
    checked = records.join(broadcast_if_small(dim, bound=committee), "cmte_id", "left")
    dt = C.parse_mmddyyyy("transaction_dt")
    year = F.year(dt)
    reasons = F.array(
        F.when(F.col("_copies") > 1, F.lit("repeated_sub_id")),
        F.when(dt.isNull(), F.lit("bad_date")),
        F.when(dt.isNotNull() & ~year.between(codes.FIRST_YEAR, codes.LAST_YEAR), F.lit("date_out_of_range")),
        F.when(~C.year_in_range(C.election_year("transaction_pgi")), F.lit("bad_election_year")),
        F.when(~C.is_number("transaction_amt"), F.lit("missing_amount")),
        F.when(F.col("_cmte_ok").isNull(), F.lit("unknown_committee")),
        F.when(F.col("_cmte_ok") & ~F.col("_cand_ok"), F.lit("no_candidate")),
    )
    return checked.select("sub_id", F.explode(F.array_compact(reasons)).alias("reason"), "cmte_id")
