"""Donor entity resolution: link records of the same person despite spelling variants.

Names are normalized (Unicode NFKD, combining marks removed, upper case, runs of non-letters
to one space). Two records link when their normalized names are equal and non-empty and they
share a five-digit ZIP or an exact (city, state). Clusters are the connected components of
these links: each record starts with its sub_id as label and takes the least label found at its
ZIP code, then at its city, until nothing changes. The label is then the smallest sub_id of the
cluster, a stable donor id.

Links never leave a name, so records are dealt out by name once, and all rounds and whatever is
counted per donor afterwards run where the records are.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from donorlens.functions.clean import zip5
from donorlens.functions.money import money_sum
from donorlens.session import stored

NAME_KEYS = ["norm_name", "_spread"]  # what records are dealt out by


def _nfkd_batch(names: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition of one Arrow batch (Spark has no built-in for it)."""
    return names.map(lambda s: unicodedata.normalize("NFKD", s) if isinstance(s, str) else None)


def normalize_name(name: Column) -> Column:
    """NFKD, combining marks removed, upper case, runs of non-letters to one space, trimmed.

    Only the decomposition runs in Python (a vectorized pandas UDF); the rest are built-ins.
    """
    nfkd = pandas_udf(_nfkd_batch, "string")
    stripped = F.regexp_replace(nfkd(name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.upper(stripped), r"[^\p{L}]+", " "))


def linked_records(contributions: DataFrame, *carried: str, max_rounds: int = 10_000) -> DataFrame:
    """One row per distinct record: sub_id, norm_name, donor_id and the columns `carried`.

    The rows are cached and dealt out by NAME_KEYS, so aggregations and windows that include these
    columns need no shuffle. The caller unpersists them.
    """
    z = zip5("zip_code", None)
    columns = dict.fromkeys(["sub_id", "name", "zip_code", "city", "state", *carried])
    named = contributions.select(*columns).withColumn("norm_name", normalize_name(F.col("name")))
    has_name = F.coalesce(F.col("norm_name") != "", F.lit(False))
    # Records without a name link to nothing, but would all meet in one task; a hash of sub_id deals them out.
    named = named.withColumn("_spread", F.when(has_name, 0).otherwise(F.pmod(F.xxhash64("sub_id"), F.lit(4096))))
    # Rows sharing a sub_id are exact copies: distinct() over the used columns keeps one.
    records = named.repartition(*NAME_KEYS).distinct()

    def least(label: str, known: Column, *place: Column | str) -> Column:
        return F.when(known, F.min(label).over(Window.partitionBy(*NAME_KEYS, *place))).otherwise(F.col(label))

    # The least sub_id at a name's ZIP code or city stands for that place from here on.
    in_city = has_name & F.col("city").isNotNull() & F.col("state").isNotNull()
    records = records.withColumn("_zip", least("sub_id", has_name & z.isNotNull(), z)).withColumn("_city", least("sub_id", in_city, "city", "state"))
    records = records.select("sub_id", "norm_name", "_spread", *carried, "_zip", "_city", F.col("_zip").alias("_next"))
    cached = None
    for _ in range(max_rounds):
        met = records.withColumn("donor_id", F.min("_next").over(Window.partitionBy(*NAME_KEYS, "_city"))).drop("_next")
        met = met.withColumn("_next", F.min("donor_id").over(Window.partitionBy(*NAME_KEYS, "_zip"))).persist(StorageLevel.MEMORY_AND_DISK)
        open_labels = met.agg(F.count_if(F.col("_next") < F.col("donor_id"))).first()[0]
        if cached is not None:
            cached.unpersist()
        if not open_labels:
            return met
        cached, records = met, met.drop("donor_id")
    raise RuntimeError(f"labels did not settle in {max_rounds} rounds")


def donor_entity_resolution(contributions: DataFrame) -> DataFrame:
    """One row per distinct record: sub_id, norm_name, donor_id, cluster_size.

    Records without a name or a place are clusters of their own.
    """
    records = linked_records(contributions)
    size = F.count(F.lit(1)).over(Window.partitionBy(*NAME_KEYS, "donor_id"))
    resolved = stored(records.select("sub_id", "norm_name", "donor_id", size.alias("cluster_size")), "donors")
    records.unpersist()
    return resolved


def donor_entity_totals(master: DataFrame, resolution: DataFrame) -> DataFrame:
    """Lifetime giving per resolved donor: the master rows of every record in a cluster.

    `resolution` is the output of `donor_entity_resolution` (sub_id, donor_id). Master rows
    carry their record's sub_id, so they join on it; per donor the result counts name
    spellings, ZIP codes and committees, and sums donations and refunds exactly.
    """
    rows = master.join(resolution.select("sub_id", "donor_id"), "sub_id")
    donation = F.col("contribution_amt") > 0
    return rows.groupBy("donor_id").agg(
        F.count_distinct("name").alias("name_variants"),
        F.count_distinct("zip_code").alias("zip_codes"),
        F.count_if(donation).cast("bigint").alias("donations"),
        money_sum("contribution_amt").alias("donation_amount"),
        money_sum("refund_amt").alias("refund_amount"),
        F.count_distinct(F.when(donation, F.col("cmte_id"))).alias("committees"),
        F.min(F.when(donation, F.col("transaction_dt"))).alias("first_date"),
        F.max(F.when(donation, F.col("transaction_dt"))).alias("last_date"),
    )
