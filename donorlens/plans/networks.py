"""Jobs over the network of donors and committees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import communities, density, flows
from donorlens.plans.master import master_frame
from donorlens.session import read_table


def trace_money_to_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors' money by cycle and the candidate with whom it ends, directly or through committees."""
    return flows.trace_money_to_candidates(read_table(spark, tables_dir, "contributions"), read_table(spark, tables_dir, "committee_master"))


def dense_donor_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of donors and committees that are linked unusually densely, for investigators to review."""
    return density.dense_donor_groups(master_frame(spark, tables_dir))


def committee_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committees grouped into communities that draw on the same donors."""
    return communities.committee_communities(master_frame(spark, tables_dir))
