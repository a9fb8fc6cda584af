"""Donors broken down by what a voter register states about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.clean import zip5
from donorlens.functions.money import money_sum, ratio
from donorlens.operators.common import DONOR, donor_donations, left_join_known
from donorlens.operators.entity import normalize_name

PERSON = ["_last", "_first", "_zip"]
GENDERS = ["F", "M", "X"]


def _person(last: Column, first: Column) -> list[Column]:
    """The columns PERSON: normalized names and five-digit ZIP code, NULL where missing or empty."""
    def key(text: Column) -> Column:
        return F.when(text != "", text)

    word = F.regexp_extract(first, r"\S+", 0)
    return [
        key(normalize_name(last)).alias("_last"),
        key(normalize_name(word)).alias("_first"),
        zip5("zip_code", None).alias("_zip"),
    ]


def stated_genders(voters: DataFrame) -> DataFrame:
    """Per person of the register: the one gender that all its voters who state one agree on."""
    stated = F.when(F.col("gender").isin(GENDERS), F.col("gender"))
    people = voters.select(*_person(F.col("last_name"), F.col("first_name")), stated.alias("_g")).dropna()
    per = people.groupBy(*PERSON).agg(F.min("_g").alias("_least"), F.max("_g").alias("_greatest"))
    return per.where(F.col("_least") == F.col("_greatest")).select(*PERSON, F.col("_least").alias("gender"))


def donor_gender_breakdown(master: DataFrame, voters: DataFrame) -> DataFrame:
    """Donors and donations per election year and gender.

    A donor "LAST, FIRST M" matches the voters with the same last name, first name and ZIP code.
    Donors without a match, or whose matches state no gender or several, are UNKNOWN. The register
    is reduced to one row per person first, so that a match never multiplies donations.
    """
    per = donor_donations(master).groupBy("election_year", *DONOR).agg(
        F.count(F.lit(1)).alias("_n"), money_sum("contribution_amt").alias("_amt")
    )
    comma = F.instr("name", ",")
    last = F.when(comma > 0, F.substring_index("name", ",", 1))
    first = F.when(comma > 0, F.expr("substring(name, instr(name, ',') + 1)"))
    known = per.select("*", F.struct(*DONOR).alias("_donor"), *_person(last, first))
    met = left_join_known(known, stated_genders(voters), PERSON, "_donor")
    totals = met.groupBy("election_year", F.coalesce("gender", F.lit("UNKNOWN")).alias("gender")).agg(
        F.count(F.lit(1)).alias("donors"),
        F.sum("_n").cast("bigint").alias("donations"),
        money_sum("_amt").alias("donation_amount"),
    )
    return totals.withColumn("average_donation", ratio("donation_amount", "donations"))
