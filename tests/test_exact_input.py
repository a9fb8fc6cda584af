"""Values and layouts that must be neither lost nor mistaken for others."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from donorlens import schemas
from donorlens.functions import clean as C
from donorlens.functions.money import money_sum
from donorlens.operators.master import build_master_frame
from donorlens.plans import master, streams
from donorlens.sources.bulk import strip_line
from tests.test_functions import BASE, CANDIDATE, COMMITTEE


@pytest.mark.parametrize("raw, expected", [("03152020", datetime.date(2020, 3, 15)), ("03152020\n", None), ("03152020\r", None)])
def test_a_date_has_no_ninth_character(spark, raw, expected):
    assert spark.createDataFrame([(raw,)], "d string").select(C.parse_mmddyyyy("d")).first()[0] == expected


def test_one_carriage_return_is_dropped(spark):
    assert spark.createDataFrame([("a|b\r\r",)], "l string").select(strip_line(F.col("l"))).first()[0] == "a|b\r"


@pytest.mark.parametrize(
    "amounts, total",
    [([1e17, 5.0], 1e17 + 5), ([0.1, 0.2], 0.3), ([float("inf"), 1.0], float("inf")), ([None, float("nan"), 2.0], 2.0), ([None], None)],
)
def test_sums_count_every_amount(spark, amounts, total):
    rows = spark.createDataFrame([(a,) for a in amounts], "a double")
    assert rows.agg(money_sum("a")).first()[0] == total


def test_feed_stored_as_a_folder_is_read(spark, sf0001, tmp_path):
    feed = spark.read.parquet(os.path.join(sf0001, "filing_feed.parquet"))
    feed.repartition(3).write.parquet(f"{tmp_path}/filing_feed.parquet")
    expected = feed.select("delivery_id").distinct().count()
    assert streams.stream_dedup_deliveries(spark, str(tmp_path)).count() == expected > 0


def test_sql_may_hold_braces(spark, sf0001):
    text = "SELECT count(*) n FROM {database}.committees WHERE cmte_id RLIKE '^C[0-9]{8}$'"
    tables = {t.name for t in spark.catalog.listTables("campaign_finance")} if spark.catalog.databaseExists("campaign_finance") else set()
    if "committees" not in tables:
        text = text.replace("{database}.committees", "(SELECT 'C00000001' cmte_id)")
    assert master.query_master_sql(spark, sf0001, text, {}).first()["n"] > 0


def test_results_of_two_table_sets_do_not_mix(spark, sf0001, sf001):
    first = master.write_master_partitioned(spark, sf0001)
    rows = first.count()
    master.write_master_partitioned(spark, sf001)
    assert first.count() == rows


HUGE = 1e17


@pytest.fixture(scope="module")
def huge_tables(spark):
    """One donor's huge earmarked gift among two small ones, and committees of both parties."""
    second = {"cmte_id": "C00000002", "cmte_pty_affiliation": "REP"}
    gifts = [BASE | {"sub_id": i, "transaction_amt": amount} for i, amount in enumerate([HUGE, 5.0, 5000.0])]
    gifts[0] |= {"name": "BIG, DONOR", "transaction_tp": "15E", "other_id": "C00000002"}
    gifts.append(BASE | {"sub_id": 9, "name": "BIG, DONOR", "cmte_id": "C00000002", "transaction_amt": 7.0})
    make = lambda rows, schema: spark.createDataFrame([Row(**r) for r in rows], schema)
    tables = {
        "c": make(gifts, schemas.CONTRIBUTION_SCHEMA),
        "cm": make([COMMITTEE, COMMITTEE | second], schemas.COMMITTEE_SCHEMA),
        "cn": make([CANDIDATE], schemas.CANDIDATE_SCHEMA),
    }
    return build_master_frame(*tables.values()).cache(), tables


def test_memo_text_is_filled_when_kept(huge_tables):
    tables = huge_tables[1]
    told = tables["c"].withColumn("memo_text", F.when(F.col("sub_id") == 1, "see note"))
    found = build_master_frame(told, tables["cm"], tables["cn"], extra_columns=["memo_text"])
    assert found.columns[-1] == "memo_text" and {r["sub_id"]: r["memo_text"] for r in found.collect()} == {0: "Unknown", 1: "see note", 2: "Unknown", 9: "Unknown"}
