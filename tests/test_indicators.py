"""Indicators and reports on seven made-up transactions, with results worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from donorlens.operators import  reports
from tests.test_functions import BASE, CANDIDATE, COMMITTEE, master_of

ONE, TWO = "C00000001", "C00000002"
PARTY, STATE = "committee_party_affiliation", "state"


@pytest.fixture(scope="module")
def master(spark):
    """Committee ONE (DEM) gets 100, 300 and 50 and pays 100 back; TWO (REP) gets 200 and 100 and pays 400 back."""
    ny = dict(name="DAY, D", state="NY", zip_code="10001", cmte_id=TWO, transaction_pgi="G2022")
    changes = [
        dict(transaction_amt=100.0, transaction_dt="01152020"),
        dict(transaction_amt=300.0, transaction_dt="02102020"),
        dict(transaction_amt=200.0, transaction_dt="02202020", name="BAY, B", employer="BETA", cmte_id=TWO),
        dict(transaction_amt=50.0, transaction_dt="04012020", name=None, transaction_pgi="G2020"),
        dict(transaction_amt=-100.0, transaction_dt="03012020"),
        dict(ny, transaction_amt=100.0, transaction_dt="05012022", transaction_tp="15E", other_id="C00000009"),
        dict(ny, transaction_amt=-400.0, transaction_dt="06012022"),
    ]
    rows = [{**BASE, "sub_id": i + 1, **change} for i, change in enumerate(changes)]
    rep = {**COMMITTEE, "cmte_id": TWO, "cmte_pty_affiliation": "REP"}
    return master_of(spark, rows, committees=[COMMITTEE, rep], candidates=[CANDIDATE]).cache()


@pytest.fixture(scope="module")
def committees(spark):
    return spark.createDataFrame([(ONE, "FRIENDS", "H"), (TWO, "OTHERS", None)], "cmte_id string, cmte_name string, cmte_tp string")


def rows(df):
    tidy = [tuple(round(v, 2) if isinstance(v, float) else v for v in row) for row in df.collect()]
    return sorted(tidy, key=lambda row: [(v is not None, str(v)) for v in row])


def test_trend_per_quarter_and_state(master):
    day = datetime.date
    assert rows(reports.contribution_trend(master, "quarter", by=[STATE])) == [
        ("NEW YORK", day(2022, 4, 1), 100, 100, None, None),
        ("TEXAS", day(2020, 1, 1), 600, 600, None, None),
        ("TEXAS", day(2020, 4, 1), 50, 650, 600, -91.67),
    ]


def test_committee_and_candidate_totals(master, committees):
    day = datetime.date
    assert rows(reports.committee_fundraising_summary(master, committees)) == [
        (ONE, "FRIENDS", "DEM", 3, 450, 100, 350, 1, day(2020, 1, 15), day(2020, 4, 1), 150),
        (TWO, "OTHERS", "REP", 2, 300, 400, -100, 2, day(2020, 2, 20), day(2022, 6, 1), 150),
    ]
    assert rows(reports.committee_type_totals(master, committees)) == [
        (None, "2020", 1, 1, 200, 0), (None, "2022", 1, 1, 100, 400), ("H", "2020", 1, 3, 450, 100)
    ]
    who = {"cand_id": "H1", "cand_name": "ROE, SAM", "cand_office": "H", "cand_office_st": "TX", "cand_party": "DEM"}
    links = committees.select("cmte_id", *[F.lit(v).alias(k) for k, v in who.items()])
    assert rows(reports.candidate_fundraising_totals(master, links)) == [(*who.values(), 2, 5, 750, 500)]
