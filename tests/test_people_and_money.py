"""Committees over time, running limits, misspelt donors, periods, money flows, bursts and levels, on made-up rows."""

import datetime
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlens import schemas
from donorlens.operators import entity, flows, overlap
from donorlens.operators.bursts import chance_of_at_least, employer_giving_bursts
from donorlens.operators.master import build_master_by_gift_cycle
from donorlens.streaming.feed import read_feed
from donorlens.streaming.limits import EVENTS_DDL, limit_alerts, limit_events


def rows_of(spark, schema, columns, *rows):
    """Rows of a table's schema with all columns NULL but the given ones."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(dict(zip(columns, r)).get(n) for n in names) for r in rows], schema)


def test_a_party_change_leaves_earlier_gifts_as_they_were(spark):
    committee = rows_of(
        spark, schemas.COMMITTEE_SCHEMA, ["cmte_id", "cycle", "cmte_pty_affiliation", "cand_id"],
        ("C1", 2016, "REP", "H1"), ("C1", 2020, "DEM", "H1"), ("C1", 2020, "REP", "H1"), ("C2", 2024, "IND", "H2"), ("C3", 2016, "DEM", None),
    )
    candidate = rows_of(spark, schemas.CANDIDATE_SCHEMA, ["cand_id", "cycle", "cand_pty_affiliation"], ("H1", 2018, "X"), ("H1", 2022, "Y"), ("H2", 2014, "Z"))
    gift = ["sub_id", "cmte_id", "transaction_dt", "transaction_pgi", "transaction_amt"]
    days = ["01012013", "12312016", "01012017", "01012019", "06302021", "12312025"]
    gifts = rows_of(
        spark, schemas.CONTRIBUTION_SCHEMA, gift, *[(i, "C1", d, "P2020", 5.0) for i, d in enumerate(days)],
        (10, "C2", "01012014", "P2020", 5.0), (11, "C3", "01012016", "P2020", 5.0), (12, "C9", "01012016", "P2020", 5.0), (13, None, "01012016", "P2020", 5.0),
    )
    built = build_master_by_gift_cycle(gifts, committee, candidate)
    found = {r["sub_id"]: (r["committee_party_affiliation"], r["cand_party_affiliation"], r["committee_cycle"], r["candidate_cycle"]) for r in built.collect()}
    early, late = ("REP", "X", 2016, 2018), ("DEM", "Y", 2020, 2022)
    assert found == {0: early, 1: early, 2: early, 3: ("DEM", "X", 2020, 2018), 4: late, 5: late, 10: ("IND", "Z", 2024, 2014)}


def test_gifts_are_joined_to_their_cycle_without_a_shuffle(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("contributions", "committee_master", "candidate_master")]
    plan = build_master_by_gift_cycle(*tables)._jdf.queryExecution().executedPlan().toString()
    # The gifts are the outer side of the join, printed first: read, filtered and joined where they are.
    before = plan[: plan.index("BroadcastExchange")]
    assert "Scan parquet" in before and "transaction_amt" in before and "hashpartitioning" not in before


FEED = ["delivery_id", "received_at", "sub_id", "name", "zip_code", "cmte_id", "transaction_pgi", "transaction_amt"]


def delivered(spark, *rows):
    at = lambda day: datetime.datetime(2024, 1, day, tzinfo=datetime.timezone.utc)
    return rows_of(spark, schemas.FEED_SCHEMA, FEED, *[(i, at(day), sub, name, None, cmte, "G2024", amount) for i, day, sub, name, cmte, amount in rows])


def test_running_totals_raise_and_withdraw_one_alert(spark, tmp_path):
    first = [(3, 3, 12, "A", "C1", 1200.0), (1, 1, 10, "A", "C1", 1500.0), (2, 2, 11, "A", "C1", 600.0), (4, 4, 13, None, "C1", 9000.0), (5, 5, 14, "B", "C2", 3300.0)]
    second = [
        (5, 5, 14, "B", "C2", 3300.0), (3, 3, 12, "A", "C1", 1200.0),  # sent again
        (6, 6, 10, "A", "C1", 1500.01), (7, 7, 14, "B", "C2", float("nan")),
        (8, 2, 10, "A", "C1", 0.0),  # older than what is known
    ]
    third = [(9, 8, 10, "A", "C3", 4000.0), (10, 9, 10, "A", "C1", 1500.0), (11, 9, 20, "A", "C1", 0.01)]
    sink, checkpoint = f"{tmp_path}/sink", f"{tmp_path}/checkpoint"
    want = []
    for number, (part, new) in enumerate([
        (first, []), (second, [(6, "C1", "raised", 3300.01)]),
        (third, [(9, "C1", "withdrawn", 1800.0), (9, "C3", "raised", 4000.0), (10, "C3", "withdrawn", 0.0), (11, "C1", "raised", 3300.01)]), ([], []),
    ]):
        if part:
            delivered(spark, *part).write.parquet(f"{tmp_path}/filing_feed_{number}.parquet")
        want += new  # every call goes on where the last one stopped
        found = limit_alerts(spark, read_feed(spark, str(tmp_path)), sink, checkpoint)
        assert sorted((r["delivery_id"], r["cmte_id"], r["event"], r["net_amount"]) for r in found.collect()) == want


def test_both_states_of_running_totals_put_out_one_column(spark, tmp_path):
    events = limit_events(read_feed(spark, str(tmp_path)))
    assert events.schema == spark.createDataFrame([], EVENTS_DDL).schema
    plan = events._jdf.queryExecution().analyzed().toString()
    put_out = re.findall(r"transformWithStateUDF\(.*?\)#\d+, \d+, \[(.*?)\]", plan)
    assert len(put_out) == 2 and all(re.fullmatch(r"out#\d+", columns) for columns in put_out)


def shuffled_after(plan_of, step):
    """How often the rows that `step`, the last such step of the plan, puts out are dealt out by key."""
    plan = plan_of._jdf.queryExecution().executedPlan().toString()
    return plan[: plan.index(step)].count("hashpartitioning")


def test_records_move_once_for_linking_and_counting_donors(spark):
    # A person who moved often: neighbours in this chain share a ZIP code or a city, and the first record comes last.
    moved = [(100 - i, "Doe, Ann", f"{10000 + (i + 1) // 2}", f"CITY {i // 2}", "OH") for i in range(12)]
    others = [(1, "Doe, Ann", "20000", "CITY 0", "IA"), (2, "Doe, Ann", None, None, None), (3, None, "10000", "CITY 0", "OH"), (4, "Doe, Ann", None, "CITY 0", None)]
    rows = spark.createDataFrame(moved + others + moved[:3], "sub_id long, name string, zip_code string, city string, state string")
    records = entity.linked_records(rows, "city")
    donors = records.groupBy(*entity.NAME_KEYS, "donor_id").agg(F.count("*").alias("n"), F.count_distinct("city").alias("cities"))
    assert sorted((r["donor_id"], r["n"], r["cities"]) for r in donors.collect()) == [(1, 1, 1), (2, 1, 0), (3, 1, 1), (4, 1, 1), (89, 12, 6)]
    assert shuffled_after(records.groupBy(*entity.NAME_KEYS, "donor_id").count(), "InMemoryTableScan") == 0
    records.unpersist()


def gifts(spark, *rows):
    """Donations as master rows: name, cmte_id, transaction_dt, contribution_amt, employer, state."""
    columns = ["name", "cmte_id", "transaction_dt", "contribution_amt", "employer", "state"]
    return rows_of(spark, schemas.MASTER_SCHEMA, columns, *rows).fillna({"zip_code": "1", "employer": "E", "state": "OHIO", "refund_amt": 0.0})


def test_periods_are_answered_from_stored_sketches(spark, tmp_path):
    day = lambda y, m: datetime.date(y, m, 1)
    gave = [(f"D{i}", day(2020 + 4 * (i % 3 == 0), 1 + i % 12), "OHIO" if i % 2 else "IOWA") for i in range(3000)]
    gave += [(f"D{i}", day(2024, 12), "OHIO") for i in range(0, 3000, 4)]
    rows = [(name, "C1", when, 5.0, None, state) for name, when, state in gave]
    ignored = [("UNIDENTIFIED", "C1", day(2020, 1), 5.0), ("Z", "C1", day(2020, 1), 0.0), ("Z", "C1", day(2022, 1), 5.0)]
    overlap.daily_donor_sketches(gifts(spark, *rows, *rows[:50], *ignored)).write.parquet(f"{tmp_path}/sketches")
    stored = spark.read.parquet(f"{tmp_path}/sketches")
    first, second = (day(2020, 1), datetime.date(2020, 12, 31)), (day(2024, 1), datetime.date(2024, 12, 31))
    found = overlap.period_donor_overlap(stored, first, second)
    assert found.inputFiles() and set(found.inputFiles()) <= set(stored.inputFiles())
    donors = lambda year, state: {name for name, when, own in gave if when.year == year and state in (None, own)}
    want = {s: (len(donors(2020, s)), len(donors(2024, s)), len(donors(2020, s) & donors(2024, s))) for s in ("OHIO", "IOWA", None)}
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want
    assert {r[0]: (r[2], r[1], r[3]) for r in overlap.period_donor_overlap(stored, second, first).collect()} == want


def test_money_is_followed_to_where_it_stays(spark):
    committee = rows_of(spark, schemas.COMMITTEE_SCHEMA, ["cmte_id", "cycle", "cand_id"], ("A", 2020, None), ("B", 2020, "H1"), ("C", 2020, "H2"), ("L1", 2020, "H3"), ("L2", 2020, "H4"))
    given = [
        (None, "A", 100.0), ("A", "B", 60.0), ("A", "C", 20.0),  # keeps a fifth
        ("B", "C", 30.0), (None, "B", 40.0),  # passes on 30 of 100
        (None, "L1", 10.0), ("L1", "L2", 90.0), ("L2", "L1", 80.0),  # a loop
        ("A", "A", 500.0), (None, "A", -5.0), (None, None, 7.0),
    ]
    rows = [(i, other, to, "05052019", amount) for i, (other, to, amount) in enumerate(given)] + [(50, None, "Z", "01012021", 3.0), (51, None, "Z", "13012021", 3.0)]
    columns = ["sub_id", "other_id", "cmte_id", "transaction_dt", "transaction_amt"]
    found = flows.trace_money_to_candidates(rows_of(spark, schemas.CONTRIBUTION_SCHEMA, columns, *rows, rows[0]), committee).collect()
    by = {(r["cycle"], r["cand_id"]): (r["direct_amount"], r["indirect_amount"]) for r in found}
    want = {(2020, None): (20, 0), (2020, "H1"): (28, 42), (2020, "H2"): (0, 50), (2020, "H3"): (0, 0), (2020, "H4"): (0, 10), (2022, None): (3, 0)}
    assert by == {k: pytest.approx(v, abs=0.01) for k, v in want.items()}
    assert sum(map(sum, (v for (cycle, _), v in by.items() if cycle == 2020))) == pytest.approx(150, abs=1e-9)


def test_chances_equal_drawing_by_hand():
    from math import comb

    for n, w, e in [(10, 4, 5), (60, 7, 30), (60, 50, 20), (5, 5, 5), (2000, 900, 700)]:
        for k in range(0, min(w, e) + 1, max(1, min(w, e) // 6)):
            exact = sum(comb(w, x) * comb(n - w, e - x) for x in range(k, min(w, e) + 1)) / comb(n, e)
            assert chance_of_at_least(k, e, w, n) == pytest.approx(exact, rel=1e-8)


def test_planted_bursts_are_found_and_shuffled_dates_give_none(spark):
    rng = random.Random(9)
    day = lambda: datetime.date(2020, 1, 6) + datetime.timedelta(days=rng.randrange(700))
    quiet = [(f"D{i}", f"C{i % 3}", day(), 10.0, f"E{i % 40}") for i in range(3000)]
    planted = [(f"P{i}", "C1", datetime.date(2020, 3, 2 + i % 7), 10.0, "E7") for i in range(12)]
    found = employer_giving_bursts(gifts(spark, *quiet, *planted)).where("is_burst").collect()
    assert [(r["employer"], r["cmte_id"], r["week_start"]) for r in found] == [("E7", "C1", datetime.date(2020, 3, 2))]
    assert employer_giving_bursts(gifts(spark, *quiet)).where("is_burst").count() == 0
    assert employer_giving_bursts(gifts(spark, *quiet).where("false")).count() == 0


def all_divisions(n, shortest, start=0):
    yield [start]
    for cut in range(start + shortest, n - shortest + 1):
        yield from ([start, *rest] for rest in all_divisions(n, shortest, cut))
