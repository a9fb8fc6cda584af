"""Cleaning rules on hand-written rows: every code list, sentinel and edge case."""

import datetime
import math
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from donorlens import codes, schemas
from donorlens.functions import clean as C
from donorlens.functions import money as M
from donorlens.operators.master import build_master_frame


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,expected",
    [("N", "NEW"), ("A", "AMENDMENTED"), ("T", "TERMINATE"), ("Z", "Z"), ("n", "n"), (None, None)],
)
def test_decode_amendment(spark, raw, expected):
    assert one(spark, C.decode_amendment, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("IND", "INDIVIDUAL"),
        ("CAN", "CANDIDATE"),
        ("PAC", "POLITICAL ACTION COMMITTEE"),
        ("ORG", "OTHERS"),
        ("CCM", "OTHERS"),
        ("COM", "OTHERS"),
        ("PTY", "OTHERS"),
        ("ind", "OTHERS"),
        ("individual", "INDIVIDUAL"),
        (None, "OTHERS"),
        (" IND", "OTHERS"),
    ],
)
def test_entity_type_bucket(spark, raw, expected):
    assert one(spark, C.entity_type_bucket, raw) == expected


def test_every_state_code_and_others(spark):
    rows = [(k,) for k in codes.STATE_NAMES] + [("tx",), (" TX",), ("UZ",), ("U",), (None,), ("ON",)]
    df = spark.createDataFrame(rows, "v string").select("v", C.decode_state("v").alias("r"))
    got = {r["v"]: r["r"] for r in df.collect()}
    assert len(codes.STATE_NAMES) == 66
    for k, name in codes.STATE_NAMES.items():
        assert got[k] == name
    for k in ("tx", " TX", "UZ", "U", None, "ON"):
        assert got[k] == "OTHER / UNKNOWN"
    assert got["NY"] == "NEW YORK" and got["U*"] == "UNKNOWN U.S. STATE" and got["ZZ"] == "UNKNOWN / FOREIGN"


@pytest.mark.parametrize(
    "raw,expected",
    [("12P", "PRE-ELECTION"), ("12S", "PRE-ELECTION"), ("30G", "POST-ELECTION"), ("60D", "POST-ELECTION"),
     ("Q1", "OTHER"), ("12p", "OTHER"), (None, "OTHER")],
)
def test_report_timing(spark, raw, expected):
    assert one(spark, C.report_timing, raw) == expected


@pytest.mark.parametrize(
    "pgi,etype,year,in_range",
    [
        ("P2020", "Primary", "2020", True),
        ("G2013", "General", "2013", True),
        ("R2025", "Runoff", "2025", True),
        ("S2020", "Special", "2020", True),
        ("C2020", "OTHERS", "2020", True),
        ("E2020", "OTHERS", "2020", True),
        ("O2020", "OTHERS", "2020", True),
        ("p2022", "OTHERS", "2022", True),
        ("P20201", "Primary", "2020", True),
        ("P", "Primary", "UNKNOWN", False),
        ("PABCD", "Primary", "ABCD", False),
        ("P2012", "Primary", "2012", False),
        ("P2026", "Primary", "2026", False),
        ("P 202", "Primary", " 202", False),
        ("", "OTHERS", "UNKNOWN", False),
        (None, "OTHERS", "UNKNOWN", False),
    ],
)
def test_election_fields(spark, pgi, etype, year, in_range):
    assert one(spark, C.election_type_bucket, pgi) == etype
    assert one(spark, C.election_year, pgi) == year
    assert one(spark, lambda c: C.year_in_range(C.election_year(c)), pgi) is in_range


@pytest.mark.parametrize(
    "raw,expected",
    [("03152020", "2020-03-15"), ("02302020", None), ("3152020", None), (" 3152020", None), ("junk", None),
     ("2021-06-30", None), ("        ", None), (None, None), ("02292024", "2024-02-29")],
)
def test_parse_mmddyyyy(spark, raw, expected):
    got = one(spark, C.parse_mmddyyyy, raw)
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize(
    "raw,scrubbed,bucket",
    [
        (None, "UNRECOGNIZE", "OTHERS"),
        (".", "UNDEFINED", "OTHERS"),
        ("(I)", "UNDEFINED", "OTHERS"),
        ("DEM.", "DEMUNDEFINED", "OTHERS"),
        ("DEM", "DEM", "DEM"),
        ("REP", "REP", "REP"),
        ("IND", "IND", "IND"),
        ("DFL", "DFL", "DFL"),
        ("dem", "dem", "OTHERS"),
        (" DEM", " DEM", "OTHERS"),
        ("LIB", "LIB", "OTHERS"),
    ],
)
def test_party_scrub_and_bucket(spark, raw, scrubbed, bucket):
    assert one(spark, C.scrub_party, raw) == scrubbed
    assert one(spark, C.party_bucket, raw) == bucket


def test_amount_split_laws(spark):
    values = [250.0, -40.0, 0.0, None, float("nan"), 1e9, -0.01, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "a double").select(
        "a", M.contribution_amount("a").alias("c"), M.refund_amount("a").alias("r")
    )
    for row in df.collect():
        a, c, r = row
        assert c >= 0 and r >= 0 and not (c > 0 and r > 0)
        if a is not None and math.isfinite(a):
            assert c - r == a
        if a is None or math.isnan(a) or a == 0:
            assert (c, r) == (0.0, 0.0)


def test_ratio_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(1, 0), (1, 2)], "n int, d int")
    assert [r[0] for r in df.select(M.ratio("n", "d")).collect()] == [None, 0.5]


# Made-up base case: one contribution, one committee, one candidate.
BASE = dict(
    cmte_id="C00000001", amndt_ind="N", rpt_tp="12P", transaction_pgi="P2020", image_num="IMG1",
    transaction_tp="15", entity_tp="IND", name="DOE, ALEX", city="AUSTIN", state="TX", zip_code="73301",
    employer="ACME", occupation="ENGINEER", transaction_dt="03152020", transaction_amt=250.0, other_id=None,
    tran_id="T1", file_num=1001, memo_cd=None, memo_text=None, sub_id=1,
)
COMMITTEE = dict(
    cmte_id="C00000001", cmte_name="FRIENDS OF ROE", cmte_tres_nm="POE, KIM", cmte_st1="1 MAIN ST", cmte_st2=None,
    cmte_city="AUSTIN", cmte_st="TX", cmte_zip="73301", cmte_dsgn="P", cmte_tp="H", cmte_pty_affiliation="DEM",
    cmte_filing_freq="Q", org_tp=None, connected_org_nm=None, cand_id="H00000001", cycle=2020,
)
CANDIDATE = dict(
    cand_id="H00000001", cand_name="ROE, SAM", cand_pty_affiliation="DEM", cand_election_yr=2020, cand_office_st="TX",
    cand_office="H", cand_office_district="01", cand_ici="C", cand_status="C", cand_pcc="C00000001",
    cand_st1="2 MAIN ST", cand_st2=None, cand_city="AUSTIN", cand_st="TX", cand_zip="73301", cycle=2020,
)


def master_of(spark, contributions, committees=(COMMITTEE,), candidates=(CANDIDATE,)):
    c = spark.createDataFrame([Row(**r) for r in contributions], schemas.CONTRIBUTION_SCHEMA)
    cm = spark.createDataFrame([Row(**r) for r in committees], schemas.COMMITTEE_SCHEMA)
    cn = spark.createDataFrame([Row(**r) for r in candidates], schemas.CANDIDATE_SCHEMA)
    return build_master_frame(c, cm, cn)


def test_base_case_master_row(spark):
    rows = master_of(spark, [BASE]).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r == {
        "cmte_id": "C00000001", "amndt_ind": "NEW", "rpt_tp": "PRE-ELECTION", "image_num": "IMG1",
        "transaction_tp": "15", "entity_tp": "INDIVIDUAL", "name": "DOE, ALEX", "city": "AUSTIN", "state": "TEXAS",
        "zip_code": "73301", "employer": "ACME", "occupation": "ENGINEER",
        "transaction_dt": datetime.date(2020, 3, 15), "other_id": "Individual", "tran_id": "T1",
        "file_num": 1001, "memo_cd": "I", "sub_id": 1, "committee_party_affiliation": "DEM",
        "cand_party_affiliation": "DEM", "election_tp": "Primary", "election_year": "2020",
        "contribution_amt": 250.0, "refund_amt": 0.0,
    }


@pytest.mark.parametrize(
    "change,kept",
    [
        ({"cmte_id": None}, False),
        ({"cmte_id": "C99999999"}, False),
        ({"transaction_dt": "01012013"}, True),
        ({"transaction_dt": "12312025"}, True),
        ({"transaction_dt": "12312012"}, False),
        ({"transaction_dt": "01012026"}, False),
        ({"transaction_dt": None}, False),
        ({"transaction_dt": "  "}, False),
        ({"transaction_pgi": None}, False),
        ({"transaction_pgi": "P2026"}, False),
        ({"transaction_pgi": "C2020"}, True),
        ({"transaction_amt": None}, True),
        ({"transaction_amt": float("nan")}, True),
    ],
)
def test_master_row_filters(spark, change, kept):
    assert master_of(spark, [{**BASE, **change}]).count() == (1 if kept else 0)


def test_master_dimension_rules(spark):
    no_cand = {**COMMITTEE, "cand_id": None}
    assert master_of(spark, [BASE], committees=[no_cand]).count() == 0
    older = {**COMMITTEE, "cycle": 2018, "cmte_pty_affiliation": "REP"}
    rows = master_of(spark, [BASE, {**BASE}], committees=[COMMITTEE, older, COMMITTEE]).collect()
    assert len(rows) == 2 and {r.committee_party_affiliation for r in rows} == {"DEM"}
    cand_null_party = {**CANDIDATE, "cand_pty_affiliation": None}
    assert master_of(spark, [BASE], candidates=[cand_null_party]).first().cand_party_affiliation == "UNDEFINED"
    dot_party = {**CANDIDATE, "cand_pty_affiliation": "."}
    assert master_of(spark, [BASE], candidates=[dot_party]).first().cand_party_affiliation == "."


def test_master_fills_and_refunds(spark):
    nulls = {**BASE, "name": None, "city": None, "zip_code": None, "employer": None, "occupation": None,
             "transaction_amt": -40.0, "entity_tp": None, "state": "ZZ"}
    r = master_of(spark, [nulls]).first()
    assert (r.name, r.city, r.zip_code, r.employer, r.occupation) == (
        "UNIDENTIFIED", "UNIDENTIFIED", "ANONYMOUS", "Unknown", "Unknown")
    assert (r.contribution_amt, r.refund_amt, r.entity_tp, r.state) == (0.0, 40.0, "OTHERS", "UNKNOWN / FOREIGN")


def test_master_plan_has_no_python_and_no_fact_shuffle(spark, sf001):
    from donorlens.plans.master import master_frame

    plan = master_frame(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BroadcastHashJoin" in plan
    # The only exchanges belong to the two dimension reductions; the fact side is one stage.
    assert plan.count("Exchange hashpartitioning") == 2


def test_master_does_not_depend_on_partitioning_or_ansi(spark, sf001):
    from donorlens.plans.master import master_frame

    base = master_frame(spark, sf001)
    expected = base.collect()
    old = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = master_frame(spark, sf001).repartition(5)
        assert other.exceptAll(spark.createDataFrame(expected, base.schema)).count() == 0
        assert other.count() == len(expected)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing_ignores_session_settings(spark, policy, ansi):
    values = ["02302020", "03152020", "3152020", "00002020", "02292024", "02292023", "13012020", "abcdefgh", None]
    expected = [None, "2020-03-15", None, None, "2024-02-29", None, None, None, None]
    old = {k: spark.conf.get(k) for k in ("spark.sql.legacy.timeParserPolicy", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0].isoformat() if r[0] else None for r in df.select(C.parse_mmddyyyy("v")).collect()]
        assert got == expected
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_keep_unknown_years_option_relabels_instead_of_dropping(spark):
    rows = [{**BASE, "sub_id": 1}, {**BASE, "sub_id": 2, "transaction_pgi": "P2026"},
            {**BASE, "sub_id": 3, "transaction_pgi": None}, {**BASE, "sub_id": 4, "transaction_pgi": "PABCD"}]
    c = spark.createDataFrame([Row(**r) for r in rows], schemas.CONTRIBUTION_SCHEMA)
    cm = spark.createDataFrame([Row(**COMMITTEE)], schemas.COMMITTEE_SCHEMA)
    cn = spark.createDataFrame([Row(**CANDIDATE)], schemas.CANDIDATE_SCHEMA)
    assert build_master_frame(c, cm, cn).count() == 1
    kept = {r.sub_id: r.election_year for r in build_master_frame(c, cm, cn, keep_unknown_years=True).collect()}
    assert kept == {1: "2020", 2: "UNKNOWN", 3: "UNKNOWN", 4: "UNKNOWN"}


def test_committee_history_runs(spark):
    from donorlens.operators.snapshots import committee_history_scd2

    def row(cycle, name, party, cand=None, treasurer="T"):
        return Row(**{**COMMITTEE, "cycle": cycle, "cmte_name": name, "cmte_pty_affiliation": party,
                      "cand_id": cand, "cmte_tres_nm": treasurer})

    rows = [
        row(2014, "A", None), row(2016, "A", None, treasurer="U"),  # same attributes, other treasurer
        row(2020, "A", "DEM"),  # gap 2018 does not matter; party changes
        row(2022, "A", None), row(2022, "A", None),  # back to NULL party; exact repeat in one cycle
    ]
    df = spark.createDataFrame(rows, schemas.COMMITTEE_SCHEMA)
    got = sorted((r.valid_from_cycle, r.valid_to_cycle, r.cmte_pty_affiliation, r.is_current)
                 for r in committee_history_scd2(df).collect())
    assert got == [(2014, 2016, None, False), (2020, 2020, "DEM", False), (2022, 2022, None, True)]


def test_cycle_and_iso_weekday(spark):
    from donorlens.operators.reports import cycle_totals_by_party, donations_by_weekday

    rows = [{**BASE, "sub_id": 1, "transaction_dt": "03152020"},  # a Sunday in an even year
            {**BASE, "sub_id": 2, "transaction_dt": "03162021"},  # a Tuesday in an odd year
            {**BASE, "sub_id": 3, "transaction_dt": "03162021", "transaction_amt": -5.0}]  # refunds do not count
    m = master_of(spark, rows)
    assert sorted((r.cycle, r.donations) for r in cycle_totals_by_party(m).collect()) == [(2020, 1), (2022, 1)]
    assert sorted((r.weekday, r.donations, r.share) for r in donations_by_weekday(m).collect()) == [
        (2, 1, 0.5), (7, 1, 0.5)]


def test_moving_average_counts_calendar_days(spark):
    from donorlens.operators.reports import daily_moving_average

    rows = [{**BASE, "sub_id": 1, "transaction_dt": "03012020", "transaction_amt": 100.0},
            {**BASE, "sub_id": 2, "transaction_dt": "03042020", "transaction_amt": 50.0},
            {**BASE, "sub_id": 3, "transaction_dt": "03112020", "transaction_amt": 20.0}]
    got = [(r.day.day, r.amount_7d) for r in daily_moving_average(master_of(spark, rows)).orderBy("day").collect()]
    # 4 March sees 1 March (three days back); 11 March no longer sees 4 March (seven days back).
    assert got == [(1, 100.0), (4, 150.0), (11, 20.0)]


def test_party_comparison_defaults(spark):
    from donorlens.operators.reports import party_comparison

    lib = {**COMMITTEE, "cmte_pty_affiliation": "LIB"}
    got = [tuple(r) for r in party_comparison(master_of(spark, [BASE], committees=[lib])).collect()]
    assert got == [("2020", 0.0, 0.0, 0, 0, None)]
    both = party_comparison(master_of(spark, [BASE])).first()
    assert (both.dem_amount, both.dem_donors, both.dem_share) == (250.0, 1, 1.0)


def test_trend_uses_previous_month_with_data(spark):
    from donorlens.operators.reports import contribution_trend

    rows = [{**BASE, "sub_id": 1, "transaction_dt": "01102020", "transaction_amt": 100.0},
            {**BASE, "sub_id": 2, "transaction_dt": "03102020", "transaction_amt": 50.0}]
    got = [(r.month.month, r.running_amount, r.prev_amount, r.change_pct)
           for r in contribution_trend(master_of(spark, rows)).orderBy("month").collect()]
    assert got == [(1, 100.0, None, None), (3, 150.0, 100.0, -50.0)]


def test_top_donors_tie_break(spark):
    from donorlens.operators.reports import top_donors_per_committee

    rows = [{**BASE, "sub_id": 1, "name": "B", "zip_code": "00002", "transaction_amt": 50.0},
            {**BASE, "sub_id": 2, "name": "B", "zip_code": "00001", "transaction_amt": 50.0},
            {**BASE, "sub_id": 3, "name": "A", "zip_code": "00009", "transaction_amt": 50.0},
            {**BASE, "sub_id": 4, "name": "Z", "zip_code": "00001", "transaction_amt": 70.0}]
    got = [(r.rank, r.name, r.zip_code) for r in
           top_donors_per_committee(master_of(spark, rows), k=3).orderBy("rank").collect()]
    assert got == [(1, "Z", "00001"), (2, "A", "00009"), (3, "B", "00001")]


def test_resolve_amendments_rules(spark):
    from donorlens.operators.quality import resolve_amendments

    def rec(sub_id, file_num, tran_id="T1", amt=10.0):
        return Row(**{**BASE, "sub_id": sub_id, "file_num": file_num, "tran_id": tran_id, "transaction_amt": amt})

    rows = [
        rec(10, 5, amt=1.0), rec(11, 7, amt=2.0), rec(12, 7, amt=3.0), rec(12, 7, amt=3.0),  # copy of 12
        rec(13, None, amt=4.0),  # NULL file_num is lowest
        rec(20, 1, tran_id=None), rec(21, 9, tran_id=None),  # no tran_id: each its own transaction
    ]
    c = spark.createDataFrame(rows, schemas.CONTRIBUTION_SCHEMA)
    got = sorted((r.sub_id, r.transaction_amt, r.versions) for r in resolve_amendments(c).collect())
    assert got == [(12, 3.0, 4), (20, 10.0, 1), (21, 10.0, 1)]


def test_resolve_amendments_keeps_rows_whole_whatever_is_missing(spark):
    from donorlens.operators.quality import resolve_amendments

    def rec(sub_id, cmte_id, tran_id, file_num=1, **other):
        return Row(**{**BASE, "sub_id": sub_id, "cmte_id": cmte_id, "tran_id": tran_id, "file_num": file_num, **other})

    kept = [
        rec(1, None, "T1"), rec(2, None, "T1"), rec(3, None, None), rec(4, "C1", None), rec(5, "C1", None),
        rec(7, "", "", memo_text=None), rec(9, "C1", "T2", -5, name=None), rec(11, "C1", "T3", None), rec(12, "c1", "T3", None),
    ]
    older = [rec(6, "", ""), rec(14, "C1", "T2", None), rec(10, "C1", "T3", None)]
    c = spark.createDataFrame([*kept, *older, *kept[:5], older[0]], schemas.CONTRIBUTION_SCHEMA)  # some come twice
    found = resolve_amendments(c)
    assert found.columns == [*schemas.CONTRIBUTION_COLUMNS, "versions"]
    rows = {r.sub_id: r.asDict() for r in found.collect()}
    assert {k: r.pop("versions") for k, r in rows.items()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 2, 9: 2, 11: 2, 12: 1}
    assert rows == {r.sub_id: {n: r[n] for n in schemas.CONTRIBUTION_COLUMNS} for r in kept}
    assert resolve_amendments(c.where("false")).count() == 0


def test_resolve_amendments_removes_copies_by_id(spark, sf001):
    from donorlens.operators.quality import resolve_amendments

    resolved = resolve_amendments(spark.read.parquet(f"{sf001}/contributions.parquet"))
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(resolved._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput.*", plan)
    # One shuffle of ids to count versions, one of each task's latest records.
    assert len(shuffled) == 2 and not any("memo_text" in columns for columns in shuffled)


def test_validation_reasons(spark):
    from donorlens.operators.quality import validate_contributions

    rows = [
        {**BASE, "sub_id": 1},  # clean
        {**BASE, "sub_id": 2}, {**BASE, "sub_id": 2},  # repeated
        {**BASE, "sub_id": 3, "transaction_dt": "02302020", "transaction_amt": None, "cmte_id": "C9"},
        {**BASE, "sub_id": 4, "transaction_dt": "01012012", "transaction_pgi": "P"},
        {**BASE, "sub_id": 5, "cmte_id": "C00000002"},  # committee without a candidate
    ]
    c = spark.createDataFrame([Row(**r) for r in rows], schemas.CONTRIBUTION_SCHEMA)
    cm = spark.createDataFrame([Row(**COMMITTEE), Row(**{**COMMITTEE, "cmte_id": "C00000002", "cand_id": "H9"})],
                               schemas.COMMITTEE_SCHEMA)
    cn = spark.createDataFrame([Row(**CANDIDATE)], schemas.CANDIDATE_SCHEMA)
    got = sorted((r.sub_id, r.reason) for r in validate_contributions(c, cm, cn).collect())
    assert got == [
        (2, "repeated_sub_id"),
        (3, "bad_date"), (3, "missing_amount"), (3, "unknown_committee"),
        (4, "bad_election_year"), (4, "date_out_of_range"),
        (5, "no_candidate"),
    ]


def test_late_reports_and_unmatched_committees(spark):
    from donorlens.operators.quality import late_reported_contributions, unmatched_committee_report

    rows = [
        {**BASE, "sub_id": 1, "image_num": "202103160000", "transaction_dt": "03152020"},  # 366 days: late
        {**BASE, "sub_id": 2, "image_num": "202103150000", "transaction_dt": "03152020"},  # 365 days: not late
        {**BASE, "sub_id": 3, "image_num": "IMG", "transaction_dt": "03152010"},  # no filing date: skipped
        {**BASE, "sub_id": 4, "cmte_id": None, "transaction_amt": float("nan")},
        {**BASE, "sub_id": 5, "cmte_id": None, "transaction_amt": 5.0},
        {**BASE, "sub_id": 6, "cmte_id": "C7", "transaction_amt": None},
    ]
    c = spark.createDataFrame([Row(**r) for r in rows], schemas.CONTRIBUTION_SCHEMA)
    late = [(r.sub_id, r.days_late) for r in late_reported_contributions(c).collect()]
    assert late == [(1, 366)]
    cm = spark.createDataFrame([Row(**COMMITTEE)], schemas.COMMITTEE_SCHEMA)
    lost = sorted((r.cmte_id or "", r.rows, r.distinct_records, r.amount) for r in unmatched_committee_report(c, cm).collect())
    assert lost == [("", 2, 2, 5.0), ("C7", 1, 1, None)]


def test_committees_without_candidate(spark):
    from donorlens.operators.quality import committees_without_candidate
    from donorlens.operators.snapshots import latest_candidate_snapshot, latest_committee_snapshot

    c = spark.createDataFrame([Row(**{**BASE, "cmte_id": "C2", "transaction_amt": 7.0})], schemas.CONTRIBUTION_SCHEMA)
    cm = spark.createDataFrame(
        [Row(**COMMITTEE), Row(**{**COMMITTEE, "cmte_id": "C2", "cand_id": None}),
         Row(**{**COMMITTEE, "cmte_id": "C3", "cand_id": "H404"})],
        schemas.COMMITTEE_SCHEMA,
    )
    cn = spark.createDataFrame([Row(**CANDIDATE)], schemas.CANDIDATE_SCHEMA)
    got = sorted(tuple(r) for r in committees_without_candidate(
        c, latest_committee_snapshot(cm), latest_candidate_snapshot(cn)).collect())
    assert got == [("C2", "H", None, 1, 7.0), ("C3", "H", "H404", 0, 0.0)]


def test_overview_dimensions_sum_to_all(spark):
    from donorlens.operators.reports import overview_summary

    rows = [{**BASE, "sub_id": 1, "transaction_tp": None}, {**BASE, "sub_id": 2, "rpt_tp": "30G"},
            {**BASE, "sub_id": 3, "transaction_amt": -5.0, "transaction_pgi": "G2020"}]
    got = overview_summary(master_of(spark, rows)).collect()
    total = [r for r in got if r.dimension == "all"][0]
    assert (total.rows, total.donations, total.refunds, total.refund_amount) == (3, 2, 1, 5.0)
    for dim in ("election_year", "election_tp", "entity_tp", "rpt_tp", "transaction_tp"):
        part = [r for r in got if r.dimension == dim]
        assert sum(r.rows for r in part) == 3 and sum(r.donation_amount for r in part) == total.donation_amount
    assert any(r.dimension == "transaction_tp" and r.value is None for r in got)
