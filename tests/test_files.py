"""Bulk-line parsing, quarantine report and the batch refresh."""

import os
import tempfile

import pytest

from donorlens.plans import files, master
from donorlens.sources import bulk
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    target = tempfile.mkdtemp(prefix="donorlens-ingest-")
    con = duck(tables_dir)
    assert_same_rows(files.ingest_bulk_files(spark, tables_dir, target), con, files.INGEST_BULK_FILES_SQL)
    for name, ds in (("committee_master", "cm"), ("candidate_master", "cn")):
        assert_same_rows(spark.read.parquet(os.path.join(target, name)), con, files.parsed_lines_sql(ds))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_malformed_report_matches_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(files.malformed_line_report(spark, tables_dir), duck(tables_dir), files.MALFORMED_LINE_REPORT_SQL)


def test_parse_rules_on_made_up_lines(spark):
    # Made-up lines covering the parser's edge cases.
    lines = [
        ("indiv", "f.txt", 1, 'C1|"N|30G|x'),  # unclosed quote runs to the end of the line
        ("indiv", "f.txt", 2, "|a||b\r"),  # empty fields are NULL, trailing CR dropped
        ("indiv", "f.txt", 3, 'C2|"ab"c|x|y|z|t|u|v|w|s|z|e|o|d|nan|o|t|12x|m|mt|7|extra'),
        ("indiv", "f.txt", 4, ""),  # blank line: no row
        ("cm", "dir/committees_2022.txt", 5, "C3|NAME"),
    ]
    df = spark.createDataFrame(lines, "dataset string, file_name string, line_no long, line string")
    t = bulk.parse_bulk_lines(df)
    rows = {r["cmte_id"]: r for r in t["contributions"].collect()}
    assert len(rows) == 3
    assert rows["C1"]["amndt_ind"] == "N|30G|x" and rows["C1"]["rpt_tp"] is None
    assert rows[None]["amndt_ind"] == "a" and rows[None]["rpt_tp"] is None and rows[None]["transaction_pgi"] == "b"
    r3 = rows["C2"]
    assert r3["amndt_ind"] == "abc" and r3["transaction_amt"] is None and r3["file_num"] is None and r3["sub_id"] == 7
    cm = t["committee_master"].collect()[0]
    assert cm["cycle"] == 2022 and cm["cmte_name"] == "NAME" and cm["cand_id"] is None


def test_refresh_equals_build_master_over_parsed_tables_and_reruns_cleanly(spark, sf001):
    target = tempfile.mkdtemp(prefix="donorlens-refresh-")
    first = files.refresh_master_from_files(spark, sf001, target)
    typed = f"{target}/typed"
    from donorlens.operators.master import build_master_frame

    expected = build_master_frame(
        spark.read.parquet(f"{typed}/contributions"),
        spark.read.parquet(f"{typed}/committee_master"),
        spark.read.parquet(f"{typed}/candidate_master"),
    )
    assert first.columns == expected.columns
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    n_first = first.count()
    again = files.refresh_master_from_files(spark, sf001, target)
    assert again.count() == n_first
    assert spark.table("campaign_finance.master").count() == n_first


def test_single_file_export_and_partitioned_write(spark, sf001):
    root = tempfile.mkdtemp(prefix="donorlens-export-")
    con = duck(sf001)
    single = master.export_master_single_file(spark, sf001, f"{root}/single")
    assert_same_rows(single, con, master.BUILD_MASTER_SQL)
    data = [f for f in os.listdir(f"{root}/single") if f.endswith(".parquet")]
    assert len(data) == 1 and data[0].endswith(".snappy.parquet")
    part = master.write_master_partitioned(spark, sf001, f"{root}/by_year")
    assert_same_rows(part, con, master.BUILD_MASTER_SQL)
    years = {r[0] for r in part.select("election_year").distinct().collect()}
    assert {d.split("=", 1)[1] for d in os.listdir(f"{root}/by_year") if d.startswith("election_year=")} == years


def test_register_reports_columns_in_order(spark, sf001):
    root = tempfile.mkdtemp(prefix="donorlens-pub-")
    cols = master.register_master_table(spark, sf001, root).collect()
    assert [c.col_name for c in cols] == master.master_frame(spark, sf001).columns
    assert [c.position for c in cols] == list(range(1, 25))
    assert {c.data_type for c in cols} == {"string", "date", "bigint", "double"}


def test_read_raw_text_files_matches_line_parse(spark, tmp_path):
    # Made-up raw files: two committee cycle files and one contribution file.
    (tmp_path / "cm").mkdir()
    (tmp_path / "cm" / "committees_2022.txt").write_text("C1|ONE|T|||||||H|DEM||||H1\r\nC2|TWO\n\n", newline="")
    (tmp_path / "cm" / "committees_2024.txt").write_text("C1|ONE AGAIN|T|||||||H|REP||||H1\n", newline="")
    (tmp_path / "indiv").mkdir()
    (tmp_path / "indiv" / "itcont.txt").write_text(
        "C1|N|12P|P2020|IMG|15|IND|DOE, A|X|TX|73301|E|O|03152020|250||T1|1|||1\n", newline=""
    )
    out = files.ingest_files(
        spark, {"cm": [str(tmp_path / "cm")], "indiv": [str(tmp_path / "indiv" / "itcont.txt")]}, str(tmp_path / "out")
    )
    cm = sorted((r.cmte_id, r.cmte_name, r.cycle) for r in out["committee_master"].collect())
    assert cm == [("C1", "ONE", 2022), ("C1", "ONE AGAIN", 2024), ("C2", "TWO", 2022)]
    c = out["contributions"].collect()
    assert len(c) == 1 and c[0].transaction_amt == 250.0 and c[0].sub_id == 1


def test_unquoted_parse_splits_on_every_delimiter(spark):
    # Made-up line with an unclosed quote.
    df = spark.createDataFrame([("indiv", "f.txt", 1, 'C1|"N|30G|x')], "dataset string, file_name string, line_no long, line string")
    quoted = bulk.parse_bulk_lines(df)["contributions"].first()
    plain = bulk.parse_bulk_lines(df, quoted=False)["contributions"].first()
    assert (quoted.amndt_ind, quoted.rpt_tp) == ("N|30G|x", None)
    assert (plain.amndt_ind, plain.rpt_tp, plain.transaction_pgi) == ('"N', "30G", "x")


def test_parameterized_sql_equals_dataframe_result(spark, sf001):
    from pyspark.sql import functions as F

    sql = (
        "SELECT election_year, COUNT(*) AS n, SUM(contribution_amt) AS amt FROM {database}.master "
        "WHERE election_year >= :first AND committee_party_affiliation = :party GROUP BY election_year"
    )
    got = master.query_master_sql(spark, sf001, sql, {"first": "2016", "party": "DEM"})
    want = (
        master.master_frame(spark, sf001)
        .where("election_year >= '2016' AND committee_party_affiliation = 'DEM'")
        .groupBy("election_year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("contribution_amt").alias("amt"))
    )
    g = {r.election_year: (r.n, round(r.amt, 2)) for r in got.collect()}
    w = {r.election_year: (r.n, round(r.amt, 2)) for r in want.collect()}
    assert g == w and g
    default = master.query_master_sql(spark, sf001)
    assert default.count() > 0 and "raised" in default.columns


def test_validation_splits_records_once(spark, sf001):
    from donorlens.plans import quality

    root = tempfile.mkdtemp(prefix="donorlens-validate-")
    reasons = quality.validate_contributions(spark, sf001, root)
    records = spark.read.parquet(f"{root}/records")
    total = spark.read.parquet(os.path.join(sf001, "contributions.parquet")).count()
    assert records.count() == total
    failing = reasons.select("sub_id").distinct().count()
    quarantined = records.where("status = 'quarantined'")
    assert quarantined.select("sub_id").distinct().count() == failing
    assert quarantined.where("size(reasons) = 0").count() == 0
    assert records.where("status = 'passed' AND reasons IS NOT NULL").count() == 0


def test_malformed_reasons_in_order(spark):
    good = "|".join(["C1", "N", "Q1", "P2020", "IMG", "15", "IND", "DOE, A", "X", "TX", "73301", "E", "O",
                     "03152020", "250", "", "T1", "1", "", "", "9"])
    cn_good = "|".join(["H1", "ROE", "DEM", "2020"] + [""] * 11)
    # Made-up lines, one per reason, plus clean lines that produce nothing.
    lines = [
        ("indiv", "f", 1, good),
        ("indiv", "f", 2, "\r"),
        ("indiv", "f", 3, "cmte_id|x"),
        ("indiv", "f", 4, "C1|N"),
        ("indiv", "f", 5, good + "|extra"),
        ("indiv", "f", 6, good.replace("|IND|", '|"IND|')),
        ("indiv", "f", 7, good.replace("|250|", "|nan|")),
        ("cn", "candidates_2020.txt", 8, cn_good),
        ("cn", "candidates_2020.txt", 9, cn_good.replace("|2020|", "|20x0|")),
        ("cm", "committees_2020.txt", 10, "CAND_ID" + "|" * 14),
    ]
    df = spark.createDataFrame(lines, "dataset string, file_name string, line_no long, line string")
    got = {r.line_no: (r.reason, r.field_count) for r in bulk.malformed_lines(df).collect()}
    assert got == {2: ("blank", 1), 3: ("header", 2), 4: ("short", 2), 5: ("long", 22), 6: ("quote", 21),
                   7: ("bad_number", 21), 9: ("bad_number", 15)}


def test_literal_reading_of_raw_files_reports_malformed_lines(spark, tmp_path):
    # Made-up lines with a stray quote, a short line and a blank one.
    whole = "|".join(["C1", "N", '"30G', *["x"] * 11, "5.5", *["x"] * 2, "7", *["x"] * 2, "9"])
    (tmp_path / "gifts.txt").write_text(f"{whole}\nC2|short\n\n")
    for quoted, amounts in ((True, {None}), (False, {5.5, None})):
        target = f"{tmp_path}/{quoted}"
        found = files.ingest_files(spark, {"indiv": [f"{tmp_path}/gifts.txt"]}, target, quoted)["contributions"]
        assert {r["transaction_amt"] for r in found.collect()} == amounts and found.count() == 2
        bad = spark.read.parquet(f"{target}/malformed/contributions").collect()
        assert {(r["file_name"], r["reason"]) for r in bad} == {("gifts.txt", r) for r in ("quote", "short", "blank")}


def test_a_second_sql_text_writes_nothing(spark, sf001, monkeypatch):
    count = "SELECT count(*) AS n FROM {database}.master"
    first = master.query_master_sql(spark, sf001, count, {}).first()["n"]
    monkeypatch.setattr(master, "publish_master", None)
    assert master.query_master_sql(spark, sf001, count, {}, publish=False).first()["n"] == first > 0
