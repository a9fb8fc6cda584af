"""Running totals, file reconciliation, gender and repeat donors on made-up rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from donorlens.operators.affinity import similar_committees
from donorlens.operators.demographics import donor_gender_breakdown
from donorlens.operators.propensity import score_repeat_donors
from donorlens.plans.master import master_frame
from donorlens.sources.bulk import reconcile_files
from donorlens.streaming import running_totals
from tests.test_functions import BASE, COMMITTEE, master_of


def at(day):
    return datetime.datetime(2024, 1, day, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("cuts", [[[0, 1, 2, 3]], [[0], [1], [2], [3]], [[3, 2], [1, 0], [3, 2]]], ids=["one run", "four runs", "repeated"])
def test_totals_do_not_depend_on_the_runs(spark, tmp_path, cuts):
    start = spark.createDataFrame([(1, "A", 100.0), (1, "A", 100.0), (2, "A", -20.0), (3, None, float("nan"))],
                                  "sub_id long, cmte_id string, transaction_amt double")
    feed = [  # record 1 moves from A to B and back to A with another amount
        (10, at(1), 1, "B", 50.0), (11, at(2), 1, "A", 70.0), (12, at(3), 4, "B", 1e17), (13, at(3), 4, "B", 5.0),
    ]
    path = str(tmp_path)
    running_totals.start_totals(spark, start, path)
    for cut in cuts:
        rows = spark.createDataFrame([feed[i] for i in cut], "delivery_id long, received_at timestamp, sub_id long, cmte_id string, transaction_amt double")
        running_totals.apply_filings(spark, rows, path, rewrite_every=3)
    last = F.date_format("last_received_at", "d").alias("day")
    found = {r[0]: tuple(r)[1:] for r in running_totals.read_totals(spark, path).withColumn("last_received_at", last).collect()}
    assert found == {"A": (2, 1, 70.0, 20.0, "2"), "B": (1, 1, 5.0, 0.0, "3"), None: (1, 0, 0.0, 0.0, None)}


def test_a_run_reads_only_the_parts_of_its_filings(spark, tmp_path):
    path, columns = str(tmp_path), "sub_id long, cmte_id string, transaction_amt double"
    running_totals.start_totals(spark, spark.createDataFrame([(i, "A", 1.0) for i in range(5000)], columns), path)
    part = spark.range(7, 8).select(F.pmod(F.xxhash64("id"), F.lit(running_totals.PARTS)).cast("int")).first()[0]
    found = running_totals.stored_records(spark, path, [part])
    assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().executedPlan().toString()
    read = found.select(F.input_file_name()).distinct().collect()
    assert all(f"/part={part}/" in r[0] for r in read) and 0 < found.count() < 5000 / running_totals.PARTS * 2
    feed = spark.createDataFrame([(10, at(1), 7, "B", 50.0)], "delivery_id long, received_at timestamp, " + columns)
    running_totals.apply_filings(spark, feed, path)
    assert {r.cmte_id: r.donation_amount for r in running_totals.read_totals(spark, path).collect()} == {"A": 4999.0, "B": 50.0}


def test_a_stopped_run_leaves_the_totals_as_they_were(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    columns = "sub_id long, cmte_id string, transaction_amt double"
    running_totals.start_totals(spark, spark.createDataFrame([(1, "A", 100.0)], columns), path)
    feed = spark.createDataFrame([(10, at(1), 1, "B", 50.0)], "delivery_id long, received_at timestamp, " + columns)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(running_totals, "list_version", stop)
        with pytest.raises(RuntimeError):
            running_totals.apply_filings(spark, feed, path)
    assert [r.cmte_id for r in running_totals.read_totals(spark, path).collect()] == ["A"]
    running_totals.apply_filings(spark, feed, path)
    assert [r.cmte_id for r in running_totals.read_totals(spark, path).collect()] == ["B"]


def test_reconcile_files(spark):
    plain = "|".join(["C1"] + [""] * 13 + ["100.5"] + [""] * 5 + ["7"])
    opened = plain.replace("C1||", 'C1|"|', 1)  # the quote swallows the rest of the line
    lines = [("indiv", "a.txt", t) for t in (plain, plain, opened, "\r", "C1|short")] + [("cm", "cm_2020.txt", "")]
    found = reconcile_files(spark.createDataFrame(lines, "dataset string, file_name string, line string")).collect()
    assert sorted(map(tuple, found)) == [
        ("cm", "cm_2020.txt", 1, 0, 1, 0, None, None), ("indiv", "a.txt", 5, 4, 3, 1, 201.0, 301.5),
    ]


def test_donor_gender(spark):
    names = ["DOE, ALEX", " dóe ,  Alex B", "ROE, KIM", "POE, SAM", "DOE ALEX", None]
    master = master_of(spark, [{**BASE, "sub_id": i, "name": n} for i, n in enumerate(names)])
    voters = spark.createDataFrame(
        [("Doe", "Alex", "73301-1", "F"), ("DOE", "ALEX C", "73301", "U"), ("ROE", "KIM", "73301", "F"),
         ("ROE", "KIM", "73301", "M"), ("POE", "SAM", None, "M"), (None, None, "73301", "X")],
        "last_name string, first_name string, zip_code string, gender string")
    found = {tuple(r) for r in donor_gender_breakdown(master, voters).collect()}
    assert found == {("2020", "F", 2, 2, 500.0, 250.0), ("2020", "UNKNOWN", 3, 3, 750.0, 250.0)}


def test_similar_committees_breaks_ties_by_id(spark):
    ids = ["C1", "C2", "C3"]
    gifts = [{**BASE, "sub_id": i, "name": f"DONOR {i % 4}", "cmte_id": c} for i in range(8) for c in ids]
    master = master_of(spark, gifts, committees=[{**COMMITTEE, "cmte_id": c} for c in ids])
    found = sorted(map(tuple, similar_committees(master, k=1).collect()))
    assert found == [("C1", 1, "C2", 4, 1.0), ("C2", 1, "C1", 4, 1.0), ("C3", 1, "C1", 4, 1.0)]
    assert similar_committees(master, min_shared=5).isEmpty()


def test_repeat_scores_rank_donors_and_ignore_the_future(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    master = master_frame(spark, sf001)
    scores, _ = score_repeat_donors(master)
    gave = master.where("contribution_amt > 0 AND year(transaction_dt) = 2024").select("name", "zip_code").distinct()
    judged = scores.join(gave.withColumn("label", F.lit(1.0)), ["name", "zip_code"], "left").fillna(0.0)
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(judged) >= 0.6
    past, _ = score_repeat_donors(master.where("transaction_dt < '2024-01-01'"))
    both = scores.join(past.withColumnRenamed("score", "past"), ["name", "zip_code"], "full")
    assert both.where("past IS NULL OR score IS NULL OR abs(past - score) > 1e-9").isEmpty()
