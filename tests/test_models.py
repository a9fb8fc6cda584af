"""Entity resolution, PageRank, approximate statistics and models against brute force."""

import datetime
import math
import os
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from donorlens.operators import graph
from donorlens.plans import anomalies
from donorlens.plans.master import master_frame
from donorlens.session import read_table


def _norm(name):
    if name is None:
        return None
    s = "".join(ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.category(ch).startswith("M"))
    s = "".join(ch if unicodedata.category(ch).startswith("L") else " " for ch in s.upper())
    return re.sub(" +", " ", s).strip()


def _zip5(z):
    return z[:5] if z is not None and re.fullmatch(r"[0-9]{5}", z[:5] or "") else None


def test_approx_distinct_donors_within_error(spark, sf001):
    m = master_frame(spark, sf001)
    exact = (
        m.where("contribution_amt > 0 AND name <> 'UNIDENTIFIED'")
        .groupBy("cmte_id")
        .agg(F.count_distinct("name", "zip_code").alias("exact"))
    )
    rows = anomalies.approx_distinct_donors(spark, sf001).join(exact, "cmte_id", "full").collect()
    assert all(r.exact is not None and r.donors_approx is not None for r in rows)
    errs = [abs(r.donors_approx - r.exact) / r.exact for r in rows]
    assert max(errs) <= 0.20
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(abs(r.donors_approx - r.exact) <= 0.05 * r.exact + 1 for r in rows if r.exact < 100)


def test_approx_quantiles_rank_error(spark, sf001):
    m = master_frame(spark, sf001).where("contribution_amt > 0")
    values = defaultdict(list)
    for r in m.select("election_year", "contribution_amt").collect():
        values[r.election_year].append(r.contribution_amt)
    got = anomalies.approx_donation_quantiles(spark, sf001).collect()
    assert {r.election_year for r in got} == set(values)
    for r in got:
        v = sorted(values[r.election_year])
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.value]
        assert ranks and min(abs(k - r.percentile / 100 * n) for k in ranks) <= 0.01 * n + 1


def test_unusual_amounts_approx_consistent(spark, sf001):
    flags = anomalies.flag_unusual_amounts_approx(spark, sf001)
    assert flags.where(F.col("contribution_amt") <= F.col("threshold")).count() == 0
    m = master_frame(spark, sf001).where("contribution_amt > 0")
    thresholds = flags.select("cmte_id", "threshold").distinct()
    above = m.join(thresholds, "cmte_id").where(F.col("contribution_amt") > F.col("threshold"))
    assert above.count() == flags.count()


def test_ranks_stay_off_the_driver(spark, monkeypatch):
    sent, broadcast = [], F.broadcast
    monkeypatch.setattr(graph.F, "broadcast", lambda df: sent.append(df.columns) or broadcast(df))
    edges = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 1.0), ("C", "A", 3.0), ("C", "D", 1.0)], "src string, dst string, weight double")
    ranks = {r["node"]: r["rank"] for r in graph.pagerank(edges).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and ranks["A"] > ranks["B"] > ranks["D"] > ranks["C"]
    assert sent and all(columns == ["_lost"] for columns in sent)  # one number a round
