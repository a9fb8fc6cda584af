"""Report tables over the master rows: overviews, comparisons, trends, rankings and cubes.

Large inputs are always aggregated first; windows (running totals, shares, ranks) run on
the aggregated rows, whose size is bounded by committees, states, months or days rather than
by contributions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens import codes
from donorlens.functions.clean import decode_state
from donorlens.functions.money import money, money_sum, ratio
from donorlens.operators.common import DONOR, count_if, donations, donor_donations, has_donor, is_donation, is_refund

PARTY = "committee_party_affiliation"
OVERVIEW_DIMENSIONS = ["election_year", "election_tp", "entity_tp", "rpt_tp", "transaction_tp"]


def overview_summary(master: DataFrame, dimensions: Sequence[str] = OVERVIEW_DIMENSIONS) -> DataFrame:
    """Totals overall and per value of each dimension, as (dimension, value) rows.

    The master rows are aggregated once over all dimensions together (a small table of value
    combinations); each combination is then exploded into one row per dimension plus the
    'all' row and summed again. One shuffle of the large input serves every breakdown.
    """
    dims = list(dimensions)
    pre = master.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(is_donation()).alias("donations"),
        F.sum(money("contribution_amt")).alias("donation_amount"),
        count_if(is_refund()).alias("refunds"),
        F.sum(money("refund_amt")).alias("refund_amount"),
    )
    pairs = [F.struct(F.lit("all").alias("d"), F.lit(None).cast("string").alias("v"))] + [
        F.struct(F.lit(d).alias("d"), F.col(d).cast("string").alias("v")) for d in dims
    ]
    exploded = pre.select(F.explode(F.array(*pairs)).alias("p"), "rows", "donations", "donation_amount",
                          "refunds", "refund_amount")
    return exploded.groupBy(F.col("p.d").alias("dimension"), F.col("p.v").alias("value")).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("donations").cast("bigint").alias("donations"),
        F.sum("donation_amount").cast("double").alias("donation_amount"),
        F.sum("refunds").cast("bigint").alias("refunds"),
        F.sum("refund_amount").cast("double").alias("refund_amount"),
    )


def party_comparison(
    master: DataFrame, parties: Sequence[str] = ("DEM", "REP"), by: Sequence[str] = ("election_year",)
) -> DataFrame:
    """Two committee parties side by side per election year: amounts, donors and share.

    Columns are named after the parties in lower case: <p>_amount, <p>_donors, and
    <first>_share = first amount / (sum of both amounts). `by` replaces the election year by
    other columns. The rows are aggregated once per group, party and donor.
    """
    parties = list(parties)
    donor_key = F.when(is_donation() & has_donor() & F.col(PARTY).isin(parties), F.struct(*DONOR))
    per = master.groupBy(*by, PARTY, donor_key.alias("_donor")).agg(money_sum("contribution_amt").alias("_amt"))
    amounts = [money_sum(F.when(F.col(PARTY) == p, F.col("_amt")).otherwise(0.0)) for p in parties]
    donors = [F.count(F.when(F.col(PARTY) == p, F.col("_donor"))) for p in parties]
    out = per.groupBy(*by).agg(
        *[amount.alias(f"{p.lower()}_amount") for p, amount in zip(parties, amounts)],
        *[number.alias(f"{p.lower()}_donors") for p, number in zip(parties, donors)],
    )
    total = sum((F.col(f"{p.lower()}_amount") for p in parties[1:]), F.col(f"{parties[0].lower()}_amount"))
    return out.withColumn(f"{parties[0].lower()}_share", ratio(f"{parties[0].lower()}_amount", total))


def contribution_trend(master: DataFrame, period: str = "month", by: Sequence[str] = (PARTY,)) -> DataFrame:
    """Monthly donation totals per party with running total and change on the previous month.

    `period` may also be 'quarter' or 'year', and `by` other columns; the period column is named
    after the period and holds its first day.
    """
    if period not in ("month", "quarter", "year"):
        raise ValueError(f"period must be month, quarter or year, not {period!r}")
    totals = donations(master).groupBy(*by, F.trunc("transaction_dt", period).alias(period)).agg(
        F.sum(money("contribution_amt")).alias("_amt")
    )
    w = Window.partitionBy(*by).orderBy(period)
    prev = F.lag("_amt").over(w)
    return totals.select(
        *by,
        period,
        F.col("_amt").cast("double").alias("donation_amount"),
        F.sum("_amt").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("running_amount"),
        prev.cast("double").alias("prev_amount"),
        ratio(F.col("_amt") - prev, prev, 100.0).alias("change_pct"),
    )


def daily_moving_average(master: DataFrame, days: int = 7) -> DataFrame:
    """Daily donation amount with a trailing calendar-day total and average, nationwide.

    The window runs over one row per calendar day with donations (a few thousand rows even
    for decades of data), ordered by the day number so the frame counts calendar days and
    days without donations count as zero.
    """
    daily = donations(master).groupBy(F.col("transaction_dt").alias("day")).agg(
        F.sum(money("contribution_amt")).alias("_amt")
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    total = F.sum("_amt").over(w)
    return daily.select(
        "day",
        F.col("_amt").cast("double").alias("donation_amount"),
        total.cast("double").alias(f"amount_{days}d"),
        (total.cast("double") / F.lit(float(days))).alias(f"avg_{days}d"),
    )


def committee_fundraising_summary(master: DataFrame, committee_snapshot: DataFrame) -> DataFrame:
    """Per committee: receipts, refunds, donors, active period, current name and party."""
    donor_key = F.when(is_donation() & has_donor(), F.struct(*DONOR))
    # The party bucket depends on the committee alone, so grouping by it adds no groups and
    # keeps every aggregate a hash aggregation.
    per = master.groupBy("cmte_id", PARTY, donor_key.alias("_donor")).agg(
        count_if(is_donation()).alias("_n"),
        F.sum(money("contribution_amt")).alias("_amt"),
        F.sum(money("refund_amt")).alias("_ref"),
        F.min("transaction_dt").alias("_first"),
        F.max("transaction_dt").alias("_last"),
    )
    agg = per.groupBy("cmte_id", PARTY).agg(
        F.sum("_n").cast("bigint").alias("donations"),
        F.sum("_amt").alias("_amt"),
        F.sum("_ref").alias("_ref"),
        F.count("_donor").alias("donors"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )
    names = committee_snapshot.select("cmte_id", "cmte_name")
    return agg.join(names, "cmte_id", "left").select(
        "cmte_id",
        "cmte_name",
        PARTY,
        "donations",
        F.col("_amt").cast("double").alias("donation_amount"),
        F.col("_ref").cast("double").alias("refund_amount"),
        (F.col("_amt") - F.col("_ref")).cast("double").alias("net_amount"),
        "donors",
        "first_date",
        "last_date",
        ratio("_amt", "donations").alias("average_donation"),
    )


def candidate_fundraising_totals(master: DataFrame, links: DataFrame) -> DataFrame:
    """Totals per candidate through all of the candidate's committees.

    Master rows are aggregated per committee first; only those per-committee rows meet the
    (small) committee-candidate links.
    """
    per_cmte = master.groupBy("cmte_id").agg(
        count_if(is_donation()).alias("_n"),
        F.sum(money("contribution_amt")).alias("_amt"),
        F.sum(money("refund_amt")).alias("_ref"),
    )
    joined = per_cmte.join(
        links.select("cmte_id", "cand_id", "cand_name", "cand_office", "cand_office_st", "cand_party"),
        "cmte_id",
    )
    return joined.groupBy("cand_id", "cand_name", "cand_office", "cand_office_st", "cand_party").agg(
        F.count(F.lit(1)).alias("committees"),
        F.sum("_n").cast("bigint").alias("donations"),
        F.sum("_amt").cast("double").alias("donation_amount"),
        F.sum("_ref").cast("double").alias("refund_amount"),
    )


def candidate_out_of_state_share(master: DataFrame, links: DataFrame) -> DataFrame:
    """Per congressional candidate: donations from the home state, from elsewhere and from unknown states.

    Candidates whose office belongs to no single state (the presidency) are left out. Master rows
    are aggregated per committee and state before they meet the committee-candidate links.
    """
    def unknown(state: str) -> F.Column:
        return F.col(state).contains("UNKNOWN")

    per = donations(master).groupBy("cmte_id", "state").agg(money_sum("contribution_amt").alias("_amt"))
    homes = links.select("cmte_id", "cand_id", "cand_name", decode_state("cand_office_st").alias("home_state"))
    at_home = F.col("state") == F.col("home_state")

    def total(where: F.Column) -> F.Column:
        return F.coalesce(money_sum(F.when(where, F.col("_amt"))), F.lit(0.0))

    sums = per.join(homes.where(~unknown("home_state")), "cmte_id").groupBy("cand_id", "cand_name", "home_state").agg(
        total(~unknown("state") & at_home).alias("home_amount"),
        total(~unknown("state") & ~at_home).alias("other_amount"),
        total(unknown("state")).alias("unknown_amount"),
    )
    known = F.col("home_amount") + F.col("other_amount")
    return sums.withColumn("out_of_state_share", ratio(F.col("other_amount"), known))


def committee_donor_totals(master: DataFrame) -> DataFrame:
    """Per (cmte_id, donor): donation amount (DECIMAL `_amt`) and donation count."""
    return donor_donations(master).groupBy("cmte_id", *DONOR).agg(
        F.sum(money("contribution_amt")).alias("_amt"), F.count(F.lit(1)).alias("donations")
    )


def top_donors_per_committee(master: DataFrame, k: int = 10) -> DataFrame:
    """The k largest donors of each committee by total donated.

    row_number() <= k over the per-donor totals lets Spark insert a partial WindowGroupLimit
    before the shuffle by committee, so even the largest committee sends only k rows per map
    task to the final ranking.
    """
    totals = committee_donor_totals(master)
    w = Window.partitionBy("cmte_id").orderBy(F.col("_amt").desc(), F.col("name").asc(), F.col("zip_code").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("cmte_id", "rank", "name", "zip_code", F.col("_amt").cast("double").alias("donation_amount"), "donations")
    )


def committee_donor_concentration(master: DataFrame, k: int = 10) -> DataFrame:
    """Share of each committee's donor receipts that comes from its k biggest donors."""
    totals = committee_donor_totals(master)
    per = totals.groupBy("cmte_id").agg(F.count(F.lit(1)).alias("donors"), F.sum("_amt").alias("_all"))
    w = Window.partitionBy("cmte_id").orderBy(F.col("_amt").desc())
    top = (
        totals.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .groupBy("cmte_id")
        .agg(F.sum("_amt").alias("_top"))
    )
    return per.join(top, "cmte_id").select(
        "cmte_id",
        "donors",
        F.col("_all").cast("double").alias("donor_amount"),
        F.col("_top").cast("double").alias(f"top{k}_amount"),
        ratio("_top", "_all").alias(f"top{k}_share"),
    )


def committee_rank_within_state(master: DataFrame) -> DataFrame:
    """Committees ranked by donations from each contributor state (dense rank)."""
    per = donations(master).groupBy("state", "cmte_id").agg(F.sum(money("contribution_amt")).alias("_amt"))
    w = Window.partitionBy("state").orderBy(F.col("_amt").desc())
    return per.select(
        "state",
        "cmte_id",
        F.col("_amt").cast("double").alias("donation_amount"),
        F.dense_rank().over(w).alias("dense_rank"),
        F.sum("_amt").over(Window.partitionBy("state")).cast("double").alias("state_total"),
    )


def occupation_employer_cube(master: DataFrame) -> DataFrame:
    """Donation totals over every combination of occupation and employer, with subtotals."""
    agg = donations(master).cube("occupation", "employer").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("donations"),
        money_sum("contribution_amt").alias("donation_amount"),
    )
    level = (
        F.when(F.col("_g") == 0, "both")
        .when(F.col("_g") == 1, "occupation")
        .when(F.col("_g") == 2, "employer")
        .otherwise("none")
    )
    return agg.select(level.alias("grouping_level"), "occupation", "employer", "donations", "donation_amount")


def transaction_type_pivot(master: DataFrame, type_codes: Sequence[str] = ("15", "15E", "22Y")) -> DataFrame:
    """Donation amount per election year, one column per transaction type code plus the rest.

    The codes are fixed, so the pivot is written as conditional sums: no pass over the data
    to discover pivot values is needed.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    amt = money("contribution_amt")
    tp = F.col("transaction_tp")
    known = tp.isin(list(type_codes))
    sums = [F.sum(F.when(tp == c, amt).otherwise(zero)).alias(f"_{i}") for i, c in enumerate(type_codes)]
    sums.append(F.sum(F.when(known, zero).otherwise(amt)).alias("_other"))
    agg = master.groupBy("election_year").agg(*sums)
    names = [f"_{i}" for i in range(len(type_codes))] + ["_other"]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return agg.select(
        "election_year",
        *[F.col(f"_{i}").cast("double").alias(f"amount_{c.lower()}") for i, c in enumerate(type_codes)],
        F.col("_other").cast("double").alias("amount_other"),
        total.cast("double").alias("total_amount"),
    )


def small_dollar_share(master: DataFrame, threshold: float = 200.00) -> DataFrame:
    """Share of each committee's donation amount from donations of `threshold` or less."""
    small = F.col("contribution_amt") <= F.lit(threshold)
    agg = donations(master).groupBy("cmte_id").agg(
        F.count(F.lit(1)).alias("donations"),
        count_if(small).alias("small_donations"),
        F.sum(money("contribution_amt")).alias("_amt"),
        F.sum(F.when(small, money("contribution_amt")).otherwise(F.lit(0).cast("decimal(18,2)"))).alias("_small"),
    )
    return agg.select(
        "cmte_id",
        "donations",
        "small_donations",
        F.col("_amt").cast("double").alias("donation_amount"),
        F.col("_small").cast("double").alias("small_amount"),
        ratio("_small", "_amt").alias("small_share"),
    )


def earmark_conduit_flows(master: DataFrame, earmark_codes: Sequence[str] = codes.EARMARK_CODES) -> DataFrame:
    """Earmarked donations per conduit (other_id), recipient committee and election year.

    Donations whose record names no conduit are left out.
    """
    named = F.col("other_id") != F.lit(codes.OTHER_ID_MISSING)
    rows = donations(master).where(F.col("transaction_tp").isin(list(earmark_codes)) & named)
    donor_key = F.when(has_donor(), F.struct(*DONOR))
    per = rows.groupBy("other_id", "cmte_id", "election_year", donor_key.alias("_donor")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(money("contribution_amt")).alias("_amt")
    )
    return per.groupBy(F.col("other_id").alias("conduit_id"), "cmte_id", "election_year").agg(
        F.sum("_n").cast("bigint").alias("donations"),
        F.sum("_amt").cast("double").alias("donation_amount"),
        F.count("_donor").alias("donors"),
    )


def cycle_totals_by_party(master: DataFrame) -> DataFrame:
    """Donations per two-year cycle of the contribution date, per party bucket, with share."""
    y = F.year("transaction_dt")
    cycle = F.when(y % 2 == 0, y).otherwise(y + 1)
    agg = donations(master).groupBy(cycle.alias("cycle"), PARTY).agg(
        F.count(F.lit(1)).alias("donations"), F.sum(money("contribution_amt")).alias("_amt")
    )
    return agg.select(
        "cycle",
        PARTY,
        "donations",
        F.col("_amt").cast("double").alias("donation_amount"),
        ratio(F.col("_amt"), F.sum("_amt").over(Window.partitionBy("cycle"))).alias("share_of_cycle"),
    )


def donations_by_weekday(master: DataFrame) -> DataFrame:
    """Donation counts and amounts by ISO weekday (1 = Monday), per election type."""
    weekday = ((F.dayofweek("transaction_dt") + 5) % 7 + 1).alias("weekday")
    agg = donations(master).groupBy("election_tp", weekday).agg(
        F.count(F.lit(1)).alias("donations"), money_sum("contribution_amt").alias("donation_amount")
    )
    return agg.withColumn(
        "share", ratio(F.col("donations"), F.sum("donations").over(Window.partitionBy("election_tp")))
    )


def committee_type_totals(master: DataFrame, committee_snapshot: DataFrame) -> DataFrame:
    """Donations and refunds per current committee type (H, S, P, ...) and election year.

    Master rows are aggregated per committee and year first; only those rows meet the
    committee types.
    """
    per = master.groupBy("cmte_id", "election_year").agg(
        count_if(is_donation()).alias("_n"),
        F.sum(money("contribution_amt")).alias("_amt"),
        F.sum(money("refund_amt")).alias("_ref"),
    )
    types = committee_snapshot.select("cmte_id", "cmte_tp")
    return per.join(types, "cmte_id", "left").groupBy("cmte_tp", "election_year").agg(
        F.count(F.lit(1)).alias("committees"),
        F.sum("_n").cast("bigint").alias("donations"),
        F.sum("_amt").cast("double").alias("donation_amount"),
        F.sum("_ref").cast("double").alias("refund_amount"),
    )


def state_party_flows(master: DataFrame) -> DataFrame:
    """Donations from each contributor state to each committee party bucket, with the
    party's share of the state's donation amount."""
    agg = donations(master).groupBy("state", PARTY).agg(
        F.count(F.lit(1)).alias("donations"), F.sum(money("contribution_amt")).alias("_amt")
    )
    return agg.select(
        "state",
        PARTY,
        "donations",
        F.col("_amt").cast("double").alias("donation_amount"),
        ratio(F.col("_amt"), F.sum("_amt").over(Window.partitionBy("state"))).alias("state_share"),
    )


def committee_cycle_growth(master: DataFrame) -> DataFrame:
    """Per committee and two-year cycle of the contribution date: donations, amount, and the
    change on the committee's previous cycle with donations (NULL for its first).

    The window runs per committee over at most one row per cycle.
    """
    y = F.year("transaction_dt")
    cycle = F.when(y % 2 == 0, y).otherwise(y + 1)
    per = donations(master).groupBy("cmte_id", cycle.alias("cycle")).agg(
        F.count(F.lit(1)).alias("donations"), F.sum(money("contribution_amt")).alias("_amt")
    )
    prev = F.lag("_amt").over(Window.partitionBy("cmte_id").orderBy("cycle"))
    return per.select(
        "cmte_id",
        "cycle",
        "donations",
        F.col("_amt").cast("double").alias("donation_amount"),
        prev.cast("double").alias("prev_amount"),
        ratio(F.col("_amt") - prev, prev, 100.0).alias("change_pct"),
    )
