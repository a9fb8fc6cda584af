"""How likely past donors are to give again.

A logistic regression learns from earlier years: donors are described by their gifts before a past
date, and the label says whether they gave in the twelve months after it. The same description at
the date asked for is then scored. Nothing dated on or after that date is read.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators.common import DONOR, donor_donations
from donorlens.session import ensure_checkpoint_dir

FEATURES = ["gifts", "gifts_last_year", "gifts_last_two_years", "days_since_last", "days_since_first",
            "active_days", "committees", "mean_amount", "greatest_amount"]


def donor_history(days: DataFrame, as_of: date) -> DataFrame:
    """The columns FEATURES of each donor with a gift before `as_of`, from `gifts_by_day`."""
    before = F.datediff(F.lit(as_of), "transaction_dt")

    def log_gifts(within_days: int):
        return F.log1p(F.sum(F.when(before <= within_days, F.col("n")).otherwise(0)))

    return days.where(F.col("transaction_dt") < F.lit(as_of)).groupBy(*DONOR).agg(
        F.log1p(F.sum("n")).alias("gifts"),
        log_gifts(365).alias("gifts_last_year"),
        log_gifts(730).alias("gifts_last_two_years"),
        F.log1p(F.min(before)).alias("days_since_last"),
        F.log1p(F.max(before)).alias("days_since_first"),
        F.log1p(F.count_distinct("transaction_dt")).alias("active_days"),
        F.log1p(F.approx_count_distinct("cmte_id")).alias("committees"),
        F.log1p(F.sum("amount") / F.sum("n")).alias("mean_amount"),
        F.log1p(F.max("greatest")).alias("greatest_amount"),
    )


def gifts_by_day(master: DataFrame, as_of: date) -> DataFrame:
    """Donations dated before `as_of` per donor, committee and day."""
    amount = F.least("contribution_amt", F.lit(1e12))  # keeps features finite
    return donor_donations(master).where(F.col("transaction_dt") < F.lit(as_of)).groupBy(
        *DONOR, "cmte_id", "transaction_dt"
    ).agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amount"), F.max(amount).alias("greatest")
    )


def _years_before(day: date, years: int) -> date:
    return day.replace(year=day.year - years, day=min(day.day, 28) if day.month == 2 else day.day)


def score_repeat_donors(
    master: DataFrame, as_of: date = date(2024, 1, 1), training_years: int = 4
) -> tuple[DataFrame, PipelineModel | None]:
    """name, zip_code and score in [0, 1] of every donor before `as_of`, and the trained model.

    The model learns from each of the `training_years` years before `as_of`. Without a donor in
    those years there is no model, and every donor gets 0.5.
    """
    ensure_checkpoint_dir(master.sparkSession)
    days = gifts_by_day(master, as_of).checkpoint()
    examples = None
    for years in range(1, training_years + 1):
        start, end = _years_before(as_of, years), _years_before(as_of, years - 1)
        gave = days.where(F.col("transaction_dt").between(F.lit(start), F.date_sub(F.lit(end), 1)))
        again = gave.select(*DONOR).distinct().withColumn("label", F.lit(1.0))
        year = donor_history(days, start).join(again, DONOR, "left").fillna(0.0, ["label"])
        examples = year if examples is None else examples.unionByName(year)
    examples = examples.checkpoint()
    donors = donor_history(days, as_of)
    if examples.isEmpty():
        return donors.select(*DONOR, F.lit(0.5).alias("score")), None
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001, maxIter=50),
    ]).fit(examples)
    return model.transform(donors).select(*DONOR, vector_to_array("probability")[1].alias("score")), model
