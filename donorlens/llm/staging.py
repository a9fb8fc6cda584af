"""Writing an intermediate table to the cluster's shared folder and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from donorlens.session import new_run_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a fresh shared folder and read again.

    Work done so far is neither repeated by later passes nor lost with an executor. The files
    live as long as the shared folder does.
    """
    spark = df.sparkSession
    path = new_run_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
