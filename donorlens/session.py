"""Reading the input tables and locating the shared working folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from donorlens import schemas

# Expected column order of each input table. Reading by name and selecting in this order keeps
# the rest of the library independent of the physical column order of the files.
TABLE_COLUMNS = {
    "contributions": schemas.CONTRIBUTION_COLUMNS,
    "committee_master": schemas.COMMITTEE_COLUMNS,
    "candidate_master": schemas.CANDIDATE_COLUMNS,
    "filing_feed": [f.name for f in schemas.FEED_SCHEMA.fields],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, read as Parquet so filters and column pruning reach the scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the folder named by `spark.checkpoint.dir`, which on a cluster must be a shared
    file system or object store visible to every executor. Only a session whose master is
    `local`, where driver and tasks are one process, gets a fresh temporary folder if the
    setting is missing.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext.getCheckpointDir()
        d = jdir.rsplit("/", 1)[0] if jdir else None
    if not d and re.match(r"local(\[|$)", spark.sparkContext.master):
        d = tempfile.mkdtemp(prefix="donorlens-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not d:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for it")
    return d.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. work_path(spark, 'tables', 'master')."""
    return "/".join([shared_dir(spark), "donorlens", *parts])


def tables_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """The default place of what a job writes for one set of input tables.

    It depends on the folder of the tables, so results of different table sets never mix.
    """
    digest = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, *parts, f"from-{digest}")


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder under the shared folder for one run of a job."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes sure the SparkContext checkpoints into the shared folder (for checkpoint())."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "rdd"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a fresh shared folder and read again, for methods of many rounds.

    Like checkpoint() it cuts lineage, but it also forgets what the optimizer has inferred about the
    columns, which would otherwise grow with every round until planning takes longer than the work.
    """
    path = new_run_path(df.sparkSession, "rounds", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
