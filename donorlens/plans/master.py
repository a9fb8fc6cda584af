"""Jobs that build, write and publish the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens import schemas
from donorlens.operators.master import build_master_by_gift_cycle, build_master_frame
from donorlens.plans import sqltext
from donorlens.session import read_table, tables_path
from donorlens.sources import writers

BUILD_MASTER_SQL = sqltext.with_master("SELECT * FROM master")
MASTER_BY_GIFT_CYCLE_SQL = sqltext.MASTER_BY_GIFT_CYCLE_SQL


def master_frame(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The master rows computed from the three input tables in `tables_dir` (lazy)."""
    return build_master_frame(
        read_table(spark, tables_dir, "contributions"),
        read_table(spark, tables_dir, "committee_master"),
        read_table(spark, tables_dir, "candidate_master"),
        **options,
    )


def build_master(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Builds the master table, writes it as Parquet replacing the previous one, reads it back."""
    target = target or tables_path(spark, tables_dir, "tables", "master")
    writers.overwrite_parquet(master_frame(spark, tables_dir), target)
    return spark.read.schema(schemas.MASTER_SCHEMA).parquet(target)


def master_by_gift_cycle(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Builds and stores the master table with committees and candidates as they stood in each gift's cycle."""
    target = target or tables_path(spark, tables_dir, "tables", "master_by_gift_cycle")
    tables = (read_table(spark, tables_dir, name) for name in ("contributions", "committee_master", "candidate_master"))
    rows = build_master_by_gift_cycle(*tables)
    writers.overwrite_parquet(rows, target)
    return spark.read.schema(rows.schema).parquet(target)


def export_master_single_file(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the master rows as exactly one Snappy Parquet file replacing `target`."""
    target = target or tables_path(spark, tables_dir, "exports", "master_single_file")
    writers.export_single_file(master_frame(spark, tables_dir), target)
    return spark.read.schema(schemas.MASTER_SCHEMA).parquet(target)


def write_master_partitioned(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the master rows partitioned by election year (replacing only the years present)
    and reads them back with the written schema and column order."""
    target = target or tables_path(spark, tables_dir, "tables", "master_by_year")
    writers.write_partitioned(master_frame(spark, tables_dir), target, "election_year")
    return writers.read_partitioned(spark, target, schemas.MASTER_SCHEMA)


def publish_master(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    database: str = "campaign_finance",
    partitioned: bool = False,
) -> str:
    """Stores the master table and registers it, with the current committee and candidate
    rows, in `database`; returns the qualified master table name."""
    from donorlens.operators.snapshots import latest_candidate_snapshot, latest_committee_snapshot

    target = target or tables_path(spark, tables_dir, "published")
    master = master_frame(spark, tables_dir)
    if partitioned:
        writers.write_partitioned(master, f"{target}/master", "election_year")
    else:
        writers.overwrite_parquet(master, f"{target}/master")
    writers.register_table(spark, database, "master", f"{target}/master", partitioned=partitioned)
    for name, df in (
        ("committees", latest_committee_snapshot(read_table(spark, tables_dir, "committee_master"))),
        ("candidates", latest_candidate_snapshot(read_table(spark, tables_dir, "candidate_master"))),
    ):
        writers.overwrite_parquet(df, f"{target}/{name}")
        writers.register_table(spark, database, name, f"{target}/{name}")
    return f"{database}.master"


def register_master_table(
    spark: SparkSession, tables_dir: str, target: str | None = None, database: str = "campaign_finance"
) -> DataFrame:
    """Publishes the stored master table and reports its registered columns in table order.

    Raises if a count over the registered table differs from the stored rows.
    """
    from pyspark.sql import functions as F

    target = target or tables_path(spark, tables_dir, "published")
    name = publish_master(spark, tables_dir, target=target, database=database)
    stored = spark.read.parquet(f"{target}/master").count()
    if spark.table(name).count() != stored:
        raise RuntimeError(f"{name} does not show all {stored} stored rows")
    rows = [(c.name, c.dataType, i + 1) for i, c in enumerate(spark.catalog.listColumns(name))]
    described = spark.createDataFrame(rows, "col_name string, data_type string, position int")
    return described.select("col_name", "data_type", F.col("position").cast("int"))


# A typical analyst question, with named parameters bound by Spark (never by string pasting).
DEFAULT_ANALYST_SQL = """
SELECT m.election_year, m.committee_party_affiliation, c.cmte_tp,
       COUNT(*) AS rows, SUM(m.contribution_amt) AS raised, SUM(m.refund_amt) AS refunded
FROM {database}.master m JOIN {database}.committees c ON m.cmte_id = c.cmte_id
WHERE m.election_year BETWEEN :first_year AND :last_year AND m.contribution_amt >= :min_amount
GROUP BY m.election_year, m.committee_party_affiliation, c.cmte_tp
"""


def run_master_sql(spark: SparkSession, sql_text: str, args: dict | None = None) -> DataFrame:
    """Runs an analyst's SQL text over the published tables with bound named parameters."""
    return spark.sql(sql_text, args=args or {})


def query_master_sql(
    spark: SparkSession,
    tables_dir: str,
    sql_text: str | None = None,
    args: dict | None = None,
    database: str = "campaign_finance",
    publish: bool = True,
) -> DataFrame:
    """Publishes the master and dimension tables, then runs parameterized SQL over them.

    Without `publish` nothing is written: the SQL reads the tables as last published.
    """
    if publish:
        publish_master(spark, tables_dir, database=database)
    text = (sql_text or DEFAULT_ANALYST_SQL).replace("{database}", database)
    params = args if args is not None else {"first_year": "2013", "last_year": "2025", "min_amount": 0.0}
    return run_master_sql(spark, text, params)
