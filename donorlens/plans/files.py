"""Batch jobs over the raw bulk lines: ingestion, quarantine report and the full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens import schemas
from donorlens.operators.master import build_master_frame
from donorlens.session import read_table, tables_path
from donorlens.sources import bulk, writers
from donorlens.sources.writers import register_table

TYPED_SCHEMAS = {
    "contributions": schemas.CONTRIBUTION_SCHEMA,
    "committee_master": schemas.COMMITTEE_SCHEMA,
    "candidate_master": schemas.CANDIDATE_SCHEMA,
}


def ingest_lines(
    spark: SparkSession, bulk_lines: DataFrame, target: str, quoted: bool = True
) -> dict[str, DataFrame]:
    """Parses the bulk lines into the three typed tables and writes each as Parquet under
    `target`, replacing earlier output; returns the tables as read back. Without `quoted`,
    double quotes are ordinary characters.

    A rerun after a stop simply rewrites all three, so the result never mixes runs.
    """
    tables = bulk.parse_bulk_lines(bulk_lines, quoted)
    out = {}
    for name, df in tables.items():
        path = f"{target}/{name}"
        writers.overwrite_parquet(df, path)
        out[name] = spark.read.schema(TYPED_SCHEMAS[name]).parquet(path)
    return out


def ingest_bulk_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Typed contribution, committee and candidate tables from the raw lines; returns the
    contribution table as written."""
    target = target or tables_path(spark, tables_dir, "ingest")
    return ingest_lines(spark, read_table(spark, tables_dir, "bulk_lines"), target)["contributions"]


def malformed_line_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Raw lines that do not fit their schema, with the reason; written to a quarantine table."""
    target = target or tables_path(spark, tables_dir, "quarantine", "bulk_lines")
    report = bulk.malformed_lines(read_table(spark, tables_dir, "bulk_lines"))
    writers.overwrite_parquet(report, target)
    return spark.read.parquet(target)


def reconcile_bulk_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Loads the raw lines with quotes as ordinary characters, quarantines malformed lines, and
    returns per file what was read, loaded, malformed and changed by quote handling."""
    target = target or tables_path(spark, tables_dir, "literal_load")
    lines = read_table(spark, tables_dir, "bulk_lines")
    ingest_lines(spark, lines, f"{target}/typed", quoted=False)
    writers.overwrite_parquet(bulk.malformed_lines(lines), f"{target}/quarantine")
    return bulk.reconcile_files(lines)


def refresh_master_from_files(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    database: str = "campaign_finance",
    table: str = "master",
) -> DataFrame:
    """The whole batch job: parse raw lines, store the typed tables, build and store the
    master table, and publish it in the catalog. Returns the stored master rows.

    Each step overwrites its output, so a restart re-runs from the raw lines and leaves one
    copy of every output.
    """
    target = target or tables_path(spark, tables_dir, "refresh")
    typed = ingest_lines(spark, read_table(spark, tables_dir, "bulk_lines"), f"{target}/typed")
    master = build_master_frame(typed["contributions"], typed["committee_master"], typed["candidate_master"])
    path = f"{target}/master"
    writers.overwrite_parquet(master, path)
    register_table(spark, database, table, path)
    return spark.read.schema(schemas.MASTER_SCHEMA).parquet(path)


_FIELDS_SQL = r"""list_transform(
    regexp_extract_all('|' || regexp_replace(line, '\r$', ''), '\|("[^"]*(?:"[^|]*)?|[^|]*)', 1),
    lambda x: NULLIF(CASE WHEN x LIKE '"%' THEN regexp_replace(x, '^"([^"]*)"?', '\1') ELSE x END, ''))"""


def _typed_sql(i: int, name: str, dtype) -> str:
    f = f"f[{i + 1}]"
    t = dtype.simpleString()
    if t == "string":
        return f"{f} AS {name}"
    if t in ("bigint", "int"):
        sql_t = "BIGINT" if t == "bigint" else "INTEGER"
        return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS {sql_t}) END AS {name}"
    return (
        f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({f} AS DOUBLE) END AS {name}"
    )


def parsed_lines_sql(dataset: str) -> str:
    """Reference SQL of the rows parsed from one dataset's bulk lines."""
    cols = [_typed_sql(i, n, t) for i, (n, t) in enumerate(bulk.DATASET_FIELDS[dataset])]
    if dataset != "indiv":
        cols.append("TRY_CAST(regexp_extract(regexp_extract(file_name, '[^/]*$', 0), '([0-9]{4})', 1) AS INTEGER) AS cycle")
    return (
        f"SELECT {', '.join(cols)} FROM (SELECT {_FIELDS_SQL} AS f, file_name FROM bulk_lines "
        f"WHERE dataset = '{dataset}' AND regexp_replace(line, '\\r$', '') <> '')"
    )


INGEST_BULK_FILES_SQL = parsed_lines_sql("indiv")

MALFORMED_LINE_REPORT_SQL = r"""
WITH s AS (SELECT line_no, dataset, file_name, regexp_replace(line, '\r$', '') AS l FROM bulk_lines),
f AS (SELECT *, string_split(l, '|') AS p FROM s),
r AS (SELECT line_no, dataset, file_name, CAST(len(p) AS INTEGER) AS field_count,
        CASE WHEN l = '' THEN 'blank'
             WHEN upper(p[1]) = CASE dataset WHEN 'cn' THEN 'CAND_ID' ELSE 'CMTE_ID' END THEN 'header'
             WHEN len(p) < CASE dataset WHEN 'indiv' THEN 21 ELSE 15 END THEN 'short'
             WHEN len(p) > CASE dataset WHEN 'indiv' THEN 21 ELSE 15 END THEN 'long'
             WHEN len(list_filter(p, lambda x: x LIKE '"%')) > 0 THEN 'quote'
             WHEN dataset = 'indiv' AND len(list_filter([p[15], p[18], p[21]],
                    lambda x: x <> '' AND NOT regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?'))) > 0 THEN 'bad_number'
             WHEN dataset = 'cn' AND p[4] <> '' AND NOT regexp_full_match(p[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
        END AS reason
      FROM f)
SELECT line_no, dataset, file_name, reason, field_count FROM r WHERE reason IS NOT NULL
"""


def ingest_files(spark: SparkSession, paths: dict[str, list[str]], target: str, quoted: bool = True) -> dict[str, DataFrame]:
    """Converts raw bulk text files to the three typed Parquet tables under `target`.

    `paths` maps a dataset ('indiv', 'cm', 'cn') to its files or folders; without `quoted`, double
    quotes are ordinary characters. Lines that do not fit their schema are also reported, with the
    reason, in `target`/malformed/<table>. Each table is replaced whole, so a rerun after a stop
    gives the same tables.
    """
    out = {}
    for dataset, table in (("indiv", "contributions"), ("cm", "committee_master"), ("cn", "candidate_master")):
        if dataset not in paths:
            continue
        lines = bulk.read_bulk_text(spark, paths[dataset], dataset)
        writers.overwrite_parquet(bulk.parse_dataset(lines, dataset, quoted=quoted), f"{target}/{table}")
        writers.overwrite_parquet(bulk.malformed_lines(lines), f"{target}/malformed/{table}")
        out[table] = spark.read.schema(TYPED_SCHEMAS[table]).parquet(f"{target}/{table}")
    return out
