"""Keeping a keyed Parquet table up to date from the batches of a stream.

Each batch adds its own rows to the table as a new version, in a folder that nothing else uses,
and then enters that folder in the table's list of versions. The entry is one small file, so it
appears in one step: a stop at any earlier point leaves the table as it was, and the restarted
batch starts afresh. A batch that is in the list already is not written again. Batches belong to
their stream: one that starts anew, without its checkpoint, counts its batches from 0 again, and
these are new batches all the same.

Readers take the listed versions and keep, for every key, the row that comes last. A batch thus
costs what it changes, not what the table holds. Now and then a version holds the whole table,
and readers skip everything before it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

START = -1  # version number of the rows a table starts with; later versions count from 0


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of this checkpoint folder when it first started."""
    return spark.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()[0]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def versions(spark: SparkSession, path: str) -> list[Row]:
    """The complete versions of the table at `path`, oldest first: version, folder, whole."""
    listed = read_if_exists(spark, f"{path}/versions")
    return sorted(listed.collect(), key=lambda v: v.version) if listed is not None else []


def add_version(spark: SparkSession, rows: DataFrame, path: str, version: int, whole: bool = False, origin: str = "start") -> None:
    """Adds `rows` to the table at `path`; with `whole` they replace all earlier versions."""
    folder = f"rows/{origin}/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path}/{folder}")
    list_version(spark, path, version, folder, whole)


def list_version(spark: SparkSession, path: str, version: int, folder: str, whole: bool = False) -> None:
    """Enters a completely written folder in the list of versions, in one step."""
    entry = spark.range(1).select(
        F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"), F.lit(whole).alias("whole")
    )
    entry.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _last_per_key(rows: DataFrame, keys: list[str], order: Column) -> DataFrame:
    others = [c for c in rows.columns if c not in keys]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_last"))
    return last.select(*keys, "_last.*").select(*rows.columns)


def current_versions(listed: list[Row]) -> list[Row]:
    """The versions that make up the table: the last whole one and what came after it."""
    start = max((i for i, v in enumerate(listed) if v.whole), default=0)
    return listed[start:]


def read_merged(spark: SparkSession, path: str, keys: list[str], order: Column) -> DataFrame | None:
    """The table at `path`: per key, the row with the greatest `order`. None without a version."""
    current = current_versions(versions(spark, path))
    if not current:
        return None
    return _last_per_key(spark.read.parquet(*[f"{path}/{v.folder}" for v in current]), keys, order)


def merge_into(
    spark: SparkSession, batch: DataFrame, path: str, keys: list[str], order: Column | None, number: int,
    rewrite_every: int = 50, stream: str = "batches",
) -> None:
    """Upserts `batch`, which is batch `number` of the stream with id `stream`, into the table at `path`.

    Without `order` the rows of later batches replace earlier ones; the table then has a column _batch.

    After `rewrite_every` versions the table is written anew as a whole. Folders of earlier
    versions stay for readers that still use them; delete them by age outside of this library.
    """
    listed = versions(spark, path)
    origin = f"{stream}-{number}"
    if any(v.folder.startswith(f"rows/{origin}/") for v in listed):
        return
    version = max((v.version for v in listed), default=START) + 1
    if order is None:
        batch, order = batch.withColumn("_batch", F.lit(version)), F.col("_batch")
    current = current_versions(listed)
    whole = len(current) >= rewrite_every
    if whole:
        table = spark.read.parquet(*[f"{path}/{v.folder}" for v in current])
        batch = _last_per_key(table.unionByName(batch), keys, order)
    add_version(spark, batch, path, version, whole, origin)
