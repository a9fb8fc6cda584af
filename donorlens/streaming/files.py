"""Streaming ingestion of bulk text files as they land in per-dataset folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.sources import bulk
from donorlens.sources.files_layout import LANDING_FOLDERS

TABLE_OF = {"indiv": "contributions", "cm": "committee_master", "cn": "candidate_master"}


def landed_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files landing in `folder` as a stream, with each line's file name.

    Lines are split on '\\n' only, so a trailing carriage return reaches the parser, which
    drops it. A large file may land as several parts in a sub-folder `file_name=<its name>`.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder)
    name = F.col("file_name").cast("string") if "file_name" in lines.columns else F.col("_metadata.file_name")
    return lines.select(F.col("value").alias("line"), name.alias("file_name"))


def stream_bulk_folders(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    """Parses every file landing under `landing`/<dataset folder> exactly once into the typed
    tables under `target`; returns the three tables as written.

    Each dataset is its own query with its own checkpoint, which records the files already
    processed; the Parquet file sink commits each micro-batch exactly once.
    """
    out = {}
    for dataset, sub in LANDING_FOLDERS.items():
        table = TABLE_OF[dataset]
        rows = bulk.parse_dataset(landed_lines(spark, f"{landing}/{sub}", max_files_per_trigger), dataset)
        (
            rows.writeStream.format("parquet")
            .option("path", f"{target}/{table}")
            .option("checkpointLocation", f"{checkpoint}/{table}")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        out[table] = spark.read.schema(rows.schema).parquet(f"{target}/{table}")
    return out
