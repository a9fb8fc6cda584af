"""Preparing `documents` for training: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, tables_dir) and works on all documents that the previous one
kept. All but the last return the columns of `documents`; the last returns packed pieces.
`run` writes each stage's result as Parquet in the shared folder before the next one reads it.

Texts are long, so a stage lowers the session's `spark.sql.execution.arrow.maxRecordsPerBatch` to
TEXTS_AT_ONCE. It stays so, since a stage's result is computed only when it is written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from donorlens.llm import decontamination, jobs, line_dedup, packing, simhash, toxicity
from donorlens.llm.staging import staged
from donorlens.session import table_path

TEXTS_AT_ONCE = 500  # rows that an executor and its Python workers hand each other at once
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """`stage` with at most TEXTS_AT_ONCE rows in a batch; both sides hold several copies of each batch."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_ONCE:  # 0 and less: no limit
            spark.conf.set(BATCH_ROWS, TEXTS_AT_ONCE)
        return stage(spark, docs, tables_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that labelled examples show to be toxic go."""
    return toxicity.drop_toxic(docs, jobs.toxicity_scorer(spark, docs, tables_dir))


@in_small_batches
def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that many documents share stay in one of them."""
    return line_dedup.drop_shared_lines(docs)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.drop_near_duplicates(docs)


@in_small_batches
def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Benchmark passages are cut out; documents that are mostly such passages go."""
    return decontamination.remove_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack(docs, jobs.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the documents of `tables_dir`."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
