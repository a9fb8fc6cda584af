"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """A stable fold number of a document: CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Labelled rows of `docs` with columns `label` and `weight`, at most `per_class` of each label.

    `labels` has doc_id and label (0 or 1; other rows are left out). Rows are chosen by a hash of
    the id, so the same data give the same sample. `weight` is how many labelled rows of its class
    a sampled row stands for.
    """
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).dropDuplicates(["doc_id"])
    chosen = None
    for label in (0, 1):
        own = known.where(F.col("label") == label)
        rows = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        rows = rows.withColumn("weight", F.lit(max(1.0, own.count() / per_class)))
        chosen = rows if chosen is None else chosen.unionByName(rows)
    # Broadcast: two times `per_class` rows at most.
    return docs.drop("label", "weight").join(F.broadcast(chosen), "doc_id")
