"""Embedding vectors as whole numbers, so that results never depend on rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components are cut to this size on either side: sums of products of 8,192 of them fit a long.
LARGEST = 2**24


def _usable(vector: Column) -> Column:
    """True when the vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole_vectors(vectors: DataFrame, scale: int, *keep: str) -> DataFrame:
    """Rows (id, numbers, *keep) of `vectors` (vec_id, embedding): each component x as floor(scale * x).

    Rows without an id and vectors that are null, empty or hold a null or non-finite component are
    left out. Components beyond LARGEST are cut to it.
    """
    exact = F.col("embedding").cast("array<double>")
    whole = F.transform(
        exact, lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(x * scale).cast("double"))).cast("int")
    )
    known = vectors.where(F.col("vec_id").isNotNull() & _usable(exact))
    return known.select(F.col("vec_id").cast("long").alias("id"), whole.alias("numbers"), *keep)


def usual_length(vectors: DataFrame) -> tuple[int, int]:
    """How many numbers most of the vectors have, and how many vectors those are; zeros without any."""
    sizes = vectors.groupBy(F.size("numbers").alias("length")).agg(F.count("*").alias("rows"))
    found = sizes.orderBy(F.desc("rows"), "length").first()
    return (found["length"], found["rows"]) if found else (0, 0)


def matrix(lists: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Lists of equal length as the rows of one array."""
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return flat.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(flat), -1)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of an array as Arrow lists."""
    starts = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(rows.ravel(), kind))
