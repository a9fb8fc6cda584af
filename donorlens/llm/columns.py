"""Vectorized columns: Python functions over Arrow batches used as Spark column functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def arrow_column(kind: pa.DataType) -> Callable[[Callable], Callable[..., Column]]:
    """Makes a column function of one that maps Arrow arrays to a list of values of `kind`."""

    def wrap(function: Callable) -> Callable[..., Column]:
        def run(*columns: pa.Array) -> pa.Array:
            return pa.array(function(*columns), kind)

        return F.arrow_udf(run, returnType=from_arrow_type(kind))

    return wrap


def raw_texts(texts: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of texts, one text in memory at a time besides the batch itself."""
    return (text.as_py() for text in texts.cast(pa.binary()))
