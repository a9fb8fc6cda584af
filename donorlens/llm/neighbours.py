"""Nearest neighbours of vectors along several shifted Hilbert curves.

Every curve first projects the vectors to a few random directions and then visits the cells of
the projected space so that close cells come soon after each other. Vectors are range-partitioned
by their place on each curve; a query looks at its own range and the ones next to it, and what
all curves find is merged and ranked by the exact cosine. Each range is a fixed share of the
rows, because vectors without much structure have their neighbours spread that widely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.columns import arrow_column
from donorlens.llm.staging import staged

DIMENSIONS, BITS = 6, 4
FIT_ROWS = 10_000  # vectors that the curves' scale and range borders are taken from
BLOCK_ROWS = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer points (rows of `cells`, each below 2**bits).

    Goes from the coarsest to the finest halving of space, turning each part of the curve so that
    it starts where the last one ended, then reads the bits of all axes interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(flip, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return key


class Curves:
    """Random projections with shifts, and the borders of each curve's ranges."""

    def __init__(self, sample: np.ndarray, curves: int, ranges: int):
        rng = np.random.default_rng(11)
        size = sample.shape[1]
        self.directions = rng.normal(size=(curves, size, DIMENSIONS))
        self.shifts = rng.uniform(0, 1, (curves, 1, DIMENSIONS))
        projected = self._unit(sample) @ self.directions
        self.middle = projected.mean(axis=1, keepdims=True)
        self.spread = projected.std(axis=1, keepdims=True) + 1e-12
        shares = np.arange(1, ranges) / ranges
        self.borders = [np.unique(np.quantile(keys, shares, method="nearest")) for keys in self.keys(sample)]

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        place = (self._unit(vectors) @ self.directions - self.middle) / self.spread
        cells = np.clip((place + 2.5) / 6 * 2**BITS + self.shifts, 0, 2**BITS - 1)
        return np.array([hilbert_keys(c, BITS) for c in cells])

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(b, k, "right") for b, k in zip(self.borders, self.keys(vectors))]).T


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _nearest(k: int):
    """For one range of a curve: the best `k` of its vectors for each query that looks there."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if queries.num_rows and vectors.num_rows:
            asked, known = _matrix(queries["vector"]), _matrix(vectors["vector"])
            ids, lengths = vectors["id"].to_numpy(), np.linalg.norm(known, axis=1)
            for first in range(0, len(asked), 256):
                part = asked[first : first + 256]
                rough = part @ known.T / lengths
                for query, vector, scores in zip(queries["id"].to_numpy()[first : first + 256], part, rough):
                    scores[ids == query] = -np.inf
                    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    # Near ties stay in until their exact cosine, summed in one fixed order, decides.
                    near = np.flatnonzero((scores >= least - 1e-9 * np.linalg.norm(vector)) & np.isfinite(scores))
                    exact = (known[near] * vector).sum(axis=1) / (lengths[near] * np.linalg.norm(vector))
                    for i in np.lexsort((ids[near], -exact))[:k]:
                        rows.append((query, ids[near[i]], exact[i]))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * 3, schema)], schema=schema)

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, curves: int = 20, ranges: int = 32) -> DataFrame:
    """The `k` nearest rows of `vectors` found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. `score` is the cosine; ties go to the smaller vec_id. A
    row is no candidate for a query with its own id. Vectors that are null, zero, of another size
    than most, or hold a null or non-finite number take no part. Repeated rows count once. The
    result is approximate: more curves or fewer ranges find more.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = (
        F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(numbers, lambda v: v != 0)
    )

    def read(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))

    known, asked = read(vectors), read(queries)
    size = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return known.selectExpr("id query_id", "1 rank", "id vec_id", "double(0) score")
    known, asked = (df.where(F.size("vector") == size["n"]) for df in (known, asked))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).toPandas()
    shared = known.sparkSession.sparkContext.broadcast(Curves(np.array(sample["vector"].tolist(), float), curves, ranges))

    @arrow_column(pa.list_(pa.int32()))
    def ranges_of(rows: pa.Array) -> list[np.ndarray]:
        return list(shared.value.ranges(_matrix(rows)).astype(np.int32))

    placed = known.select("id", "vector", F.posexplode(ranges_of("vector")).alias("curve", "range"))
    sizes = known.select(F.posexplode(ranges_of("vector")).alias("curve", "range")).groupBy("curve", "range").count()
    # At most `curves` times `ranges` rows: in how many blocks a range is searched.
    blocks = F.broadcast(staged(sizes.select("curve", "range", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "ranges"))
    placed = placed.join(blocks, ["curve", "range"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks")
    looking = asked.select("id", "vector", F.posexplode(ranges_of("vector")).alias("curve", "own"))
    looking = looking.select("id", "vector", "curve", F.explode(F.expr("sequence(own - 1, own + 1)")).alias("range"))
    looking = looking.join(blocks, ["curve", "range"]).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("blocks")
    keys = ["curve", "range", "block"]
    found = looking.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
