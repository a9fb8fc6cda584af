"""Exact search for the largest inner products, with one cover tree over queries and vectors.

The top of the tree is a net of vectors, far apart from each other, and every row (query or
candidate) belongs to the nearest of them. These cells know their size and covering radius. By
the radii, no pair of a query in one cell and a vector in another can score above a bound; if that
is below what every query of the cell has already reached with k vectors of the net, the two cells
never meet. The others do in Spark, in blocks of bounded size, and each block goes on in the same
way: it splits queries and vectors into ever smaller nets and skips pairs of nodes that cannot
improve the worst k-th score of the queries in them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.columns import arrow_column
from donorlens.llm.vectors import matrix, usual_length, whole_vectors

CELLS = 32  # vectors in the top net
FIT_ROWS = 4096  # about how many rows the top net is chosen from; any choice gives right results
BLOCK_ROWS, BLOCK_QUERIES = 65_536, 8_192  # what meets in one task
FANOUT, LEAF_ROWS = 8, 256
NOTHING = -(2**62)  # below every score


def far_apart(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A net of up to `most` points: which they are, each point's nearest one and its distance to it.

    Every new member is the point farthest from the net so far, so members are at least as far
    from each other as any point is from the net.
    """
    chosen, nearest = [0], np.zeros(len(points), np.int64)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < most and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        new = np.linalg.norm(points - points[chosen[-1]], axis=1)
        nearest[new < distance] = len(chosen) - 1
        distance = np.minimum(new, distance)
    return np.array(chosen), nearest, distance


def highest_score(a: np.ndarray, a_radius, b: np.ndarray, b_radius) -> np.ndarray:
    """The most that points around each row of `a` can score with points around each row of `b`."""
    a_size, b_size = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    most = a @ b.T + np.outer(a_size, b_radius) + np.outer(a_radius, b_size) + np.outer(a_radius, b_radius)
    return most + 1 + 1e-9 * np.outer(a_size + a_radius, b_size + b_radius)  # room for rounding


@dataclass
class Node:
    """Some rows of a block, all within `radius` of `centre`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    @classmethod
    def over(cls, points: np.ndarray, rows: np.ndarray | None = None, centre: np.ndarray | None = None) -> Node:
        rows = np.arange(len(points)) if rows is None else rows
        own = points[rows]
        centre = own[0] if centre is None else centre
        node = cls(rows, centre, float(np.linalg.norm(own - centre, axis=1).max()))
        if len(rows) > LEAF_ROWS and node.radius > 0:
            members, nearest, _ = far_apart(own, FANOUT)
            if len(members) > 1:
                node.children = [cls.over(points, rows[nearest == i], own[m]) for i, m in enumerate(members)]
        return node


class Search:
    """The best k vectors found so far for each query of a block."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, reached: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        # Sums of products are exact in floating point up to 2**53, where they are much faster.
        largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64
        self.queries, self.vectors, self.query_ids, self.ids, self.k = queries.astype(kind), vectors.astype(kind), query_ids, ids, k
        self.worst = reached.copy()
        self.scores = np.full((len(queries), k), NOTHING)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def run(self) -> None:
        asked, known = Node.over(self.queries.astype(float)), Node.over(self.vectors.astype(float))
        open_pairs = [(np.inf, asked, known)]
        while open_pairs:
            bound, q, v = open_pairs.pop()
            if bound < self.worst[q.rows].min():
                continue
            if not q.children and not v.children:
                self.compare(q.rows, v.rows)
                continue
            split_query = q.children and (not v.children or q.radius > v.radius)
            parts, other = (q.children, v) if split_query else (v.children, q)
            bounds = highest_score(np.array([p.centre for p in parts]), [p.radius for p in parts], other.centre[None], [other.radius])[:, 0]
            # The most promising pair is looked at first.
            open_pairs += [(bounds[i], *((parts[i], v) if split_query else (q, parts[i]))) for i in np.argsort(bounds, kind="stable")]

    def compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        scores = self.queries[rows] @ self.vectors[others].T
        good = (scores >= self.worst[rows][:, None]) & (self.query_ids[rows][:, None] != self.ids[others])
        row, other = np.nonzero(good)
        if not len(row):
            return
        changed = np.unique(row)
        own = rows[changed]
        place = np.concatenate([rows[row], np.repeat(own, self.k)])
        score = np.concatenate([scores[row, other].astype(np.int64), self.scores[own].ravel()])
        found = np.concatenate([self.ids[others[other]], self.found[own].ravel()])
        order = np.lexsort((found, -score, place))
        place, score, found = place[order], score[order], found[order]
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        rank = np.arange(len(place)) - np.repeat(starts, np.diff(np.r_[starts, len(place)]))
        top = rank < self.k
        self.scores[place[top], rank[top]], self.found[place[top], rank[top]] = score[top], found[top]
        self.worst[own] = np.maximum(self.worst[own], self.scores[own, -1])


def _best_in_block(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return schema.empty_table()
        ids = queries["id"].to_numpy()
        search = Search(matrix(queries["numbers"]), ids, queries["reached"].to_numpy(), matrix(vectors["numbers"]), vectors["id"].to_numpy(), k)
        search.run()
        query, rank = np.nonzero(search.scores > NOTHING)
        return pa.table([ids[query], search.found[query, rank], search.scores[query, rank]], schema=schema)

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The `k` rows of `vectors` that score highest with each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Components become floor(scale * x), and the score is the
    inner product of these whole numbers; ties go to the smaller vec_id. A row is no candidate for a
    query with its own id. Vectors that are null, hold a null or non-finite component or have
    another length than most take no part. Of queries with equal ids the smallest vector counts;
    repeated rows of `vectors` are candidates each. The result is exact.
    """
    spark = vectors.sparkSession
    known, asked = whole_vectors(vectors, scale), whole_vectors(queries, scale)
    length, rows = usual_length(known)
    known, asked = (df.where(F.size("numbers") == length) for df in (known, asked))
    asked = asked.groupBy("id").agg(F.min("numbers").alias("numbers"))
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 1.5 * FIT_ROWS / max(rows, 1)))
    sample = known.where(share).limit(2 * FIT_ROWS).toPandas().sort_values("id")
    if sample.empty:
        sample = known.limit(1).toPandas()
    if sample.empty:
        return known.selectExpr("id query_id", "1 rank", "id vec_id", "id score")
    points, ids = np.array(sample["numbers"].tolist(), np.int64), sample["id"].to_numpy()
    net = far_apart(points.astype(float), CELLS)[0]
    top = spark.sparkContext.broadcast((points[net], ids[net]))

    def nearest_of_net(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        net = top.value[0].astype(float)
        distances = np.stack([np.linalg.norm(numbers - n, axis=1) for n in net], axis=1)
        return distances.argmin(axis=1), distances.min(axis=1)

    @arrow_column(pa.struct([("cell", pa.int32()), ("distance", pa.float64())]))
    def cell_of(numbers: pa.Array) -> list[dict]:
        return [{"cell": c, "distance": d} for c, d in zip(*nearest_of_net(matrix(numbers)))]

    @arrow_column(pa.int64())
    def reached(own: pa.Array, numbers: pa.Array) -> np.ndarray:
        """The k-th score of each query with the vectors of the net, which are candidates too."""
        net, ids = top.value
        if len(net) <= k:
            return np.full(len(own), NOTHING)
        scores = matrix(numbers) @ net.T
        scores[own.to_numpy()[:, None] == ids] = NOTHING
        return np.sort(scores, axis=1)[:, -k]

    placed = known.withColumn("at", cell_of("numbers")).select("id", "numbers", "at.*")
    looking = asked.withColumns({"at": cell_of("numbers"), "reached": reached("id", "numbers")}).select("id", "numbers", "reached", "at.*")
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("distance").alias("radius")).collect()}
    groups = looking.groupBy("cell").agg(F.count("*").alias("rows"), F.max("distance").alias("radius"), F.min("reached").alias("worst"))
    groups = sorted(groups.collect(), key=lambda r: r["cell"])

    # Which cells meet: at most CELLS * CELLS pairs. Queries of small cells share a batch.
    centres, meetings, before = points[net].astype(float), [], 0
    for g in groups:
        first, last = before // BLOCK_QUERIES, (before + g["rows"] - 1) // BLOCK_QUERIES
        before += g["rows"]
        for c in cells.values():
            bound = highest_score(centres[[g["cell"]]], [g["radius"]], centres[[c["cell"]]], [c["radius"]])[0, 0]
            if bound >= g["worst"]:
                meetings.append((g["cell"], c["cell"], -(-c["rows"] // BLOCK_ROWS), first, last))
    pairs = spark.createDataFrame(meetings, "own int, cell int, blocks int, first int, last int")
    query_side = (
        looking.withColumnRenamed("cell", "own").join(F.broadcast(pairs), "own")
        .withColumn("batch", F.expr("cast(first + pmod(xxhash64(id), last - first + 1) as int)"))
        .select("id", "numbers", "reached", "cell", "batch", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    )
    batches = pairs.select("cell", "blocks", F.explode(F.sequence("first", "last")).alias("batch")).distinct()
    vector_side = (
        placed.join(F.broadcast(batches), "cell")
        .select("id", "numbers", "cell", "batch", F.expr("cast(pmod(xxhash64(id), blocks) as int)").alias("block"))
    )
    keys = ["cell", "block", "batch"]
    found = query_side.groupBy(*keys).cogroup(vector_side.groupBy(*keys)).applyInArrow(_best_in_block(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
